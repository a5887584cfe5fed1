, ch AS (SELECT DISTINCT change_seq, id, change_ts FROM address_changes WHERE id IS NOT NULL),
prev AS (SELECT *, max(change_ts) OVER (PARTITION BY id ORDER BY change_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_earlier_ts FROM ch)
SELECT change_seq, id, change_ts, newest_earlier_ts, (epoch_us(newest_earlier_ts) - epoch_us(change_ts)) / 1e6 AS lateness_seconds
FROM prev WHERE newest_earlier_ts > change_ts
