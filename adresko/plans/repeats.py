"""Telling rows that share a key from the many that do not, before anything is moved.

Where most keys have one row, sorting or grouping whole rows by key moves the table to find
a few repeats. Hashes of the keys are counted first instead. Two keys with one hash do no
harm: their rows are merely compared although they need not be.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adresko.session import written

#: Hashes of keys with several rows that are sent to every task, at 16 bytes each.
MOST_SHARED_KEYS = 4_000_000


def split_by_repeats(rows: DataFrame, hashed: Column, most: int | None = None) -> tuple[DataFrame, DataFrame]:
    """(rows that are alone with their key, rows that may share it), by the keys' hash.

    Rows whose hash is null have no key and are alone. Beyond ``most`` shared hashes, too
    many to send to every task, all rows with a key are taken to share it.
    """
    counted = rows.select(hashed.alias("_hash")).where("_hash IS NOT NULL").groupBy("_hash").count()
    shared = written(counted.where("count > 1").select("_hash"), "shared-keys")
    if shared.count() > (MOST_SHARED_KEYS if most is None else most):
        return rows.where(hashed.isNull()), rows.where(hashed.isNotNull())
    same, shared = hashed == F.col("_hash"), F.broadcast(shared)
    return rows.join(shared, same, "left_anti"), rows.join(shared, same, "left_semi")
