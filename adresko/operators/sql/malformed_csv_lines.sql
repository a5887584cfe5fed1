SELECT file_name, line_no, reason, CASE WHEN reason = 'field_count' THEN CAST(len(fields) AS INTEGER) END AS field_count, line
FROM reasoned WHERE reason IS NOT NULL
