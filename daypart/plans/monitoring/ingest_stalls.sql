SELECT lag(load_ltz) OVER (ORDER BY load_ltz) AS silent_from, load_ltz AS silent_until,
       (epoch_us(load_ltz) - epoch_us(silent_from)) // 1000000 AS silent_seconds,
       count(*) AS backlog_loads, CAST(sum(row_count) AS BIGINT) AS backlog_rows
FROM file_loads
WHERE row_count > 0
GROUP BY load_ltz
QUALIFY epoch_us(load_ltz) - epoch_us(silent_from) > 600000000
