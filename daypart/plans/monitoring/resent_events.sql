SELECT CAST(datetime_iso8601 AS DATE) AS event_date, count(*) AS events,
       count(*) FILTER (copies > 1) AS resent_events, CAST(sum(copies - 1) AS BIGINT) AS extra_rows,
       count(*) FILTER (files > 1) AS in_several_files,
       count(*) FILTER (addresses > 1) AS from_several_addresses,
       max(delay) AS longest_delay_seconds
FROM (SELECT user_login, datetime_iso8601, user_event, count(*) AS copies,
             count(DISTINCT log_file_name) AS files, count(DISTINCT ip_address) AS addresses,
             (epoch_us(max(load_ltz)) - epoch_us(min(load_ltz))) // 1000000 AS delay
      FROM landed_logs
      WHERE user_login IS NOT NULL AND datetime_iso8601 IS NOT NULL AND user_event IS NOT NULL
      GROUP BY ALL)
GROUP BY ALL
