SELECT user_login, datetime_iso8601 AS last_seen_utc, user_event AS last_event, ip_address AS last_ip_address,
       count(*) OVER (PARTITION BY user_login) AS events
FROM landed_logs
WHERE user_login IS NOT NULL AND datetime_iso8601 IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_login
                           ORDER BY datetime_iso8601 DESC, load_ltz DESC,
                                    log_file_name DESC, log_file_row_id DESC) = 1
