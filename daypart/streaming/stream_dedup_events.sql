SELECT user_login, datetime_iso8601, user_event, ip_address, log_file_name, log_file_row_id
FROM landed_logs
WHERE user_login IS NOT NULL AND datetime_iso8601 IS NOT NULL AND user_event IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_login, datetime_iso8601, user_event
                           ORDER BY ip_address NULLS FIRST, log_file_name, log_file_row_id) = 1
