SELECT 'current' AS table_name,
       * REPLACE (CASE WHEN EXISTS (FROM ${current_records}
                                    WHERE user_login = gamer_name AND datetime_iso8601 = game_event_utc
                                      AND user_event = game_event_name)
                       THEN 'Hey I updated matching rows!' ELSE ip_address END AS ip_address)
FROM logs_enhanced
UNION ALL
SELECT 'backup', * FROM logs_enhanced
