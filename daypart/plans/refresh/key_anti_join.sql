SELECT *
FROM landed_logs
WHERE NOT EXISTS (FROM logs_enhanced
                  WHERE gamer_name = user_login AND game_event_utc = datetime_iso8601
                    AND game_event_name = user_event)
