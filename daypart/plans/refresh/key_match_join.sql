SELECT *
FROM logs_enhanced
WHERE EXISTS (FROM ${current_records}
              WHERE user_login = gamer_name AND datetime_iso8601 = game_event_utc
                AND user_event = game_event_name)
