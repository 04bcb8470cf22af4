SELECT e.* REPLACE (coalesce(game_event_ltz, timezone(z.name, timezone('UTC', game_event_utc)))
                        AS game_event_ltz)
FROM logs_enhanced AS e
LEFT JOIN ${known_zones} AS z ON z.name = e.gamer_ltz_name
