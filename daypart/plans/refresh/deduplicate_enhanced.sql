SELECT *, count(*) OVER same_event AS copies
FROM logs_enhanced
WHERE gamer_name IS NOT NULL AND game_event_utc IS NOT NULL AND game_event_name IS NOT NULL
WINDOW same_event AS (PARTITION BY gamer_name, game_event_utc, game_event_name)
QUALIFY row_number() OVER (same_event ORDER BY game_event_ltz IS NULL, ip_address, city, region, country,
                                               gamer_ltz_name, game_event_ltz, dow_name, tod_name) = 1
UNION ALL
SELECT *, count(*)
FROM logs_enhanced
WHERE gamer_name IS NULL OR game_event_utc IS NULL OR game_event_name IS NULL
GROUP BY ALL
