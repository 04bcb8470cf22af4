SELECT gamer_name, lag(game_event_utc) OVER in_order AS from_utc, lag(country) OVER in_order AS from_country,
       game_event_utc AS to_utc, country AS to_country,
       (epoch_us(game_event_utc) - epoch_us(from_utc)) // 1000000 AS gap_seconds
FROM (SELECT DISTINCT gamer_name, game_event_utc, country
      FROM logs_enhanced
      WHERE gamer_name IS NOT NULL AND game_event_utc IS NOT NULL AND country IS NOT NULL)
WINDOW in_order AS (PARTITION BY gamer_name ORDER BY game_event_utc, country)
QUALIFY from_country <> country AND game_event_utc <= from_utc + INTERVAL 1 HOUR
