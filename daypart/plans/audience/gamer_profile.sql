SELECT gamer_name, count(*) AS events,
       min(game_event_utc) AS first_seen_utc, max(game_event_utc) AS last_seen_utc,
       count(DISTINCT CAST(game_event_utc AS DATE)) AS active_days, count(DISTINCT country) AS countries,
       (SELECT gamer_ltz_name FROM logs_enhanced
        WHERE gamer_name = g.gamer_name AND gamer_ltz_name IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS usual_zone,
       (SELECT tod_name FROM logs_enhanced
        WHERE gamer_name = g.gamer_name AND tod_name IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS usual_tod_name
FROM logs_enhanced AS g
WHERE gamer_name IS NOT NULL
GROUP BY gamer_name
