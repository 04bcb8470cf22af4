SELECT gamer_name, tod_name, string_agg(local_hour, ',' ORDER BY local_hour DESC) AS hours,
       CAST(sum(n) AS BIGINT) AS events
FROM (SELECT gamer_name, tod_name, hour(game_event_ltz) AS local_hour, count(*) AS n
      FROM logs_enhanced
      WHERE gamer_name IS NOT NULL AND game_event_ltz IS NOT NULL
      GROUP BY ALL)
GROUP BY ALL
