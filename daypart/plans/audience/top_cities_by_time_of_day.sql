SELECT tod_name,
       CAST(row_number() OVER (PARTITION BY tod_name ORDER BY gamers DESC, country, region, city) AS INTEGER)
           AS city_rank,
       country, region, city, gamers, events
FROM (SELECT tod_name, country, region, city, count(DISTINCT gamer_name) AS gamers, count(*) AS events
      FROM logs_enhanced
      WHERE tod_name IS NOT NULL AND city IS NOT NULL AND gamer_name IS NOT NULL
      GROUP BY ALL)
QUALIFY city_rank <= 10
