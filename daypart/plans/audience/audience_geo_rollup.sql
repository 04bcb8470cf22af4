SELECT CASE grouping(country, region, city) WHEN 0 THEN 'city' WHEN 1 THEN 'region' WHEN 3 THEN 'country'
            ELSE 'world' END AS geo_level,
       country, region, city,
       count(*) AS events, count(DISTINCT gamer_name) AS gamers, count(DISTINCT ip_address) AS addresses
FROM logs_enhanced
GROUP BY ROLLUP (country, region, city)
