SELECT country, dow_name, tod_name, count(*) AS events, count(DISTINCT gamer_name) AS gamers,
       count(*) / sum(count(*)) OVER (PARTITION BY country) AS country_share
FROM ${enriched_landed}
GROUP BY country, dow_name, tod_name
