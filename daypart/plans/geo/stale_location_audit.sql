SELECT ip_address, city, region, country, gamer_ltz_name, stored_rows,
       CASE WHEN number IS NULL THEN 'invalid'
            WHEN NOT EXISTS (FROM ip_locations WHERE number BETWEEN start_ip_int AND end_ip_int)
                THEN 'unlisted'
            WHEN EXISTS (FROM ip_locations AS r
                         WHERE number BETWEEN start_ip_int AND end_ip_int
                           AND r.city IS NOT DISTINCT FROM s.city
                           AND r.region IS NOT DISTINCT FROM s.region
                           AND r.country IS NOT DISTINCT FROM s.country
                           AND r.timezone IS NOT DISTINCT FROM s.gamer_ltz_name) THEN 'current'
            ELSE 'changed'
       END AS status
FROM (SELECT ip_address, city, region, country, gamer_ltz_name, ${address_number} AS number,
             count(*) AS stored_rows
      FROM logs_enhanced
      GROUP BY ALL) AS s
