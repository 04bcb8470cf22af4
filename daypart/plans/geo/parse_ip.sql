SELECT ip_address, CASE WHEN number IS NOT NULL THEN 4 END AS family, number AS ipv4,
       number // 65536 AS join_key, count(*) AS events
FROM (SELECT ip_address, ${address_number} AS number FROM landed_logs)
GROUP BY ip_address, number
