SELECT number // 65536 AS join_key, count(*) AS events, count(DISTINCT number) AS addresses,
       min(number) AS lowest_ip_int, max(number) AS highest_ip_int
FROM (SELECT ${address_number} AS number FROM landed_logs)
GROUP BY ALL
