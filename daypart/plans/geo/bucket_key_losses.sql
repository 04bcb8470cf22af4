SELECT start_ip_int, end_ip_int, join_key, count(*) AS matches,
       count(*) FILTER (join_key IS DISTINCT FROM number // 65536) AS lost_matches
FROM (SELECT ${address_number} AS number FROM landed_logs)
JOIN ip_locations ON number BETWEEN start_ip_int AND end_ip_int
GROUP BY ALL
HAVING lost_matches > 0
