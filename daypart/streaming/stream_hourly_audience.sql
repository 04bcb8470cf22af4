SELECT date_trunc('hour', datetime_iso8601) AS hour_utc, country,
       count(*) AS events, count(*) FILTER (user_event = 'login') AS logins
FROM (SELECT *, ${address_number} AS number FROM landed_logs WHERE datetime_iso8601 IS NOT NULL)
JOIN ip_locations ON number BETWEEN start_ip_int AND end_ip_int
GROUP BY ALL
