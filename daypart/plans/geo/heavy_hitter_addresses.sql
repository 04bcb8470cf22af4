SELECT ip_address, count(*) AS estimated_events, CAST(sum(count(*)) OVER () AS BIGINT) AS total_events
FROM landed_logs
WHERE ${address_number} IS NOT NULL
GROUP BY ip_address
QUALIFY estimated_events * 1000 > total_events
