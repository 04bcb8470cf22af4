WITH ranges AS (SELECT start_ip_int AS low, end_ip_int AS high FROM ip_locations WHERE low <= high),
starts AS (
    SELECT gap_start
    FROM (SELECT CAST(0 AS BIGINT) AS gap_start
          UNION SELECT high + 1 FROM ranges WHERE high BETWEEN 0 AND 4294967294)
    WHERE NOT EXISTS (FROM ranges WHERE gap_start BETWEEN low AND high)
),
gaps AS (
    SELECT gap_start, least((SELECT min(low) - 1 FROM ranges WHERE low > gap_start), 4294967295) AS gap_end
    FROM starts
)
SELECT gap_start, gap_end, count(number) AS events, count(DISTINCT number) AS addresses
FROM gaps
LEFT JOIN (SELECT ${address_number} AS number FROM landed_logs) ON number BETWEEN gap_start AND gap_end
GROUP BY ALL
