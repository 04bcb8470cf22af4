WITH taken AS (
    FROM ip_locations
    WHERE 0 <= start_ip_int AND start_ip_int <= end_ip_int AND end_ip_int <= 4294967295 AND timezone IN ${known_zones}
), stretches AS (
    SELECT low, lead(low) OVER (ORDER BY low) - 1 AS high
    FROM (SELECT start_ip_int AS low FROM taken UNION SELECT end_ip_int + 1 FROM taken)
), won AS (
    SELECT low, high, city, region, country, timezone
    FROM stretches JOIN taken ON low BETWEEN start_ip_int AND end_ip_int
    QUALIFY row_number() OVER (
        PARTITION BY low ORDER BY end_ip_int - start_ip_int, start_ip_int, city, region, country, timezone) = 1
)
SELECT min(low) AS start_ip_int, max(high) AS end_ip_int, city, region, country, timezone
FROM (SELECT *, high - sum(high - low + 1) OVER (PARTITION BY city, region, country, timezone ORDER BY low) AS run
      FROM won)
GROUP BY city, region, country, timezone, run
