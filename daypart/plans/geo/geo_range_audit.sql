WITH ranges AS (
    SELECT *, count(*) AS copies,
           NOT coalesce(0 <= start_ip_int AND start_ip_int <= end_ip_int AND end_ip_int <= 4294967295, false)
               AS bad_bounds
    FROM ip_locations
    GROUP BY ALL
)
SELECT r.*,
       NOT coalesce(timezone IN ${known_zones}, false) AS bad_zone,
       coalesce(NOT bad_bounds AND join_key = start_ip_int // 65536 AND join_key = end_ip_int // 65536, false)
           AS key_covers,
       CASE WHEN bad_bounds THEN 0
            ELSE (SELECT count(*) - 1
                  FROM ranges AS other
                  WHERE NOT other.bad_bounds
                    AND other.start_ip_int <= r.end_ip_int AND r.start_ip_int <= other.end_ip_int)
       END AS overlapping_ranges
FROM ranges AS r
