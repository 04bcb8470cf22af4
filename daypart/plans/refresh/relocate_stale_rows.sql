WITH numbered AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no, ${address_number} AS number FROM logs_enhanced
),
moved AS (
    SELECT s.row_no, s.ip_address, s.gamer_name, s.game_event_name, s.game_event_utc,
           r.city, r.region, r.country, r.timezone,
           timezone(z.name, timezone('UTC', s.game_event_utc)) AS local_time
    FROM numbered AS s
    JOIN ip_locations AS r ON s.number BETWEEN r.start_ip_int AND r.end_ip_int
    JOIN ${known_zones} AS z ON z.name = r.timezone
    WHERE NOT EXISTS (FROM ip_locations AS same
                      WHERE s.number BETWEEN same.start_ip_int AND same.end_ip_int
                        AND same.city IS NOT DISTINCT FROM s.city
                        AND same.region IS NOT DISTINCT FROM s.region
                        AND same.country IS NOT DISTINCT FROM s.country
                        AND same.timezone IS NOT DISTINCT FROM s.gamer_ltz_name)
    QUALIFY row_number() OVER (PARTITION BY s.row_no
                               ORDER BY least(r.end_ip_int, 4294967295) - greatest(r.start_ip_int, 0),
                                        r.city NULLS FIRST, r.region NULLS FIRST, r.country NULLS FIRST,
                                        r.timezone) = 1
)
SELECT numbered.* EXCLUDE (row_no, number) FROM numbered ANTI JOIN moved USING (row_no)
UNION ALL
SELECT moved.* EXCLUDE (row_no), strftime(local_time, '%a'), t.tod_name
FROM moved
LEFT JOIN time_of_day_lu AS t ON t.hour = hour(local_time)
