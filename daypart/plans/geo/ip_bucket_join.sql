SELECT e.ip_address, e.user_login, e.user_event, e.datetime_iso8601, r.city, r.region, r.country, r.timezone,
       timezone(z.name, timezone('UTC', e.datetime_iso8601)) AS game_event_ltz
FROM (SELECT *, ${address_number} AS number FROM ${current_records}) AS e
JOIN ip_locations AS r ON r.join_key = e.number // 65536 AND e.number BETWEEN r.start_ip_int AND r.end_ip_int
LEFT JOIN ${known_zones} AS z ON z.name = r.timezone
