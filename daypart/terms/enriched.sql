-- The relation `logged` with the enriched table's columns in place of its own fields.
SELECT e.* EXCLUDE (ip_address, user_login, user_event, datetime_iso8601, number),
       e.ip_address, e.user_login AS gamer_name, e.user_event AS game_event_name,
       e.datetime_iso8601 AS game_event_utc, r.city, r.region, r.country, r.timezone AS gamer_ltz_name,
       timezone(z.name, timezone('UTC', e.datetime_iso8601)) AS game_event_ltz,
       strftime(game_event_ltz, '%a') AS dow_name, t.tod_name
FROM (SELECT *, ${address_number} AS number FROM logged) AS e
JOIN ip_locations AS r ON e.number BETWEEN r.start_ip_int AND r.end_ip_int
JOIN ${known_zones} AS z ON z.name = r.timezone
JOIN time_of_day_lu AS t ON t.hour = hour(timezone(z.name, timezone('UTC', e.datetime_iso8601)))
