WITH timed AS (
    SELECT * EXCLUDE (load_ltz), ${address_number} AS number FROM landed_logs
    WHERE user_login IS NOT NULL AND datetime_iso8601 IS NOT NULL
), zoned AS (
    FROM ip_locations WHERE timezone IN ${known_zones}
), sightings AS (
    SELECT user_login, datetime_iso8601 AS sighted_utc, city, region, country, timezone AS gamer_ltz_name
    FROM timed JOIN zoned ON number BETWEEN start_ip_int AND end_ip_int
    QUALIFY row_number() OVER (PARTITION BY user_login, datetime_iso8601 ORDER BY city, region, country, timezone) = 1
), unlocated AS (
    FROM timed WHERE NOT EXISTS (FROM zoned WHERE number BETWEEN start_ip_int AND end_ip_int)
), recovered AS (
    SELECT e.* EXCLUDE (number), s.* EXCLUDE (user_login),
           timezone(gamer_ltz_name, timezone('UTC', datetime_iso8601)) AS game_event_ltz
    FROM unlocated AS e
    ASOF LEFT JOIN sightings AS s ON e.user_login = s.user_login AND datetime_iso8601 >= sighted_utc
)
SELECT recovered.*, strftime(game_event_ltz, '%a') AS dow_name, tod_name
FROM recovered LEFT JOIN time_of_day_lu AS t ON t.hour = hour(game_event_ltz)
