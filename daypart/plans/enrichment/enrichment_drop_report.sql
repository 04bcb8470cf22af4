SELECT *
FROM (SELECT * EXCLUDE (number),
             CASE WHEN ip_address IS NULL THEN 'no_address'
                  WHEN number IS NULL THEN 'invalid_address'
                  WHEN NOT EXISTS (FROM ip_locations WHERE number BETWEEN start_ip_int AND end_ip_int)
                      THEN 'no_range'
                  WHEN NOT EXISTS (FROM ip_locations
                                   WHERE number BETWEEN start_ip_int AND end_ip_int
                                     AND timezone IN ${known_zones}) THEN 'no_zone'
                  WHEN datetime_iso8601 IS NULL THEN 'no_time'
             END AS reason
      FROM (SELECT *, ${address_number} AS number FROM landed_logs))
WHERE reason IS NOT NULL
