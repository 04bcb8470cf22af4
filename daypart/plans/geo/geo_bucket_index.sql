SELECT * EXCLUDE (join_key), unnest(generate_series(start_ip_int // 65536, end_ip_int // 65536)) AS join_key
FROM ip_locations
WHERE 0 <= start_ip_int AND start_ip_int <= end_ip_int AND end_ip_int <= 4294967295
