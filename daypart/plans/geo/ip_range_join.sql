SELECT e.* EXCLUDE (number), r.city, r.region, r.country, r.timezone
FROM (SELECT *, ${address_number} AS number FROM ${current_records}) AS e
JOIN ip_locations AS r ON e.number BETWEEN r.start_ip_int AND r.end_ip_int
