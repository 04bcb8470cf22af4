-- The number of the column ip_address, or null if it is not a valid IPv4 address.
CASE WHEN regexp_full_match(ip_address, '(0|[1-9][0-9]{0,2})(\.(0|[1-9][0-9]{0,2})){3}')
      AND list_max(TRY_CAST(string_split(ip_address, '.') AS INTEGER[])) <= 255
     THEN CAST(split_part(ip_address, '.', 1) AS BIGINT) * 16777216
        + CAST(split_part(ip_address, '.', 2) AS BIGINT) * 65536
        + CAST(split_part(ip_address, '.', 3) AS BIGINT) * 256
        + CAST(split_part(ip_address, '.', 4) AS BIGINT)
END
