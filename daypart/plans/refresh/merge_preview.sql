WITH arriving AS (
    SELECT gamer_name, game_event_utc, game_event_name, count(*) AS n,
           gamer_name IS NULL OR game_event_name IS NULL AS has_null
    FROM ${enriched_landed}
    GROUP BY ALL
),
kept AS (SELECT gamer_name, game_event_utc, game_event_name, count(*) AS m FROM logs_enhanced GROUP BY ALL)
SELECT CAST(game_event_utc AS DATE) AS event_date,
       CAST(sum(n) AS BIGINT) AS source_rows,
       CAST(sum(if(has_null, n, 0)) AS BIGINT) AS null_key_rows,
       CAST(sum(if(m IS NOT NULL, n, 0)) AS BIGINT) AS matched_rows,
       CAST(sum(if(NOT has_null AND m IS NULL, n, 0)) AS BIGINT) AS new_rows,
       count(*) FILTER (NOT has_null AND m IS NULL AND n > 1) AS repeated_new_keys,
       CAST(coalesce(sum(m), 0) AS BIGINT) AS matched_target_rows
FROM arriving
LEFT JOIN kept USING (gamer_name, game_event_utc, game_event_name)
GROUP BY ALL
