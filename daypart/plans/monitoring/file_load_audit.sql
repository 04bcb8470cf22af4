SELECT log_file_name, coalesce(n_loads, 0) AS loads, recorded_rows,
       coalesce(n_landed, 0) AS landed_rows, coalesce(n_distinct, 0) AS distinct_rows,
       CASE WHEN loads = 0 THEN 'unrecorded'
            WHEN distinct_rows <> recorded_rows THEN 'count_differs'
            WHEN landed_rows > distinct_rows THEN 'repeated'
            ELSE 'ok'
       END AS verdict
FROM (SELECT log_file_name, count(*) AS n_loads, max(row_count) AS recorded_rows FROM file_loads GROUP BY ALL)
FULL JOIN (SELECT log_file_name, count(*) AS n_landed, count(DISTINCT log_file_row_id) AS n_distinct
           FROM landed_logs
           GROUP BY ALL) USING (log_file_name)
