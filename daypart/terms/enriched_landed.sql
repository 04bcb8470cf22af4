-- The enrichment of the landing table, with each row's load time.
WITH logged AS (SELECT * EXCLUDE (log_file_name, log_file_row_id) FROM landed_logs)
SELECT * FROM ${enriched}
