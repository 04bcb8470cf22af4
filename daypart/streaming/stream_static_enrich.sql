WITH logged AS (SELECT * EXCLUDE (load_ltz) FROM landed_logs)
SELECT * FROM ${enriched}
