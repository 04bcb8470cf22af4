-- The enrichment of the raw table.
WITH logged AS (SELECT * EXCLUDE (raw_log) FROM ${current_records})
SELECT * FROM ${enriched}
