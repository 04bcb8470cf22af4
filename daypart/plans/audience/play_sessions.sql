WITH logged AS (FROM landed_logs)
SELECT * FROM ${sessions}
