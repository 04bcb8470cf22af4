WITH marked AS (
    SELECT *, EXISTS (FROM ${current_records}
                      WHERE user_login = gamer_name AND datetime_iso8601 = game_event_utc
                        AND user_event = game_event_name) AS is_matched
    FROM logs_enhanced
), updated AS (
    SELECT * EXCLUDE (is_matched) REPLACE (if(is_matched, 'Hey I updated matching rows!', ip_address) AS ip_address)
    FROM marked
), thinned AS (
    FROM updated WHERE gamer_name IS DISTINCT FROM 'fake user'
), counts AS (
    SELECT (SELECT count(*) FROM logs_enhanced) AS total, (SELECT count(*) FROM thinned) AS remaining
)
SELECT 1 AS step_no, 'clone' AS command, total AS affected_rows, total AS table_rows, 0::BIGINT AS missing_rows
FROM counts
UNION ALL
SELECT 2, 'update', (SELECT count(*) FROM marked WHERE is_matched), total,
       (SELECT count(*) FROM (FROM logs_enhanced EXCEPT ALL FROM updated)) FROM counts
UNION ALL
SELECT 3, 'delete', total - remaining, remaining,
       (SELECT count(*) FROM (FROM logs_enhanced EXCEPT ALL FROM thinned)) FROM counts
UNION ALL
SELECT 4, 'truncate', remaining, 0, total FROM counts
UNION ALL
SELECT 5, 'insert', total, total, 0 FROM counts
