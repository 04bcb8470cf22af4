WITH moments AS (
    SELECT user_login, datetime_iso8601 AS moment, count(*) AS n,
           datetime_iso8601 > lag(datetime_iso8601) OVER (PARTITION BY user_login ORDER BY datetime_iso8601)
               + INTERVAL 30 MINUTE AS is_start
    FROM landed_logs
    WHERE user_login IS NOT NULL AND datetime_iso8601 IS NOT NULL
    GROUP BY user_login, datetime_iso8601
)
SELECT user_login, min(moment) AS start_utc, max(moment) AS end_utc, CAST(sum(n) AS BIGINT) AS events
FROM (SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY user_login ORDER BY moment) AS session_no
      FROM moments)
GROUP BY user_login, session_no
