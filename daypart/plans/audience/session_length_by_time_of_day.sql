WITH logged AS (
    SELECT DISTINCT gamer_name AS user_login, game_event_utc AS datetime_iso8601,
                    game_event_name AS user_event, dow_name, tod_name
    FROM logs_enhanced
)
SELECT dow_name, tod_name, count(*) AS sessions, CAST(sum(duration_seconds) AS BIGINT) AS total_seconds,
       avg(duration_seconds) AS mean_seconds, median(duration_seconds) AS median_seconds
FROM ${sessions} AS s
JOIN logged AS l ON l.user_login = s.user_login AND l.datetime_iso8601 = s.login_utc
WHERE l.user_event = 'login' AND s.logoff_utc IS NOT NULL
GROUP BY ALL
