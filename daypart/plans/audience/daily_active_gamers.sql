WITH active AS (
    SELECT DISTINCT user_login, CAST(datetime_iso8601 AS DATE) AS event_date,
                    CAST(min(datetime_iso8601) OVER (PARTITION BY user_login) AS DATE) AS first_date
    FROM landed_logs
    WHERE user_login IS NOT NULL AND datetime_iso8601 IS NOT NULL
)
SELECT event_date, count(*) AS active_gamers, count(*) FILTER (event_date = first_date) AS new_gamers,
       (SELECT count(DISTINCT user_login) FROM active
        WHERE event_date BETWEEN a.event_date - 6 AND a.event_date) AS active_7_days
FROM active AS a
GROUP BY event_date
