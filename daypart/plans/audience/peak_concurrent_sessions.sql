WITH logged AS (FROM landed_logs),
closed AS (SELECT * FROM ${sessions} WHERE logoff_utc IS NOT NULL),
starts AS (
    SELECT s.login_utc, count(*) AS online
    FROM closed AS s
    JOIN closed AS other ON other.login_utc <= s.login_utc AND s.login_utc < other.logoff_utc
    GROUP BY s.user_login, s.login_utc
)
SELECT CAST(login_utc AS DATE) AS event_date, count(*) AS sessions_started, max(online) AS peak_sessions,
       first(login_utc ORDER BY online DESC, login_utc) AS peak_utc
FROM starts
GROUP BY ALL
