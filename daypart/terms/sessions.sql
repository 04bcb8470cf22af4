-- The play sessions in the relation `logged`.
SELECT user_login, datetime_iso8601 AS login_utc,
       CASE WHEN lead(user_event) OVER in_order = 'logoff' THEN lead(datetime_iso8601) OVER in_order END
           AS logoff_utc,
       (epoch_us(logoff_utc) - epoch_us(datetime_iso8601)) // 1000000 AS duration_seconds
FROM (SELECT DISTINCT user_login, datetime_iso8601, user_event
      FROM logged
      WHERE user_login IS NOT NULL AND datetime_iso8601 IS NOT NULL AND user_event IN ('login', 'logoff'))
WINDOW in_order AS (PARTITION BY user_login ORDER BY datetime_iso8601, user_event DESC)
QUALIFY user_event = 'login'
