WITH active AS (
    SELECT DISTINCT user_login, CAST(date_trunc('week', datetime_iso8601) AS DATE) AS monday,
                    min(monday) OVER (PARTITION BY user_login) AS cohort_week
    FROM landed_logs
    WHERE user_login IS NOT NULL AND datetime_iso8601 IS NOT NULL
),
cohorts AS (SELECT cohort_week, count(DISTINCT user_login) AS cohort_gamers FROM active GROUP BY ALL)
SELECT cohort_week, CAST((monday - cohort_week) // 7 AS INTEGER) AS weeks_later, cohort_gamers,
       count(*) AS active_gamers, count(*) / cohort_gamers AS retention
FROM active
JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, monday, cohort_gamers
