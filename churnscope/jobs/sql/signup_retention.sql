-- Active and paying users per sign-up week and week since then.
WITH users AS (
    SELECT user_id, min(registration) AS registered FROM activity_log WHERE first_name IS NOT NULL
    GROUP BY user_id HAVING min(registration) IS NOT NULL
),
signups AS (
    SELECT *, CAST(date_trunc('week', epoch_ms(registered)) AS DATE) AS signup_week FROM users
),
sizes AS (SELECT signup_week, count(*) AS signup_users FROM signups GROUP BY ALL),
active AS (
    SELECT signup_week, CAST(date_trunc('week', epoch_ms(ts)) AS DATE) AS week, user_id, bool_or(level = 'paid') AS paid
    FROM activity_log JOIN signups USING (user_id)
    WHERE first_name IS NOT NULL AND ts >= registered GROUP BY ALL
)
SELECT signup_week, CAST((week - signup_week) // 7 AS INTEGER) AS week_number, max(signup_users) AS signup_users,
       count(*) AS active_users, count(*) FILTER (WHERE paid) AS paid_users,
       count(*) / max(signup_users) AS retention
FROM active JOIN sizes USING (signup_week) GROUP BY signup_week, week
