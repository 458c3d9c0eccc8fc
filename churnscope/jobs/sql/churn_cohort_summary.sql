-- Users, mean listening hours and mean tenure days per churn class.
WITH clean AS (
    SELECT user_id, session_id, item_in_session, ts, min(received_at) AS received_at, auth, level, page,
           method, status, first_name, last_name, gender, location, user_agent, registration, artist, song, length
    FROM activity_log
    WHERE first_name IS NOT NULL
    GROUP BY ALL
),
per_user AS (
    SELECT user_id,
           max(CASE WHEN page = 'Cancellation Confirmation' THEN 1 ELSE 0 END) AS churn,
           coalesce(sum(CASE WHEN page = 'NextSong' AND length IS NOT NULL THEN length / 3600.0 END), 0.0) AS hours,
           (max(ts) - min(registration)) / 86400000.0 AS tenure_days
    FROM clean GROUP BY user_id
)
SELECT CAST(churn AS INTEGER) AS churn, count(*) AS n_users, avg(hours) AS avg_hours, avg(tenure_days) AS avg_tenure_days
FROM per_user GROUP BY churn
