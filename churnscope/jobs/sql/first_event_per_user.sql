-- Each user's earliest signed-in event as a profile snapshot.
WITH signed AS (SELECT * FROM activity_log WHERE first_name IS NOT NULL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id
        ORDER BY ts, encode(page), item_in_session, session_id, received_at) AS rn
    FROM signed
)
SELECT user_id, ts, session_id, page, level, gender, location, user_agent, registration FROM ranked WHERE rn = 1
