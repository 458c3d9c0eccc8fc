-- Distinct (page, user) pairs with first and last ts and visit counts.
WITH clean AS (
    SELECT user_id, session_id, item_in_session, ts, min(received_at) AS received_at, auth, level, page,
           method, status, first_name, last_name, gender, location, user_agent, registration, artist, song, length
    FROM activity_log
    WHERE first_name IS NOT NULL
    GROUP BY ALL
)
SELECT page, user_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS visits FROM clean GROUP BY page, user_id
