-- Events per user and page for every pair, zero-filled.
WITH clean AS (
    SELECT user_id, session_id, item_in_session, ts, min(received_at) AS received_at, auth, level, page,
           method, status, first_name, last_name, gender, location, user_agent, registration, artist, song, length
    FROM activity_log
    WHERE first_name IS NOT NULL
    GROUP BY ALL
),
users AS (SELECT DISTINCT user_id FROM clean),
pages AS (SELECT DISTINCT page FROM clean WHERE page IS NOT NULL),
counts AS (SELECT user_id, page, count(*) AS events FROM clean GROUP BY ALL)
SELECT u.user_id, p.page, coalesce(c.events, 0) AS events
FROM users u CROSS JOIN pages p LEFT JOIN counts c ON c.user_id = u.user_id AND c.page = p.page
