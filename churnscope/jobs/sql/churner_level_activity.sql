-- Events of churned users by level, with shares.
WITH clean AS (
    SELECT user_id, session_id, item_in_session, ts, min(received_at) AS received_at, auth, level, page,
           method, status, first_name, last_name, gender, location, user_agent, registration, artist, song, length
    FROM activity_log
    WHERE first_name IS NOT NULL
    GROUP BY ALL
),
churned AS (SELECT DISTINCT user_id FROM clean WHERE page = 'Cancellation Confirmation'),
per_level AS (SELECT level, count(*) AS events FROM clean WHERE user_id IN (SELECT user_id FROM churned) GROUP BY level)
SELECT level, events, events / sum(events) OVER () AS share FROM per_level
