-- Clean events of users who confirmed a cancellation.
WITH clean AS (
    SELECT user_id, session_id, item_in_session, ts, min(received_at) AS received_at, auth, level, page,
           method, status, first_name, last_name, gender, location, user_agent, registration, artist, song, length
    FROM activity_log
    WHERE first_name IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM clean WHERE user_id IN (SELECT user_id FROM clean WHERE page = 'Cancellation Confirmation')
