-- Plays and listening hours per user session.
WITH clean AS (
    SELECT user_id, session_id, item_in_session, ts, min(received_at) AS received_at, auth, level, page,
           method, status, first_name, last_name, gender, location, user_agent, registration, artist, song, length
    FROM activity_log
    WHERE first_name IS NOT NULL
    GROUP BY ALL
)
SELECT user_id, session_id, count(*) AS plays, sum(length / 3600.0) AS hours
FROM clean WHERE page = 'NextSong' AND length IS NOT NULL GROUP BY user_id, session_id
