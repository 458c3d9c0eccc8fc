-- Rows, users, sessions, artists, songs and plays before and after cleaning.
WITH clean AS (
    SELECT user_id, session_id, item_in_session, ts, min(received_at) AS received_at, auth, level, page,
           method, status, first_name, last_name, gender, location, user_agent, registration, artist, song, length
    FROM activity_log
    WHERE first_name IS NOT NULL
    GROUP BY ALL
)
SELECT 'raw' AS scope, count(*) AS rows, count(DISTINCT CASE WHEN user_id <> '' THEN user_id END) AS users,
       count(DISTINCT (user_id, session_id)) AS sessions, count(DISTINCT artist) AS artists, count(DISTINCT song) AS songs,
       count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM activity_log
UNION ALL
SELECT 'clean', count(*), count(DISTINCT CASE WHEN user_id <> '' THEN user_id END),
       count(DISTINCT (user_id, session_id)), count(DISTINCT artist), count(DISTINCT song),
       count(*) FILTER (WHERE page = 'NextSong')
FROM clean
