-- Plays per title and each title's share of titled plays.
WITH clean AS (
    SELECT user_id, session_id, item_in_session, ts, min(received_at) AS received_at, auth, level, page,
           method, status, first_name, last_name, gender, location, user_agent, registration, artist, song, length
    FROM activity_log
    WHERE first_name IS NOT NULL
    GROUP BY ALL
),
per_song AS (SELECT song, count(*) AS plays FROM clean WHERE page = 'NextSong' AND song IS NOT NULL GROUP BY song)
SELECT song, plays, plays / sum(plays) OVER () AS share FROM per_song
