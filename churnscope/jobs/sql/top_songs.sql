-- The 750 most played titles, ties by title in byte order.
WITH clean AS (
    SELECT user_id, session_id, item_in_session, ts, min(received_at) AS received_at, auth, level, page,
           method, status, first_name, last_name, gender, location, user_agent, registration, artist, song, length
    FROM activity_log
    WHERE first_name IS NOT NULL
    GROUP BY ALL
),
per_song AS (SELECT song, count(*) AS plays FROM clean WHERE page = 'NextSong' AND song IS NOT NULL GROUP BY song)
SELECT CAST(row_number() OVER (ORDER BY plays DESC, encode(song)) AS INTEGER) AS rank, song, plays
FROM per_song ORDER BY plays DESC, encode(song) LIMIT 750
