-- Start, end, duration, events, plays, hours, distinct pages and start level per session.
WITH clean AS (
    SELECT user_id, session_id, item_in_session, ts, min(received_at) AS received_at, auth, level, page,
           method, status, first_name, last_name, gender, location, user_agent, registration, artist, song, length
    FROM activity_log
    WHERE first_name IS NOT NULL
    GROUP BY ALL
)
SELECT user_id, session_id, min(ts) AS start_ts, max(ts) AS end_ts, max(ts) - min(ts) AS duration_ms,
       count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays,
       coalesce(sum(length / 3600.0) FILTER (WHERE page = 'NextSong' AND length IS NOT NULL), 0.0) AS hours,
       count(DISTINCT page) AS distinct_pages,
       arg_min(level, (ts, item_in_session, encode(level))) AS start_level
FROM clean GROUP BY user_id, session_id
