-- Signed-in events per UTC hour of ts and page, copies once, inside the log span.
WITH clean AS (
    SELECT user_id, session_id, item_in_session, ts, min(received_at) AS received_at, auth, level, page,
           method, status, first_name, last_name, gender, location, user_agent, registration, artist, song, length
    FROM activity_log
    WHERE first_name IS NOT NULL
    GROUP BY ALL
)
SELECT epoch_ms(ts - (ts % 3600000)) AS window_start, page, count(*) AS events
FROM clean WHERE ts >= 1790812800000 AND ts < 1796083200000 GROUP BY 1, 2
