-- Sessions split at pauses of over 30 minutes, beside the logged session ids.
WITH clean AS (
    SELECT user_id, session_id, item_in_session, ts, min(received_at) AS received_at, auth, level, page,
           method, status, first_name, last_name, gender, location, user_agent, registration, artist, song, length
    FROM activity_log
    WHERE first_name IS NOT NULL
    GROUP BY ALL
),
marked AS (
    SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > 1800000 THEN 1 ELSE 0 END AS starts
    FROM clean
),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY ts) AS n FROM marked),
logged AS (SELECT user_id, session_id, count(*) AS total FROM clean GROUP BY ALL)
SELECT user_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS events,
       count(DISTINCT session_id) AS logged_sessions,
       count(DISTINCT session_id) = 1 AND count(*) = max(total) AS matches_logged
FROM numbered JOIN logged USING (user_id, session_id) GROUP BY user_id, n
