-- Each user's runs of events on one level, in order.
WITH clean AS (
    SELECT user_id, session_id, item_in_session, ts, min(received_at) AS received_at, auth, level, page,
           method, status, first_name, last_name, gender, location, user_agent, registration, artist, song, length
    FROM activity_log
    WHERE first_name IS NOT NULL
    GROUP BY ALL
),
marked AS (
    SELECT *, CASE WHEN level IS DISTINCT FROM lag(level) OVER (PARTITION BY user_id ORDER BY ts, item_in_session, level)
                   THEN 1 ELSE 0 END AS starts
    FROM clean
),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY ts, item_in_session, level) AS period FROM marked
),
periods AS (
    SELECT user_id, CAST(period AS INTEGER) AS period, min(level) AS level, min(ts) AS start_ts, count(*) AS events,
           count(*) FILTER (WHERE page = 'NextSong') AS plays
    FROM numbered GROUP BY ALL
)
SELECT user_id, period, level, start_ts, lead(start_ts) OVER (PARTITION BY user_id ORDER BY period) AS end_ts,
       events, plays
FROM periods
