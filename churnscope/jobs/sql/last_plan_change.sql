-- Latest plan change per user: page, ts, level, and the number of changes.
WITH clean AS (
    SELECT user_id, session_id, item_in_session, ts, min(received_at) AS received_at, auth, level, page,
           method, status, first_name, last_name, gender, location, user_agent, registration, artist, song, length
    FROM activity_log
    WHERE first_name IS NOT NULL
    GROUP BY ALL
),
changes AS (SELECT * FROM clean WHERE page IN ('Submit Upgrade', 'Submit Downgrade'))
SELECT user_id,
       arg_max(page, (ts, page = 'Submit Upgrade')) AS page,
       max(ts) AS ts,
       arg_max(level, (ts, page = 'Submit Upgrade', encode(level))) AS level,
       count(*) AS n_changes
FROM changes GROUP BY user_id
