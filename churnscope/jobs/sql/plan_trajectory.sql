-- Plan trajectory per user: none, up_only, down_only, both_up, both_down.
WITH clean AS (
    SELECT user_id, session_id, item_in_session, ts, min(received_at) AS received_at, auth, level, page,
           method, status, first_name, last_name, gender, location, user_agent, registration, artist, song, length
    FROM activity_log
    WHERE first_name IS NOT NULL
    GROUP BY ALL
),
per_user AS (
    SELECT user_id,
           count(*) FILTER (WHERE page = 'Submit Upgrade') AS upgrades,
           count(*) FILTER (WHERE page = 'Submit Downgrade') AS downgrades,
           arg_max(page, (ts, page = 'Submit Upgrade')) FILTER (WHERE page IN ('Submit Upgrade', 'Submit Downgrade')) AS last_change
    FROM clean GROUP BY user_id
)
SELECT user_id, upgrades, downgrades,
       CASE WHEN upgrades = 0 AND downgrades = 0 THEN 'none'
            WHEN downgrades = 0 THEN 'up_only'
            WHEN upgrades = 0 THEN 'down_only'
            WHEN last_change = 'Submit Upgrade' THEN 'both_up' ELSE 'both_down' END AS trajectory
FROM per_user
