-- Clean events by month, hour, weekday, state and page, split by churn and downgrade.
WITH clean AS (
    SELECT user_id, session_id, item_in_session, ts, min(received_at) AS received_at, auth, level, page,
           method, status, first_name, last_name, gender, location, user_agent, registration, artist, song, length
    FROM activity_log
    WHERE first_name IS NOT NULL
    GROUP BY ALL
),
per_user AS (
    SELECT user_id,
           max(CASE WHEN page = 'Cancellation Confirmation' THEN 1 ELSE 0 END) AS churn,
           arg_max(page, (ts, page = 'Submit Upgrade')) FILTER (WHERE page IN ('Submit Upgrade', 'Submit Downgrade')) AS last_change,
           arg_max(level, (ts, encode(page), encode(level))) AS last_level
    FROM clean GROUP BY user_id
),
labels AS (
    SELECT user_id, churn, CAST(coalesce(last_change = 'Submit Downgrade', false) AS INTEGER) AS downgrade,
           CASE WHEN last_change = 'Submit Downgrade' THEN 'free' WHEN last_change = 'Submit Upgrade' THEN 'paid' ELSE last_level END AS end_level
    FROM per_user
),
d AS (
    SELECT l.churn, l.downgrade, c.page, c.location, CAST(epoch_ms(c.ts) AS DATE) AS day, hour(epoch_ms(c.ts)) AS hr
    FROM clean c JOIN labels l USING (user_id)
),
dims AS (
    SELECT churn, downgrade, 'month' AS dimension, strftime(day, '%Y-%m') AS value FROM d
    UNION ALL SELECT churn, downgrade, 'hour', CAST(hr AS VARCHAR) FROM d
    UNION ALL SELECT churn, downgrade, 'weekday', dayname(day) FROM d
    UNION ALL SELECT churn, downgrade, 'state', trim(split_part(location, ',', -1)) FROM d
    UNION ALL SELECT churn, downgrade, 'page', page FROM d
)
SELECT 'churn' AS target, dimension, value, CAST(churn AS INTEGER) AS label, count(*) AS events FROM dims GROUP BY ALL
UNION ALL
SELECT 'downgrade', dimension, value, CAST(downgrade AS INTEGER), count(*) FROM dims GROUP BY ALL
