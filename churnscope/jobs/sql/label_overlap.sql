-- Churn crossed with downgrade, by gender and by first level.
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
first_rows AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id
        ORDER BY ts, encode(page), item_in_session, session_id, received_at) AS rn FROM clean) WHERE rn = 1
),
last_rows AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id
        ORDER BY ts DESC, encode(page) DESC, item_in_session DESC, session_id DESC, received_at) AS rn FROM clean) WHERE rn = 1
),
u AS (SELECT l.churn, l.downgrade, f.gender, f.level AS first_level FROM labels l JOIN first_rows f USING (user_id))
SELECT 'gender' AS attribute, gender AS value, CAST(churn AS INTEGER) AS churn, CAST(downgrade AS INTEGER) AS downgrade, count(*) AS users FROM u GROUP BY ALL
UNION ALL
SELECT 'first_level', first_level, CAST(churn AS INTEGER), CAST(downgrade AS INTEGER), count(*) FROM u GROUP BY ALL
