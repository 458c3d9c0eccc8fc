-- Box summaries of days from registration to last event, by class of each target.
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
life AS (SELECT user_id, (max(ts) - min(registration)) / 86400000.0 AS v FROM clean GROUP BY user_id),
vals AS (
    SELECT 'churn' AS target, churn AS label, v FROM life JOIN labels USING (user_id) WHERE v IS NOT NULL
    UNION ALL SELECT 'downgrade', downgrade, v FROM life JOIN labels USING (user_id) WHERE v IS NOT NULL
),
stats AS (
    SELECT target, label, count(*) AS n, avg(v) AS mean, min(v) AS min, max(v) AS max,
           quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
    FROM vals GROUP BY target, label
),
fences AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM stats),
whisk AS (
    SELECT s.target, s.label, min(v) FILTER (WHERE v >= lo) AS whisker_low, max(v) FILTER (WHERE v <= hi) AS whisker_high,
           count(*) FILTER (WHERE v < lo OR v > hi) AS n_outliers
    FROM vals x JOIN fences s USING (target, label) GROUP BY s.target, s.label
)
SELECT target, CAST(label AS INTEGER) AS label, n, mean, min, q1, median, q3, max, whisker_low, whisker_high, n_outliers FROM fences JOIN whisk USING (target, label)
