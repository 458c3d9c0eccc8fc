-- Users and events per class of churn and downgrade, with the class-1 prevalence.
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
ev AS (SELECT user_id, count(*) AS events FROM clean GROUP BY user_id),
u AS (SELECT l.churn, l.downgrade, e.events FROM labels l JOIN ev e USING (user_id)),
stacked AS (
    SELECT 'churn' AS target, churn AS label, events FROM u
    UNION ALL SELECT 'downgrade', downgrade, events FROM u
),
grid AS (SELECT * FROM (VALUES ('churn'), ('downgrade')) t(target), (VALUES (0), (1)) l(label)),
per_class AS (SELECT target, label, count(*) AS users, sum(events) AS events FROM stacked GROUP BY ALL),
totals AS (SELECT target, count(*) AS n, count(*) FILTER (WHERE label = 1) AS n1 FROM stacked GROUP BY target)
SELECT g.target, CAST(g.label AS INTEGER) AS label, coalesce(p.users, 0) AS users, CAST(coalesce(p.events, 0) AS BIGINT) AS events,
       CASE WHEN t.n > 0 THEN t.n1 / t.n END AS prevalence
FROM grid g LEFT JOIN per_class p USING (target, label) LEFT JOIN totals t USING (target)
