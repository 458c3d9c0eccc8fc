-- Final level under both definitions beside the last observed level.
WITH signed AS (SELECT * FROM activity_log WHERE first_name IS NOT NULL),
labels AS (
    SELECT user_id,
           max(CASE WHEN page = 'Cancellation Confirmation' THEN 1 ELSE 0 END) AS churn,
           arg_max(CASE WHEN page IN ('Submit Upgrade', 'Submit Downgrade') THEN page END,
                   CASE WHEN page IN ('Submit Upgrade', 'Submit Downgrade')
                        THEN ts * 2 + CASE WHEN page = 'Submit Upgrade' THEN 1 ELSE 0 END END) AS last_change,
           arg_max(level, (ts, encode(page), encode(level))) AS last_level
    FROM signed GROUP BY user_id
),
modes AS (
    SELECT user_id, last_level, last_change,
           CASE WHEN last_change = 'Submit Downgrade' THEN 'free' WHEN last_change = 'Submit Upgrade' THEN 'paid' ELSE last_level END AS observed,
           CASE WHEN last_change = 'Submit Downgrade' THEN 'free' ELSE 'paid' END AS downgrade_only
    FROM labels
)
SELECT user_id, last_level, last_change, observed, downgrade_only, observed = downgrade_only AS agree FROM modes
