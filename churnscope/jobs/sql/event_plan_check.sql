-- Each clean event with the plan set by the user's last plan change before it.
WITH clean AS (
    SELECT DISTINCT * EXCLUDE (received_at) FROM activity_log WHERE first_name IS NOT NULL
),
changes AS (
    SELECT user_id, ts AS plan_since, max(page = 'Submit Upgrade') AS upgrade
    FROM clean WHERE page IN ('Submit Upgrade', 'Submit Downgrade') GROUP BY ALL
),
matched AS (
    SELECT c.*, CASE WHEN upgrade THEN 'paid' WHEN NOT upgrade THEN 'free' END AS plan, plan_since
    FROM clean c ASOF LEFT JOIN changes p ON c.user_id = p.user_id AND c.ts > p.plan_since
)
SELECT user_id, session_id, item_in_session, ts, page, level, plan, plan_since, level = plan AS agrees FROM matched
