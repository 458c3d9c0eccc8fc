-- Upgrade and downgrade cohorts by set algebra.
WITH signed AS (SELECT * FROM activity_log WHERE first_name IS NOT NULL),
u AS (SELECT DISTINCT user_id FROM signed WHERE page = 'Submit Upgrade'),
d AS (SELECT DISTINCT user_id FROM signed WHERE page = 'Submit Downgrade'),
last AS (
    SELECT user_id, arg_max(page, (ts, page = 'Submit Upgrade')) AS last_change
    FROM signed WHERE page IN ('Submit Upgrade', 'Submit Downgrade') GROUP BY user_id
),
both_ AS (SELECT user_id FROM u INTERSECT SELECT user_id FROM d),
up_only AS (SELECT user_id FROM u EXCEPT SELECT user_id FROM d),
down_only AS (SELECT user_id FROM d EXCEPT SELECT user_id FROM u)
SELECT 'both' AS cohort, user_id FROM both_
UNION ALL SELECT 'up_only', user_id FROM up_only
UNION ALL SELECT 'down_only', user_id FROM down_only
UNION ALL SELECT 'net_down', user_id FROM down_only
UNION ALL SELECT 'net_down', b.user_id FROM both_ b JOIN last l USING (user_id) WHERE l.last_change = 'Submit Downgrade'
UNION ALL SELECT 'net_up', user_id FROM up_only
UNION ALL SELECT 'net_up', b.user_id FROM both_ b JOIN last l USING (user_id) WHERE l.last_change = 'Submit Upgrade'
