-- Users who visit a path's pages in order, at rising times, within 14 days.
WITH e AS (SELECT DISTINCT user_id, page, ts FROM activity_log WHERE first_name IS NOT NULL),
paths(path, step, page) AS (VALUES
    ('upgrade', 1, 'Roll Advert'), ('upgrade', 2, 'Upgrade'), ('upgrade', 3, 'Submit Upgrade'),
    ('leave', 1, 'Downgrade'), ('leave', 2, 'Submit Downgrade'), ('leave', 3, 'Cancel'), ('leave', 4, 'Cancellation Confirmation')),
one AS (SELECT path, user_id, ts AS start, ts FROM paths JOIN e USING (page) WHERE step = 1),
two AS (SELECT DISTINCT o.path, o.user_id, o.start, e.ts FROM one o JOIN paths p ON p.path = o.path AND p.step = 2
        JOIN e ON e.user_id = o.user_id AND e.page = p.page AND e.ts > o.ts AND e.ts <= o.start + 1209600000),
three AS (SELECT DISTINCT o.path, o.user_id, o.start, e.ts FROM two o JOIN paths p ON p.path = o.path AND p.step = 3
          JOIN e ON e.user_id = o.user_id AND e.page = p.page AND e.ts > o.ts AND e.ts <= o.start + 1209600000),
four AS (SELECT DISTINCT o.path, o.user_id, o.start, e.ts FROM three o JOIN paths p ON p.path = o.path AND p.step = 4
         JOIN e ON e.user_id = o.user_id AND e.page = p.page AND e.ts > o.ts AND e.ts <= o.start + 1209600000),
reached AS (
    SELECT 1 AS step, path, user_id FROM one UNION SELECT 2, path, user_id FROM two
    UNION SELECT 3, path, user_id FROM three UNION SELECT 4, path, user_id FROM four
),
counted AS (
    SELECT path, CAST(step AS INTEGER) AS step, page, count(DISTINCT user_id) AS users
    FROM paths LEFT JOIN reached USING (path, step) GROUP BY ALL
)
SELECT *, users / nullif(lag(users) OVER w, 0) AS from_previous, users / nullif(first_value(users) OVER w, 0) AS from_first
FROM counted WINDOW w AS (PARTITION BY path ORDER BY step)
