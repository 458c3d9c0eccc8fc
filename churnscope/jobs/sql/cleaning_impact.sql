-- Rows per auth and page value before and after dropping rows without a signed-in user.
WITH v AS (
    SELECT 'auth' AS column_name, auth AS value, count(*) AS before, count(*) FILTER (WHERE first_name IS NOT NULL) AS after
    FROM activity_log GROUP BY 1, 2
    UNION ALL
    SELECT 'page', page, count(*), count(*) FILTER (WHERE first_name IS NOT NULL) FROM activity_log GROUP BY 1, 2
)
SELECT column_name, value, before, after, before - after AS dropped, after = 0 AS vanishes FROM v
