-- Occurrences and share of each value of the categorical columns, null included.
WITH total AS (SELECT count(*) AS n FROM activity_log), v AS (
    SELECT 'auth' AS column_name, CAST(auth AS VARCHAR) AS value, count(*) AS n FROM activity_log GROUP BY 1, 2
    UNION ALL
    SELECT 'level' AS column_name, CAST(level AS VARCHAR) AS value, count(*) AS n FROM activity_log GROUP BY 1, 2
    UNION ALL
    SELECT 'page' AS column_name, CAST(page AS VARCHAR) AS value, count(*) AS n FROM activity_log GROUP BY 1, 2
    UNION ALL
    SELECT 'method' AS column_name, CAST(method AS VARCHAR) AS value, count(*) AS n FROM activity_log GROUP BY 1, 2
    UNION ALL
    SELECT 'status' AS column_name, CAST(status AS VARCHAR) AS value, count(*) AS n FROM activity_log GROUP BY 1, 2
    UNION ALL
    SELECT 'gender' AS column_name, CAST(gender AS VARCHAR) AS value, count(*) AS n FROM activity_log GROUP BY 1, 2
)
SELECT column_name, value, v.n, v.n / total.n AS share FROM v, total
