-- Distinct users of the 28 days up to each date beside those of the 28 days before.
WITH active AS (
    SELECT DISTINCT CAST(make_timestamp(ts * 1000) AS DATE) AS day, user_id FROM activity_log WHERE first_name IS NOT NULL
),
seen AS (
    SELECT d.day, a.user_id, bool_or(d.day - a.day < 28) AS now, bool_or(d.day - a.day >= 28) AS before
    FROM (SELECT DISTINCT day FROM active) d JOIN active a ON a.day BETWEEN d.day - 55 AND d.day
    GROUP BY ALL
)
SELECT day, count(*) FILTER (WHERE now) AS active, count(*) FILTER (WHERE now AND before) AS kept,
       count(*) FILTER (WHERE now AND NOT before) AS won, count(*) FILTER (WHERE before AND NOT now) AS lost
FROM seen GROUP BY day
