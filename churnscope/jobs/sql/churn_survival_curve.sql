-- Customers at risk, cancellations, cumulative hazard and survival per day since registration.
WITH registered AS (
    SELECT user_id, min(registration) AS start FROM activity_log WHERE first_name IS NOT NULL GROUP BY user_id
),
users AS (
    SELECT user_id, min((ts - start) // 86400000) AS entry,
           min((ts - start) // 86400000) FILTER (WHERE page = 'Cancellation Confirmation') AS cancelled,
           max((ts - start) // 86400000) AS last_day
    FROM activity_log JOIN registered USING (user_id) WHERE first_name IS NOT NULL AND ts >= start GROUP BY user_id
),
days AS (SELECT cancelled AS day, count(*) AS churned FROM users WHERE cancelled IS NOT NULL GROUP BY ALL),
risks AS (
    SELECT day, churned,
           (SELECT count(*) FROM users WHERE entry <= day AND coalesce(cancelled, last_day) >= day) AS at_risk
    FROM days
),
hazards AS (SELECT *, sum(churned / at_risk) OVER (ORDER BY day) AS cumulative_hazard FROM risks)
SELECT day, at_risk, churned, cumulative_hazard, exp(-cumulative_hazard) AS survival FROM hazards
