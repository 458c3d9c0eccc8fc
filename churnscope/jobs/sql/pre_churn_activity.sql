-- Daily activity in the 28 days before users cancel, beside users who stay.
WITH clean AS (SELECT DISTINCT * EXCLUDE (received_at) FROM activity_log WHERE first_name IS NOT NULL),
ends AS (
    SELECT user_id, min(ts) AS first_ts, CAST(min(ts) FILTER (WHERE page = 'Cancellation Confirmation') IS NOT NULL AS INTEGER) AS churn,
           coalesce(min(ts) FILTER (WHERE page = 'Cancellation Confirmation'), (SELECT max(ts) FROM clean)) AS end_ts
    FROM clean GROUP BY user_id
),
days AS (SELECT CAST(k AS INTEGER) AS days_before FROM range(0, 28) t(k)),
users AS (
    SELECT churn, days_before, count(*) AS users FROM ends JOIN days ON first_ts <= end_ts - 86400000::BIGINT * days_before GROUP BY ALL
),
visits AS (
    SELECT churn, CAST((end_ts - ts) // 86400000 AS INTEGER) AS days_before, user_id, page
    FROM clean JOIN ends USING (user_id) WHERE ts <= end_ts
),
daily AS (
    SELECT churn, days_before, count(DISTINCT user_id) AS active_users, count(*) FILTER (WHERE page = 'NextSong') AS plays,
           count(*) FILTER (WHERE page = 'Thumbs Down') AS thumbs_down, count(*) FILTER (WHERE page = 'Roll Advert') AS adverts,
           count(*) FILTER (WHERE page = 'Help') AS help
    FROM visits GROUP BY ALL
)
SELECT churn, days_before, users, coalesce(active_users, 0) AS active_users, coalesce(plays, 0) / users AS plays,
       coalesce(thumbs_down, 0) / users AS thumbs_down, coalesce(adverts, 0) / users AS adverts, coalesce(help, 0) / users AS help
FROM users LEFT JOIN daily USING (churn, days_before)
