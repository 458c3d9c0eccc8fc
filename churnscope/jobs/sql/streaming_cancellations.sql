-- Each cancelled user's earliest cancellation, first arrival and level at that time.
SELECT user_id, min(ts) AS cancel_ts, min(received_at) AS first_received_at,
       arg_min(level, (ts, level <> 'paid')) AS level
FROM activity_log WHERE first_name IS NOT NULL AND page = 'Cancellation Confirmation' GROUP BY user_id
