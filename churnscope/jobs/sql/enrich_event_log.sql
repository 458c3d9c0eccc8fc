-- Clean events with UTC calendar parts, device, state and the user's labels.
WITH clean AS (
    SELECT user_id, session_id, item_in_session, ts, min(received_at) AS received_at, auth, level, page,
           method, status, first_name, last_name, gender, location, user_agent, registration, artist, song, length
    FROM activity_log
    WHERE first_name IS NOT NULL
    GROUP BY ALL
),
per_user AS (
    SELECT user_id,
           max(CASE WHEN page = 'Cancellation Confirmation' THEN 1 ELSE 0 END) AS churn,
           arg_max(page, (ts, page = 'Submit Upgrade')) FILTER (WHERE page IN ('Submit Upgrade', 'Submit Downgrade')) AS last_change,
           arg_max(level, (ts, encode(page), encode(level))) AS last_level
    FROM clean GROUP BY user_id
),
labels AS (
    SELECT user_id, CAST(churn AS INTEGER) AS churn, CAST(coalesce(last_change = 'Submit Downgrade', false) AS INTEGER) AS downgrade,
           CASE WHEN last_change = 'Submit Downgrade' THEN 'free' WHEN last_change = 'Submit Upgrade' THEN 'paid' ELSE last_level END AS end_level
    FROM per_user
),
tok AS (SELECT *, CASE WHEN regexp_matches(user_agent, '\(([^)]*)\)') THEN trim(split_part(regexp_extract(user_agent, '\(([^)]*)\)', 1), ';', 1)) END AS token, CAST(epoch_ms(ts) AS DATE) AS d FROM clean)
SELECT t.user_id, session_id, item_in_session, ts, received_at, auth, level, page, method, status, first_name, last_name,
       gender, location, user_agent, registration, artist, song, length,
       make_timestamp(CAST(floor(ts / 1000) AS BIGINT) * 1000000) AS act_time,
       d AS event_date, strftime(d, '%Y-%m') AS year_month, CAST(hour(epoch_ms(ts)) AS INTEGER) AS hour,
       CAST(day(d) AS INTEGER) AS day_of_month, CAST(dayofweek(d) AS INTEGER) AS weekday, dayname(d) AS weekday_name,
       CASE WHEN token IN ('Macintosh', 'iPhone', 'iPad') THEN 'Mac' WHEN token = 'X11' THEN 'Linux'
            WHEN starts_with(token, 'Windows NT') OR token = 'compatible' THEN 'Windows' ELSE token END AS os_family,
       CASE WHEN token = 'Macintosh' THEN 'Mac' WHEN token = 'X11' THEN 'Linux'
            WHEN token = 'Windows NT 5.1' THEN 'Windows XP' WHEN token = 'Windows NT 6.0' THEN 'Windows Vista'
            WHEN token = 'Windows NT 6.1' THEN 'Windows 7' WHEN token = 'Windows NT 6.2' THEN 'Windows 8.0'
            WHEN token = 'Windows NT 6.3' THEN 'Windows 8.1' WHEN token = 'compatible' THEN 'Windows 7' ELSE token END AS os_version,
       CASE WHEN contains(location, ',') THEN trim(split_part(location, ',', 2)) END AS state,
       l.churn, l.downgrade, l.end_level
FROM tok t LEFT JOIN labels l USING (user_id)
