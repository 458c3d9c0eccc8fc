-- Users by OS family and version, gender, first level and end level, split by each label.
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
    SELECT user_id, churn, CAST(coalesce(last_change = 'Submit Downgrade', false) AS INTEGER) AS downgrade,
           CASE WHEN last_change = 'Submit Downgrade' THEN 'free' WHEN last_change = 'Submit Upgrade' THEN 'paid' ELSE last_level END AS end_level
    FROM per_user
),
first_rows AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id
        ORDER BY ts, encode(page), item_in_session, session_id, received_at) AS rn FROM clean) WHERE rn = 1
),
last_rows AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id
        ORDER BY ts DESC, encode(page) DESC, item_in_session DESC, session_id DESC, received_at) AS rn FROM clean) WHERE rn = 1
),
u AS (
    SELECT l.churn, l.downgrade, l.end_level, f.gender, f.level AS first_level, CASE WHEN regexp_matches(user_agent, '\(([^)]*)\)') THEN regexp_extract(user_agent, '\(([^)]*)\)', 1) END AS platform
    FROM labels l JOIN first_rows f USING (user_id)
),
attrs AS (
    SELECT churn, downgrade, 'os_family' AS attribute, CASE WHEN contains(platform, 'Macintosh') OR contains(platform, 'iPhone') OR contains(platform, 'iPad') THEN 'Mac'
            WHEN contains(platform, 'Windows') THEN 'Windows'
            WHEN contains(platform, 'X11') THEN 'Linux'
            ELSE platform END AS value FROM u
    UNION ALL SELECT churn, downgrade, 'os_version', CASE WHEN contains(platform, 'Macintosh') THEN 'Mac'
            WHEN contains(platform, 'iPhone') THEN 'iPhone'
            WHEN contains(platform, 'iPad') THEN 'iPad'
            WHEN contains(platform, 'X11') THEN 'Linux'
            WHEN contains(platform, 'Windows NT 5.1') THEN 'Windows XP'
            WHEN contains(platform, 'Windows NT 6.0') THEN 'Windows Vista'
            WHEN contains(platform, 'Windows NT 6.1') THEN 'Windows 7'
            WHEN contains(platform, 'Windows NT 6.2') THEN 'Windows 8'
            WHEN contains(platform, 'Windows NT 6.3') THEN 'Windows 8.1'
            ELSE platform END FROM u
    UNION ALL SELECT churn, downgrade, 'gender', gender FROM u
    UNION ALL SELECT churn, downgrade, 'first_level', first_level FROM u
    UNION ALL SELECT churn, downgrade, 'end_level', end_level FROM u
)
SELECT 'churn' AS target, attribute, value, CAST(churn AS INTEGER) AS label, count(*) AS users FROM attrs GROUP BY ALL
UNION ALL
SELECT 'downgrade', attribute, value, CAST(downgrade AS INTEGER), count(*) FROM attrs GROUP BY ALL
