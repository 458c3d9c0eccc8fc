-- 0/1 indicators of each user's OS versions and states over the observed vocabularies.
WITH clean AS (
    SELECT user_id, session_id, item_in_session, ts, min(received_at) AS received_at, auth, level, page,
           method, status, first_name, last_name, gender, location, user_agent, registration, artist, song, length
    FROM activity_log
    WHERE first_name IS NOT NULL
    GROUP BY ALL
),
dev AS (
    SELECT *,
           CASE WHEN tok = 'Macintosh' THEN 'Mac' WHEN tok = 'X11' THEN 'Linux'
                WHEN tok = 'Windows NT 5.1' THEN 'Windows XP' WHEN tok = 'Windows NT 6.0' THEN 'Windows Vista'
                WHEN tok = 'Windows NT 6.1' THEN 'Windows 7' WHEN tok = 'Windows NT 6.2' THEN 'Windows 8.0'
                WHEN tok = 'Windows NT 6.3' THEN 'Windows 8.1' WHEN tok = 'compatible' THEN 'Windows 7'
                ELSE tok END AS os_version,
           CASE WHEN contains(location, ',') THEN trim(split_part(location, ',', 2)) END AS state
    FROM (SELECT *, CASE WHEN regexp_matches(user_agent, '\(([^)]*)\)') THEN trim(split_part(regexp_extract(user_agent, '\(([^)]*)\)', 1), ';', 1)) END AS tok FROM clean)
),
per_user AS (
    SELECT user_id,
           coalesce(sum(length / 3600.0) FILTER (WHERE page = 'NextSong' AND length IS NOT NULL), 0.0) AS listening_hours,
           count(*) FILTER (WHERE page = 'Add Friend') AS add_friend,
           count(*) FILTER (WHERE page = 'Add to Playlist') AS add_to_playlist,
           count(*) FILTER (WHERE page = 'Thumbs Down') AS thumbs_down,
           count(*) FILTER (WHERE page = 'Thumbs Up') AS thumbs_up,
           (max(ts) - min(registration)) / 86400000.0 AS tenure_days,
           CASE WHEN bool_or(gender = 'M') THEN 1 WHEN bool_or(gender = 'F') THEN 0 END AS gender,
           arg_max_null(os_version, (ts, os_version IS NOT NULL, coalesce(encode(os_version), ''::BLOB))) AS os_version,
           arg_max_null(state, (ts, state IS NOT NULL, coalesce(encode(state), ''::BLOB))) AS state,
           max(CASE WHEN page = 'Cancellation Confirmation' THEN 1 ELSE 0 END) AS churn,
           arg_max(page, (ts, page = 'Submit Upgrade')) FILTER (WHERE page IN ('Submit Upgrade', 'Submit Downgrade')) AS last_change,
           arg_max(level, (ts, encode(page), encode(level))) AS last_level
    FROM dev GROUP BY user_id
),
users AS (
    SELECT *, CAST(coalesce(last_change = 'Submit Downgrade', false) AS INTEGER) AS downgrade,
           CASE WHEN last_change = 'Submit Downgrade' THEN 1 WHEN last_change = 'Submit Upgrade' THEN 0
                WHEN last_level = 'free' THEN 1 ELSE 0 END AS end_level
    FROM per_user
),
vocab AS (
    SELECT DISTINCT 'os' AS kind, os_version AS value, 'os_' || regexp_replace(lower(os_version), '[^a-z0-9]+', '_', 'g') AS feature
    FROM dev WHERE os_version IS NOT NULL
    UNION
    SELECT DISTINCT 'state', state, 'state_' || regexp_replace(lower(state), '[^a-z0-9]+', '_', 'g') FROM dev WHERE state IS NOT NULL
),
seen AS (
    SELECT DISTINCT user_id, 'os' AS kind, os_version AS value FROM dev WHERE os_version IS NOT NULL
    UNION SELECT DISTINCT user_id, 'state', state FROM dev WHERE state IS NOT NULL
),
onehot AS (
    SELECT u.user_id, v.feature, CASE WHEN s.user_id IS NOT NULL THEN 1 ELSE 0 END AS value
    FROM users u CROSS JOIN vocab v
    LEFT JOIN seen s ON s.user_id = u.user_id AND s.kind = v.kind AND s.value = v.value
)
SELECT user_id, feature, CAST(value AS INTEGER) AS value FROM onehot
