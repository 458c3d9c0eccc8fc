-- Closed-form multinomial naive Bayes (smoothing 1) over churn training users.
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
),
cd AS (
    SELECT 'listening_hours' AS c, listening_hours::DOUBLE AS x, cume_dist() OVER (ORDER BY listening_hours) AS p FROM users
    UNION ALL SELECT 'add_friend', add_friend::DOUBLE, cume_dist() OVER (ORDER BY add_friend) FROM users
    UNION ALL SELECT 'add_to_playlist', add_to_playlist::DOUBLE, cume_dist() OVER (ORDER BY add_to_playlist) FROM users
    UNION ALL SELECT 'thumbs_down', thumbs_down::DOUBLE, cume_dist() OVER (ORDER BY thumbs_down) FROM users
    UNION ALL SELECT 'thumbs_up', thumbs_up::DOUBLE, cume_dist() OVER (ORDER BY thumbs_up) FROM users
    UNION ALL SELECT 'tenure_days', tenure_days::DOUBLE, cume_dist() OVER (ORDER BY tenure_days) FROM users WHERE tenure_days IS NOT NULL
),
q AS (SELECT c, min(x) FILTER (WHERE p >= 0.25) AS q25, min(x) FILTER (WHERE p >= 0.75) AS q75 FROM cd GROUP BY c),
iqr AS (SELECT c, q75 - q25 AS r FROM q),
scaled AS (
    SELECT user_id,
           CASE WHEN (SELECT r FROM iqr WHERE c = 'listening_hours') <> 0 THEN listening_hours / (SELECT r FROM iqr WHERE c = 'listening_hours') ELSE 0.0 END AS listening_hours,
           CASE WHEN (SELECT r FROM iqr WHERE c = 'add_friend') <> 0 THEN add_friend / (SELECT r FROM iqr WHERE c = 'add_friend') ELSE 0.0 END AS add_friend,
           CASE WHEN (SELECT r FROM iqr WHERE c = 'add_to_playlist') <> 0 THEN add_to_playlist / (SELECT r FROM iqr WHERE c = 'add_to_playlist') ELSE 0.0 END AS add_to_playlist,
           CASE WHEN (SELECT r FROM iqr WHERE c = 'thumbs_down') <> 0 THEN thumbs_down / (SELECT r FROM iqr WHERE c = 'thumbs_down') ELSE 0.0 END AS thumbs_down,
           CASE WHEN (SELECT r FROM iqr WHERE c = 'thumbs_up') <> 0 THEN thumbs_up / (SELECT r FROM iqr WHERE c = 'thumbs_up') ELSE 0.0 END AS thumbs_up,
           CASE WHEN (SELECT r FROM iqr WHERE c = 'tenure_days') <> 0 THEN tenure_days / (SELECT r FROM iqr WHERE c = 'tenure_days') ELSE 0.0 * tenure_days END AS tenure_days
    FROM users
),
base AS (
    SELECT user_id, 'listening_hours' AS feature, listening_hours AS value FROM scaled
    UNION ALL SELECT user_id, 'add_friend', add_friend FROM scaled
    UNION ALL SELECT user_id, 'add_to_playlist', add_to_playlist FROM scaled
    UNION ALL SELECT user_id, 'thumbs_down', thumbs_down FROM scaled
    UNION ALL SELECT user_id, 'thumbs_up', thumbs_up FROM scaled
    UNION ALL SELECT user_id, 'tenure_days', tenure_days FROM scaled
    UNION ALL SELECT user_id, 'gender', coalesce(gender, 0)::DOUBLE FROM users
    UNION ALL SELECT user_id, feature, value::DOUBLE FROM onehot
),
rows_ AS (
    SELECT b.user_id, b.feature, b.value, CAST(u.churn AS DOUBLE) AS label FROM base b JOIN users u USING (user_id)
    UNION ALL SELECT user_id, 'end_level', CAST(end_level AS DOUBLE), CAST(churn AS DOUBLE) FROM users
),
train AS (
    SELECT * FROM rows_
    WHERE ('0x' || substr(md5('139:' || user_id), 1, 8))::BIGINT / 4294967296.0 < 0.6
),
feats AS (SELECT DISTINCT feature FROM rows_),
classes AS (SELECT * FROM (VALUES (0.0), (1.0)) t(label)),
ucount AS (SELECT label, count(DISTINCT user_id) AS n_c FROM train GROUP BY label),
ntot AS (SELECT count(DISTINCT user_id) AS n FROM train),
cell AS (
    SELECT c.label, f.feature, coalesce(sum(t.value), 0) AS s_cf
    FROM classes c CROSS JOIN feats f LEFT JOIN train t ON t.label = c.label AND t.feature = f.feature
    GROUP BY c.label, f.feature
),
tot AS (SELECT label, sum(s_cf) AS s_c FROM cell GROUP BY label)
SELECT cell.label, cell.feature,
       ln((coalesce(u.n_c, 0) + 1.0) / ((SELECT n FROM ntot) + 2.0)) AS log_prior,
       ln((cell.s_cf + 1.0) / (tot.s_c + (SELECT count(*) FROM feats))) AS log_theta
FROM cell JOIN tot USING (label) LEFT JOIN ucount u USING (label)
