-- Nulls (NaN included for length), empty strings and missing values per column.
SELECT 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL) AS nulls, CAST(count(*) FILTER (WHERE user_id = '') AS BIGINT) AS empty_strings, count(*) FILTER (WHERE user_id IS NULL) + count(*) FILTER (WHERE user_id = '') AS missing FROM activity_log
UNION ALL
SELECT 'session_id' AS column_name, count(*) FILTER (WHERE session_id IS NULL) AS nulls, CAST(0 AS BIGINT) AS empty_strings, count(*) FILTER (WHERE session_id IS NULL) + 0 AS missing FROM activity_log
UNION ALL
SELECT 'item_in_session' AS column_name, count(*) FILTER (WHERE item_in_session IS NULL) AS nulls, CAST(0 AS BIGINT) AS empty_strings, count(*) FILTER (WHERE item_in_session IS NULL) + 0 AS missing FROM activity_log
UNION ALL
SELECT 'ts' AS column_name, count(*) FILTER (WHERE ts IS NULL) AS nulls, CAST(0 AS BIGINT) AS empty_strings, count(*) FILTER (WHERE ts IS NULL) + 0 AS missing FROM activity_log
UNION ALL
SELECT 'received_at' AS column_name, count(*) FILTER (WHERE received_at IS NULL) AS nulls, CAST(0 AS BIGINT) AS empty_strings, count(*) FILTER (WHERE received_at IS NULL) + 0 AS missing FROM activity_log
UNION ALL
SELECT 'auth' AS column_name, count(*) FILTER (WHERE auth IS NULL) AS nulls, CAST(count(*) FILTER (WHERE auth = '') AS BIGINT) AS empty_strings, count(*) FILTER (WHERE auth IS NULL) + count(*) FILTER (WHERE auth = '') AS missing FROM activity_log
UNION ALL
SELECT 'level' AS column_name, count(*) FILTER (WHERE level IS NULL) AS nulls, CAST(count(*) FILTER (WHERE level = '') AS BIGINT) AS empty_strings, count(*) FILTER (WHERE level IS NULL) + count(*) FILTER (WHERE level = '') AS missing FROM activity_log
UNION ALL
SELECT 'page' AS column_name, count(*) FILTER (WHERE page IS NULL) AS nulls, CAST(count(*) FILTER (WHERE page = '') AS BIGINT) AS empty_strings, count(*) FILTER (WHERE page IS NULL) + count(*) FILTER (WHERE page = '') AS missing FROM activity_log
UNION ALL
SELECT 'method' AS column_name, count(*) FILTER (WHERE method IS NULL) AS nulls, CAST(count(*) FILTER (WHERE method = '') AS BIGINT) AS empty_strings, count(*) FILTER (WHERE method IS NULL) + count(*) FILTER (WHERE method = '') AS missing FROM activity_log
UNION ALL
SELECT 'status' AS column_name, count(*) FILTER (WHERE status IS NULL) AS nulls, CAST(0 AS BIGINT) AS empty_strings, count(*) FILTER (WHERE status IS NULL) + 0 AS missing FROM activity_log
UNION ALL
SELECT 'first_name' AS column_name, count(*) FILTER (WHERE first_name IS NULL) AS nulls, CAST(count(*) FILTER (WHERE first_name = '') AS BIGINT) AS empty_strings, count(*) FILTER (WHERE first_name IS NULL) + count(*) FILTER (WHERE first_name = '') AS missing FROM activity_log
UNION ALL
SELECT 'last_name' AS column_name, count(*) FILTER (WHERE last_name IS NULL) AS nulls, CAST(count(*) FILTER (WHERE last_name = '') AS BIGINT) AS empty_strings, count(*) FILTER (WHERE last_name IS NULL) + count(*) FILTER (WHERE last_name = '') AS missing FROM activity_log
UNION ALL
SELECT 'gender' AS column_name, count(*) FILTER (WHERE gender IS NULL) AS nulls, CAST(count(*) FILTER (WHERE gender = '') AS BIGINT) AS empty_strings, count(*) FILTER (WHERE gender IS NULL) + count(*) FILTER (WHERE gender = '') AS missing FROM activity_log
UNION ALL
SELECT 'location' AS column_name, count(*) FILTER (WHERE location IS NULL) AS nulls, CAST(count(*) FILTER (WHERE location = '') AS BIGINT) AS empty_strings, count(*) FILTER (WHERE location IS NULL) + count(*) FILTER (WHERE location = '') AS missing FROM activity_log
UNION ALL
SELECT 'user_agent' AS column_name, count(*) FILTER (WHERE user_agent IS NULL) AS nulls, CAST(count(*) FILTER (WHERE user_agent = '') AS BIGINT) AS empty_strings, count(*) FILTER (WHERE user_agent IS NULL) + count(*) FILTER (WHERE user_agent = '') AS missing FROM activity_log
UNION ALL
SELECT 'registration' AS column_name, count(*) FILTER (WHERE registration IS NULL) AS nulls, CAST(0 AS BIGINT) AS empty_strings, count(*) FILTER (WHERE registration IS NULL) + 0 AS missing FROM activity_log
UNION ALL
SELECT 'artist' AS column_name, count(*) FILTER (WHERE artist IS NULL) AS nulls, CAST(count(*) FILTER (WHERE artist = '') AS BIGINT) AS empty_strings, count(*) FILTER (WHERE artist IS NULL) + count(*) FILTER (WHERE artist = '') AS missing FROM activity_log
UNION ALL
SELECT 'song' AS column_name, count(*) FILTER (WHERE song IS NULL) AS nulls, CAST(count(*) FILTER (WHERE song = '') AS BIGINT) AS empty_strings, count(*) FILTER (WHERE song IS NULL) + count(*) FILTER (WHERE song = '') AS missing FROM activity_log
UNION ALL
SELECT 'length' AS column_name, count(*) FILTER (WHERE length IS NULL OR isnan(length)) AS nulls, CAST(0 AS BIGINT) AS empty_strings, count(*) FILTER (WHERE length IS NULL OR isnan(length)) + 0 AS missing FROM activity_log
