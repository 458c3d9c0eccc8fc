-- Type, position, non-null count and row count of each activity log column.
SELECT column_name, position, data_type, non_null, rows FROM (
    SELECT 'user_id' AS column_name, 1 AS position, 'string' AS data_type, count(user_id) AS non_null, count(*) AS rows FROM activity_log
    UNION ALL
    SELECT 'session_id' AS column_name, 2 AS position, 'bigint' AS data_type, count(session_id) AS non_null, count(*) AS rows FROM activity_log
    UNION ALL
    SELECT 'item_in_session' AS column_name, 3 AS position, 'int' AS data_type, count(item_in_session) AS non_null, count(*) AS rows FROM activity_log
    UNION ALL
    SELECT 'ts' AS column_name, 4 AS position, 'bigint' AS data_type, count(ts) AS non_null, count(*) AS rows FROM activity_log
    UNION ALL
    SELECT 'received_at' AS column_name, 5 AS position, 'timestamp' AS data_type, count(received_at) AS non_null, count(*) AS rows FROM activity_log
    UNION ALL
    SELECT 'auth' AS column_name, 6 AS position, 'string' AS data_type, count(auth) AS non_null, count(*) AS rows FROM activity_log
    UNION ALL
    SELECT 'level' AS column_name, 7 AS position, 'string' AS data_type, count(level) AS non_null, count(*) AS rows FROM activity_log
    UNION ALL
    SELECT 'page' AS column_name, 8 AS position, 'string' AS data_type, count(page) AS non_null, count(*) AS rows FROM activity_log
    UNION ALL
    SELECT 'method' AS column_name, 9 AS position, 'string' AS data_type, count(method) AS non_null, count(*) AS rows FROM activity_log
    UNION ALL
    SELECT 'status' AS column_name, 10 AS position, 'int' AS data_type, count(status) AS non_null, count(*) AS rows FROM activity_log
    UNION ALL
    SELECT 'first_name' AS column_name, 11 AS position, 'string' AS data_type, count(first_name) AS non_null, count(*) AS rows FROM activity_log
    UNION ALL
    SELECT 'last_name' AS column_name, 12 AS position, 'string' AS data_type, count(last_name) AS non_null, count(*) AS rows FROM activity_log
    UNION ALL
    SELECT 'gender' AS column_name, 13 AS position, 'string' AS data_type, count(gender) AS non_null, count(*) AS rows FROM activity_log
    UNION ALL
    SELECT 'location' AS column_name, 14 AS position, 'string' AS data_type, count(location) AS non_null, count(*) AS rows FROM activity_log
    UNION ALL
    SELECT 'user_agent' AS column_name, 15 AS position, 'string' AS data_type, count(user_agent) AS non_null, count(*) AS rows FROM activity_log
    UNION ALL
    SELECT 'registration' AS column_name, 16 AS position, 'bigint' AS data_type, count(registration) AS non_null, count(*) AS rows FROM activity_log
    UNION ALL
    SELECT 'artist' AS column_name, 17 AS position, 'string' AS data_type, count(artist) AS non_null, count(*) AS rows FROM activity_log
    UNION ALL
    SELECT 'song' AS column_name, 18 AS position, 'string' AS data_type, count(song) AS non_null, count(*) AS rows FROM activity_log
    UNION ALL
    SELECT 'length' AS column_name, 19 AS position, 'double' AS data_type, count(length) AS non_null, count(*) AS rows FROM activity_log
)
