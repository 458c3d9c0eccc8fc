-- Count, mean, sample standard deviation, min and max of the numeric columns.
SELECT 'session_id' AS column_name, count(session_id) AS n, avg(session_id::DOUBLE) AS mean, stddev_samp(session_id::DOUBLE) AS stddev, min(session_id)::DOUBLE AS min, max(session_id)::DOUBLE AS max FROM activity_log
UNION ALL
SELECT 'item_in_session' AS column_name, count(item_in_session) AS n, avg(item_in_session::DOUBLE) AS mean, stddev_samp(item_in_session::DOUBLE) AS stddev, min(item_in_session)::DOUBLE AS min, max(item_in_session)::DOUBLE AS max FROM activity_log
UNION ALL
SELECT 'ts' AS column_name, count(ts) AS n, avg(ts::DOUBLE) AS mean, stddev_samp(ts::DOUBLE) AS stddev, min(ts)::DOUBLE AS min, max(ts)::DOUBLE AS max FROM activity_log
UNION ALL
SELECT 'status' AS column_name, count(status) AS n, avg(status::DOUBLE) AS mean, stddev_samp(status::DOUBLE) AS stddev, min(status)::DOUBLE AS min, max(status)::DOUBLE AS max FROM activity_log
UNION ALL
SELECT 'registration' AS column_name, count(registration) AS n, avg(registration::DOUBLE) AS mean, stddev_samp(registration::DOUBLE) AS stddev, min(registration)::DOUBLE AS min, max(registration)::DOUBLE AS max FROM activity_log
UNION ALL
SELECT 'length' AS column_name, count(length) AS n, avg(length::DOUBLE) AS mean, stddev_samp(length::DOUBLE) AS stddev, min(length)::DOUBLE AS min, max(length)::DOUBLE AS max FROM activity_log
