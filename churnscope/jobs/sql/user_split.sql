-- Train, validation or test per user from an MD5 hash of the user id.
WITH signed AS (SELECT DISTINCT user_id FROM activity_log WHERE first_name IS NOT NULL),
h AS (SELECT user_id, ('0x' || substr(md5('139:' || user_id), 1, 8))::BIGINT / 4294967296.0 AS h FROM signed)
SELECT user_id, h, CASE WHEN h < 0.6 THEN 'train' WHEN h < 0.8 THEN 'validation' ELSE 'test' END AS split FROM h
