-- 60/40 split, then the 40 halved with a second salt.
WITH signed AS (SELECT DISTINCT user_id FROM activity_log WHERE first_name IS NOT NULL),
h AS (
    SELECT user_id, ('0x' || substr(md5('139:' || user_id), 1, 8))::BIGINT / 4294967296.0 AS h1,
           ('0x' || substr(md5('139b:' || user_id), 1, 8))::BIGINT / 4294967296.0 AS h2
    FROM signed
)
SELECT user_id, CASE WHEN h1 < 0.6 THEN 'train' WHEN h2 < 0.5 THEN 'validation' ELSE 'test' END AS split FROM h
