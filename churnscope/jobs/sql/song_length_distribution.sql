-- Box summary of song length over every play with a length.
WITH clean AS (
    SELECT user_id, session_id, item_in_session, ts, min(received_at) AS received_at, auth, level, page,
           method, status, first_name, last_name, gender, location, user_agent, registration, artist, song, length
    FROM activity_log
    WHERE first_name IS NOT NULL
    GROUP BY ALL
),
vals AS (SELECT length AS v FROM clean WHERE page = 'NextSong' AND length IS NOT NULL),
stats AS (
    SELECT count(*) AS n, avg(v) AS mean, sum(v) AS total, min(v) AS min, max(v) AS max,
           quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
    FROM vals
),
fences AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM stats),
whisk AS (
    SELECT min(v) FILTER (WHERE v >= lo) AS whisker_low, max(v) FILTER (WHERE v <= hi) AS whisker_high,
           count(*) FILTER (WHERE v < lo OR v > hi) AS n_outliers
    FROM vals, fences
)
SELECT n, min, q1, median, q3, max, whisker_low, whisker_high, n_outliers, mean FROM fences, whisk
