-- Clean events by month, date, weekday, hour, OS family and version, state and page.
WITH clean AS (
    SELECT user_id, session_id, item_in_session, ts, min(received_at) AS received_at, auth, level, page,
           method, status, first_name, last_name, gender, location, user_agent, registration, artist, song, length
    FROM activity_log
    WHERE first_name IS NOT NULL
    GROUP BY ALL
),
d AS (
    SELECT page, location, CAST(epoch_ms(ts) AS DATE) AS day, hour(epoch_ms(ts)) AS hr, CASE WHEN regexp_matches(user_agent, '\(([^)]*)\)') THEN regexp_extract(user_agent, '\(([^)]*)\)', 1) END AS platform
    FROM clean
)
SELECT 'month' AS dimension, strftime(day, '%Y-%m') AS value, CAST(NULL AS INTEGER) AS sort_key, count(*) AS events FROM d GROUP BY 1, 2, 3
UNION ALL SELECT 'date', strftime(day, '%Y-%m-%d'), NULL, count(*) FROM d GROUP BY 1, 2, 3
UNION ALL SELECT 'weekday', dayname(day), isodow(day), count(*) FROM d GROUP BY 1, 2, 3
UNION ALL SELECT 'hour', CAST(hr AS VARCHAR), hr, count(*) FROM d GROUP BY 1, 2, 3
UNION ALL SELECT 'os_family', CASE WHEN contains(platform, 'Macintosh') OR contains(platform, 'iPhone') OR contains(platform, 'iPad') THEN 'Mac'
            WHEN contains(platform, 'Windows') THEN 'Windows'
            WHEN contains(platform, 'X11') THEN 'Linux'
            ELSE platform END, NULL, count(*) FROM d GROUP BY 1, 2, 3
UNION ALL SELECT 'os_version', CASE WHEN contains(platform, 'Macintosh') THEN 'Mac'
            WHEN contains(platform, 'iPhone') THEN 'iPhone'
            WHEN contains(platform, 'iPad') THEN 'iPad'
            WHEN contains(platform, 'X11') THEN 'Linux'
            WHEN contains(platform, 'Windows NT 5.1') THEN 'Windows XP'
            WHEN contains(platform, 'Windows NT 6.0') THEN 'Windows Vista'
            WHEN contains(platform, 'Windows NT 6.1') THEN 'Windows 7'
            WHEN contains(platform, 'Windows NT 6.2') THEN 'Windows 8'
            WHEN contains(platform, 'Windows NT 6.3') THEN 'Windows 8.1'
            ELSE platform END, NULL, count(*) FROM d GROUP BY 1, 2, 3
UNION ALL SELECT 'state', trim(split_part(location, ',', -1)), NULL, count(*) FROM d GROUP BY 1, 2, 3
UNION ALL SELECT 'page', page, NULL, count(*) FROM d GROUP BY 1, 2, 3
