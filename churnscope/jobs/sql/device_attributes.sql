-- Platform token, OS family and OS version of each distinct user agent.
WITH agents AS (SELECT DISTINCT user_agent FROM activity_log WHERE user_agent IS NOT NULL),
tok AS (SELECT user_agent, CASE WHEN regexp_matches(user_agent, '\(([^)]*)\)') THEN trim(split_part(regexp_extract(user_agent, '\(([^)]*)\)', 1), ';', 1)) END AS token FROM agents)
SELECT user_agent, token,
       CASE WHEN token IN ('Macintosh', 'iPhone', 'iPad') THEN 'Mac'
            WHEN token = 'X11' THEN 'Linux'
            WHEN starts_with(token, 'Windows NT') OR token = 'compatible' THEN 'Windows'
            ELSE token END AS os_family,
       CASE WHEN token = 'Macintosh' THEN 'Mac'
            WHEN token = 'X11' THEN 'Linux'
            WHEN token = 'Windows NT 5.1' THEN 'Windows XP'
            WHEN token = 'Windows NT 6.0' THEN 'Windows Vista'
            WHEN token = 'Windows NT 6.1' THEN 'Windows 7'
            WHEN token = 'Windows NT 6.2' THEN 'Windows 8.0'
            WHEN token = 'Windows NT 6.3' THEN 'Windows 8.1'
            WHEN token = 'compatible' THEN 'Windows 7'
            ELSE token END AS os_version
FROM tok
