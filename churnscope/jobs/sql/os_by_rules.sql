-- Rule-based OS name over the whole parenthesised platform text.
WITH agents AS (SELECT DISTINCT user_agent FROM activity_log WHERE user_agent IS NOT NULL),
plat AS (SELECT user_agent, CASE WHEN regexp_matches(user_agent, '\(([^)]*)\)') THEN regexp_extract(user_agent, '\(([^)]*)\)', 1) END AS platform FROM agents)
SELECT user_agent, platform,
       CASE WHEN contains(platform, 'Macintosh') THEN 'Mac'
            WHEN contains(platform, 'iPhone') THEN 'iPhone'
            WHEN contains(platform, 'iPad') THEN 'iPad'
            WHEN contains(platform, 'X11') THEN 'Linux'
            WHEN contains(platform, 'Windows NT 5.1') THEN 'Windows XP'
            WHEN contains(platform, 'Windows NT 6.0') THEN 'Windows Vista'
            WHEN contains(platform, 'Windows NT 6.1') THEN 'Windows 7'
            WHEN contains(platform, 'Windows NT 6.2') THEN 'Windows 8'
            WHEN contains(platform, 'Windows NT 6.3') THEN 'Windows 8.1'
            ELSE platform END AS os
FROM plat
