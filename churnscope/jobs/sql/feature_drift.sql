-- Population stability index of each weekly feature against the week of 2026-10-05.
WITH clean AS (SELECT DISTINCT * EXCLUDE (received_at) FROM activity_log WHERE first_name IS NOT NULL),
weekly AS (
    SELECT CAST(date_trunc('week', make_timestamp(ts * 1000)) AS DATE) AS week_start, user_id,
           round(coalesce(sum(length) FILTER (WHERE page = 'NextSong'), 0) / 3600, 6) AS listening_hours,
           count(*) FILTER (WHERE page = 'Add Friend') AS add_friend,
           count(*) FILTER (WHERE page = 'Add to Playlist') AS add_to_playlist,
           count(*) FILTER (WHERE page = 'Thumbs Down') AS thumbs_down,
           count(*) FILTER (WHERE page = 'Thumbs Up') AS thumbs_up
    FROM clean GROUP BY ALL
),
long AS (
    SELECT week_start, user_id, feature, value FROM (
        SELECT week_start, user_id, listening_hours, CAST(add_friend AS DOUBLE) AS add_friend,
               CAST(add_to_playlist AS DOUBLE) AS add_to_playlist, CAST(thumbs_down AS DOUBLE) AS thumbs_down,
               CAST(thumbs_up AS DOUBLE) AS thumbs_up FROM weekly)
    UNPIVOT (value FOR feature IN (listening_hours, add_friend, add_to_playlist, thumbs_down, thumbs_up))
),
baseline AS (SELECT * FROM long WHERE week_start = DATE '2026-10-05'),
ranked AS (
    SELECT feature, value, count(*) OVER (PARTITION BY feature ORDER BY value) AS upto, count(*) OVER (PARTITION BY feature) AS n
    FROM baseline
),
cuts AS (
    SELECT DISTINCT feature, cut FROM (
        SELECT feature, k, min(value) AS cut FROM ranked CROSS JOIN range(1, 10) t(k) WHERE 10 * upto >= k * n GROUP BY ALL)
),
binned AS (
    SELECT l.week_start, l.feature, l.user_id, l.value, count(c.cut) AS bin
    FROM long l LEFT JOIN cuts c ON c.feature = l.feature AND l.value > c.cut
    WHERE l.week_start >= DATE '2026-10-05' GROUP BY ALL
),
bins AS (SELECT feature, unnest(range(0, count(*) + 1)) AS bin FROM cuts GROUP BY feature),
totals AS (SELECT week_start, feature, count(*) AS users, avg(value) AS mean FROM binned GROUP BY ALL),
shares AS (
    SELECT t.week_start, t.feature, b.bin, greatest(count(x.user_id) / t.users, 0.0001) AS share
    FROM totals t JOIN bins b USING (feature)
    LEFT JOIN binned x ON x.week_start = t.week_start AND x.feature = t.feature AND x.bin = b.bin
    GROUP BY t.week_start, t.feature, b.bin, t.users
)
SELECT t.week_start, t.feature, t.users, t.mean, sum((w.share - b.share) * ln(w.share / b.share)) AS psi
FROM totals t JOIN shares w ON w.week_start = t.week_start AND w.feature = t.feature
JOIN shares b ON b.week_start = DATE '2026-10-05' AND b.feature = w.feature AND b.bin = w.bin
WHERE t.week_start > DATE '2026-10-05'
GROUP BY t.week_start, t.feature, t.users, t.mean
