-- Rows breaking each of the nine data rules.
WITH copies AS (
    SELECT coalesce(sum(n - 1), 0) AS v FROM (
        SELECT count(*) AS n FROM activity_log
        GROUP BY user_id, session_id, item_in_session, ts, auth, level, page, method, status, first_name, last_name,
                 gender, location, user_agent, registration, artist, song, length)
)
SELECT 'guest_with_profile' AS rule, count(*) FILTER (WHERE user_id = '' AND first_name IS NOT NULL) AS violations FROM activity_log
UNION ALL SELECT 'signed_in_without_profile', count(*) FILTER (WHERE user_id <> '' AND first_name IS NULL) FROM activity_log
UNION ALL SELECT 'play_without_song', count(*) FILTER (WHERE page = 'NextSong' AND (artist IS NULL OR song IS NULL OR length IS NULL)) FROM activity_log
UNION ALL SELECT 'song_outside_play', count(*) FILTER (WHERE page <> 'NextSong' AND (artist IS NOT NULL OR song IS NOT NULL OR length IS NOT NULL)) FROM activity_log
UNION ALL SELECT 'ts_outside_span', count(*) FILTER (WHERE ts < 1790812800000 OR ts >= 1796083200000) FROM activity_log
UNION ALL SELECT 'late_arrival', count(*) FILTER (WHERE epoch_us(received_at) - ts * 1000 > 3600000000) FROM activity_log
UNION ALL SELECT 'repeated_copy', CAST(v AS BIGINT) FROM copies
UNION ALL SELECT 'unknown_level', count(*) FILTER (WHERE level IS NULL OR level NOT IN ('free', 'paid')) FROM activity_log
UNION ALL SELECT 'registered_after_event', count(*) FILTER (WHERE registration > ts) FROM activity_log
