-- Likes, dislikes and playlist adds credited to the song that was playing in the session.
WITH clean AS (SELECT DISTINCT * EXCLUDE (received_at) FROM activity_log WHERE first_name IS NOT NULL),
plays AS (SELECT user_id, session_id, ts, item_in_session, song FROM clean WHERE page = 'NextSong' AND song IS NOT NULL),
latest AS (
    SELECT user_id, session_id, ts, arg_max(song, (item_in_session, encode(song))) AS song FROM plays GROUP BY ALL
),
feedback AS (
    SELECT f.page, p.song
    FROM clean f ASOF JOIN latest p ON f.user_id = p.user_id AND f.session_id = p.session_id AND f.ts >= p.ts
    WHERE f.page IN ('Thumbs Up', 'Thumbs Down', 'Add to Playlist')
),
counted AS (
    SELECT song, count(*) FILTER (WHERE page = 'Thumbs Up') AS thumbs_up, count(*) FILTER (WHERE page = 'Thumbs Down') AS thumbs_down,
           count(*) FILTER (WHERE page = 'Add to Playlist') AS playlist_adds
    FROM feedback GROUP BY song
)
SELECT song, p.plays, coalesce(thumbs_up, 0) AS thumbs_up, coalesce(thumbs_down, 0) AS thumbs_down,
       coalesce(playlist_adds, 0) AS playlist_adds, thumbs_down / nullif(thumbs_up + thumbs_down, 0) AS dislike_share
FROM (SELECT song, count(*) AS plays FROM plays GROUP BY song) p LEFT JOIN counted USING (song)
