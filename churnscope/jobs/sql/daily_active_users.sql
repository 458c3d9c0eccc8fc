-- Active users, paying users, plays, events and new users per UTC day.
WITH clean AS (
    SELECT user_id, session_id, item_in_session, ts, min(received_at) AS received_at, auth, level, page,
           method, status, first_name, last_name, gender, location, user_agent, registration, artist, song, length
    FROM activity_log
    WHERE first_name IS NOT NULL
    GROUP BY ALL
),
d AS (SELECT *, CAST(epoch_ms(ts) AS DATE) AS day FROM clean),
firsts AS (SELECT user_id, CAST(epoch_ms(min(ts)) AS DATE) AS day FROM clean GROUP BY user_id),
new_users AS (SELECT day, count(*) AS new_users FROM firsts GROUP BY day)
SELECT day, count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (WHERE level = 'paid') AS paid_users,
       count(*) FILTER (WHERE page = 'NextSong') AS plays, count(*) AS events,
       coalesce(max(n.new_users), 0) AS new_users
FROM d LEFT JOIN new_users n USING (day) GROUP BY day
