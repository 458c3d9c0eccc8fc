-- User labels over the merged log, flagged where they differ from labels over the activity log alone.
WITH lines AS (
    SELECT file_name, line_no, arg_min(line, received_at) AS line, min(received_at) AS received_at
    FROM log_lines GROUP BY file_name, line_no
),
typed AS (
    SELECT *, CASE WHEN json_valid(line) THEN json_type(line) END AS t_obj,
           CASE WHEN json_valid(line) THEN json_type(line, '$.ts') END AS t_ts, CASE WHEN json_valid(line) THEN json_type(line, '$.userId') END AS t_user,
           CASE WHEN json_valid(line) THEN json_type(line, '$.sessionId') END AS t_session, CASE WHEN json_valid(line) THEN json_type(line, '$.page') END AS t_page,
           CASE WHEN json_valid(line) THEN json_type(line, '$.auth') END AS t_auth, CASE WHEN json_valid(line) THEN json_type(line, '$.method') END AS t_method,
           CASE WHEN json_valid(line) THEN json_type(line, '$.status') END AS t_status, CASE WHEN json_valid(line) THEN json_type(line, '$.level') END AS t_level,
           CASE WHEN json_valid(line) THEN json_type(line, '$.itemInSession') END AS t_item, CASE WHEN json_valid(line) THEN json_type(line, '$.location') END AS t_location,
           CASE WHEN json_valid(line) THEN json_type(line, '$.userAgent') END AS t_agent, CASE WHEN json_valid(line) THEN json_type(line, '$.lastName') END AS t_last,
           CASE WHEN json_valid(line) THEN json_type(line, '$.firstName') END AS t_first, CASE WHEN json_valid(line) THEN json_type(line, '$.registration') END AS t_reg,
           CASE WHEN json_valid(line) THEN json_type(line, '$.gender') END AS t_gender, CASE WHEN json_valid(line) THEN json_type(line, '$.artist') END AS t_artist,
           CASE WHEN json_valid(line) THEN json_type(line, '$.song') END AS t_song, CASE WHEN json_valid(line) THEN json_type(line, '$.length') END AS t_length
    FROM lines
),
classified AS (
    SELECT *,
        CASE
            WHEN coalesce(t_obj, '') <> 'OBJECT' THEN 'not_json'
            WHEN coalesce(t_ts, 'NULL') = 'NULL' OR coalesce(t_session, 'NULL') = 'NULL' OR coalesce(t_item, 'NULL') = 'NULL'
              OR coalesce(t_page, 'NULL') = 'NULL' OR coalesce(t_auth, 'NULL') = 'NULL' OR coalesce(t_method, 'NULL') = 'NULL'
              OR coalesce(t_status, 'NULL') = 'NULL' OR coalesce(t_level, 'NULL') = 'NULL' OR coalesce(t_user, 'NULL') = 'NULL'
              THEN 'missing_field'
            WHEN (coalesce(t_ts, 'NULL') NOT IN ('NULL', 'UBIGINT', 'BIGINT'))
              OR (coalesce(t_session, 'NULL') NOT IN ('NULL', 'UBIGINT', 'BIGINT'))
              OR (coalesce(t_item, 'NULL') NOT IN ('NULL', 'UBIGINT', 'BIGINT'))
              OR (coalesce(t_status, 'NULL') NOT IN ('NULL', 'UBIGINT', 'BIGINT'))
              OR (coalesce(t_reg, 'NULL') NOT IN ('NULL', 'UBIGINT', 'BIGINT'))
              OR (coalesce(t_length, 'NULL') NOT IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE'))
              OR (coalesce(t_user, 'NULL') NOT IN ('NULL', 'VARCHAR')) OR (coalesce(t_page, 'NULL') NOT IN ('NULL', 'VARCHAR'))
              OR (coalesce(t_auth, 'NULL') NOT IN ('NULL', 'VARCHAR')) OR (coalesce(t_method, 'NULL') NOT IN ('NULL', 'VARCHAR'))
              OR (coalesce(t_level, 'NULL') NOT IN ('NULL', 'VARCHAR')) OR (coalesce(t_location, 'NULL') NOT IN ('NULL', 'VARCHAR'))
              OR (coalesce(t_agent, 'NULL') NOT IN ('NULL', 'VARCHAR')) OR (coalesce(t_last, 'NULL') NOT IN ('NULL', 'VARCHAR'))
              OR (coalesce(t_first, 'NULL') NOT IN ('NULL', 'VARCHAR')) OR (coalesce(t_gender, 'NULL') NOT IN ('NULL', 'VARCHAR'))
              OR (coalesce(t_artist, 'NULL') NOT IN ('NULL', 'VARCHAR')) OR (coalesce(t_song, 'NULL') NOT IN ('NULL', 'VARCHAR'))
              THEN 'wrong_type'
            WHEN json_extract_string(line, '$.level') NOT IN ('free', 'paid') THEN 'bad_level'
        END AS reason
    FROM typed
),
events AS (
    SELECT file_name, line_no,
           json_extract_string(line, '$.userId') AS user_id,
           CAST(json_extract(line, '$.sessionId') AS BIGINT) AS session_id,
           CAST(json_extract(line, '$.itemInSession') AS INTEGER) AS item_in_session,
           CAST(json_extract(line, '$.ts') AS BIGINT) AS ts,
           received_at,
           json_extract_string(line, '$.auth') AS auth, json_extract_string(line, '$.level') AS level,
           json_extract_string(line, '$.page') AS page, json_extract_string(line, '$.method') AS method,
           CAST(json_extract(line, '$.status') AS INTEGER) AS status,
           json_extract_string(line, '$.firstName') AS first_name, json_extract_string(line, '$.lastName') AS last_name,
           json_extract_string(line, '$.gender') AS gender, json_extract_string(line, '$.location') AS location,
           json_extract_string(line, '$.userAgent') AS user_agent,
           CAST(json_extract(line, '$.registration') AS BIGINT) AS registration,
           json_extract_string(line, '$.artist') AS artist, json_extract_string(line, '$.song') AS song,
           CAST(json_extract(line, '$.length') AS DOUBLE) AS length
    FROM classified WHERE reason IS NULL
),
merged AS (
    SELECT user_id, session_id, item_in_session, ts, min(received_at) AS received_at, auth, level, page, method, status,
           first_name, last_name, gender, location, user_agent, registration, artist, song, length
    FROM (
        SELECT * FROM activity_log
        UNION ALL
        SELECT user_id, session_id, item_in_session, ts, received_at, auth, level, page, method, status, first_name,
               last_name, gender, location, user_agent, registration, artist, song, length FROM events
    )
    GROUP BY ALL
),
after_pu AS (
    SELECT user_id,
           max(CASE WHEN page = 'Cancellation Confirmation' THEN 1 ELSE 0 END) AS churn,
           arg_max(page, (ts, page = 'Submit Upgrade')) FILTER (WHERE page IN ('Submit Upgrade', 'Submit Downgrade')) AS last_change,
           arg_max(level, (ts, encode(page), encode(level))) AS last_level
    FROM merged WHERE first_name IS NOT NULL GROUP BY user_id
),
after AS (
    SELECT user_id, CAST(churn AS INTEGER) AS churn,
           CAST(coalesce(last_change = 'Submit Downgrade', false) AS INTEGER) AS downgrade, last_change,
           CASE WHEN last_change = 'Submit Downgrade' THEN 'free' WHEN last_change = 'Submit Upgrade' THEN 'paid' ELSE last_level END AS end_level,
           CASE WHEN last_change = 'Submit Downgrade' THEN 'free' ELSE 'paid' END AS end_level_downgrade_only
    FROM after_pu
),
before_pu AS (
    SELECT user_id,
           max(CASE WHEN page = 'Cancellation Confirmation' THEN 1 ELSE 0 END) AS churn,
           arg_max(page, (ts, page = 'Submit Upgrade')) FILTER (WHERE page IN ('Submit Upgrade', 'Submit Downgrade')) AS last_change,
           arg_max(level, (ts, encode(page), encode(level))) AS last_level
    FROM activity_log WHERE first_name IS NOT NULL GROUP BY user_id
),
before AS (
    SELECT user_id, CAST(churn AS INTEGER) AS churn,
           CAST(coalesce(last_change = 'Submit Downgrade', false) AS INTEGER) AS downgrade, last_change,
           CASE WHEN last_change = 'Submit Downgrade' THEN 'free' WHEN last_change = 'Submit Upgrade' THEN 'paid' ELSE last_level END AS end_level,
           CASE WHEN last_change = 'Submit Downgrade' THEN 'free' ELSE 'paid' END AS end_level_downgrade_only
    FROM before_pu
)
SELECT a.*, (b.user_id IS NULL OR a.churn <> b.churn OR a.downgrade <> b.downgrade
             OR a.last_change IS DISTINCT FROM b.last_change OR a.end_level IS DISTINCT FROM b.end_level
             OR a.end_level_downgrade_only <> b.end_level_downgrade_only) AS changed
FROM after a LEFT JOIN before b USING (user_id)
