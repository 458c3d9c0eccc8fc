-- Rows arrived per UTC date beside the median of earlier dates with the same weekday.
WITH counts AS (SELECT CAST(received_at AS DATE) AS day, count(*) AS n FROM activity_log GROUP BY ALL),
days AS (
    SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM counts
),
filled AS (
    SELECT day, coalesce(n, 0) AS arrived, strftime(day, '%a') AS weekday, CAST(isodow(day) AS INTEGER) AS weekday_number
    FROM days LEFT JOIN counts USING (day)
),
typical AS (
    SELECT *, (SELECT CAST(median(e.arrived) AS DOUBLE) FROM filled e
               WHERE e.weekday_number = f.weekday_number AND e.day < f.day) AS typical_rows
    FROM filled f
)
SELECT day, arrived, weekday, weekday_number, typical_rows, arrived / nullif(typical_rows, 0) AS ratio FROM typical
