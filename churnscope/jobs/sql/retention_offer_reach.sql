-- Leavers among the highest-scoring 10%, 20% and so on of each run's users.
WITH placed AS (
    SELECT run_id, label, row_number() OVER (PARTITION BY run_id ORDER BY raw_score DESC, user_id) AS place,
           count(*) OVER (PARTITION BY run_id) AS n,
           count(*) FILTER (WHERE label = 1) OVER (PARTITION BY run_id) AS positives
    FROM model_scores
),
steps AS (SELECT CAST(10 * k AS INTEGER) AS percent FROM range(1, 11) t(k)),
reached AS (
    SELECT run_id, percent, n, positives, CAST(ceil(n * percent / 100.0) AS BIGINT) AS contacted,
           count(*) FILTER (WHERE label = 1 AND place <= ceil(n * percent / 100.0)) AS reached
    FROM placed CROSS JOIN steps GROUP BY ALL
)
SELECT run_id, target, percent, contacted, reached, reached / contacted AS precision,
       CASE WHEN positives > 0 THEN reached / positives END AS recall,
       CASE WHEN positives > 0 THEN (reached / contacted) / (positives / n) END AS lift
FROM reached JOIN model_runs USING (run_id)
