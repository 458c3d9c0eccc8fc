-- Features with score >= 0.01 per run, ranked, with a running sum.
WITH kept AS (SELECT DISTINCT run_id, feature, score FROM importance_scores WHERE score >= 0.01)
SELECT run_id, feature, score,
       CAST(row_number() OVER (PARTITION BY run_id ORDER BY score DESC, encode(feature)) AS INTEGER) AS rank,
       sum(score) OVER (PARTITION BY run_id ORDER BY score DESC, encode(feature) ROWS UNBOUNDED PRECEDING) AS cumsum
FROM kept
