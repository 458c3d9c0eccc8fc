-- Features per run whose running importance stays within 75%, at least one.
WITH kept AS (SELECT DISTINCT run_id, feature, score FROM importance_scores WHERE score >= 0.01),
ranked AS (
    SELECT run_id, feature,
           CAST(row_number() OVER (PARTITION BY run_id ORDER BY score DESC, encode(feature)) AS INTEGER) AS rank,
           sum(score) OVER (PARTITION BY run_id ORDER BY score DESC, encode(feature) ROWS UNBOUNDED PRECEDING) AS cumsum
    FROM kept
)
SELECT run_id, feature, rank FROM ranked WHERE cumsum <= 0.75 OR rank = 1
