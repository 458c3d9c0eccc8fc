-- Confusion counts, accuracy and class-weighted precision, recall and F1 per run.
WITH c AS (
    SELECT run_id, count(*) AS n,
           count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp, count(*) FILTER (WHERE label <> 1 AND prediction = 1) AS fp,
           count(*) FILTER (WHERE label = 1 AND prediction <> 1) AS fn, count(*) FILTER (WHERE label <> 1 AND prediction <> 1) AS tn
    FROM model_scores GROUP BY run_id
),
r AS (
    SELECT *,
           CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p1, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r1,
           CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p0, CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS r0,
           (tp + fn) / n AS w1, (tn + fp) / n AS w0
    FROM c
),
m AS (
    SELECT run_id, n, tp, fp, fn, tn, (tp + tn) / n AS accuracy,
           w0 * p0 + w1 * p1 AS weighted_precision, w0 * r0 + w1 * r1 AS weighted_recall,
           w0 * CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END
         + w1 * CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS weighted_f1
    FROM r
)
SELECT * FROM m
