-- Best run per target, split and algorithm by PR AUC over raw scores.
WITH scored AS (SELECT run_id, label, raw_score AS s FROM model_scores),
pts AS (
    SELECT run_id, s, sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS pos, sum(CASE WHEN label = 1 THEN 0 ELSE 1 END) AS neg
    FROM scored GROUP BY run_id, s
),
cum AS (
    SELECT run_id, s,
           sum(pos) OVER (PARTITION BY run_id ORDER BY s DESC ROWS UNBOUNDED PRECEDING) AS tp,
           sum(neg) OVER (PARTITION BY run_id ORDER BY s DESC ROWS UNBOUNDED PRECEDING) AS fp,
           sum(pos) OVER (PARTITION BY run_id) AS p, sum(neg) OVER (PARTITION BY run_id) AS n
    FROM pts
),
pt AS (
    SELECT run_id, s, p, n, tp / p AS tpr, fp / n AS fpr, tp / (tp + fp) AS prec FROM cum
),
steps AS (
    SELECT *, coalesce(lag(tpr) OVER w, 0) AS tpr0, coalesce(lag(fpr) OVER w, 0) AS fpr0, coalesce(lag(prec) OVER w, prec) AS prec0
    FROM pt WINDOW w AS (PARTITION BY run_id ORDER BY s DESC)
),
areas AS (
    SELECT run_id, any_value(p) AS p, any_value(n) AS n,
           sum((fpr - fpr0) * (tpr + tpr0) / 2) AS roc, sum((tpr - tpr0) * (prec + prec0) / 2) AS pr
    FROM steps GROUP BY run_id
),
c AS (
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
),
per_run AS (
    SELECT x.*, CASE WHEN a.p > 0 THEN a.pr END AS pr_auc_score, CASE WHEN a.p > 0 AND a.n > 0 THEN a.roc END AS roc_auc_score,
           m.weighted_f1
    FROM model_runs x JOIN areas a USING (run_id) JOIN m USING (run_id)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY target, split, algorithm
               ORDER BY pr_auc_score DESC NULLS LAST, roc_auc_score DESC NULLS LAST, run_id) AS rk,
           count(*) OVER (PARTITION BY target, split, algorithm) AS runs
    FROM per_run
)
SELECT target, split, algorithm, runs, run_id AS best_run_id, max_depth, max_bins, feature_count,
       pr_auc_score, roc_auc_score, weighted_f1
FROM ranked WHERE rk = 1
