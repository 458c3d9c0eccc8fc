-- Precision-recall area per run from raw scores and from hard predictions.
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
raw AS (SELECT * FROM areas),
hard AS (
    SELECT * FROM (WITH scored AS (SELECT run_id, label, prediction AS s FROM model_scores), pts AS (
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
) SELECT * FROM areas)
)
SELECT r.run_id, CAST(r.p + r.n AS BIGINT) AS n_users, CAST(r.p AS BIGINT) AS n_positive,
       CASE WHEN r.p > 0 THEN r.pr END AS pr_auc_score,
       CASE WHEN h.p > 0 THEN h.pr END AS pr_auc_hard
FROM raw r JOIN hard h USING (run_id)
