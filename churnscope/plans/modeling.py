"""Model fitting, cross-validation, tuning and evaluation with MLlib.

Training rows are one wide row per user (see ``plans.training``), packed
into a ``features`` vector by ``VectorAssembler`` in slot order; the label
and the user key are never features. Splits and folds come from hashes of
the user key, so they do not move when partitioning or row order changes.

Cross-validation is written out rather than delegated to ``CrossValidator``
because a fold without a positive user must give a null PR area that is
left out of the mean (the evaluator would return NaN). Fits of a grid run
in a small thread pool: each fit is its own set of Spark jobs, and the
scheduler interleaves them across the cluster.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LinearSVC,
    LinearSVCModel,
    LogisticRegression,
    LogisticRegressionModel,
    NaiveBayes,
    NaiveBayesModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.operators.metrics import curve_areas

SEED = 139
ALGORITHMS = ["logistic_regression", "gbt", "linear_svm", "random_forest", "naive_bayes"]
MODEL_CLASSES = {
    "logistic_regression": LogisticRegressionModel,
    "gbt": GBTClassificationModel,
    "linear_svm": LinearSVCModel,
    "random_forest": RandomForestClassificationModel,
    "naive_bayes": NaiveBayesModel,
}
GBT_GRID = [(4, 16), (4, 32), (5, 16), (5, 32)]
FOLDS = 3


def make_estimator(algorithm: str, max_depth: int | None = None, max_bins: int | None = None):
    """The analysis's settings for each classifier family."""
    if algorithm == "logistic_regression":
        return LogisticRegression(maxIter=100, regParam=0.0, fitIntercept=True)
    if algorithm == "gbt":
        return GBTClassifier(maxIter=20, stepSize=0.1, maxDepth=max_depth or 5, maxBins=max_bins or 32, seed=SEED)
    if algorithm == "linear_svm":
        return LinearSVC(maxIter=100, regParam=0.0)
    if algorithm == "random_forest":
        return RandomForestClassifier(numTrees=20, maxDepth=max_depth or 5, maxBins=max_bins or 32, seed=SEED)
    if algorithm == "naive_bayes":
        return NaiveBayes(smoothing=1.0, modelType="multinomial")
    raise ValueError(f"unknown algorithm {algorithm}")


def fit(algorithm: str, train: DataFrame, max_depth: int | None = None, max_bins: int | None = None):
    """A fitted model, or the label itself where ``train`` holds only one: nothing can be learned from that."""
    low, high = train.agg(F.min("label"), F.max("label")).first()
    if low == high:
        return float(low or 0)
    return make_estimator(algorithm, max_depth, max_bins).fit(train)


def assemble(wide: DataFrame, slots: list[str]) -> DataFrame:
    """user_id, features (slot order), label, plus split and fold when present."""
    if "label" in slots or "user_id" in slots:
        raise ValueError("the label and the user key are never features")
    keep = [c for c in ("split", "fold") if c in wide.columns]
    assembler = VectorAssembler(inputCols=slots, outputCol="features", handleInvalid="error")
    return assembler.transform(wide).select("user_id", "features", "label", *keep)


def sized(rows: DataFrame, rows_per_partition: int = 500_000) -> DataFrame:
    """Repartition training rows to about ``rows_per_partition`` users per partition.

    Every boosting iteration runs one task per partition, so a small user
    table fits fastest in few partitions and a large one still spreads
    over the cluster. The row count is one cheap job over per-user rows.
    """
    n = rows.count()
    return rows.repartition(max(1, -(-n // rows_per_partition)))


def score(model, rows: DataFrame, algorithm: str) -> DataFrame:
    """user_id, label, raw_score, probability (null for SVM) and prediction.

    raw_score is the positive-class margin; for naive Bayes it is the log
    odds, so that larger always means more likely positive. A ``model`` that is
    a bare label gives every user that label.
    """
    if isinstance(model, float):
        return rows.select("user_id", "label", *[F.lit(model).alias(c) for c in ("raw_score", "probability", "prediction")])
    out = model.transform(rows)
    raw = vector_to_array("rawPrediction")
    raw_score = raw[1] - raw[0] if algorithm == "naive_bayes" else raw[1]
    prob = vector_to_array("probability")[1] if "probability" in out.columns else F.lit(None).cast("double")
    return out.select("user_id", "label", raw_score.alias("raw_score"), prob.alias("probability"),
                      F.col("prediction").cast("double").alias("prediction"))


def _pr_auc_of(scored: DataFrame) -> float | None:
    row = curve_areas(scored.withColumn("_g", F.lit(1)), ["_g"], "label", "raw_score").collect()
    return row[0]["pr_auc"] if row else None


@dataclass
class CvResult:
    algorithm: str
    max_depth: int | None
    max_bins: int | None
    fold_pr_auc: list[float | None]

    @property
    def avg_pr_auc(self) -> float | None:
        vals = [v for v in self.fold_pr_auc if v is not None]
        return sum(vals) / len(vals) if vals else None


def cross_validate(train: DataFrame, candidates: list[tuple[str, int | None, int | None]],
                   folds: int = FOLDS, parallelism: int = 8) -> list[CvResult]:
    """PR AUC on raw scores of each held-out fold, for each candidate setting.

    ``train`` has a ``fold`` column in 0..folds-1. Every fold model is fitted
    on the other folds only.
    """
    tasks = [(c, k) for c in candidates for k in range(folds)]

    def run(task):
        (algo, depth, bins), k = task
        model = fit(algo, train.where(F.col("fold") != k), depth, bins)
        return _pr_auc_of(score(model, train.where(F.col("fold") == k), algo))

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = list(pool.map(run, tasks))
    out = []
    for i, (algo, depth, bins) in enumerate(candidates):
        out.append(CvResult(algo, depth, bins, results[i * folds:(i + 1) * folds]))
    return out


def best_of(results: list[CvResult]) -> CvResult:
    """Highest mean PR AUC; ties to smaller depth, then fewer bins."""
    def key(r: CvResult):
        avg = r.avg_pr_auc
        return (avg is None, -(avg or 0.0), r.max_depth or 0, r.max_bins or 0)

    return sorted(results, key=key)[0]


@dataclass
class Tuned:
    """A tuned model refitted on all training users, with its grid results."""

    model: object
    algorithm: str
    slots: list[str]
    grid: list[CvResult]
    best: CvResult


def tune_gbt(train: DataFrame, slots: list[str], grid=GBT_GRID, parallelism: int = 8) -> Tuned:
    """Cross-validated grid over depth and bins; the best refitted on all of ``train``."""
    results = cross_validate(train, [("gbt", d, b) for d, b in grid], parallelism=parallelism)
    best = best_of(results)
    model = make_estimator("gbt", best.max_depth, best.max_bins).fit(train)
    return Tuned(model, "gbt", slots, results, best)


def importances(model, slots: list[str]) -> list[tuple[str, float]]:
    """(feature, importance) per slot, named from the recorded slot list."""
    vec = model.featureImportances.toArray()
    if len(vec) != len(slots):
        raise ValueError("model and slot list disagree on the number of features")
    return [(name, float(v)) for name, v in zip(slots, vec)]
