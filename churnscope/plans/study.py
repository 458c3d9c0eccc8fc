"""The churn and downgrade study, as resumable steps over a shared folder.

Steps: profile users from the clean log (with vocabulary and quartiles),
tune boosted trees per target, evaluate on test users, rank importances,
select features within the importance budget, and retune on the reduced
feature set. Each finished step is written once and reused by later jobs
and by a rerun after a stop.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.config import IMPORTANCE_BUDGET, MIN_IMPORTANCE, SPLIT_SEED, SPLIT_TRAIN, SPLIT_VALIDATION
from churnscope.operators import cleaning, features
from churnscope.operators.features import Quartiles, Vocabulary
from churnscope.plans import modeling, training
from churnscope.plans.store import StepStore
from churnscope.sources.tables import read_activity_log, table_path


# Raise this whenever a change to the code changes what a stored step holds.
STEPS_VERSION = 2


def settings() -> list:
    """All that the steps depend on besides the log."""
    return [STEPS_VERSION, modeling.SEED, modeling.GBT_GRID, modeling.FOLDS, SPLIT_SEED, SPLIT_TRAIN, SPLIT_VALIDATION,
            IMPORTANCE_BUDGET, MIN_IMPORTANCE]


@dataclass
class SavedModel:
    """A tuned model with the vocabulary and quartiles that it was trained with."""

    model: GBTClassificationModel
    slots: list[str]
    vocab: Vocabulary
    quartiles: Quartiles

    def score(self, profile: DataFrame) -> DataFrame:
        """user_id, raw_score, probability and prediction of each row of ``profile``.

        Devices and states that the model doesn't know give all-zero indicators.
        """
        wide = features.training_wide(profile.withColumn("churn", F.lit(0)), self.vocab, self.quartiles, "churn")
        scored = modeling.score(self.model, modeling.assemble(wide, self.slots), "gbt")
        return scored.select("user_id", "raw_score", "probability", "prediction")


@dataclass
class TunedModel:
    model: GBTClassificationModel
    slots: list[str]
    grid: list[dict]
    best: dict


class Study:
    """One study over one activity log snapshot."""

    def __init__(self, spark: SparkSession, data_dir: str, parallelism: int = 8):
        self.spark = spark
        self.data_dir = data_dir
        self.parallelism = parallelism
        self.store = StepStore.for_inputs(spark, [table_path(data_dir, "activity_log")], settings=settings())
        self._data: training.TrainingData | None = None

    # -- training data -------------------------------------------------
    def clean_log(self) -> DataFrame:
        return self.store.table("clean_log", lambda: cleaning.clean_log(read_activity_log(self.spark, self.data_dir)))

    def training_data(self) -> training.TrainingData:
        if self._data is not None:
            return self._data
        done = self.store.finished("profile")
        if done is None:
            attempt = self.store.new_attempt("profile")
            data = training.prepare(self.clean_log(), f"{attempt}/data")
            self.store.write_json(f"{attempt}/params.json", {
                "vocabulary": data.vocab.to_rows(), "quartiles": data.quartiles.to_rows()})
            self.store.mark_done(attempt)
            done = attempt
        profile = self.spark.read.parquet(f"{done}/data")
        params = self.store.read_json(f"{done}/params.json")
        self._data = training.TrainingData(
            profile, Vocabulary.from_rows(params["vocabulary"]), Quartiles.from_rows(params["quartiles"]))
        return self._data

    def labels(self) -> DataFrame:
        return self.store.table("labels", lambda: self.training_data().profile.select(
            "user_id", F.col("churn").cast("int").alias("churn"), F.col("downgrade").cast("int").alias("downgrade"),
            "last_change", "end_level", "end_level_downgrade_only"))

    def feature_table(self) -> DataFrame:
        return self.store.table("features", lambda: features.user_feature_table(self.training_data().profile))

    def assembled(self, target: str) -> DataFrame:
        """Vector rows of every user with split and fold, stored for repeated fits."""
        data = self.training_data()
        return self.store.table(f"rows_{target}", lambda: modeling.sized(
            modeling.assemble(data.wide(target), data.slots(target))))

    def train(self, target: str, slots: list[str] | None = None) -> DataFrame:
        return self._subset(target, "train", slots)

    def _subset(self, target: str, split: str, slots: list[str] | None) -> DataFrame:
        data = self.training_data()
        if slots is None:
            return self.assembled(target).where(F.col("split") == split)
        rows = modeling.assemble(data.wide(target).where(F.col("split") == split), slots)
        return rows

    def split_rows(self, target: str, split: str, slots: list[str] | None = None) -> DataFrame:
        return self._subset(target, split, slots)

    # -- comparison of model families ----------------------------------
    def families(self, target: str) -> dict[str, tuple[object, list[float | None]]]:
        """Each family's model, fitted on all training users, and its PR AUC in each fold.

        Models and fold results are kept, so a later call loads them.
        """
        out = {}
        for algorithm in modeling.ALGORITHMS:
            step = f"family_{target}_{algorithm}"
            done = self.store.finished(step)
            if done is None:
                train = self.train(target)
                folds = modeling.cross_validate(train, [(algorithm, None, None)], parallelism=self.parallelism)[0]
                model = modeling.fit(algorithm, train)
                done = self.store.new_attempt(step)
                constant = model if isinstance(model, float) else None
                if constant is None:
                    model.write().save(f"{done}/model")
                self.store.write_json(f"{done}/meta.json", {"fold_pr_auc": folds.fold_pr_auc, "constant": constant})
                self.store.mark_done(done)
            meta = self.store.read_json(f"{done}/meta.json")
            model = meta["constant"]
            if model is None:
                model = modeling.MODEL_CLASSES[algorithm].load(f"{done}/model")
            out[algorithm] = model, meta["fold_pr_auc"]
        return out

    # -- tuning --------------------------------------------------------
    def tuned(self, target: str, reduced: bool = False) -> TunedModel:
        step = f"tuned_{target}{'_reduced' if reduced else ''}"
        done = self.store.finished(step)
        if done is None:
            slots = self.selected_features(target) if reduced else self.training_data().slots(target)
            train = self.split_rows(target, "train", slots if reduced else None)
            if reduced:
                train = modeling.sized(train).persist()
            result = modeling.tune_gbt(train, slots, parallelism=self.parallelism)
            if reduced:
                train.unpersist()
            attempt = self.store.new_attempt(step)
            result.model.write().save(f"{attempt}/model")
            self.store.write_json(f"{attempt}/meta.json", {
                "slots": slots,
                "grid": [{"max_depth": r.max_depth, "max_bins": r.max_bins, "fold_pr_auc": r.fold_pr_auc,
                          "avg_pr_auc": r.avg_pr_auc} for r in result.grid],
                "best": {"max_depth": result.best.max_depth, "max_bins": result.best.max_bins},
                "vocabulary": self.training_data().vocab.to_rows(),
                "quartiles": self.training_data().quartiles.to_rows(),
            })
            self.store.mark_done(attempt)
            done = attempt
        meta = self.store.read_json(f"{done}/meta.json")
        model = GBTClassificationModel.load(f"{done}/model")
        return TunedModel(model, meta["slots"], meta["grid"], meta["best"])

    def model_path(self, target: str, reduced: bool = False) -> str:
        self.tuned(target, reduced)
        return self.store.finished(f"tuned_{target}{'_reduced' if reduced else ''}")

    def saved_model(self, target: str, path: str | None = None) -> SavedModel:
        """The model saved at ``path``, or this study's tuned one."""
        path = path or self.model_path(target)
        meta = self.store.read_json(f"{path}/meta.json")
        return SavedModel(GBTClassificationModel.load(f"{path}/model"), meta["slots"],
                          Vocabulary.from_rows(meta["vocabulary"]), Quartiles.from_rows(meta["quartiles"]))

    def importances(self, target: str) -> list[tuple[str, float]]:
        t = self.tuned(target)
        return modeling.importances(t.model, t.slots)

    def selected_features(self, target: str, budget: float = IMPORTANCE_BUDGET,
                          min_score: float = MIN_IMPORTANCE) -> list[str]:
        """Top features whose running importance stays within the budget, at least one."""
        ranked = sorted(((n, s) for n, s in self.importances(target) if s >= min_score),
                        key=lambda p: (-p[1], p[0].encode()))
        chosen, running = [], 0.0
        for name, s in ranked:
            running += s
            if running > budget:
                break
            chosen.append(name)
        if not chosen and ranked:
            chosen = [ranked[0][0]]
        slots = self.training_data().slots(target)
        return [s for s in slots if s in set(chosen)]

    # -- evaluation ----------------------------------------------------
    def test_scores(self, target: str, reduced: bool = False) -> DataFrame:
        t = self.tuned(target, reduced)
        rows = self.split_rows(target, "test", t.slots if reduced else None)
        return modeling.score(t.model, rows, "gbt")

    # -- calibration ---------------------------------------------------
    def calibrated(self, target: str) -> DataFrame:
        """Validation and test users with the tuned model's score and a calibrated ``probability``.

        The probability is the isotonic regression of the label on the score over
        validation users; between two of their scores it is interpolated. It is null
        without validation users. The regression and its error on test users
        (:meth:`calibration_error`) are kept with the study.
        """
        model = self.tuned(target).model
        scored = [modeling.score(model, self.split_rows(target, split), "gbt").withColumn("split", F.lit(split))
                  for split in ("validation", "test")]
        rows = self.store.table(f"scores_{target}", lambda: scored[0].unionByName(scored[1]).drop("probability"))
        known = rows.filter(F.col("split") == "validation")
        # One point for each distinct score, so that equal scores share a probability.
        points = known.groupBy("raw_score").agg(F.avg("label").alias("label"), F.count(F.lit(1)).cast("double").alias("users"))
        step = f"calibration_{target}"
        done = self.store.finished(step)
        if done is None:
            if points.isEmpty():
                return rows.withColumn("probability", F.lit(None).cast("double"))
            done = self.store.new_attempt(step)
            fitted = IsotonicRegression(featuresCol="raw_score", labelCol="label", weightCol="users").fit(points)
            fitted.write().save(f"{done}/model")
            calibration_error(_calibrated(fitted, rows)).write.parquet(f"{done}/error")
            self.store.mark_done(done)
        return _calibrated(IsotonicRegressionModel.load(f"{done}/model"), rows)

    def calibration_error(self, target: str) -> DataFrame:
        """Error of the calibrated probabilities on test users (see :func:`calibration_error`)."""
        self.calibrated(target)
        return self.spark.read.parquet(f"{self.store.finished(f'calibration_{target}')}/error")


def _calibrated(model: IsotonicRegressionModel, rows: DataFrame) -> DataFrame:
    # Rounding may carry an interpolated value just past its ends.
    return model.setPredictionCol("probability").transform(rows.drop("probability")).withColumn(
        "probability", F.least(F.greatest("probability", F.lit(0.0)), F.lit(1.0)))


def calibration_error(rows: DataFrame) -> DataFrame:
    """One row on the test users: ``users``, ``calibration_error`` and ``squared_error`` of their probabilities.

    Users are binned by tenths of probability. The calibration error is the mean
    gap between a bin's probability and its share of positives, weighted by users.
    """
    tenth = F.least(F.floor(F.col("probability") * 10), F.lit(9))
    bins = rows.filter(F.col("split") == "test").groupBy(tenth.alias("tenth")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("probability") - F.col("label")).alias("gap"),
        F.sum((F.col("probability") - F.col("label")) ** 2).alias("squared"))
    return bins.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("users"), F.try_divide(F.sum(F.abs("gap")), F.sum("n")).alias("calibration_error"),
                    F.try_divide(F.sum("squared"), F.sum("n")).alias("squared_error"))
