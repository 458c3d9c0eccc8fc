"""Training data: the per-user profile, its vocabularies and scaling.

``prepare`` reads the clean log once, aggregates it to one profile row per
user and writes that table to the shared work folder; vocabularies and
quartiles are then read from the small per-user table, never from events.
The written profile cuts the lineage, so every later fit, fold and score
starts from it, and a lost executor recomputes nothing upstream.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.operators import features
from churnscope.operators.features import Quartiles, Vocabulary
from churnscope.operators.splits import fold_of, user_split
from churnscope.storage import write_table


@dataclass
class TrainingData:
    """Per-user profile with the vocabulary and quartiles fitted on it."""

    profile: DataFrame
    vocab: Vocabulary
    saved_quartiles: Quartiles | None = None

    @cached_property
    def quartiles(self) -> Quartiles:
        """Quartiles of the numeric features, computed when first needed."""
        return self.saved_quartiles or features.fit_quartiles(features.user_feature_table(self.profile))

    def slots(self, target: str) -> list[str]:
        return features.feature_slots(self.vocab, target)

    def wide(self, target: str) -> DataFrame:
        """user_id, one column per slot, label, split and fold."""
        wide = features.training_wide(self.profile, self.vocab, self.quartiles, target)
        split = user_split(self.profile.select("user_id")).select("user_id", "split")
        return wide.join(split, "user_id").withColumn("fold", fold_of(F.col("user_id")))

    def long(self, target: str) -> DataFrame:
        """Long form (user_id, feature, value, label)."""
        wide = features.training_wide(self.profile, self.vocab, self.quartiles, target)
        return features.to_long(wide, self.slots(target))


def vocabulary_from_profile(profile: DataFrame) -> Vocabulary:
    """Vocabularies from the per-user sets of device versions and states, in one job."""
    values = profile.select(F.explode("os_versions").alias("value"), F.lit("os").alias("kind")).unionByName(
        profile.select(F.explode("states").alias("value"), F.lit("state").alias("kind"))).distinct()
    prefix = F.when(F.col("kind") == "os", F.lit("os_")).otherwise(F.lit("state_"))
    named = values.select("kind", "value", F.concat(prefix, F.regexp_replace(
        F.lower("value"), "[^a-z0-9]+", "_")).alias("name"))
    return Vocabulary.from_rows([(r["kind"], r["value"], r["name"]) for r in named.collect()])


def prepare(clean: DataFrame, path: str | None = None) -> TrainingData:
    """Profile every user of ``clean`` (written to ``path`` when given) and fit the vocabulary."""
    profile = features.user_profile(clean)
    if path is not None:
        profile = write_table(profile, path)
    else:
        profile = profile.persist()
    vocab = vocabulary_from_profile(profile)
    return TrainingData(profile, vocab)


def naive_bayes_parameters(long_train: DataFrame, features_list: list[str]) -> DataFrame:
    """Multinomial naive Bayes with smoothing 1, in closed form over the long training rows.

    For class c: log_prior = ln((n_c + 1) / (n + 2)); for feature f:
    log_theta = ln((S_cf + 1) / (S_c + F)), where S_cf sums f's values over
    users of class c, S_c sums S_cf over features and F is the number of
    features. Both classes appear even when one is absent from training.
    """
    spark = long_train.sparkSession
    n_features = len(features_list)
    users = long_train.select("user_id", "label").distinct()
    class_counts = users.groupBy("label").agg(F.count(F.lit(1)).alias("n_c"))
    sums = long_train.groupBy("label", "feature").agg(F.sum("value").alias("s_cf"))
    grid = spark.createDataFrame([(float(c), f) for c in (0, 1) for f in features_list], "label double, feature string")
    per_cell = grid.join(sums, ["label", "feature"], "left").fillna(0.0, subset=["s_cf"])
    totals = per_cell.groupBy("label").agg(F.sum("s_cf").alias("s_c"))
    joined = (
        per_cell.join(totals, "label")
        .join(class_counts, "label", "left").fillna(0, subset=["n_c"])
        # Each feature has one row per class, so n is the sum over its two rows.
        .withColumn("n", F.sum("n_c").over(Window.partitionBy("feature")))
    )
    return joined.select(
        "label", "feature",
        F.log((F.col("n_c") + 1.0) / (F.col("n") + 2.0)).alias("log_prior"),
        F.log((F.col("s_cf") + 1.0) / (F.col("s_c") + F.lit(float(n_features)))).alias("log_theta"),
    )
