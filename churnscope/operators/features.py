"""Per-user features and the churn and downgrade training sets.

Everything per user is one ``groupBy(user_id)`` over the clean log:
listening hours, social and rating counts, tenure, gender, the device and
state of the latest event, the sets of devices and states seen, and the
labels. Spark combines these aggregates map-side, so the aggregation
shuffle carries at most one partial row per user and map task.

Category vocabularies (device versions, states) are the only values that
reach the Spark driver, besides a few counts per feature for its quartiles.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.config import (
    MS_PER_DAY,
    NUMERIC_FEATURES,
    PAGE_PLAY,
    SECONDS_PER_HOUR,
    SOCIAL_PAGES,
)
from churnscope.functions import devices, locations
from churnscope.functions.names import feature_name
from churnscope.operators.labels import finish_labels, label_aggregates

TARGETS = ("churn", "downgrade")


def listening_hours_expr() -> Column:
    """Sum of song length in hours over plays with a length; 0 when none."""
    play = (F.col("page") == PAGE_PLAY) & F.col("length").isNotNull()
    return F.coalesce(F.sum(F.when(play, F.col("length") / SECONDS_PER_HOUR)), F.lit(0.0))


def tenure_days_expr() -> Column:
    """(latest ts - earliest registration) in fractional days."""
    return (F.max("ts") - F.min("registration")) / F.lit(float(MS_PER_DAY))


def _with_device_and_state(clean: DataFrame) -> DataFrame:
    return clean.withColumns({
        "os_version": devices.os_version(F.col("user_agent")),
        "state": locations.state_second_part(F.col("location")),
    })


def user_profile(clean: DataFrame) -> DataFrame:
    """One wide row per user with every feature input and both labels.

    Columns: user_id, the six numeric features, gender, os_version and state
    of the latest event, os_versions and states (sets seen), churn,
    downgrade, last_change, end_level, end_level_downgrade_only.

    Sets and latest texts have Spark sort their input. So events are first added
    up by user and the texts that matter, which a hash aggregate does.
    """
    parts = clean.groupBy("user_id", "page", "level", "gender", "user_agent", "location").agg(
        listening_hours_expr().alias("hours"), F.count(F.lit(1)).alias("events"),
        F.max("ts").alias("ts"), F.min("registration").alias("registration"),
    )
    counts = [
        F.sum(F.when(F.col("page") == page, F.col("events")).otherwise(0)).alias(name) for page, name in SOCIAL_PAGES
    ]
    per_user = _with_device_and_state(parts).groupBy("user_id").agg(
        F.sum("hours").alias("listening_hours"),
        *counts,
        tenure_days_expr().alias("tenure_days"),
        F.max((F.col("gender") == "M").cast("int")).alias("_any_m"),
        F.max((F.col("gender") == "F").cast("int")).alias("_any_f"),
        F.max_by("os_version", F.struct("ts", "os_version")).alias("os_version"),
        F.max_by("state", F.struct("ts", "state")).alias("state"),
        F.collect_set("os_version").alias("os_versions"),
        F.collect_set("state").alias("states"),
        *label_aggregates(),
    )
    gender = F.when(F.col("_any_m") == 1, F.lit(1)).when(F.col("_any_f") == 1, F.lit(0))
    return finish_labels(per_user.withColumn("gender", gender)).drop("_any_m", "_any_f")


def user_feature_table(profile: DataFrame) -> DataFrame:
    """The reported feature table: numeric features, gender, os_version, state, end_level."""
    return profile.select(
        "user_id",
        *NUMERIC_FEATURES,
        F.col("gender").cast("int").alias("gender"),
        "os_version",
        "state",
        (F.col("end_level") == "free").cast("int").alias("end_level"),
    ).withColumn("end_level", F.coalesce("end_level", F.lit(0)))


@dataclass
class Vocabulary:
    """Ordered one-hot vocabularies: (value, feature name) pairs, sorted by name."""

    os: list[tuple[str, str]] = field(default_factory=list)
    state: list[tuple[str, str]] = field(default_factory=list)

    def names(self) -> list[str]:
        """Feature names in slot order; values that share a name are one feature."""
        return [n for _, n, _ in self.features()]

    def features(self) -> list[tuple[str, str, list[str]]]:
        """For each feature, the profile column to look in, its name and its values."""
        values: dict[tuple[str, str], list[str]] = {}
        for column, pairs in (("os_versions", self.os), ("states", self.state)):
            for value, name in pairs:
                values.setdefault((column, name), []).append(value)
        return [(column, name, found) for (column, name), found in values.items()]

    def to_rows(self) -> list[tuple[str, str, str]]:
        return [("os", v, n) for v, n in self.os] + [("state", v, n) for v, n in self.state]

    @classmethod
    def from_rows(cls, rows) -> "Vocabulary":
        vocab = cls()
        for kind, value, name in rows:
            (vocab.os if kind == "os" else vocab.state).append((value, name))
        vocab.os.sort(key=lambda p: p[1].encode())
        vocab.state.sort(key=lambda p: p[1].encode())
        return vocab


def one_hot_columns(profile: DataFrame, vocab: Vocabulary) -> list[Column]:
    """0/1 indicator columns over the vocabulary from the per-user sets seen.

    Values outside the vocabulary give all zeros; no new column appears.
    """
    return [_has_any(column, values).alias(name) for column, name, values in vocab.features()]


def _has_any(column: str, values: list[str]) -> Column:
    """1 if the user's set holds one of the values, else 0."""
    return F.coalesce(F.arrays_overlap(column, F.array(*[F.lit(v) for v in values])).cast("int"), F.lit(0))


def categorical_one_hot(profile: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Long form: one row per user and vocabulary entry with a 0/1 value."""
    entries = [
        F.struct(F.lit(name).alias("feature"), _has_any(column, values).alias("value"))
        for column, name, values in vocab.features()
    ]
    if not entries:
        return profile.select("user_id", F.lit(None).cast("string").alias("feature"),
                              F.lit(None).cast("int").alias("value")).limit(0)
    return profile.select("user_id", F.explode(F.array(*entries)).alias("e")).select(
        "user_id", "e.feature", F.coalesce("e.value", F.lit(0)).alias("value")
    )


def feature_slots(vocab: Vocabulary, target: str) -> list[str]:
    """Training-set feature names in slot order for ``target``."""
    names = NUMERIC_FEATURES + ["gender"] + vocab.names()
    if target == "churn":
        names.append("end_level")
    return names


@dataclass
class Quartiles:
    """Discrete q25 and q75 of each numeric feature over the fitting users."""

    q25: dict[str, float]
    q75: dict[str, float]

    def to_rows(self) -> list[tuple[str, float, float]]:
        return [(c, self.q25[c], self.q75[c]) for c in NUMERIC_FEATURES]

    @classmethod
    def from_rows(cls, rows) -> "Quartiles":
        return cls({c: a for c, a, _ in rows}, {c: b for c, _, b in rows})


def fit_quartiles(features: DataFrame) -> Quartiles:
    """Discrete quartiles: the smallest v with at least 25% (75%) of users at or below it."""
    found = discrete_quantiles(features, NUMERIC_FEATURES, (0.25, 0.75))
    return Quartiles({c: found[c, 0.25] for c in NUMERIC_FEATURES}, {c: found[c, 0.75] for c in NUMERIC_FEATURES})


def discrete_quantiles(
    rows: DataFrame, columns: Sequence[str], shares: Sequence[float], bins: int = 1024
) -> dict[tuple[str, float], float | None]:
    """For each column and share, the smallest value with at least that share of values at or below it.

    Exact at any size: each pass counts values in ``bins`` equal bins between
    the bounds known so far, and the next one looks only into the bin that
    holds the quantile, until one value is left. Only bin counts leave the
    tasks. ``rows`` is read a few times. Null where a column has no values.
    """
    values = {c: F.col(c).cast("double") for c in columns}
    first = rows.agg(*[f(values[c]).alias(f"{k}_{i}") for i, c in enumerate(columns)
                       for k, f in (("n", F.count), ("low", F.min), ("high", F.max))]).first()
    found: dict[tuple[str, float], float | None] = {}
    # For each quantile still looked for: lowest and highest value it can have, and its rank between them.
    wanted = {}
    for i, c in enumerate(columns):
        for share in shares:
            found[c, share] = None
            if first[f"n_{i}"]:
                rank = max(1, ceil(round(share * first[f"n_{i}"], 6)))
                wanted[c, share] = (first[f"low_{i}"], first[f"high_{i}"], rank)
    while wanted:
        keys = list(wanted)
        cells = []
        for i, (c, share) in enumerate(keys):
            low, high, _ = wanted[c, share]
            width = (high - low) or 1.0
            bin_ = F.least(F.floor((values[c] - low) / width * bins), F.lit(bins - 1))
            inside = (values[c] >= low) & (values[c] <= high)
            cells.append(F.when(inside, F.struct(F.lit(i).alias("key"), bin_.alias("bin"), values[c].alias("v"))))
        counted = rows.select(F.explode(F.array(*cells)).alias("cell")).where("cell is not null").groupBy(
            "cell.key", "cell.bin").agg(F.count(F.lit(1)).alias("n"), F.min("cell.v").alias("low"), F.max("cell.v").alias("high"))
        bins_of = defaultdict(list)
        for r in counted.collect():
            bins_of[keys[r["key"]]].append((r["bin"], r["n"], r["low"], r["high"]))
        for key in keys:
            rank = wanted.pop(key)[2]
            for _, n, low, high in sorted(bins_of[key]):
                if n >= rank:
                    break
                rank -= n
            if low == high:
                found[key] = low
            else:
                wanted[key] = (low, high, rank)
    return found


def robust_scale_columns(q: Quartiles) -> list[Column]:
    """x / (q75 - q25) without centring; 0 when the interquartile range is 0."""
    cols = []
    for c in NUMERIC_FEATURES:
        lo, hi = q.q25.get(c), q.q75.get(c)
        iqr = None if lo is None or hi is None else hi - lo
        x = F.col(c).cast("double")
        cols.append((x / F.lit(iqr) if iqr else F.lit(0.0) * x).alias(c))
    return cols


def robust_scaled_features(features: DataFrame, q: Quartiles) -> DataFrame:
    return features.select("user_id", *robust_scale_columns(q))


def training_wide(profile: DataFrame, vocab: Vocabulary, q: Quartiles, target: str) -> DataFrame:
    """One wide row per user: user_id, every feature in slot order, and label."""
    # A missing numeric (no registration at all) enters the vector as 0, like in the long form.
    cols = [F.coalesce(c, F.lit(0.0)).alias(n) for c, n in zip(robust_scale_columns(q), NUMERIC_FEATURES)]
    cols.append(F.coalesce(F.col("gender").cast("double"), F.lit(0.0)).alias("gender"))
    cols += [c.cast("double") for c in one_hot_columns(profile, vocab)]
    if target == "churn":
        cols.append(F.coalesce((F.col("end_level") == "free").cast("double"), F.lit(0.0)).alias("end_level"))
    label = F.col(target).cast("double").alias("label")
    return profile.select("user_id", *cols, label)


def to_long(wide: DataFrame, names: list[str]) -> DataFrame:
    """Wide training rows to long form (user_id, feature, value, label)."""
    entries = [F.struct(F.lit(n).alias("feature"), F.col(n).cast("double").alias("value")) for n in names]
    return wide.select("user_id", "label", F.explode(F.array(*entries)).alias("e")).select(
        "user_id", "e.feature", F.coalesce("e.value", F.lit(0.0)).alias("value"), "label"
    )


def page_count_pivot(clean: DataFrame) -> DataFrame:
    """Events per user and page for every pair, zero-filled.

    The distinct pages are one row that every task gets; each user's counts
    come from one grouped count and are laid over that list.
    """
    visits = clean.where(F.col("page").isNotNull())
    pages = visits.select("page").distinct().agg(F.array_sort(F.collect_list("page")).alias("pages"))
    per_user = (
        visits.groupBy("user_id", "page").count()
        .groupBy("user_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("page", "count"))).alias("counts"))
    )
    return per_user.crossJoin(F.broadcast(pages)).select(
        "user_id", F.explode("pages").alias("page"), "counts"
    ).select(
        "user_id", "page",
        F.coalesce(F.element_at("counts", F.col("page")), F.lit(0)).cast("bigint").alias("events"),
    )


def session_listening_hours(clean: DataFrame) -> DataFrame:
    """Plays and listening hours per (user_id, session_id) with at least one timed play."""
    plays = clean.filter((F.col("page") == PAGE_PLAY) & F.col("length").isNotNull())
    return plays.groupBy("user_id", "session_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.sum(F.col("length") / SECONDS_PER_HOUR).alias("hours"),
    )
