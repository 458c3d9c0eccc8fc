"""Song play reports: plays per title, top titles and distributions.

Titles compare exactly (case and white space matter) and the artist is
ignored, so one title by several artists is one entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.config import PAGE_PLAY
from churnscope.operators.box import box_summary
from churnscope.operators.history import latest_before


def plays(clean: DataFrame) -> DataFrame:
    return clean.filter(F.col("page") == PAGE_PLAY)


def song_play_counts(clean: DataFrame) -> DataFrame:
    """Plays per non-null title and each title's share of titled plays."""
    per_song = plays(clean).where(F.col("song").isNotNull()).groupBy("song").agg(
        F.count(F.lit(1)).alias("plays")
    )
    return with_share(per_song, "plays")


def with_share(counts: DataFrame, column: str) -> DataFrame:
    """Add ``share`` = count / total, the total being one row joined back by broadcast.

    A window over the whole table would move every row into one task; the
    one-row total is a broadcast of proven size.
    """
    total = counts.agg(F.sum(column).alias("_total")).withColumn("_k", F.lit(1))
    return counts.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k").select(
        *[c for c in counts.columns], (F.col(column) / F.col("_total")).alias("share")
    )


def top_songs(clean: DataFrame, k: int = 750) -> DataFrame:
    """The ``k`` titles with most plays, ties by title in byte order, ranked 1..k.

    ``orderBy(...).limit(k)`` plans as a TakeOrderedAndProject: each task
    keeps its own top k and only those reach the final merge.
    """
    per_song = plays(clean).where(F.col("song").isNotNull()).groupBy("song").agg(
        F.count(F.lit(1)).alias("plays")
    )
    top = per_song.orderBy(F.desc("plays"), F.asc("song")).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("plays"), F.asc("song"))).cast("int").alias("rank"),
        "song", "plays",
    )


def song_play_distribution(clean: DataFrame) -> DataFrame:
    """Box summary of plays per title, with total plays."""
    per_song = plays(clean).where(F.col("song").isNotNull()).groupBy("song").agg(
        F.count(F.lit(1)).alias("plays")
    )
    box = box_summary(per_song, "plays", with_mean=True)
    return box.select(
        "n", "min", "q1", "median", "q3", "max", "whisker_low", "whisker_high", "n_outliers",
        F.round(F.col("mean") * F.col("n")).cast("bigint").alias("total_plays"),
    )


def song_length_distribution(clean: DataFrame) -> DataFrame:
    """Box summary of song length over every play with a length, with the mean."""
    lengths = plays(clean).where(F.col("length").isNotNull()).select("length")
    return box_summary(lengths, "length", with_mean=True)


def approx_song_length_quantiles(clean: DataFrame, probabilities=(0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99),
                                 accuracy: int = 10_000) -> DataFrame:
    """Song-length quantiles in one pass with Spark's mergeable quantile summaries.

    ``percentile_approx`` with ``accuracy`` A returns values whose rank is
    within N / A of the exact rank (0.0001 N by default), using memory
    bounded by A rather than by N.
    """
    lengths = plays(clean).where(F.col("length").isNotNull())
    probs = list(probabilities)
    row = lengths.agg(
        F.percentile_approx("length", probs, accuracy).alias("q"), F.count(F.lit(1)).alias("n")
    )
    return row.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("q").alias("value"))).alias("z"),
        "n",
    ).select(F.col("z.p").alias("p"), F.col("z.value").alias("value"), F.col("n").cast("bigint").alias("n"))


def approx_top_songs(clean: DataFrame, k: int = 100, counters: int = 10_000) -> DataFrame:
    """Most played titles from frequent-item sketches, merged over the tasks.

    A sketch counts at most ``counters`` titles, whatever the number of plays N. A
    count is off by no more than 3.5 N / ``counters``, about 0.00035 N by default,
    and every title that clears the k-th largest count by more is returned.
    """
    titled = plays(clean).where(F.col("song").isNotNull())
    top = titled.agg(F.expr(f"approx_top_k(song, {int(k)}, {int(counters)})").alias("top"))
    return top.select(F.inline("top")).toDF("song", "plays_approx")


def song_feedback(clean: DataFrame) -> DataFrame:
    """Plays of each song with the likes, dislikes and playlist adds it got.

    Such events name no song. They belong to the latest play of their session up
    to their time; of plays at one time, to the one placed last in the session.
    Returns ``song``, ``plays``, ``thumbs_up``, ``thumbs_down``, ``playlist_adds`` and
    ``dislike_share``, which is null without a like or dislike.
    """
    kinds = {"Thumbs Up": "thumbs_up", "Thumbs Down": "thumbs_down", "Add to Playlist": "playlist_adds"}
    played = (F.col("page") == PAGE_PLAY) & F.col("song").isNotNull()
    events = clean.filter(played | F.col("page").isin(*kinds)).select(
        "user_id", "session_id", "ts", "item_in_session", "page", F.when(played, F.col("song")).alias("song"))
    play = F.when(F.col("song").isNotNull(), F.struct("ts", "item_in_session", "song"))
    placed = latest_before(events, play, "_play", key=("user_id", "session_id"), same_time=True)
    counted = placed.groupBy(F.coalesce("song", "_play.song").alias("song")).agg(
        F.count("song").alias("plays"), *[F.count_if(F.col("page") == page).alias(name) for page, name in kinds.items()])
    return counted.filter("song is not null").select(
        "*", F.try_divide("thumbs_down", F.col("thumbs_up") + F.col("thumbs_down")).alias("dislike_share"))
