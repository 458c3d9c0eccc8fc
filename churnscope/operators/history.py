"""What was known of a user at some earlier time: features week by week, the plan at each event, steps taken in order.

Running values per user never gather a user's events in one task. Time is cut
into cells; each cell's own value comes first, then a running value over the
cells, one small row each, and only the rows of one user and cell are ordered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.config import MS_PER_DAY, MS_PER_HOUR, PAGE_SUBMIT_UPGRADE, PLAN_CHANGE_PAGES, SOCIAL_PAGES
from churnscope.functions import calendar, devices, locations
from churnscope.operators.features import listening_hours_expr


def weekly_profiles(clean: DataFrame) -> DataFrame:
    """What ``features.user_profile`` would say of each user at the end of each week in which they were active.

    Returns ``user_id``, ``week_start`` (Monday, UTC), ``events`` of that week, and
    the columns that training rows are made of. Each week's events are reduced to
    one row per user: sums, latest values and sets, which are added up over the
    weeks. Later events never change an earlier week.
    """
    week = calendar.week_start(calendar.utc_date(F.col("ts")))
    change = F.when(F.col("page").isin(*PLAN_CHANGE_PAGES), F.struct("ts", (F.col("page") == PAGE_SUBMIT_UPGRADE).alias("upgrade")))
    counts = [name for _, name in SOCIAL_PAGES]
    states = (
        clean.withColumns({
            "week_start": week, "os_version": devices.os_version(F.col("user_agent")),
            "state": locations.state_second_part(F.col("location")), "change": change,
        })
        .groupBy("user_id", "week_start")
        .agg(
            F.count(F.lit(1)).alias("events"), listening_hours_expr().alias("listening_hours"),
            *[F.count_if(F.col("page") == page).alias(name) for page, name in SOCIAL_PAGES],
            F.max("ts").alias("last_ts"), F.min("registration").alias("registration"),
            F.max(F.col("gender") == "M").alias("male"), F.max(F.col("gender") == "F").alias("female"),
            F.collect_set("os_version").alias("os_versions"), F.collect_set("state").alias("states"),
            F.max("change").alias("change"), F.max(F.struct("ts", "page", "level")).alias("last"),
        )
    )
    so_far = Window.partitionBy("user_id").orderBy("week_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def added_up(value: str) -> Column:
        return F.array_distinct(F.flatten(F.collect_list(value).over(so_far)))

    change, last = F.max("change").over(so_far), F.max("last").over(so_far)
    plan = F.when(change["upgrade"], "paid").when(~change["upgrade"], "free").otherwise(last["level"])
    tenure = (F.max("last_ts").over(so_far) - F.min("registration").over(so_far)) / F.lit(float(MS_PER_DAY))
    return states.select(
        "user_id", "week_start", "events",
        *[F.sum(c).over(so_far).alias(c) for c in ("listening_hours", *counts)],
        tenure.alias("tenure_days"),
        F.when(F.max("male").over(so_far), 1).when(F.max("female").over(so_far), 0).alias("gender"),
        added_up("os_versions").alias("os_versions"), added_up("states").alias("states"), plan.alias("end_level"),
    )


def latest_before(events: DataFrame, value: Column, name: str, cell_ms: int = MS_PER_HOUR,
                  key: tuple[str, ...] = ("user_id",), same_time: bool = False) -> DataFrame:
    """Add ``name``: the largest ``value`` among the events of the same ``key`` with a smaller ``ts``.

    With ``same_time``, events at the same ``ts`` count as well. Null if there is none.
    """
    cells = events.withColumns({name: value, "_cell": F.floor(F.col("ts") / cell_ms)})
    earlier = Window.partitionBy(*key).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    bases = (
        cells.groupBy(*key, "_cell").agg(F.max(name).alias("_largest"))
        .select(*key, "_cell", F.max("_largest").over(earlier).alias("_base"))
    )
    inside = Window.partitionBy(*key, "_cell").orderBy("ts").rangeBetween(Window.unboundedPreceding, 0 if same_time else -1)
    found = cells.join(bases, [*key, "_cell"]).withColumn(name, F.greatest(F.max(name).over(inside), "_base"))
    return found.drop("_cell", "_base")


def plan_at_events(clean: DataFrame) -> DataFrame:
    """Each event with the plan that the user's last plan change before it put them on.

    ``plan_since`` is the time of that change. A change at the event's own time
    doesn't count yet. Of an upgrade and a downgrade at one time, the upgrade is
    the later. ``agrees`` says whether the event was logged under that plan. All
    three are null before a user's first change.
    """
    rows = clean.select("user_id", "session_id", "item_in_session", "ts", "page", "level")
    upgrade = (F.col("page") == PAGE_SUBMIT_UPGRADE).alias("upgrade")
    change = F.when(F.col("page").isin(*PLAN_CHANGE_PAGES), F.struct("ts", upgrade))
    plan = F.when(F.col("_change.upgrade"), "paid").when(~F.col("_change.upgrade"), "free")
    return latest_before(rows, change, "_change").select(
        *rows.columns, plan.alias("plan"), F.col("_change.ts").alias("plan_since"), (F.col("level") == plan).alias("agrees")
    )


# Pages that lead to an upgrade, and from a downgrade to leaving.
FUNNELS = {
    "upgrade": ["Roll Advert", "Upgrade", "Submit Upgrade"],
    "leave": ["Downgrade", "Submit Downgrade", "Cancel", "Cancellation Confirmation"],
}
FUNNEL_DAYS = 14


def funnel(events: DataFrame, paths: dict[str, list[str]] | None = None, days: int = FUNNEL_DAYS) -> DataFrame:
    """How many users get to each step of each path: its pages in order, at rising times, within ``days``.

    Each visit to a step's page keeps the latest start from which it can be
    reached, as no earlier one leaves more time. Returns ``path``, ``step``,
    ``page``, ``users``, and their share ``from_previous`` and ``from_first``.
    """
    paths = paths or FUNNELS
    counts = []
    for path, pages in paths.items():
        visits = events.filter(F.col("page").isin(*pages)).select("user_id", "page", "ts").distinct()
        starts = visits.withColumn("start", F.when(F.col("page") == pages[0], F.col("ts")))
        for step, page in enumerate(pages[1:], 1):
            reached = F.when(F.col("page") == pages[step - 1], F.col("start"))
            starts = latest_before(starts, reached, "before", cell_ms=MS_PER_DAY).withColumn(
                "start", F.when(F.col("page") == page, F.col("before")).otherwise(F.col("start"))
            ).drop("before")
        in_time = starts.filter(F.col("ts") - F.col("start") <= days * MS_PER_DAY)
        users = in_time.groupBy("page").agg(F.count_distinct("user_id").alias("users"))
        steps = events.sparkSession.createDataFrame([(path, i, p) for i, p in enumerate(pages, 1)], "path string, step int, page string")
        counts.append(steps.join(users, "page", "left").fillna(0, ["users"]))
    all_steps = counts[0]
    for more in counts[1:]:
        all_steps = all_steps.unionByName(more)
    order = Window.partitionBy("path").orderBy("step")
    return all_steps.select(
        "path", "step", "page", "users",
        F.try_divide("users", F.lag("users").over(order)).alias("from_previous"),
        F.try_divide("users", F.first("users").over(order)).alias("from_first"),
    )
