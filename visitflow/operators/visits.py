"""Visits rebuilt from the gaps between a user's actions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitflow.functions.columns import ratio, seconds_between, strict_time

#: Seconds of one user's actions that are put in order together.
SLICE_SECONDS = 3600


def inactivity_visits(raw: DataFrame, gap: int = 1800) -> DataFrame:
    """One row per user and visit: its bounds, length in seconds, actions and distinct sessions.

    A visit ends where the user's next action comes more than `gap` seconds later. Raw rows with a user and a
    readable time count, whatever else is wrong with them.

    A very active user is cut into slices of an hour, so no task orders all of their actions. Each slice is split at
    its own gaps; the first piece then joins the visit still open at the end of the user's previous slice.
    """
    if gap < 0:
        raise ValueError("gap must not be negative")
    time = strict_time("action_time")
    since_epoch = seconds_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), "time")
    rows = (
        raw.where(F.col("user_id").isNotNull())
        .select("user_id", F.when(F.col("session_id") != "", F.col("session_id")).alias("session_id"), time.alias("time"))
        .where(F.col("time").isNotNull())
        .withColumn("slice", F.floor(since_epoch / SLICE_SECONDS))
    )
    in_slice = Window.partitionBy("user_id", "slice").orderBy("time")
    after_gap = F.coalesce((seconds_between(F.lag("time").over(in_slice), "time") > gap).cast("int"), F.lit(0))
    pieces = (
        rows.withColumn("after_gap", after_gap)
        .withColumn("piece", F.sum("after_gap").over(in_slice))
        .groupBy("user_id", "slice", "piece", "session_id")
        .agg(F.min("time").alias("first"), F.max("time").alias("last"), F.count(F.lit(1)).alias("actions"))
        .withColumn("piece_start", F.min("first").over(Window.partitionBy("user_id", "slice", "piece")))
    )

    # One row per active hour of a user: does it go on with the visit before, and where did the visit open at its end start?
    slices = pieces.groupBy("user_id", "slice").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.max("piece").alias("gaps"), F.max("piece_start").alias("last_start")
    )
    of_user = Window.partitionBy("user_id").orderBy("slice")
    joins = F.coalesce(seconds_between(F.lag("last").over(of_user), "first") <= gap, F.lit(False))
    opened = F.when(~F.col("joins") | (F.col("gaps") > 0), F.col("last_start"))
    open_start = F.last("opened", ignorenulls=True).over(of_user.rowsBetween(Window.unboundedPreceding, -1))
    joined = (
        slices.withColumn("joins", joins)
        .withColumn("opened", opened)
        .withColumn("open_start", open_start)
        .where("joins")
        .select("user_id", "slice", F.lit(0).cast("bigint").alias("piece"), "open_start")
    )
    visits = pieces.join(joined, ["user_id", "slice", "piece"], "left").groupBy(
        "user_id", F.coalesce("open_start", "piece_start").alias("start_time")
    )
    return visits.agg(
        F.max("last").alias("end_time"), F.sum("actions").alias("step_length"), F.count_distinct("session_id").alias("session_count")
    ).select(
        "user_id", "start_time", "end_time", seconds_between("start_time", "end_time").alias("visit_length"), "step_length", "session_count"
    )


def user_retention(actions: DataFrame) -> DataFrame:
    """How many of the users first active in a week are active in each later one.

    Weeks begin on Monday and follow the action's own time. Actions without a user do not count.
    """
    week = F.trunc(F.col("action_time").cast("date"), "week")
    weeks = actions.where(F.col("user_id").isNotNull()).select("user_id", week.alias("week")).distinct()
    cohort = F.min("week").over(Window.partitionBy("user_id"))
    number = F.call_function("div", F.datediff("week", "cohort_week"), F.lit(7)).cast("int")
    counts = weeks.withColumn("cohort_week", cohort).groupBy("cohort_week", number.alias("week_number")).agg(F.count(F.lit(1)).alias("active_users"))
    # All users of a cohort are active in its week 0.
    everyone = F.max(F.when(F.col("week_number") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_week"))
    return counts.withColumn("cohort_users", everyone).select(
        "cohort_week", "week_number", "cohort_users", "active_users", ratio("active_users", "cohort_users").alias("retention")
    )
