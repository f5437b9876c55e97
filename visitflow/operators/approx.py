"""Sketch-based estimates over the action log.

Distinct counts use Spark's HyperLogLog++ (`approx_count_distinct`): each task
keeps a fixed-size register array per group and only those arrays are shuffled,
so a category or day holding a third of the log costs no more than any other.
Quantiles use `percentile_approx` (a mergeable quantile summary, also partial
per task). Keyword frequencies are counted exactly with a partially aggregated
group-by and cut with a top-k; the exact count satisfies any error bound and
costs one shuffle of one row per distinct keyword per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the HyperLogLog++ sketches. 0.5% keeps a 2%
# bound four standard deviations away; 1% keeps a 5% bound five away.
DAILY_USERS_RSD = 0.005
CATEGORY_SESSIONS_RSD = 0.01
# Rank accuracy of the quantile summary: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_sessions_per_category(actions: DataFrame, rsd: float = CATEGORY_SESSIONS_RSD) -> DataFrame:
    """Estimated number of distinct sessions clicking each category."""
    return (
        actions.where(F.col("click_category_id").isNotNull())
        .groupBy(F.col("click_category_id").alias("category_id"))
        .agg(F.approx_count_distinct("session_id", rsd).cast("double").alias("sessions"))
    )


def approx_daily_active_users(actions: DataFrame, rsd: float = DAILY_USERS_RSD) -> DataFrame:
    """Estimated number of distinct non-null users per log date."""
    return actions.groupBy("date").agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("active_users"))


def approx_visit_length_quantiles(
    sessions: DataFrame, probabilities: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """One row per probability with an estimated visit_length at that quantile (null with no sessions)."""
    probs = [float(p) for p in probabilities]
    values = F.percentile_approx("visit_length", probs, accuracy)
    summary = sessions.agg(values.alias("values"))
    pairs = F.transform(
        F.array(*[F.lit(p) for p in probs]),
        lambda p, i: F.struct(p.alias("probability"), F.col("values")[i].cast("bigint").alias("visit_length")),
    )
    return summary.select(F.inline(pairs))


def approx_top_keywords(actions: DataFrame, k: int = 20) -> DataFrame:
    """The k most searched keywords (exact values) with their counts; ties by keyword."""
    counts = (
        actions.where(F.col("search_keyword").isNotNull())
        .groupBy(F.col("search_keyword").alias("keyword"))
        .agg(F.count(F.lit(1)).cast("double").alias("searches"))
    )
    return counts.orderBy(F.col("searches").desc(), F.col("keyword").asc()).limit(int(k))
