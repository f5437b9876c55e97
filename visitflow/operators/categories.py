"""Category engagement of a cohort: mentions, counts, rankings and top sessions.

Clicks, order-list entries and payment-list entries are turned into one stream
of (session, category, kind) mentions with a single `inline`, so one scan and
one partially aggregated group-by give every count; no per-kind passes and no
three-way join.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitflow.operators.plan_utils import broadcast_if_bounded
from visitflow.schemas import ACTION_COLUMNS


def _mention_array():
    click = F.when(
        F.col("click_category_id").isNotNull(),
        F.array(F.struct(F.col("click_category_id").alias("category_id"), F.lit("click").alias("kind"))),
    ).otherwise(F.array().cast("array<struct<category_id:bigint,kind:string>>"))

    def listed(column: str, kind: str):
        return F.transform(
            F.coalesce(F.col(column), F.array().cast("array<bigint>")),
            lambda x: F.struct(x.alias("category_id"), F.lit(kind).alias("kind")),
        )

    mentions = F.concat(click, listed("order_category_ids", "order"), listed("pay_category_ids", "pay"))
    return F.filter(mentions, lambda m: m["category_id"].isNotNull())


def category_mentions(actions: DataFrame, extra_columns: tuple[str, ...] = ("session_id",)) -> DataFrame:
    """One row per clicked, ordered or paid category of each action, repeats kept."""
    # Many actions name no category. As a filter of its own this reaches below a cohort's join, which then moves fewer rows.
    named = [F.col("click_category_id").isNotNull(), *(F.size(c) > 0 for c in ["order_category_ids", "pay_category_ids"])]
    return actions.where(reduce(or_, named)).select(*extra_columns, F.inline(_mention_array()))


def visited_categories(actions: DataFrame) -> DataFrame:
    return category_mentions(actions, ()).select("category_id").distinct()


def _counts(mentions: DataFrame, keys: list[str]) -> DataFrame:
    kind = F.col("kind")
    return mentions.groupBy(*keys).agg(
        F.count_if(kind == "click").cast("bigint").alias("click_count"),
        F.count_if(kind == "order").cast("bigint").alias("order_count"),
        F.count_if(kind == "pay").cast("bigint").alias("payment_count"),
    )


def category_scorecard(actions: DataFrame) -> DataFrame:
    """Every touched category with its click, order and payment counts (0 when none)."""
    return scorecard_of_mentions(category_mentions(actions, ()))


def category_click_counts(actions: DataFrame) -> DataFrame:
    return (
        actions.where(F.col("click_category_id").isNotNull())
        .groupBy(F.col("click_category_id").alias("category_id"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("click_count"))
    )


def _list_counts(actions: DataFrame, column: str, name: str) -> DataFrame:
    return (
        actions.select(F.explode(column).alias("category_id"))
        .where(F.col("category_id").isNotNull())
        .groupBy("category_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias(name))
    )


def category_order_counts(actions: DataFrame) -> DataFrame:
    return _list_counts(actions, "order_category_ids", "order_count")


def category_pay_counts(actions: DataFrame) -> DataFrame:
    return _list_counts(actions, "pay_category_ids", "payment_count")


def daily_category_scorecard(actions: DataFrame) -> DataFrame:
    """Click, order and payment mentions per log date and category."""
    return _counts(category_mentions(actions, ("date",)), ["date", "category_id"])


def _rank_order():
    return [
        F.col("click_count").desc(),
        F.col("order_count").desc(),
        F.col("payment_count").desc(),
        F.col("category_id").asc(),
    ]


def ranked_categories(scorecard: DataFrame) -> DataFrame:
    """The scorecard with a gap-free rank: clicks, then orders, then payments, then id.

    The ranking window is global. Its input has one row per category, so its
    size is that of the category catalogue, not of the log.
    """
    return scorecard.withColumn("rank", F.row_number().over(Window.orderBy(*_rank_order())).cast("int"))


def top_categories(scorecard: DataFrame, n: int = 10) -> DataFrame:
    """The first `n` categories of the ranking.

    `orderBy().limit()` plans as a top-k (TakeOrderedAndProject): each partition
    keeps its best n and only those reach the final merge.
    """
    top = scorecard.orderBy(*_rank_order()).limit(int(n))
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*_rank_order())).cast("int"))


def session_category_clicks(actions: DataFrame) -> DataFrame:
    """Clicks per session and category."""
    return (
        actions.where(F.col("click_category_id").isNotNull())
        .groupBy("session_id", F.col("click_category_id").alias("category_id"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("click_count"))
    )


def scorecard_of_mentions(mentions: DataFrame) -> DataFrame:
    """The category scorecard, from the rows of `category_mentions`."""
    return _counts(mentions, ["category_id"])


def clicks_of_mentions(mentions: DataFrame) -> DataFrame:
    """Clicks per session and category, from the rows of `category_mentions`."""
    clicks = mentions.where(F.col("kind") == "click").groupBy("session_id", "category_id")
    return clicks.agg(F.count(F.lit(1)).cast("bigint").alias("click_count"))


def top_category_session_clicks(session_clicks: DataFrame, top: DataFrame, n: int = 10) -> DataFrame:
    """Per-session clicks restricted to the top categories (at most n ids, broadcast)."""
    ids = broadcast_if_bounded(top.select("category_id"), n)
    return session_clicks.join(ids, "category_id", "left_semi").select(
        "session_id", "category_id", "click_count"
    )


def top_sessions_per_category(top_clicks: DataFrame, n: int = 10) -> DataFrame:
    """For each category, the `n` sessions with most clicks, ties by smaller session id.

    The literal bound lets Spark insert a partial per-partition group limit before
    the shuffle, so a hot category ships at most n rows per partition.
    """
    w = Window.partitionBy("category_id").orderBy(F.col("click_count").desc(), F.col("session_id").asc())
    return (
        top_clicks.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") <= F.lit(int(n)))
        .select("category_id", "session_id", "click_count")
    )


def top_session_details(
    details: DataFrame, winners: DataFrame, max_winners: int = 100, distinct_sessions: bool = False
) -> DataFrame:
    """Actions of each chosen session, once per category it was chosen for.

    With `distinct_sessions`, each chosen session's actions appear once (a semi
    join) and carry no category. The winners are at most top_categories x
    top_sessions rows, so they are broadcast.
    """
    if distinct_sessions:
        ids = broadcast_if_bounded(winners.select("session_id").distinct(), max_winners)
        return details.join(ids, "session_id", "left_semi").select(*ACTION_COLUMNS)
    chosen = broadcast_if_bounded(winners.select("session_id", "category_id"), max_winners)
    return details.join(chosen, "session_id", "inner").select(*ACTION_COLUMNS, "category_id")


def session_details(sampled: DataFrame, top_details: DataFrame) -> DataFrame:
    """Sampled-session actions followed by top-session actions, each tagged with its source."""
    a = sampled.select(*ACTION_COLUMNS, F.lit("sample").alias("source"))
    b = top_details.select(*ACTION_COLUMNS, F.lit("top_session").alias("source"))
    return a.unionByName(b)
