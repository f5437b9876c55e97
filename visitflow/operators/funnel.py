"""How visits move through the shop: page views by the hour a visit starts, from click to payment, and from searches on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitflow.functions.columns import ratio
from visitflow.sources.actions import is_kind


def hourly_page_views(actions: DataFrame) -> DataFrame:
    """Views of each page by the hour (0 to 23) at which their session started.

    A session starts at its first action, also if that has no page. Counts are taken per session and page first,
    so a session of any length is a few rows when its start is looked up.
    """
    per_page = actions.groupBy("session_id", "page_id").agg(F.count(F.lit(1)).alias("views"), F.min("action_time").alias("first"))
    start = F.min("first").over(Window.partitionBy("session_id"))
    by_hour = per_page.withColumn("start_hour", F.hour(start)).where(F.col("page_id").isNotNull())
    return by_hour.groupBy("page_id", "start_hour").agg(F.sum("views").cast("bigint").alias("views"))


def purchase_funnel(actions: DataFrame) -> DataFrame:
    """For each clicked category, the sessions that clicked it, then ordered it, then paid for it.

    An order counts at or after the session's first click on the category, a payment at or after its first order
    that counts. One partially aggregated grouping does it all: a session of any length comes down to its first click,
    its last payment and the distinct seconds of its orders for each category.
    """

    def mentions(name: str, categories: Column) -> Column:
        return F.transform(F.coalesce(categories, F.array()), lambda c: F.struct(c.alias("category_id"), F.lit(name).alias("kind")))

    every = F.concat(
        mentions("click", F.array("click_category_id")),
        mentions("order", F.col("order_category_ids")),
        mentions("pay", F.col("pay_category_ids")),
    )
    rows = actions.select("session_id", "action_time", F.inline(every)).where(F.col("category_id").isNotNull())

    def time_of(kind: str) -> Column:
        return F.when(F.col("kind") == kind, F.col("action_time"))

    visits = (
        rows.groupBy("session_id", "category_id")
        .agg(F.min(time_of("click")).alias("clicked"), F.collect_set(time_of("order")).alias("orders"), F.max(time_of("pay")).alias("paid"))
        .where("clicked is not null")
        .withColumn("ordered", F.expr("array_min(filter(orders, t -> t >= clicked))"))
    )
    counts = visits.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("clicked_sessions"),
        F.count("ordered").alias("ordered_sessions"),
        F.count_if(F.col("paid") >= F.col("ordered")).alias("paid_sessions"),
    )
    return counts.select(
        "*",
        ratio(F.col("ordered_sessions"), F.col("clicked_sessions")).alias("order_rate"),
        ratio(F.col("paid_sessions"), F.col("ordered_sessions")).alias("pay_rate"),
    )


def search_outcomes(actions: DataFrame) -> DataFrame:
    """For each keyword, how many searches led to a click, an order or a payment.

    A search is a session's use of a keyword at one moment. What follows belongs to the session's latest search so far,
    or to each of several at the same moment. Actions are first reduced to one row per session and second, so a
    session's history stays small however many actions it has.
    """
    kinds = {"clicked": is_kind("click"), "ordered": is_kind("order"), "paid": is_kind("pay")}
    searched = F.col("search_keyword").isNotNull()
    moments = (
        actions.where(searched | kinds["clicked"] | kinds["ordered"] | kinds["paid"])
        .groupBy("session_id", "action_time")
        .agg(F.collect_set("search_keyword").alias("keywords"), *[F.bool_or(done).alias(name) for name, done in kinds.items()])
    )
    so_far = Window.partitionBy("session_id").orderBy("action_time")
    latest = F.last(F.when(F.size("keywords") > 0, F.col("action_time")), ignorenulls=True).over(so_far)
    # Only the moment of the search itself has keywords.
    searches = moments.withColumn("since", latest).where("since is not null").groupBy("session_id", "since")
    searches = searches.agg(F.max("keywords").alias("keywords"), *[F.bool_or(name).alias(name) for name in kinds])
    counts = searches.select(F.explode("keywords").alias("keyword"), *kinds).groupBy("keyword")
    counts = counts.agg(F.count(F.lit(1)).alias("searches"), *[F.count_if(name).alias(f"{name}_searches") for name in kinds])
    return counts.select("*", ratio("ordered_searches", "searches").alias("order_rate"))
