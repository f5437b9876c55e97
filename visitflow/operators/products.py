"""Products that go together, and those a city's users click most."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitflow.operators.plan_utils import saved

#: Products of one session that are paired with one another, or with as many others, by one task.
BLOCK_PRODUCTS = 500


def products_ordered_together(actions: DataFrame) -> DataFrame:
    """Every pair of products that some session ordered, with the sessions that ordered both and each, and the lift.

    A session with very many products is dealt into blocks, and each two blocks are paired by themselves, so its pairs
    spread over tasks. Sessions and products are reduced to distinct ones before anything is paired.
    """
    ordered = actions.select("session_id", F.explode("order_product_ids").alias("product"))
    # The log is read once for what follows; this is only its orders.
    ordered = saved(ordered.where(F.col("product").isNotNull()).distinct())
    sizes = ordered.groupBy("session_id").agg(F.ceil(F.count(F.lit(1)) / BLOCK_PRODUCTS).alias("blocks"))
    dealt = ordered.join(sizes, "session_id").withColumn("block", F.pmod(F.xxhash64("product"), F.col("blocks")))
    lower = dealt.select("session_id", "product", F.col("block").alias("one"), F.explode(F.sequence("block", F.col("blocks") - 1)).alias("other"))
    upper = dealt.select("session_id", "product", F.explode(F.sequence(F.lit(0).cast("bigint"), "block")).alias("one"), F.col("block").alias("other"))
    a, b = F.col("a.product"), F.col("b.product")
    met = lower.alias("a").join(upper.alias("b"), ["session_id", "one", "other"]).where((F.col("one") < F.col("other")) | (a < b))
    pairs = met.groupBy(F.least(a, b).alias("product_a"), F.greatest(a, b).alias("product_b")).agg(F.count(F.lit(1)).alias("session_count"))

    sessions = ordered.groupBy("product").agg(F.count(F.lit(1)).alias("sessions"))
    for side in ("a", "b"):
        pairs = pairs.join(sessions.select(F.col("product").alias(f"product_{side}"), F.col("sessions").alias(f"sessions_{side}")), f"product_{side}")
    n = ordered.select(F.count_distinct("session_id")).scalar()
    lift = F.col("session_count") * n / (F.col("sessions_a") * F.col("sessions_b"))
    return pairs.select("product_a", "product_b", "session_count", "sessions_a", "sessions_b", lift.cast("double").alias("lift"))


def top_products_by_city(actions: DataFrame, users: DataFrame, n: int = 10) -> DataFrame:
    """The `n` products that the users of each city click most, ties to the smaller id.

    Clicks are counted per user and product before they meet the users, and per city before they are ranked.
    """
    clicks = actions.where(F.col("click_product_id").isNotNull() & F.col("user_id").isNotNull())
    clicks = clicks.groupBy("user_id", F.col("click_product_id").alias("product_id")).agg(F.count(F.lit(1)).alias("clicks"))
    cities = users.where(F.col("city").isNotNull()).select("user_id", "city")
    counts = (
        clicks.join(cities, "user_id")
        .groupBy("city", "product_id")
        .agg(F.sum("clicks").alias("click_count"), F.count(F.lit(1)).alias("user_count"))
    )
    position = F.row_number().over(Window.partitionBy("city").orderBy(F.desc("click_count"), "product_id"))
    ranked = counts.withColumn("position", position).where(F.col("position") <= n)
    return ranked.select("city", "position", "product_id", "click_count", "user_count")
