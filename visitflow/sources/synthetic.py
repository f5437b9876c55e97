"""Seeded synthetic click logs and user tables, generated on the executors.

A visit follows a shopping journey: it browses pages, may search, looks at products of one favourite category and
its neighbours, and towards its end may order and pay for what it looked at. Users and categories have a few
favourites and a long tail. As in real logs, one crawler makes one very long visit a day, some rows are filed days
late or twice, and a few have broken times, missing fields or untidy lists.

Every value is drawn from a hash of the seed and the row's number, so the same call gives the same rows on any
cluster, in any partitioning and after any retry.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.schemas import RAW_ACTION_COLUMNS, USER_COLUMNS
from visitflow.sources import catalog

#: Actions in an ordinary visit, on average, and pages and categories of the shop.
VISIT_ACTIONS = 12
PAGES = 60
CATEGORIES = 40
#: Share of all rows that the crawler makes; it is the user with the largest id.
CRAWLER_SHARE = 0.1
#: Actions of one visit that are made together; a longer visit is made in several stretches.
STRETCH = 10_000
#: Made-up words for searches, user names and places.
THINGS = ["kettle", "Scarf", "desk lamp", "tent", "jigsaw", "flower pot", "gloves", "étagère"]
SYLLABLES = ["ba", "ri", "to", "lem", "nu", "sha", "ve", "kor"]
JOBS = ["baker", "pilot", "nurse", "mason", "clerk", "tailor"]
PLACES = ["Norvik", "Éstara", "Tollen", "Marrow Bay", "Quill"]


def _unit(seed: int, *parts: Column | str) -> Column:
    """A number in [0, 1) that depends on the seed and the given columns and tags only."""
    columns = [F.lit(int(seed)), *(F.lit(p) if isinstance(p, str) else p for p in parts)]
    return F.pmod(F.xxhash64(*columns), F.lit(1_000_003)) / 1_000_003


def _below(number: Column, limit: int | Column) -> Column:
    return F.floor(number * limit).cast("bigint")


def _pick(values: list[str], number: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (_below(number, len(values)) + 1).cast("int"))


def _word(seed: int, key: Column, tag: str) -> Column:
    return F.concat(*[_pick(SYLLABLES, _unit(seed, key, tag + str(i))) for i in range(3)])


def _visits(spark: SparkSession, rows: int, users: int, start: dt.date, days: int, seed: int, partitions: int | None) -> DataFrame:
    """Visits in stretches: `visit`, `first` (its step), `user_id`, `begin` (in seconds), the visit's `length`, its category.

    An ordinary visit is one stretch. The crawler's are cut up, so that no task has to make a whole one.
    """
    ordinary = max(1, int(rows * (1 - CRAWLER_SHARE)) // VISIT_ACTIONS)
    crawled = max(1, int(rows * CRAWLER_SHARE) // days)
    pieces = -(-crawled // STRETCH)
    people = spark.range(0, ordinary, 1, partitions).select(F.col("id").alias("visit"), F.lit(1).cast("bigint").alias("first"))
    crawls = spark.range(0, days * pieces, 1, partitions).select(
        (ordinary + F.floor(F.col("id") / pieces)).alias("visit"), (F.col("id") % pieces * STRETCH + 1).alias("first")
    )
    visit = F.col("visit")
    crawler = visit >= ordinary
    first = (start - dt.date(1970, 1, 1)).days * 86400
    length = F.ceil(-F.log(1 - _unit(seed, visit, "length")) * VISIT_ACTIONS)
    return people.unionByName(crawls).select(
        "visit",
        "first",
        F.when(crawler, users - 1).otherwise(_below(F.pow(_unit(seed, visit, "user"), 2), users)).alias("user_id"),
        F.when(crawler, first + (visit - ordinary) * 86400)
        .otherwise(first + _below(_unit(seed, visit, "begin"), days * 86400))
        .alias("begin"),
        F.when(crawler, crawled).otherwise(F.greatest(F.lit(1), length)).alias("length"),
        crawler.alias("crawler"),
        _below(F.pow(_unit(seed, visit, "category"), 3), CATEGORIES).alias("favourite"),
    )


def generate_actions(
    spark: SparkSession, rows: int, users: int, start: dt.date, days: int, seed: int = 42, partitions: int | None = None
) -> DataFrame:
    """About `rows` raw actions over `days` days from `start`, by users 0 to `users - 1`."""
    last = F.when(F.col("crawler"), F.least("length", F.col("first") + (STRETCH - 1))).otherwise(F.col("length"))
    steps = _visits(spark, rows, users, start, days, seed, partitions).withColumn(
        "step", F.explode(F.sequence(F.col("first").cast("int"), last.cast("int")))
    )
    visit, step = F.col("visit"), F.col("step")

    def unit(tag: str) -> Column:
        return _unit(seed, visit, step, tag)

    progress = step / F.col("length")
    gap = F.when(F.col("crawler"), 86000 / F.col("length")).otherwise(45)
    seconds = (F.col("begin") + F.floor((step - 1 + unit("gap")) * gap)).cast("bigint")
    # Text of the time in UTC, with an hour of one or two digits, without going through the session's zone.
    day = F.date_add(F.lit(dt.date(1970, 1, 1)), F.floor(seconds / 86400).cast("int"))
    clock = F.format_string("%d:%02d:%02d", F.floor(seconds % 86400 / 3600), F.floor(seconds % 3600 / 60), seconds % 60)
    written = F.concat(day.cast("string"), F.lit(" "), clock)
    category = (F.col("favourite") + _below(F.pow(unit("near"), 4), 5)) % CATEGORIES
    product = category * 25 + _below(F.pow(unit("product"), 2), 25)
    both = F.concat(category.cast("string"), F.when(unit("two") < 0.3, F.concat(F.lit(","), F.col("favourite"))).otherwise(""))
    untidy = F.when(unit("untidy") < 0.05, F.concat(both, F.lit(","))).otherwise(both)
    person = ~F.col("crawler")
    kind = (
        F.when(person & (progress > 0.9) & (unit("kind") < 0.3), "pay")
        .when(person & (progress > 0.7) & (unit("kind") < 0.3), "order")
        .when(person & (unit("kind") < 0.5), "click")
        .when(person & (unit("kind") < 0.6), "search")
        .otherwise("view")
    )
    late = F.when(unit("late") < 0.015, 1 + _below(unit("days"), 3)).otherwise(0).cast("int")
    actions = steps.select(
        F.date_add(day, late).cast("string").alias("date"),
        F.col("user_id").cast("bigint").alias("user_id"),
        F.when(unit("lost") >= 0.002, F.md5(F.concat_ws("/", F.lit(int(seed)), visit))).alias("session_id"),
        F.when(unit("page lost") >= 0.002, 1 + _below(F.pow(unit("page"), 2), PAGES)).alias("page_id"),
        F.when(unit("broken") < 0.004, F.translate(written, "-", "/")).otherwise(written).alias("action_time"),
        F.when(kind == "search", _pick(THINGS, unit("thing"))).alias("search_keyword"),
        F.when(kind == "click", category).alias("click_category_id"),
        F.when(kind == "click", product).alias("click_product_id"),
        F.when(kind == "order", untidy).alias("order_category_ids"),
        F.when(kind == "order", product.cast("string")).alias("order_product_ids"),
        F.when(kind == "pay", untidy).alias("pay_category_ids"),
        F.when(kind == "pay", product.cast("string")).alias("pay_product_ids"),
        F.when(unit("repeat") < 0.01, 2).otherwise(1).alias("copies"),
    )
    return actions.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*RAW_ACTION_COLUMNS)


def generate_users(spark: SparkSession, users: int, seed: int = 42) -> DataFrame:
    """The users 0 to `users - 1` of a synthetic log, with the gaps and spellings of real profiles."""
    user = F.col("id")

    def unit(tag: str) -> Column:
        return _unit(seed, user, tag)

    given, family = F.initcap(_word(seed, user, "given")), F.initcap(_word(seed, user, "family"))
    grown = 16 + F.floor(45 * (unit("age") + unit("age too")) / 2 + 20 * F.pow(unit("old"), 3))
    place = _pick(PLACES, F.pow(unit("place"), 2))
    people = spark.range(0, int(users)).select(
        user.alias("user_id"),
        F.concat_ws("_", F.lower(given), F.hex(user)).alias("username"),
        F.concat_ws(" ", given, family).alias("name"),
        F.when(unit("age known") >= 0.03, grown.cast("int")).alias("age"),
        F.when(unit("job known") >= 0.04, _pick(JOBS, unit("job"))).alias("occupation"),
        F.when(unit("shout") < 0.02, F.upper(place)).otherwise(place).alias("city"),
        F.when(unit("gender") < 0.48, "female").when(unit("gender") < 0.96, "male").when(unit("gender") < 0.98, "unknown").alias("gender"),
    )
    return people.select(*USER_COLUMNS)


def _shape(spark: SparkSession, tables: str) -> tuple[int, int, dt.date, int]:
    """(rows, users, first day, days) of the given log, measured with Spark aggregates."""
    from visitflow.sources.actions import normalize_actions

    raw = catalog.raw_actions(spark, tables)
    rows = raw.count()
    span = normalize_actions(raw).agg(F.min("date").alias("lo"), F.max("date").alias("hi")).collect()[0]
    users = catalog.users(spark, tables).count()
    lo = span["lo"] or dt.date(2025, 1, 1)
    hi = span["hi"] or lo
    return rows, max(1, users), lo, (hi - lo).days + 1


def generate_actions_like(spark: SparkSession, tables: str, seed: int = 42) -> DataFrame:
    """A synthetic raw log with as many rows, users and days as the log under `tables`."""
    rows, users, start, days = _shape(spark, tables)
    return generate_actions(spark, rows, users, start, days, seed)


def generate_users_like(spark: SparkSession, tables: str, seed: int = 42) -> DataFrame:
    """A synthetic user dimension with as many users as the one under `tables`."""
    return generate_users(spark, catalog.users(spark, tables).count(), seed)
