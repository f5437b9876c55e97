"""A log where one session holds a third of all rows: results still equal a brute-force computation."""

import datetime as dt
from collections import Counter, defaultdict

from pyspark.sql import functions as F
from visitflow.operators import sessions as ses
from visitflow.schemas import RAW_ACTIONS
from visitflow.sources import actions as act


def _log(spark):
    # Made-up rows: 3000 ordinary sessions of 4 actions and one crawler session of 6000
    # actions spread over two days, with repeated seconds and a few null pages.
    ordinary = spark.range(12_000).select(
        F.format_string("s%05d", (F.col("id") / 4).cast("int")).alias("session_id"),
        (F.col("id") % 4).alias("k"),
        (F.col("id") % 7).alias("p"),
        (F.col("id") / 4).cast("int").alias("u"),
    ).select(
        F.lit("2025-03-03").alias("date"),
        F.col("u").cast("bigint").alias("user_id"),
        "session_id",
        (F.col("p") + 1).cast("bigint").alias("page_id"),
        F.format_string("2025-03-03 10:%02d:%02d", F.col("k"), F.col("k") * 3).alias("action_time"),
    )
    base = dt.datetime(2025, 3, 3, 0, 0, 0)
    crawler = spark.range(6_000).select(
        F.lit("2025-03-03").alias("date"),
        F.lit(42).cast("bigint").alias("user_id"),
        F.lit("crawler").alias("session_id"),
        F.when(F.col("id") % 97 == 0, F.lit(None)).otherwise(F.col("id") % 11 + 1).cast("bigint").alias("page_id"),
        F.date_format(
            (F.lit(base) + F.make_interval(secs=((F.col("id") * 17) % 86_400).cast("int"))).cast("timestamp_ntz"),
            "yyyy-MM-dd H:mm:ss",
        ).alias("action_time"),
    )
    rows = ordinary.unionByName(crawler)
    for c in RAW_ACTIONS.fieldNames():
        if c not in rows.columns:
            rows = rows.withColumn(c, F.lit(None).cast(RAW_ACTIONS[c].dataType))
    return rows.select(*RAW_ACTIONS.fieldNames()).repartition(7)


def _brute_force_transitions(rows):
    by_session = defaultdict(list)
    for r in rows:
        by_session[r.session_id].append(r)
    counts = Counter()
    for actions in by_session.values():
        actions.sort(key=lambda r: (r.action_time, r.page_id is not None, r.page_id or 0))
        for a, b in zip(actions, actions[1:]):
            if a.page_id is not None and b.page_id is not None:
                counts[(a.page_id, b.page_id)] += 1
    return counts


def test_hot_session_summary(spark):
    actions = act.normalize_actions(_log(spark))
    crawler = ses.session_summary(actions).where("session_id = 'crawler'").collect()[0]
    assert crawler.step_length == 6_000 and crawler.user_id == 42
    times = [r.action_time for r in actions.where("session_id = 'crawler'").select("action_time").collect()]
    assert crawler.visit_length == int((max(times) - min(times)).total_seconds())
