"""Synthetic logs: sized as asked, reproducible, untidy in known measure, with one very long visit a day."""

import datetime as dt
import os

from pyspark.sql import functions as F
from visitflow.sources import actions as act
from visitflow.sources import synthetic as syn


def test_generated_log_is_reproducible_and_mostly_valid(spark):
    log = syn.generate_actions(spark, 20_000, 300, dt.date(2025, 3, 1), 10, seed=7)
    rows = log.count()
    assert 17_000 <= rows <= 23_000
    assert 0 < act.action_rejects(log).count() < 0.02 * rows
    again = syn.generate_actions(spark, 20_000, 300, dt.date(2025, 3, 1), 10, seed=7, partitions=5)
    assert log.exceptAll(again).count() == 0 and again.exceptAll(log).count() == 0
    other = syn.generate_actions(spark, 20_000, 300, dt.date(2025, 3, 1), 10, seed=8)
    assert log.exceptAll(other).count() > 0
    assert log.count() > log.distinct().count()
    assert log.where("date > substring(action_time, 1, 10)").count() > 0


def test_long_visits_are_made_by_several_tasks(spark):
    rows = 400_000
    log = syn.generate_actions(spark, rows, 50, dt.date(2025, 3, 1), 1, seed=1, partitions=4)
    sizes = log.where("user_id = 49").groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in sizes) < 0.5 * rows * syn.CRAWLER_SHARE


def test_generated_users_match_log(spark):
    users = syn.generate_users(spark, 500, seed=1)
    assert users.count() == 500 and users.select("user_id").distinct().count() == 500
    assert users.where("age is null").count() > 0 and users.where("age not between 16 and 90").count() == 0
    log = syn.generate_actions(spark, 5_000, 500, dt.date(2025, 3, 1), 3, seed=1)
    assert log.join(users, "user_id", "left_anti").count() == 0


def test_like_a_given_log(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    given = spark.read.parquet(f"{tables}/user_visit_action.parquet").count()
    assert 0.8 * given < syn.generate_actions_like(spark, tables).count() < 1.2 * given
    assert syn.generate_users_like(spark, tables).count() == spark.read.parquet(f"{tables}/user_info.parquet").count()
