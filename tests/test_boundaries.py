"""Edges: bucket bounds, rounding, quotas, ties, odd flows and malformed raw rows."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from golden import golden_raw, golden_users, raw_row, write_tables
from visitflow.functions.columns import rate_text, ratio, step_bucket, visit_bucket
from visitflow.operators import categories as cat
from visitflow.plans import batch
from visitflow.schemas import RAW_ACTIONS, TASKS
from visitflow.sources import actions as act
from visitflow.sources import catalog
from visitflow.sources import tasks as tsk


@pytest.mark.parametrize(
    "seconds, label",
    [(0, None), (1, "1s_3s"), (3, "1s_3s"), (4, "4s_6s"), (6, "4s_6s"), (7, "7s_9s"), (9, "7s_9s"),
     (10, "10s_30s"), (30, "10s_30s"), (31, "30s_60s"), (60, "30s_60s"), (61, "1m_3m"), (180, "1m_3m"),
     (181, "3m_10m"), (600, "3m_10m"), (601, "10m_30m"), (1800, "10m_30m"), (1801, "30m")],
)
def test_visit_bucket_edges(spark, seconds, label):
    assert spark.range(1).select(visit_bucket(F.lit(seconds))).collect()[0][0] == label


@pytest.mark.parametrize(
    "steps, label",
    [(1, "1_3"), (3, "1_3"), (4, "4_6"), (6, "4_6"), (7, "7_9"), (9, "7_9"), (10, "10_30"), (30, "10_30"),
     (31, "30_60"), (60, "30_60"), (61, "60")],
)
def test_step_bucket_edges(spark, steps, label):
    assert spark.range(1).select(step_bucket(F.lit(steps))).collect()[0][0] == label


@pytest.mark.parametrize(
    "n, d, value, text",
    [(3, 40, 0.08, "0.08"), (29, 200, 0.15, "0.15"), (1, 3, 0.33, "0.33"), (4, 6, 0.67, "0.67"),
     (1, 0, None, "null"), (0, 5, 0.0, "0.0"), (7, 5, 1.4, "1.4"), (12, 1, 12.0, "12.0"), (1, 2, 0.5, "0.5"),
     (10**9, 3, 333333333.33, "333333333.33")],
)
def test_half_up_ratio(spark, n, d, value, text):
    row = spark.range(1).select(ratio(F.lit(n), F.lit(d)), rate_text(F.lit(n), F.lit(d))).collect()[0]
    assert row[0] == value and row[1] == text


def _hourly(spark, rows):
    return spark.createDataFrame(rows, "start_date date, start_hour int, session_count bigint")


def _card(spark, rows):
    return spark.createDataFrame(rows, "category_id bigint, click_count bigint, order_count bigint, payment_count bigint")


def test_top_categories_ties(spark):
    card = _card(spark, [(i, 5, 5, 5) for i in range(11, 0, -1)])
    got = [r.category_id for r in cat.top_categories(card, 10).collect()]
    assert got == list(range(1, 11))


def test_top_sessions_ties(spark):
    clicks = spark.createDataFrame([(f"s{i:02d}", 3, 2) for i in range(11)], "session_id string, category_id bigint, click_count bigint")
    got = [r.session_id for r in cat.top_sessions_per_category(clicks, 10).orderBy("session_id").collect()]
    assert got == [f"s{i:02d}" for i in range(10)]


def test_category_zero_beside_null_click(spark):
    raw = spark.createDataFrame(
        [raw_row(1, "a", 1, "2024-01-01 10:00:00", click=0), raw_row(1, "a", 1, "2024-01-01 10:00:01")], RAW_ACTIONS
    )
    card = cat.category_scorecard(act.normalize_actions(raw)).collect()
    assert [(r.category_id, r.click_count) for r in card] == [(0, 1)]


def _pages(spark, pages, session="a"):
    rows = [raw_row(1, session, p, f"2024-01-01 10:00:{i:02d}") for i, p in enumerate(pages)]
    return act.normalize_actions(spark.createDataFrame(rows, RAW_ACTIONS))


@pytest.mark.parametrize(
    "row, reason",
    [
        (("2024-01-01", 1, "a", 1, "2024-01-01 7:05:09", None, None, None, "1,2,", None, None, None), None),
        (("2024-01-01", 1, "a", 1, "2024-01-01 07:05:09", None, None, None, ",4,12,", None, None, None), None),
        (("2024-01-01", 1, "a", 1, "2024-01-01 07:05:09", None, None, None, "", None, None, None), None),
        (("2024-01-01", 1, None, 1, "2024-01-01 07:05:09", None, None, None, None, None, None, None), "no_session"),
        (("2024-01-01", 1, "", 1, "2024-01-01 07:05:09", None, None, None, None, None, None, None), "no_session"),
        (("2024-02-30", 1, "a", 1, "2024-01-01 07:05:09", None, None, None, None, None, None, None), "bad_date"),
        (("2025-3-7", 1, "a", 1, "2024-01-01 07:05:09", None, None, None, None, None, None, None), "bad_date"),
        (("20250307", 1, "a", 1, "2024-01-01 07:05:09", None, None, None, None, None, None, None), "bad_date"),
        (("2024-01-01", 1, "a", 1, "2024-01-01", None, None, None, None, None, None, None), "bad_time"),
        (("2024-01-01", 1, "a", 1, "2024-01-01 24:00:00", None, None, None, None, None, None, None), "bad_time"),
        (("2024-01-01", 1, "a", 1, "2024-02-30 10:00:00", None, None, None, None, None, None, None), "bad_time"),
        (("2024-01-01", 1, "a", 1, "2024-01-01T10:00:00", None, None, None, None, None, None, None), "bad_time"),
        (("2024-01-01", 1, "a", 1, "null", None, None, None, None, None, None, None), "bad_time"),
        (("2024-01-01", 1, "a", 1, "2024-01-01 10:00:00", None, None, None, "1,x", None, None, None), "bad_list"),
        (("2024-01-01", 1, "a", 1, "2024-01-01 10:00:00", None, None, None, None, None, "3, 4", None), "bad_list"),
        (("2024-01-01", 1, "a", 1, "2024-01-01 10:00:00", None, None, None, None, None, None, "1,,2"), "bad_list"),
    ],
)
def test_raw_row_validation(spark, row, reason):
    raw = spark.createDataFrame([row], RAW_ACTIONS)
    rejects = act.action_rejects(raw).collect()
    accepted = act.normalize_actions(raw).collect()
    assert len(rejects) + len(accepted) == 1
    assert (rejects[0].reason if rejects else None) == reason


def test_typed_values(spark):
    raw = spark.createDataFrame(
        [("2024-01-01", 1, "a", 1, "2024-01-02 7:05:09", "", 3, None, ",7,7,", None, "", None)], RAW_ACTIONS
    )
    row = act.normalize_actions(raw).collect()[0]
    assert row.date == dt.date(2024, 1, 1)
    assert row.action_time == dt.datetime(2024, 1, 2, 7, 5, 9)
    assert row.search_keyword is None
    assert row.order_category_ids == [7, 7]
    assert row.pay_category_ids is None


def test_range_on_log_date(spark):
    rows = [raw_row(1, "a", 1, "2024-01-01 10:00:00", date="2024-01-03"), raw_row(1, "a", 1, "2024-01-01 10:00:01")]
    raw = spark.createDataFrame(rows, RAW_ACTIONS)
    assert act.actions_by_date(raw, "2024-01-01", "2024-01-02").count() == 1
    assert act.actions_by_date(raw, "2024-01-03", "2024-01-01").count() == 0


def test_text_after_a_tasks_json_object_is_not_json(spark):
    texts = ['{"select_start_date": "2024-01-01", "select_end_date": "2024-01-02"}' + end for end in ("", " ", "] junk", " junk", ",{}", "]")]
    rows = [(i, "t", None, None, None, "session", "created", text) for i, text in enumerate(texts)]
    found = tsk.task_params(spark.createDataFrame(rows, TASKS)).orderBy("task_id").collect()
    assert [r.problem for r in found] == [None, None] + ["bad_json"] * 4


def test_a_task_without_end_costs_no_more_than_the_log(spark, scratch):
    folder = f"{scratch}/endless-{uuid.uuid4().hex}"
    param = '{"select_start_date": "0001-01-01", "select_end_date": "9999-12-31"}'
    tasks = spark.createDataFrame([(1, "t", None, None, None, "session", "created", param)], TASKS)
    write_tables(spark, folder, golden_raw(spark), golden_users(spark), tasks)
    params = batch.runnable_tasks(catalog.tasks(spark, folder), "session")
    assert batch._task_days(spark, folder, params).count() == 3
    assert batch.all_task_session_stats(spark, folder).first().session_count == 5
    assert batch.all_task_conversion(spark, folder).count() == 0
