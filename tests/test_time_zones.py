"""Zoneless times mean the same in every session time zone; strict texts and parameters."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from visitflow.functions.columns import id_list_ok, strict_date, strict_time
from visitflow.plans import jobs, reports
from visitflow.schemas import RAW_ACTIONS
from visitflow.sources import actions as act
from visitflow.sources.tasks import task_params


@pytest.fixture
def zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    yield lambda name: spark.conf.set("spark.sql.session.timeZone", name)
    spark.conf.set("spark.sql.session.timeZone", before)


def test_results_do_not_depend_on_the_session_zone(spark, data_root, zone):
    tables, found = os.path.join(data_root, "sf0.01"), []
    for name in ("UTC", "America/New_York", "Europe/Berlin"):
        zone(name)
        details = reports.detail_rows(jobs.normalize_actions(spark, tables), 1).select("session_id", "action_time")
        found.append(
            [sorted(map(str, spark_rows(df)[1])) for df in (jobs.page_transitions(spark, tables), jobs.session_summary(spark, tables))]
            + [details.agg(F.sum(F.xxhash64("session_id", "action_time").cast("decimal(38,0)"))).first()[0]]
        )
    assert found[0] == found[1] == found[2]


def test_visit_over_an_hour_that_a_zone_skips(spark, zone):
    zone("America/New_York")
    # Made-up rows of one visit in the night when clocks go forward there.
    rows = [("2025-03-09", 1, "s", 1, f"2025-03-09 {t}", *[None] * 7) for t in ("2:30:00", "3:10:00")]
    actions = act.normalize_actions(spark.createDataFrame(rows, RAW_ACTIONS))
    from visitflow.operators.sessions import session_summary

    summary = session_summary(actions)
    assert summary.first().visit_length == 2400
    assert reports.sample_rows(summary, 1).first().start_time == "2025-03-09 02:30:00"
    assert act.actions_by_date(spark.createDataFrame(rows, RAW_ACTIONS), dt.datetime(2025, 3, 9, 5)).count() == 2


def test_final_newlines_are_rejected(spark):
    row = spark.range(1).select(
        strict_date(F.lit("2025-03-03\n")).alias("day"), strict_time(F.lit("2025-03-03 1:00:00\n")).alias("time"), id_list_ok(F.lit("4,12\n")).alias("ids")
    )
    assert row.first() == (None, None, False)


def test_bracketed_text_and_text_after_the_object(spark):
    dates = '"select_start_date": "2025-03-03", "select_end_date": "2025-03-04"'
    texts = ['{%s, "occupations": "[x],y"}' % dates, '{%s} junk' % dates, '{%s, "occupations": ["x", "y"]}' % dates]
    tasks = spark.createDataFrame([(i, "session", t) for i, t in enumerate(texts)], "task_id bigint, task_type string, task_param string")
    found = {r.task_id: (r.occupations, r.problem) for r in task_params(tasks).collect()}
    assert found[0] == (["[x]", "y"], None) and found[1][1] == "bad_json" and found[2] == (["x", "y"], None)
