"""Running every task at once gives, per task, exactly what running that task alone gives."""

import datetime as dt
import os
import random

import pytest
from visitflow.plans import batch, jobs
from visitflow.sources import catalog
from visitflow.sources import tasks as tsk


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def _runnable(spark, tables, task_type):
    rows = tsk.task_params(catalog.tasks(spark, tables)).where("problem is null").collect()
    return [r for r in rows if r.task_type == task_type]


def test_all_task_session_stats(spark, tables):
    got = {r.task_id: r.asDict() for r in batch.all_task_session_stats(spark, tables).collect()}
    expected_ids = set()
    for row in _runnable(spark, tables, "session"):
        expected_ids.add(row.task_id)
        alone = jobs.session_distribution(spark, tables, tsk.TaskParams.from_row(row)).collect()[0].asDict()
        mine = dict(got[row.task_id])
        mine.pop("task_id")
        assert mine == alone, row.task_id
    assert set(got) == expected_ids


def test_all_task_conversion(spark, tables):
    got = {r.task_id: r.conversion_rate for r in batch.all_task_conversion(spark, tables).collect()}
    expected = {}
    for row in _runnable(spark, tables, "page"):
        p = tsk.TaskParams.from_row(row)
        expected[row.task_id] = jobs.conversion_summary(spark, tables, p.start_date, p.end_date, p.page_flow).collect()[0][0]
    assert got == expected


def test_tasks_read_only_the_days_they_need(spark, tables):
    for job in (batch.all_task_session_stats, batch.all_task_conversion):
        plan = job(spark, tables)._jdf.queryExecution().executedPlan().toString()
        scans = [line for line in plan.splitlines() if "FileScan" in line and "user_visit_action" in line]
        assert scans and all("GreaterThanOrEqual(date," in line for line in scans)
