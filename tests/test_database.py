"""Reports that read their task from a database and put their rows there, and writes that count once."""

import uuid

import pytest
from golden import golden_raw, golden_users, write_tables

from visitflow.plans import reports
from visitflow.schemas import TASKS
from visitflow.sources import results, tasks

RANGE = '"select_start_date": "2024-01-01", "select_end_date": "2024-01-02"'


@pytest.fixture(scope="module")
def tables(spark, scratch):
    """The golden log with two made-up tasks."""
    rows = [
        (1, "a", None, None, None, "session", "created", "{" + RANGE + "}"),
        (2, "b", None, None, None, "page", "created", "{" + RANGE + ', "target_PageFlow": "1,2,3"}'),
        (3, "c", None, None, None, "session", "created", "{}"),
        (4, "d", None, None, None, "other", "created", "{" + RANGE + "}"),
    ]
    folder = f"{scratch}/database-{uuid.uuid4().hex}"
    return write_tables(spark, folder, golden_raw(spark), golden_users(spark), spark.createDataFrame(rows, TASKS))


def test_each_replacement_is_logged(spark, tables, scratch, monkeypatch):
    warehouse = f"{scratch}/wh-{uuid.uuid4().hex}"
    reports.page_flow_report(spark, tables, 2, warehouse=warehouse)

    def fail(*_):
        raise OSError("disk full")

    monkeypatch.setattr(results, "write_task_rows", fail)
    with pytest.raises(OSError):
        reports.page_flow_report(spark, tables, 2, warehouse=warehouse)
    log = spark.read.parquet(f"{warehouse}/report_write").orderBy("replaced_at").collect()
    assert [(r.task_id, r.output, r.replaced_at is None, r.row_count) for r in log] == [
        (2, "page_split_conversion_rate", True, None),
        (2, "page_split_conversion_rate", False, 1),
    ]
