"""Ingest, upsert and streaming jobs: exact round trips against the batch jobs, reruns and restarts."""

import os
import uuid
from collections import Counter

import pytest

from compare import spark_rows
from visitflow.operators import categories as cat
from visitflow.plans import jobs
from visitflow.sources import catalog
from visitflow.streaming import streams


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "odd")


def _rows(df):
    return Counter(spark_rows(df)[1])


def _stage_file(df, folder, name):
    """Write one frame as a single Parquet file named `name` inside `folder`."""
    tmp = f"{folder}_stage_{uuid.uuid4().hex}"
    df.coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    os.rename(os.path.join(tmp, part), os.path.join(folder, name))


def test_streams_resume_after_restart(spark, tables, scratch):
    raw = spark.read.parquet(os.path.join(tables, "user_visit_action.parquet"))
    # Later log dates arrive later; late rows of a visit arrive in the second file.
    early = raw.where("date < '2025-04-01'")
    late = raw.where("date >= '2025-04-01' or date is null or date not like '2025-%'").exceptAll(early)
    src = os.path.join(scratch, f"src-{uuid.uuid4().hex}")
    out = os.path.join(scratch, f"streams-{uuid.uuid4().hex}")
    _stage_file(early, src, "part0.parquet")
    runs = [
        ("ingest", streams.stream_ingest_actions, lambda: jobs.normalize_actions(spark, tables)),
        ("scorecard", streams.stream_category_scorecard,
         lambda: cat.category_scorecard(jobs.normalize_actions(spark, tables))),
        ("summary", streams.stream_session_summary, lambda: jobs.session_summary(spark, tables)),
        ("pairs", streams.stream_page_transitions, lambda: jobs.page_transitions(spark, tables)),
    ]
    for name, run, _ in runs:
        run(spark, tables, out=os.path.join(out, name), source=src).count()
    _stage_file(late, src, "part1.parquet")
    # A file can arrive with an old modification time.
    os.utime(os.path.join(src, "part1.parquet"), (1_000_000_000, 1_000_000_000))
    for name, run, expected in runs:
        got = run(spark, tables, out=os.path.join(out, name), source=src)
        assert _rows(got) == _rows(expected().select(*got.columns)), name
        again = run(spark, tables, out=os.path.join(out, name), source=src)
        assert _rows(again) == _rows(got), name


def test_stream_ingest_keeps_the_files_of_many_dates_open(spark, tables, scratch, monkeypatch):
    key, seen = "spark.sql.maxConcurrentOutputFileWriters", {}
    before = spark.conf.get(key)
    monkeypatch.setattr(streams, "run_until_caught_up", lambda writer, name, *paths: seen.update({name: spark.conf.get(key)}))
    streams.stream_ingest(spark, catalog.table_path(tables, catalog.ACTIONS_TABLE), f"{scratch}/stream-{uuid.uuid4().hex}")
    assert seen == {"ingest_accepted": str(streams.OPEN_DATES), "ingest_quarantine": before}
    assert spark.conf.get(key) == before
