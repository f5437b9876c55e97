"""The two task-driven reports and the writers of their result tables.

`session_report` runs one session task: it keeps the cohort and its category
mentions while five results are derived from them, reads full actions
only for the chosen sessions, and replaces the task's rows in five tables. `page_flow_report` runs one page-flow
task as a single lazy plan and replaces the task's one conversion row. `database_report` runs either kind of task
against a relational database.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from functools import partial, reduce
from uuid import uuid4

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.operators import categories as cat
from visitflow.operators import distribution as dist
from visitflow.operators import flows
from visitflow.operators import sampling as smp
from visitflow.operators import sessions as ses
from visitflow.plans import jobs
from visitflow.schemas import ACTION_COLUMNS, ACTIONS
from visitflow.sources import actions as act
from visitflow.sources import catalog
from visitflow.sources import jdbc as jdbc_io
from visitflow.sources import results as res
from visitflow.sources import tasks as tsk
from visitflow.sources.tasks import TaskParams

_log = logging.getLogger(__name__)


def _task(task_id: int):
    return F.lit(int(task_id)).cast("bigint").alias("task_id")


def _joined(c: str):
    """A list column as comma text, null when empty or absent."""
    col = F.col(c)
    return F.when(F.size(col) > 0, F.array_join(col.cast("array<string>"), ","))


def stats_rows(distribution: DataFrame, task_id: int) -> DataFrame:
    return distribution.select(_task(task_id), "*")


def sample_rows(sample: DataFrame, task_id: int) -> DataFrame:
    return sample.select(
        _task(task_id),
        "session_id",
        F.col("start_time").cast("string").alias("start_time"),
        _joined("search_keywords").alias("search_keywords"),
        _joined("click_category_ids").alias("click_category_ids"),
    )


def detail_rows(details: DataFrame, task_id: int) -> DataFrame:
    return details.select(
        _task(task_id),
        "user_id",
        "session_id",
        "page_id",
        F.col("action_time").cast("string").alias("action_time"),
        "search_keyword",
        "click_category_id",
        "click_product_id",
        *[_joined(c).alias(c) for c in ["order_category_ids", "order_product_ids", "pay_category_ids", "pay_product_ids"]],
    )


def top_category_rows(top: DataFrame, task_id: int) -> DataFrame:
    return top.select(_task(task_id), "category_id", "click_count", "order_count", "payment_count")


def top_session_rows(winners: DataFrame, task_id: int) -> DataFrame:
    return winners.select(_task(task_id), "category_id", "session_id", "click_count")


def conversion_row(summary: DataFrame, task_id: int) -> DataFrame:
    return summary.select(_task(task_id), "conversion_rate")


# ---------------------------------------------------------------- sinks


def sink_session_stats(
    spark: SparkSession, tables: str, task_id: int = 0, params: TaskParams = TaskParams(), warehouse: str | None = None
) -> DataFrame:
    """Write and read back the task's duration and depth distribution row."""
    rows = stats_rows(jobs.session_distribution(spark, tables, params), task_id)
    return res.write_and_read(rows, res.results_root(spark, warehouse), res.SESSION_STATS_TABLE, task_id)


def sink_session_sample(
    spark: SparkSession,
    tables: str,
    task_id: int = 0,
    params: TaskParams = TaskParams(),
    sample_size: int = 100,
    seed: int = 42,
    warehouse: str | None = None,
) -> DataFrame:
    rows = sample_rows(jobs.stratified_sample(spark, tables, params, sample_size, seed), task_id)
    return res.write_and_read(rows, res.results_root(spark, warehouse), res.SESSION_SAMPLE_TABLE, task_id)


def sink_session_detail(
    spark: SparkSession,
    tables: str,
    task_id: int = 0,
    params: TaskParams = TaskParams(),
    sample_size: int = 100,
    seed: int = 42,
    top_categories: int = 10,
    top_sessions: int = 10,
    warehouse: str | None = None,
) -> DataFrame:
    details = jobs.session_details(spark, tables, params, sample_size, seed, top_categories, top_sessions)
    rows = detail_rows(details, task_id)
    return res.write_and_read(rows, res.results_root(spark, warehouse), res.SESSION_DETAIL_TABLE, task_id)


def sink_top_categories(
    spark: SparkSession,
    tables: str,
    task_id: int = 0,
    params: TaskParams = TaskParams(),
    top_categories: int = 10,
    warehouse: str | None = None,
) -> DataFrame:
    rows = top_category_rows(jobs.top_categories(spark, tables, params, top_categories), task_id)
    return res.write_and_read(rows, res.results_root(spark, warehouse), res.TOP_CATEGORIES_TABLE, task_id)


def sink_top_sessions(
    spark: SparkSession,
    tables: str,
    task_id: int = 0,
    params: TaskParams = TaskParams(),
    top_categories: int = 10,
    top_sessions: int = 10,
    warehouse: str | None = None,
) -> DataFrame:
    winners = jobs.top_sessions_per_category(spark, tables, params, top_categories, top_sessions)
    rows = top_session_rows(winners, task_id)
    return res.write_and_read(rows, res.results_root(spark, warehouse), res.TOP_SESSIONS_TABLE, task_id)


def sink_conversion(
    spark: SparkSession,
    tables: str,
    task_id: int = 0,
    start=None,
    end=None,
    flow=jobs.DEFAULT_FLOW,
    warehouse: str | None = None,
) -> DataFrame:
    rows = conversion_row(jobs.conversion_summary(spark, tables, start, end, flow), task_id)
    return res.write_and_read(rows, res.results_root(spark, warehouse), res.CONVERSION_TABLE, task_id)


def jdbc_append(
    spark: SparkSession,
    tables: str,
    url: str | None = None,
    table: str = "top10_category",
    batch_size: int = 1000,
    rows: DataFrame | None = None,
    task_id: int = 0,
) -> DataFrame:
    """Append rows (by default one task's top categories) to a database table and read the table back."""
    url = url or jdbc_io.default_url(spark)
    if rows is None:
        rows = top_category_rows(jobs.top_categories(spark, tables, TaskParams()), task_id)
    jdbc_io.jdbc_append(rows, url, table, batch_size)
    return jdbc_io.jdbc_read(spark, url, table)


# ---------------------------------------------------------------- reports


@contextmanager
def session_results(
    ranged: DataFrame,
    users: DataFrame,
    params: TaskParams,
    task_id: int,
    sample_size: int = 100,
    top_categories: int = 10,
    top_sessions: int = 10,
    seed: int = 42,
) -> Iterator[dict[str, DataFrame]]:
    """The rows of a session task's five result tables, from the typed actions of its date range.

    What they share is kept while the context is open.
    """
    cohort = ses.session_cohort(ses.sessions_with_users(ses.session_summary(ranged), users), params)
    cohort = cohort.persist(StorageLevel.MEMORY_AND_DISK)
    mentions = cat.category_mentions(ses.cohort_actions(ranged, cohort)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        distribution = dist.session_distribution(dist.session_bucket_counts(cohort))
        quotas = smp.sample_quotas(smp.hourly_session_counts(cohort), sample_size)
        sample = smp.stratified_sample(cohort, quotas, sample_size, seed)
        top = cat.top_categories(cat.scorecard_of_mentions(mentions), top_categories)
        top_clicks = cat.top_category_session_clicks(cat.clicks_of_mentions(mentions), top, top_categories)
        winners = cat.top_sessions_per_category(top_clicks, top_sessions)
        detail = cat.session_details(
            smp.sample_details(ranged, sample, sample_size),
            cat.top_session_details(ranged, winners, top_categories * top_sessions),
        )
        yield {
            res.SESSION_STATS_TABLE: stats_rows(distribution, task_id),
            res.SESSION_SAMPLE_TABLE: sample_rows(sample, task_id),
            res.SESSION_DETAIL_TABLE: detail_rows(detail, task_id),
            res.TOP_CATEGORIES_TABLE: top_category_rows(top, task_id),
            res.TOP_SESSIONS_TABLE: top_session_rows(winners, task_id),
        }
    finally:
        mentions.unpersist()
        cohort.unpersist()


def conversion_results(ranged: DataFrame, params: TaskParams, task_id: int) -> dict[str, DataFrame]:
    """The row of a page-flow task's result table, from the typed actions of its date range."""
    flow = list(params.page_flow)
    conversion = flows.page_conversion(flows.page_split_views(ranged, flow), flows.start_page_views(ranged, flow))
    return {res.CONVERSION_TABLE: conversion_row(flows.conversion_summary(conversion), task_id)}


def session_report(
    spark: SparkSession,
    tables: str,
    task_id: int | None = None,
    sample_size: int = 100,
    top_categories: int = 10,
    top_sessions: int = 10,
    seed: int = 42,
    warehouse: str | None = None,
) -> DataFrame:
    """Run one session task and replace its rows in the five session tables.

    With no id, the oldest pending session task runs. Returns one row per table:
    its name and the number of rows it now holds for the task. Each replacement is
    logged (see `results.replace_and_log`).
    """
    if task_id is None:
        task_id = jobs.pending_task_id(spark, tables, "session")
    params = tsk.load_task(catalog.tasks(spark, tables), task_id, "session")
    root = res.results_root(spark, warehouse)
    ranged = jobs.actions_by_date(spark, tables, params.start_date, params.end_date)
    sizes = (sample_size, top_categories, top_sessions, seed)
    with session_results(ranged, catalog.users(spark, tables), params, task_id, *sizes) as results:
        counts = [(table, res.replace_and_log(rows, root, table, task_id)) for table, rows in results.items()]
    return spark.createDataFrame(counts, "output string, row_count bigint")


def page_flow_report(
    spark: SparkSession, tables: str, task_id: int | None = None, warehouse: str | None = None
) -> DataFrame:
    """Run one page-flow task and replace its conversion row, logging it; returns that row as stored.

    Only the task's date range applies: no user join and no cohort filter.
    """
    if task_id is None:
        task_id = jobs.pending_task_id(spark, tables, "page")
    params = tsk.load_task(catalog.tasks(spark, tables), task_id, "page")
    ranged = jobs.actions_by_date(spark, tables, params.start_date, params.end_date)
    root = res.results_root(spark, warehouse)
    ((table, rows),) = conversion_results(ranged, params, task_id).items()
    res.replace_and_log(rows, root, table, task_id)
    return res.read_task_rows(spark, root, table, task_id, rows.drop("task_id").schema)


@contextmanager
def validated_once(spark: SparkSession, tables: str, start, end, root: str) -> Iterator[str]:
    """The same tables, with the valid actions of a date range written to a table by date under `root` while in use."""
    folder = f"{root}/validated_actions/{uuid4().hex}"
    try:
        valid = jobs.actions_by_date(spark, tables, start, end)
        valid.hint("rebalance", "date").write.partitionBy("date").parquet(folder)
        yield catalog.ValidatedTables.of(tables, spark.read.schema(ACTIONS).parquet(folder).select(*ACTION_COLUMNS))
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def run_waiting_tasks(
    spark: SparkSession,
    tables: str,
    sample_size: int = 100,
    top_categories: int = 10,
    top_sessions: int = 10,
    seed: int = 42,
    warehouse: str | None = None,
    at_once: int = 4,
) -> DataFrame:
    """Run every task in status 'created', up to `at_once` at a time, and record how each one ended.

    Each task's result tables are replaced as by `session_report` and `page_flow_report`; the table `task_run` beside
    them gets its status, start and finish. One row per task: `task_status` is 'finished' or 'failed', `problem` says
    why it failed, and `row_count` is the number of rows written. A failed task does not stop the others: one that
    cannot run has the problem that `task_params` names or 'bad_type', and one that broke off while running has
    'run_failed', with the error in the log. The task table stays as it is, so the same tasks can run again. The log is
    validated once, over the days from the first to the last that any of the tasks covers.
    """
    tasks, root = catalog.tasks(spark, tables), res.results_root(spark, warehouse)
    params = tsk.task_params(tasks.where(F.col("task_status") == "created"))
    waiting = params.select("task_id", "task_type", "problem", "start_date", "end_date").collect()
    runnable = [task for task in waiting if task.problem is None and task.task_type in ("session", "page")]

    def written(tables: str, task_id: int, kind: str) -> int:
        if kind == "page":
            return page_flow_report(spark, tables, task_id, warehouse).count()
        report = session_report(spark, tables, task_id, sample_size, top_categories, top_sessions, seed, warehouse)
        return sum(row["row_count"] for row in report.collect())

    def run(tables: str, task) -> tuple[int, str, str | None, int]:
        task_id, kind, problem = task[:3]
        started, rows = res.now(), 0
        if problem is None and kind not in ("session", "page"):
            problem = "bad_type"
        if problem is None:
            try:
                rows = written(tables, task_id, kind)
            except Exception:
                _log.exception("task %s broke off", task_id)
                problem = "run_failed"
        status = "finished" if problem is None else "failed"
        ended = spark.createDataFrame([(status, started, res.now())], "task_status string, start_time timestamp_ntz, finish_time timestamp_ntz")
        res.write_task_rows(ended, root, res.RUNS_TABLE, task_id)
        return task_id, status, problem, rows

    with ExitStack() as stack:
        if runnable:
            first, last = min(task.start_date for task in runnable), max(task.end_date for task in runnable)
            tables = stack.enter_context(validated_once(spark, tables, first, last, root))
        pool = stack.enter_context(ThreadPoolExecutor(at_once))
        ended = list(pool.map(partial(run, tables), waiting))
    return spark.createDataFrame(ended, "task_id bigint, task_status string, problem string, row_count bigint")


def database_report(
    spark: SparkSession,
    users: DataFrame,
    actions_table: str,
    url: str,
    task_id: int | None = None,
    sample_size: int = 100,
    top_categories: int = 10,
    top_sessions: int = 10,
    seed: int = 42,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run one task of either type from and to a relational database.

    The task is read from the database's `task_info`; with no id, its oldest pending session task runs. The actions
    come from the catalog table `actions_table`, as `ingest.register_actions` makes it. The task's rows in its result
    tables are replaced in one transaction. Returns `task_id`, `output` (a table) and `row_count`, its rows read back.
    """
    tasks = jdbc_io.jdbc_read(spark, url, catalog.TASKS_TABLE, properties)
    if task_id is None:
        # Some databases cannot compare texts of any length, so Spark does it here.
        local = {**(properties or {}), "pushDownPredicate": "false"}
        task_id = jobs.pending_task(jdbc_io.jdbc_read(spark, url, catalog.TASKS_TABLE, local), "session")
    kind = tsk.task_lookup(tasks, task_id).first()["task_type"]
    params = tsk.load_task(tasks, task_id, "page" if kind == "page" else "session")
    ranged = act.typed_in_range(spark.table(actions_table), params.start_date, params.end_date)
    with ExitStack() as stack:
        if kind == "page":
            results = conversion_results(ranged, params, task_id)
        else:
            sizes = (sample_size, top_categories, top_sessions, seed)
            results = stack.enter_context(session_results(ranged, users, params, task_id, *sizes))
        jdbc_io.replace_task_rows(results, url, task_id, properties=properties)
    counts = [
        jdbc_io.jdbc_read(spark, url, table, properties)
        .where(F.col("task_id") == F.lit(task_id))
        .agg(F.lit(task_id).cast("bigint").alias("task_id"), F.lit(table).alias("output"), F.count(F.lit(1)).alias("row_count"))
        for table in results
    ]
    return reduce(DataFrame.unionByName, counts)
