"""Result tables keyed by task.

Each result table is a Parquet dataset partitioned by `task_id`. A run writes a
task's rows into that task's own partition folder with overwrite semantics, so
rerunning the task, or running it again after a stop part-way, leaves exactly
one run's rows for it, even when the new result is empty; other tasks'
partitions are never touched. (A dynamic partition overwrite of the table root
would instead leave stale rows behind when the new result has no rows.)
"""

from __future__ import annotations

import datetime as dt
import hashlib
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitflow.schemas import REPORT_WRITES

SESSION_STATS_TABLE = "session_aggr_stat"
SESSION_SAMPLE_TABLE = "session_random_extract"
SESSION_DETAIL_TABLE = "session_detail"
TOP_CATEGORIES_TABLE = "top10_category"
TOP_SESSIONS_TABLE = "top10_session"
CONVERSION_TABLE = "page_split_conversion_rate"
RESULT_TABLES = [SESSION_STATS_TABLE, SESSION_SAMPLE_TABLE, SESSION_DETAIL_TABLE, TOP_CATEGORIES_TABLE, TOP_SESSIONS_TABLE, CONVERSION_TABLE]
#: The log of attempts to replace a task's rows in these tables; times are in UTC.
WRITES_TABLE = "report_write"
#: How the latest run of each task ended: `task_status`, `start_time` and `finish_time` (in UTC).
RUNS_TABLE = "task_run"


def results_root(spark: SparkSession, warehouse: str | None = None) -> str:
    """Folder holding the result tables: `warehouse`, else the session's warehouse directory."""
    if warehouse is None:
        warehouse = spark.conf.get("spark.sql.warehouse.dir") + "/visitflow"
    return warehouse.rstrip("/")


def job_folder(spark: SparkSession, out: str | None, name: str, source: str) -> str:
    """`out`, or a folder for job `name` under the results root keyed by its input.

    Stateful jobs (streams, upserts) keep progress next to their output; keying
    the default folder by the input path keeps runs over different inputs apart.
    """
    if out is not None:
        return out.rstrip("/")
    key = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{results_root(spark)}/{name}/{key}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def write_task_rows(df: DataFrame, root: str, table: str, task_id: int) -> None:
    """Replace task `task_id`'s rows of `table` with `df` (which has no task_id column)."""
    df.write.mode("overwrite").parquet(f"{root}/{table}/task_id={int(task_id)}")


def replace_and_log(df: DataFrame, root: str, table: str, task_id: int) -> int:
    """Replace the task's rows of `table` (`df` has task_id first), log the attempt and return the rows now there.

    The log is the Parquet table `report_write` beside the result tables: one row per attempt, whose `replaced_at` and
    `row_count` are null if it failed.
    """
    spark, body = df.sparkSession, df.drop("task_id")
    started, replaced, count = now(), None, None
    try:
        write_task_rows(body, root, table, task_id)
        replaced = now()
        count = read_task_rows(spark, root, table, task_id, body.schema).count()
        return count
    finally:
        # A folder for each attempt: writers into one folder would clear away each other's unfinished files.
        write_id = uuid4().int >> 65
        attempt = spark.createDataFrame([(write_id, int(task_id), table, started, replaced, count)], REPORT_WRITES)
        attempt.drop("write_id").coalesce(1).write.parquet(f"{root}/{WRITES_TABLE}/write_id={write_id}")


def now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def read_task_rows(spark: SparkSession, root: str, table: str, task_id: int, schema: T.StructType) -> DataFrame:
    """Task `task_id`'s rows of `table`, task_id first, in the table's column order."""
    full = T.StructType(list(schema.fields) + [T.StructField("task_id", T.LongType())])
    rows = spark.read.schema(full).parquet(f"{root}/{table}").where(F.col("task_id") == F.lit(int(task_id)))
    return rows.select("task_id", *[f.name for f in schema.fields])


def write_and_read(df: DataFrame, root: str, table: str, task_id: int) -> DataFrame:
    """Write a task's rows (df carries task_id first) and return what the table now holds for it."""
    body = df.drop("task_id")
    write_task_rows(body, root, table, task_id)
    return read_task_rows(df.sparkSession, root, table, task_id, body.schema)


def report_status(tasks: DataFrame, writes: DataFrame) -> DataFrame:
    """For every task and result table: whether it holds rows, how many, and when they were last replaced.

    `writes` is the log of `replace_and_log`. Attempts that never replaced anything left the earlier rows in place. Of
    several at one moment the one with the greatest `write_id` counts.
    """
    done = writes.where(F.col("replaced_at").isNotNull() & F.col("output").isin(RESULT_TABLES))
    latest = done.groupBy("task_id", "output").agg(F.max(F.struct("replaced_at", "write_id", "row_count")).alias("write"))
    outputs = F.explode(F.array(*map(F.lit, RESULT_TABLES))).alias("output")
    status = tasks.select("task_id", outputs).join(latest, ["task_id", "output"], "left")
    count = F.when(F.col("write").isNull(), F.lit(0)).otherwise(F.col("write.row_count")).cast("bigint")
    return status.select(
        "task_id",
        "output",
        F.coalesce(count > 0, F.lit(False)).alias("has_rows"),
        count.alias("row_count"),
        F.col("write.replaced_at").alias("last_replaced"),
    )
