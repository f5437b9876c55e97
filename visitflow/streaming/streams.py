"""Continuous versions of ingest, session summaries, category counts and page transitions.

All four read the raw log as a file stream with its declared schema and keep
their progress in a checkpoint folder, so stopping and restarting a query
resumes where it left off:

* `stream_ingest_actions` uses two file sinks (typed actions by date, and the
  quarantine); Spark's file sink commits each micro-batch exactly once.
* `stream_category_scorecard` is a stateful streaming aggregation; each trigger
  rewrites the (catalogue-sized) count table with the current totals.
* `stream_session_summary` adds each micro-batch's partial summaries to the same
  kind of table as the daily upsert, under the micro-batch's id, so a replayed
  batch changes nothing and late rows update their sessions whenever they arrive
  (no watermark drops them).
* `stream_page_transitions` logs each micro-batch's page views in the same way and
  counts adjacent pages over the whole log once the input has been processed, so a
  late row between two earlier ones replaces the pair it splits. A batch costs no
  more than its own rows; the count costs one pass over three narrow columns.

`run_until_caught_up` drives a query with an available-now trigger: it
processes every file present and stops, which is how a scheduled job (or a
test) runs a stream to completion.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitflow.operators import categories as cat
from visitflow.operators import flows
from visitflow.plans.ingest import fold_batches, merge_batch, read_session_summaries
from visitflow.schemas import ACTION_COLUMNS, ACTIONS, RAW_ACTIONS
from visitflow.sources import actions as act
from visitflow.sources.catalog import ACTIONS_TABLE, table_path
from visitflow.sources.commits import Commits
from visitflow.sources.results import job_folder

PAGE_LOG = T.StructType(
    [
        T.StructField("session_id", T.StringType()),
        T.StructField("action_time", T.TimestampNTZType()),
        T.StructField("page_id", T.LongType()),
    ]
)
#: Log dates whose files a task writes side by side; rows of further dates are sorted first.
OPEN_DATES = 100
TRANSITIONS = "from_page bigint, to_page bigint, transitions bigint"
SCORECARD = T.StructType(
    [
        T.StructField("category_id", T.LongType()),
        T.StructField("click_count", T.LongType()),
        T.StructField("order_count", T.LongType()),
        T.StructField("payment_count", T.LongType()),
    ]
)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def read_log_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """The raw log files under folder `source` as a stream, with the declared schema.

    A file stream watches a folder; when `source` names a single file, its
    folder is watched with a filter matching that file's name only.
    """
    # Files count however old they are; by default the stream would pass over those a week older than the newest.
    reader = spark.readStream.schema(RAW_ACTIONS).option("maxFileAge", "36500d")
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    if _is_file(spark, source):
        folder, name = source.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def run_until_caught_up(writer, name: str, checkpoint: str, path: str | None = None) -> None:
    """Start a stream writer with an available-now trigger and wait until it has processed all input."""
    w = writer.queryName(name).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query = w.start(path) if path is not None else w.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _source(tables: str, source: str | None) -> str:
    return source if source is not None else table_path(tables, ACTIONS_TABLE)


# ---------------------------------------------------------------- ingest


@contextmanager
def files_kept_open(spark: SparkSession, most: int = OPEN_DATES) -> Iterator[None]:
    """Meanwhile, a task that writes to several partitions keeps a file open for each, up to `most`, and need not sort its rows."""
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key)
    spark.conf.set(key, str(most))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def stream_ingest(spark: SparkSession, source: str, out: str, files_per_trigger: int | None = None) -> None:
    raw = read_log_stream(spark, source, files_per_trigger)
    accepted = act.normalize_actions(raw)
    rejected = act.classify_actions(raw).where(F.col("reason").isNotNull())
    with files_kept_open(spark):
        run_until_caught_up(
            accepted.writeStream.format("parquet").partitionBy("date").outputMode("append"),
            "ingest_accepted",
            f"{out}/_checkpoints/actions",
            f"{out}/actions",
        )
    run_until_caught_up(
        rejected.writeStream.format("parquet").outputMode("append"),
        "ingest_quarantine",
        f"{out}/_checkpoints/quarantine",
        f"{out}/quarantine",
    )


def read_stream_ingested(spark: SparkSession, out: str) -> DataFrame:
    schema = T.StructType([f for f in ACTIONS.fields if f.name != "date"] + [T.StructField("date", T.DateType())])
    return spark.read.schema(schema).parquet(f"{out}/actions").select(*ACTION_COLUMNS)


def stream_ingest_actions(
    spark: SparkSession, tables: str, out: str | None = None, source: str | None = None
) -> DataFrame:
    """Ingest the log continuously; returns the typed action table written so far."""
    source = _source(tables, source)
    out = job_folder(spark, out, "stream_ingest", source)
    stream_ingest(spark, source, out)
    return read_stream_ingested(spark, out)


# ---------------------------------------------------------------- category counts


def stream_category_scorecard(
    spark: SparkSession, tables: str, out: str | None = None, source: str | None = None
) -> DataFrame:
    """Running click, order and payment mentions per category; returns the current totals."""
    source = _source(tables, source)
    out = job_folder(spark, out, "stream_category_scorecard", source)
    valid = act.normalize_actions(read_log_stream(spark, source))
    counts = cat.category_scorecard(valid)

    def publish(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/scorecard")

    run_until_caught_up(
        counts.writeStream.outputMode("complete").foreachBatch(publish),
        "category_scorecard",
        f"{out}/_checkpoints/scorecard",
    )
    return spark.read.schema(SCORECARD).parquet(f"{out}/scorecard")


# ---------------------------------------------------------------- session summaries


def stream_session_summary(
    spark: SparkSession, tables: str, out: str | None = None, source: str | None = None
) -> DataFrame:
    """Session summaries kept current as actions arrive; returns the summary table."""
    source = _source(tables, source)
    out = job_folder(spark, out, "stream_session_summary", source)
    table = f"{out}/summary"
    valid = act.normalize_actions(read_log_stream(spark, source))

    def merge(batch: DataFrame, epoch: int) -> None:
        merge_batch(batch.sparkSession, table, batch, f"epoch={epoch}")

    run_until_caught_up(valid.writeStream.foreachBatch(merge), "session_summary", f"{out}/_checkpoints/summary")
    fold_batches(spark, table)
    return read_session_summaries(spark, table)


# ---------------------------------------------------------------- page transitions


def log_pages(spark: SparkSession, table: str, actions: DataFrame, batch: str) -> bool:
    """Add one batch of page views to the page log; false if that batch is already in."""
    commits = Commits(spark, table)
    if batch in commits.published():
        return False
    data = commits.new_folder()
    actions.select("session_id", "action_time", "page_id").write.parquet(f"{table}/{data}")
    return commits.publish(batch, data)


def read_page_transitions(spark: SparkSession, table: str) -> DataFrame:
    """Adjacent page pairs over all page views logged so far."""
    folders = [f"{table}/{data}" for data in Commits(spark, table).published().values()]
    log = spark.read.schema(PAGE_LOG).parquet(*folders) if folders else spark.createDataFrame([], PAGE_LOG)
    return flows.page_transitions(log)


def stream_page_transitions(
    spark: SparkSession, tables: str, out: str | None = None, source: str | None = None
) -> DataFrame:
    """Adjacent page-pair counts over the arriving log; writes and returns the current counts."""
    source = _source(tables, source)
    out = job_folder(spark, out, "stream_page_transitions", source)
    valid = act.normalize_actions(read_log_stream(spark, source))

    def log(batch: DataFrame, epoch: int) -> None:
        log_pages(batch.sparkSession, f"{out}/page_log", batch, f"epoch={epoch}")

    run_until_caught_up(valid.writeStream.foreachBatch(log), "page_transitions", f"{out}/_checkpoints/pairs")
    # Each state of the log has its own version of the counts, so readers of an earlier one are not disturbed.
    counts = Commits(spark, f"{out}/transitions")
    version = f"batches={len(Commits(spark, f'{out}/page_log').published())}"
    if version not in counts.published():
        data = counts.new_folder()
        read_page_transitions(spark, f"{out}/page_log").write.parquet(f"{out}/transitions/{data}")
        counts.publish(version, data)
    return spark.read.schema(TRANSITIONS).parquet(f"{out}/transitions/{counts.published()[version]}")
