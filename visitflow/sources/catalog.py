"""Where the input tables live: one Parquet dataset per table under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ACTIONS_TABLE = "user_visit_action"
USERS_TABLE = "user_info"
TASKS_TABLE = "task_info"


class ValidatedTables(str):
    """A base folder of tables whose valid actions are at hand in typed form, for jobs that read the log many times."""

    actions: DataFrame

    @classmethod
    def of(cls, tables: str, actions: DataFrame) -> ValidatedTables:
        found = cls(tables)
        found.actions = actions
        return found


def table_path(tables: str, name: str) -> str:
    """Path of table `name` under the base folder `tables`."""
    return f"{tables.rstrip('/')}/{name}.parquet"


def qualified(spark: SparkSession, path: str) -> str:
    """The path with its file system, as catalogs record it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()


def raw_actions(spark: SparkSession, tables: str) -> DataFrame:
    from visitflow.sources.actions import read_raw_actions

    return read_raw_actions(spark, table_path(tables, ACTIONS_TABLE))


def users(spark: SparkSession, tables: str) -> DataFrame:
    from visitflow.sources.users import read_users

    return read_users(spark, table_path(tables, USERS_TABLE))


def tasks(spark: SparkSession, tables: str) -> DataFrame:
    from visitflow.sources.tasks import read_tasks

    return read_tasks(spark, table_path(tables, TASKS_TABLE))


def register_views(spark: SparkSession, tables: str, typed: bool = True) -> list[str]:
    """Expose the inputs to SQL as temporary views and return their names.

    `user_visit_action` is the raw log; with `typed` (the default) the validated,
    typed log is also exposed as `actions`. Queries can then use Spark SQL with
    named parameters, for example
    `spark.sql("SELECT count(*) FROM actions WHERE date BETWEEN :a AND :b", args={...})`.
    """
    from visitflow.sources.actions import normalize_actions

    raw = raw_actions(spark, tables)
    raw.createOrReplaceTempView(ACTIONS_TABLE)
    users(spark, tables).createOrReplaceTempView(USERS_TABLE)
    tasks(spark, tables).createOrReplaceTempView(TASKS_TABLE)
    names = [ACTIONS_TABLE, USERS_TABLE, TASKS_TABLE]
    if typed:
        normalize_actions(raw).createOrReplaceTempView("actions")
        names.append("actions")
    return names
