"""Every runnable task of the task table in one run.

Rather than looping over tasks on the driver, the task parameters become a
DataFrame with one row per day of the log in each task's range. The log is read once, over
the days that any task needs, and summed up by log date before it meets the
tasks: per session and date for the distributions, per page move and date for the
conversion rates. Only those sums are joined to the tasks on the date, so the
actions shuffled do not grow with the number of tasks. From there the operators
run with `task_id` as an extra key, and no task's filters touch another's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.functions.columns import strict_date
from visitflow.operators import distribution as dist
from visitflow.operators import flows
from visitflow.operators import sessions as ses
from visitflow.schemas import STEP_COUNT_COLUMNS, VISIT_COUNT_COLUMNS
from visitflow.sources import actions as act
from visitflow.sources import catalog
from visitflow.sources import tasks as tsk


def runnable_tasks(tasks: DataFrame, task_type: str) -> DataFrame:
    """Parsed parameters of the tasks of one type that can run."""
    return tsk.task_params(tasks).where((F.col("task_type") == task_type) & F.col("problem").isNull())


def _task_days(spark: SparkSession, tables: str, params: DataFrame) -> DataFrame:
    """(task_id, date) for every day of the log in every task's range, however far the range reaches.

    The days of the log are brought to the driver: one value each, read from a single column.
    """
    dates = catalog.raw_actions(spark, tables).select(strict_date("date").alias("date")).where("date is not null").distinct()
    days = F.array(*(F.lit(row.date) for row in dates.orderBy("date").collect())).cast("array<date>")
    covered = F.filter(days, lambda day: day.between(F.col("start_date"), F.col("end_date")))
    return params.select("task_id", F.explode(covered).alias("date"))


def _needed_actions(spark: SparkSession, tables: str, params: DataFrame) -> DataFrame:
    """Valid actions from the first day that any task covers to the last."""
    first, last = params.agg(F.min("start_date"), F.max("end_date")).first()
    actions = act.actions_by_date(catalog.raw_actions(spark, tables), first, last)
    return actions if first else actions.limit(0)


def _opt(param: str, cond: Column, is_list: bool = True) -> Column:
    """An unset (null or empty) parameter passes everything; a set one must hold (null fails)."""
    unset = F.col(param).isNull()
    if is_list:
        unset = unset | (F.size(param) == 0)
    return unset | F.coalesce(cond, F.lit(False))


def _task_cohort_condition() -> Column:
    age = (F.col("min_age").isNull() | F.col("max_age").isNull()) | F.coalesce(
        F.col("age").between(F.col("min_age"), F.col("max_age")), F.lit(False)
    )
    return (
        age
        & _opt("occupations", F.array_contains("occupations", F.col("occupation")))
        & _opt("cities", F.array_contains("cities", F.col("city")))
        & _opt("p_gender", F.col("gender") == F.col("p_gender"), is_list=False)
        & _opt("keywords", F.arrays_overlap("search_keywords", "keywords"))
        & _opt("category_ids", F.arrays_overlap("click_category_ids", "category_ids"))
    )


def all_task_session_stats(spark: SparkSession, tables: str) -> DataFrame:
    """The duration and depth distribution of every runnable session task, one row per task."""
    params = runnable_tasks(catalog.tasks(spark, tables), "session").select(
        "task_id",
        "start_date",
        "end_date",
        "min_age",
        "max_age",
        "occupations",
        "cities",
        F.col("gender").alias("p_gender"),
        "keywords",
        "category_ids",
    )
    daily = ses.session_partials(_needed_actions(spark, tables, params), by=("date",))
    sessions = ses.merged_partials(daily.join(_task_days(spark, tables, params), "date"), by=("task_id",))
    profiles = catalog.users(spark, tables).select("user_id", "age", "occupation", "city", "gender")
    with_users = sessions.join(profiles, "user_id", "inner")
    cohort = with_users.join(params.drop("start_date", "end_date"), "task_id", "inner").where(_task_cohort_condition())
    counts = dist.session_bucket_counts(cohort, by=("task_id",))
    names = ["session_count"] + VISIT_COUNT_COLUMNS + STEP_COUNT_COLUMNS
    every_task = params.select("task_id").join(counts, "task_id", "left").select(
        "task_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in names]
    )
    return dist.session_distribution(every_task, by=("task_id",))


def all_task_conversion(spark: SparkSession, tables: str) -> DataFrame:
    """The packed page-split conversion rates of every runnable page task, one row per task."""
    params = runnable_tasks(catalog.tasks(spark, tables), "page").select(
        "task_id", "start_date", "end_date", "page_flow"
    )
    steps = params.select(
        "task_id",
        F.posexplode(F.arrays_zip(F.slice("page_flow", 1, F.size("page_flow") - 1), F.slice("page_flow", 2, F.size("page_flow") - 1))).alias("pos", "pair"),
    ).select(
        "task_id",
        (F.col("pos") + 1).cast("int").alias("step"),
        F.col("pair")["0"].alias("from_page"),
        F.col("pair")["1"].alias("to_page"),
    )
    first_pages = params.select("task_id", F.element_at("page_flow", 1).alias("start_page"))
    actions, days = _needed_actions(spark, tables, params), _task_days(spark, tables, params)

    moves = flows.transitions_by_range(actions, days)
    split_views = steps.join(moves, ["task_id", "from_page", "to_page"], "left").select(
        "task_id", "step", "from_page", "to_page", F.coalesce("views", F.lit(0)).cast("bigint").alias("views")
    )
    daily_views = actions.groupBy("date", F.col("page_id").alias("start_page")).agg(F.count(F.lit(1)).alias("views"))
    start_counts = (
        first_pages.join(days, "task_id")
        .join(daily_views, ["date", "start_page"])
        .groupBy("task_id")
        .agg(F.sum("views").alias("views"))
    )
    start_views = first_pages.join(start_counts, "task_id", "left").select(
        "task_id", "start_page", F.coalesce("views", F.lit(0)).cast("bigint").alias("views")
    )
    conversion = flows.page_conversion(split_views, start_views, by=("task_id",))
    return flows.conversion_summary(conversion, by=("task_id",))
