"""Runnable jobs: each reads the input tables from a base folder and returns a DataFrame.

Every job takes the Spark session and the folder holding the tables
(`user_visit_action`, `user_info`, `task_info`, one Parquet dataset each),
then keyword parameters. With the defaults, a job runs over the whole log:
no date range and, for cohort jobs, no cohort filter. The single-filter jobs
default to an example audience so that the filter has something to do.

Nothing here collects data to the driver except the one task row a
task-driven job needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.operators import approx
from visitflow.operators import categories as cat
from visitflow.operators import distribution as dist
from visitflow.operators import flows
from visitflow.operators import funnel
from visitflow.operators import products
from visitflow.operators import sampling as smp
from visitflow.operators import sessions as ses
from visitflow.operators import visits
from visitflow.operators.plan_utils import saved
from visitflow.schemas import REPORT_WRITES
from visitflow.sources import actions as act
from visitflow.sources import catalog
from visitflow.sources import results
from visitflow.sources import tasks as tsk
from visitflow.sources.tasks import TaskParams

DEFAULT_FLOW = (1, 2, 3, 4, 5)
# Example audience used by the single-filter jobs when no value is given.
EXAMPLE_MIN_AGE, EXAMPLE_MAX_AGE = 18, 40
EXAMPLE_OCCUPATIONS = ("engineer", "teacher")
EXAMPLE_CITIES = ("Mormoor", "Valmora")
EXAMPLE_GENDER = "female"
EXAMPLE_KEYWORDS = ("linen hose", "tundra headphones")
EXAMPLE_CATEGORIES = (1, 2)


# ---------------------------------------------------------------- inputs


def _ranged(spark: SparkSession, tables: str, start=None, end=None) -> DataFrame:
    if isinstance(tables, catalog.ValidatedTables):
        return act.typed_in_range(tables.actions, start, end)
    return act.actions_by_date(catalog.raw_actions(spark, tables), start, end)


def _sessions_users(spark: SparkSession, tables: str, start=None, end=None) -> DataFrame:
    sessions = ses.session_summary(_ranged(spark, tables, start, end))
    return ses.sessions_with_users(sessions, catalog.users(spark, tables))


def _cohort(spark: SparkSession, tables: str, params: TaskParams) -> tuple[DataFrame, DataFrame]:
    """(ranged actions, cohort) for a task's range and filters."""
    ranged = _ranged(spark, tables, params.start_date, params.end_date)
    sessions_users = ses.sessions_with_users(ses.session_summary(ranged), catalog.users(spark, tables))
    return ranged, ses.session_cohort(sessions_users, params)


def _details(spark: SparkSession, tables: str, params: TaskParams) -> tuple[DataFrame, DataFrame]:
    ranged, cohort = _cohort(spark, tables, params)
    return cohort, ses.cohort_actions(ranged, cohort)


def pending_task_id(spark: SparkSession, tables: str, task_type: str | None = None) -> int:
    """The lowest id among tasks still in status 'created' (optionally of one type)."""
    return pending_task(catalog.tasks(spark, tables), task_type)


def pending_task(tasks: DataFrame, task_type: str | None = None) -> int:
    """Like `pending_task_id`, for any frame of tasks."""
    tasks = tasks.where(F.col("task_status") == "created")
    if task_type is not None:
        tasks = tasks.where(F.col("task_type") == task_type)
    row = tasks.agg(F.min("task_id").alias("id")).collect()[0]
    if row["id"] is None:
        raise tsk.TaskError("no pending task")
    return int(row["id"])


# ---------------------------------------------------------------- log and dimensions


def normalize_actions(spark: SparkSession, tables: str) -> DataFrame:
    """Typed valid actions, repeats kept."""
    return act.normalize_actions(catalog.raw_actions(spark, tables))


def action_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Raw rows that fail validation, with the first reason."""
    return act.action_rejects(catalog.raw_actions(spark, tables))


def actions_by_date(spark: SparkSession, tables: str, start=None, end=None) -> DataFrame:
    """Valid actions whose log date is in [start, end]."""
    return _ranged(spark, tables, start, end)


def user_profiles(spark: SparkSession, tables: str) -> DataFrame:
    return catalog.users(spark, tables)


def task_lookup(spark: SparkSession, tables: str, task_id: int | None = None) -> DataFrame:
    """The task row with this id (default: the oldest pending task)."""
    if task_id is None:
        task_id = pending_task_id(spark, tables)
    return tsk.task_lookup(catalog.tasks(spark, tables), task_id)


def task_params(spark: SparkSession, tables: str) -> DataFrame:
    """Typed parameters and `problem` of every task."""
    return tsk.task_params(catalog.tasks(spark, tables))


# ---------------------------------------------------------------- sessions and cohorts


def session_summary(spark: SparkSession, tables: str, start=None, end=None) -> DataFrame:
    return ses.session_summary(_ranged(spark, tables, start, end))


def sessions_with_users(spark: SparkSession, tables: str, start=None, end=None) -> DataFrame:
    return _sessions_users(spark, tables, start, end)


def filter_age(
    spark: SparkSession, tables: str, start=None, end=None, min_age=EXAMPLE_MIN_AGE, max_age=EXAMPLE_MAX_AGE
) -> DataFrame:
    return ses.filter_age(_sessions_users(spark, tables, start, end), min_age, max_age)


def filter_occupation(
    spark: SparkSession, tables: str, start=None, end=None, occupations: Sequence[str] | None = EXAMPLE_OCCUPATIONS
) -> DataFrame:
    return ses.filter_occupation(_sessions_users(spark, tables, start, end), occupations)


def filter_city(
    spark: SparkSession, tables: str, start=None, end=None, cities: Sequence[str] | None = EXAMPLE_CITIES
) -> DataFrame:
    return ses.filter_city(_sessions_users(spark, tables, start, end), cities)


def filter_gender(
    spark: SparkSession, tables: str, start=None, end=None, gender: str | None = EXAMPLE_GENDER
) -> DataFrame:
    return ses.filter_gender(_sessions_users(spark, tables, start, end), gender)


def filter_keywords(
    spark: SparkSession, tables: str, start=None, end=None, keywords: Sequence[str] | None = EXAMPLE_KEYWORDS
) -> DataFrame:
    return ses.filter_keywords(_sessions_users(spark, tables, start, end), keywords)


def filter_categories(
    spark: SparkSession, tables: str, start=None, end=None, category_ids: Sequence[int] | None = EXAMPLE_CATEGORIES
) -> DataFrame:
    return ses.filter_categories(_sessions_users(spark, tables, start, end), category_ids)


def session_cohort(spark: SparkSession, tables: str, params: TaskParams = TaskParams()) -> DataFrame:
    return _cohort(spark, tables, params)[1]


def cohort_actions(spark: SparkSession, tables: str, params: TaskParams = TaskParams()) -> DataFrame:
    return _details(spark, tables, params)[1]


# ---------------------------------------------------------------- distribution


def visit_length_bucket(spark: SparkSession, tables: str, start=None, end=None) -> DataFrame:
    return dist.visit_length_buckets(session_summary(spark, tables, start, end))


def step_length_bucket(spark: SparkSession, tables: str, start=None, end=None) -> DataFrame:
    return dist.step_length_buckets(session_summary(spark, tables, start, end))


def session_bucket_counts(spark: SparkSession, tables: str, params: TaskParams = TaskParams()) -> DataFrame:
    return dist.session_bucket_counts(session_cohort(spark, tables, params))


def session_distribution(spark: SparkSession, tables: str, params: TaskParams = TaskParams()) -> DataFrame:
    return dist.session_distribution(session_bucket_counts(spark, tables, params))


# ---------------------------------------------------------------- sampling


def session_strata(spark: SparkSession, tables: str, params: TaskParams = TaskParams()) -> DataFrame:
    return smp.session_strata(session_cohort(spark, tables, params))


def hourly_session_counts(spark: SparkSession, tables: str, params: TaskParams = TaskParams()) -> DataFrame:
    return smp.hourly_session_counts(session_cohort(spark, tables, params))


def sample_quotas(
    spark: SparkSession, tables: str, params: TaskParams = TaskParams(), sample_size: int = 100
) -> DataFrame:
    return smp.sample_quotas(hourly_session_counts(spark, tables, params), sample_size)


def _sample(cohort: DataFrame, sample_size: int, seed: int) -> DataFrame:
    quotas = smp.sample_quotas(smp.hourly_session_counts(cohort), sample_size)
    return smp.stratified_sample(cohort, quotas, sample_size, seed)


def stratified_sample(
    spark: SparkSession, tables: str, params: TaskParams = TaskParams(), sample_size: int = 100, seed: int = 42
) -> DataFrame:
    return _sample(session_cohort(spark, tables, params), sample_size, seed)


def sample_details(
    spark: SparkSession, tables: str, params: TaskParams = TaskParams(), sample_size: int = 100, seed: int = 42
) -> DataFrame:
    # Sampled sessions belong to the cohort, so their actions are fetched from the log itself.
    ranged, cohort = _cohort(spark, tables, params)
    return smp.sample_details(ranged, _sample(saved(cohort), sample_size, seed), sample_size)


# ---------------------------------------------------------------- categories


def actions_by_kind(
    spark: SparkSession, tables: str, params: TaskParams = TaskParams(), kind: str = "click"
) -> DataFrame:
    return act.actions_by_kind(cohort_actions(spark, tables, params), kind)


def category_mentions(spark: SparkSession, tables: str, params: TaskParams = TaskParams()) -> DataFrame:
    return cat.category_mentions(cohort_actions(spark, tables, params))


def visited_categories(spark: SparkSession, tables: str, params: TaskParams = TaskParams()) -> DataFrame:
    return cat.visited_categories(cohort_actions(spark, tables, params))


def category_click_counts(spark: SparkSession, tables: str, params: TaskParams = TaskParams()) -> DataFrame:
    return cat.category_click_counts(cohort_actions(spark, tables, params))


def category_order_counts(spark: SparkSession, tables: str, params: TaskParams = TaskParams()) -> DataFrame:
    return cat.category_order_counts(cohort_actions(spark, tables, params))


def category_pay_counts(spark: SparkSession, tables: str, params: TaskParams = TaskParams()) -> DataFrame:
    return cat.category_pay_counts(cohort_actions(spark, tables, params))


def category_scorecard(spark: SparkSession, tables: str, params: TaskParams = TaskParams()) -> DataFrame:
    return cat.category_scorecard(cohort_actions(spark, tables, params))


def ranked_categories(spark: SparkSession, tables: str, params: TaskParams = TaskParams()) -> DataFrame:
    return cat.ranked_categories(category_scorecard(spark, tables, params))


def top_categories(
    spark: SparkSession, tables: str, params: TaskParams = TaskParams(), top_categories: int = 10
) -> DataFrame:
    return cat.top_categories(category_scorecard(spark, tables, params), top_categories)


def daily_category_scorecard(spark: SparkSession, tables: str, start=None, end=None) -> DataFrame:
    return cat.daily_category_scorecard(_ranged(spark, tables, start, end))


def session_category_clicks(spark: SparkSession, tables: str, params: TaskParams = TaskParams()) -> DataFrame:
    return cat.session_category_clicks(cohort_actions(spark, tables, params))


def _top_clicks(details: DataFrame, n_categories: int) -> DataFrame:
    # The ranking and the clicks both come from these rows, so the log is read for them once. They are kept as they
    # are: only the top categories' clicks are then summed up by session, which takes far less memory than all counts.
    mentions = saved(cat.category_mentions(details))
    top = cat.top_categories(cat.scorecard_of_mentions(mentions), n_categories)
    return cat.top_category_session_clicks(cat.clicks_of_mentions(mentions), top, n_categories)


def top_category_session_clicks(
    spark: SparkSession, tables: str, params: TaskParams = TaskParams(), top_categories: int = 10
) -> DataFrame:
    return _top_clicks(cohort_actions(spark, tables, params), top_categories)


def top_sessions_per_category(
    spark: SparkSession,
    tables: str,
    params: TaskParams = TaskParams(),
    top_categories: int = 10,
    top_sessions: int = 10,
) -> DataFrame:
    return cat.top_sessions_per_category(_top_clicks(cohort_actions(spark, tables, params), top_categories), top_sessions)


def _top_sessions(details: DataFrame, top_categories: int, top_sessions: int) -> DataFrame:
    return cat.top_sessions_per_category(_top_clicks(details, top_categories), top_sessions)


def _top_session_details(spark: SparkSession, tables: str, params: TaskParams, winners: DataFrame, most: int) -> DataFrame:
    # The raw rows are joined, so that only those of the chosen sessions are turned into typed actions.
    chosen = cat.top_session_details(catalog.raw_actions(spark, tables), winners, most)
    return act.actions_by_date(chosen, params.start_date, params.end_date, keep=("category_id",))


def top_session_details(
    spark: SparkSession,
    tables: str,
    params: TaskParams = TaskParams(),
    top_categories: int = 10,
    top_sessions: int = 10,
) -> DataFrame:
    ranged, cohort = _cohort(spark, tables, params)
    winners = _top_sessions(ses.cohort_actions(ranged, cohort), top_categories, top_sessions)
    return _top_session_details(spark, tables, params, winners, top_categories * top_sessions)


def session_details(
    spark: SparkSession,
    tables: str,
    params: TaskParams = TaskParams(),
    sample_size: int = 100,
    seed: int = 42,
    top_categories: int = 10,
    top_sessions: int = 10,
) -> DataFrame:
    # Chosen sessions belong to the cohort, so their actions are fetched from the log itself.
    ranged, cohort = _cohort(spark, tables, params)
    cohort = saved(cohort)
    sampled = smp.sample_details(ranged, _sample(cohort, sample_size, seed), sample_size)
    winners = _top_sessions(ses.cohort_actions(ranged, cohort), top_categories, top_sessions)
    return cat.session_details(sampled, _top_session_details(spark, tables, params, winners, top_categories * top_sessions))


# ---------------------------------------------------------------- page flow


def page_transitions(spark: SparkSession, tables: str, start=None, end=None) -> DataFrame:
    return flows.page_transitions(_ranged(spark, tables, start, end))


def flow_transitions(spark: SparkSession, tables: str, start=None, end=None, flow=DEFAULT_FLOW) -> DataFrame:
    return flows.flow_transitions(_ranged(spark, tables, start, end), flow)


def page_split_views(spark: SparkSession, tables: str, start=None, end=None, flow=DEFAULT_FLOW) -> DataFrame:
    return flows.page_split_views(_ranged(spark, tables, start, end), flow)


def start_page_views(spark: SparkSession, tables: str, start=None, end=None, flow=DEFAULT_FLOW) -> DataFrame:
    return flows.start_page_views(_ranged(spark, tables, start, end), flow)


def _conversion(ranged: DataFrame, flow) -> DataFrame:
    return flows.page_conversion(flows.page_split_views(ranged, flow), flows.start_page_views(ranged, flow))


def page_conversion(spark: SparkSession, tables: str, start=None, end=None, flow=DEFAULT_FLOW) -> DataFrame:
    return _conversion(_ranged(spark, tables, start, end), flow)


def conversion_summary(spark: SparkSession, tables: str, start=None, end=None, flow=DEFAULT_FLOW) -> DataFrame:
    return flows.conversion_summary(_conversion(_ranged(spark, tables, start, end), flow))


# ---------------------------------------------------------------- estimates


def approx_distinct_sessions_per_category(spark: SparkSession, tables: str, start=None, end=None) -> DataFrame:
    return approx.approx_distinct_sessions_per_category(_ranged(spark, tables, start, end))


def approx_visit_length_quantiles(
    spark: SparkSession, tables: str, start=None, end=None, probabilities=(0.5, 0.9, 0.99)
) -> DataFrame:
    return approx.approx_visit_length_quantiles(session_summary(spark, tables, start, end), probabilities)


def approx_daily_active_users(spark: SparkSession, tables: str, start=None, end=None) -> DataFrame:
    return approx.approx_daily_active_users(_ranged(spark, tables, start, end))


def approx_top_keywords(spark: SparkSession, tables: str, start=None, end=None, k: int = 20) -> DataFrame:
    return approx.approx_top_keywords(_ranged(spark, tables, start, end), k)


# ---------------------------------------------------------------- paths to purchase


def hourly_page_views(spark: SparkSession, tables: str, start=None, end=None) -> DataFrame:
    """Views per page and session start hour, to pick page flows worth tracking."""
    return funnel.hourly_page_views(_ranged(spark, tables, start, end))


def purchase_funnel(spark: SparkSession, tables: str, start=None, end=None) -> DataFrame:
    """Per category, how many sessions went from a click to an order and on to a payment."""
    return funnel.purchase_funnel(_ranged(spark, tables, start, end))


def search_outcomes(spark: SparkSession, tables: str, start=None, end=None) -> DataFrame:
    """How many searches of each keyword led to a click, an order or a payment, to find searches that fail customers."""
    return funnel.search_outcomes(_ranged(spark, tables, start, end))


# ---------------------------------------------------------------- users and products


def inactivity_visits(spark: SparkSession, tables: str, gap: int = 1800) -> DataFrame:
    """Visits told apart by gaps between a user's actions, for logs without reliable session ids."""
    return visits.inactivity_visits(catalog.raw_actions(spark, tables), gap)


def user_retention(spark: SparkSession, tables: str, start=None, end=None) -> DataFrame:
    """How many of the users first active in a week come back in each later one."""
    return visits.user_retention(_ranged(spark, tables, start, end))


def products_ordered_together(spark: SparkSession, tables: str, start=None, end=None) -> DataFrame:
    """Pairs of products that the same sessions order, for bundles and recommendations."""
    return products.products_ordered_together(_ranged(spark, tables, start, end))


def top_products_by_city(spark: SparkSession, tables: str, start=None, end=None, n: int = 10) -> DataFrame:
    """The products that each city's users click most, to plan regional offers."""
    return products.top_products_by_city(_ranged(spark, tables, start, end), catalog.users(spark, tables), n)


def task_report_status(spark: SparkSession, tables: str) -> DataFrame:
    """Which result tables hold rows for each task and when they were last replaced."""
    writes = spark.read.schema(REPORT_WRITES).parquet(catalog.table_path(tables, results.WRITES_TABLE))
    return results.report_status(catalog.tasks(spark, tables), writes)
