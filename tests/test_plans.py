"""Physical plan shape: pushed date filters, top-k nodes, per-partition group limits, no Python evaluation."""

import os

import pytest
from visitflow.operators import sessions as ses
from visitflow.plans import batch, jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def test_date_range_reaches_the_scan(spark, tables):
    plan = _plan(jobs.actions_by_date(spark, tables, "2025-03-10", "2025-03-12"))
    scan = [line for line in plan.splitlines() if "FileScan" in line and "user_visit_action" in line][0]
    pushed = scan.split("PushedFilters:")[1]
    assert "GreaterThanOrEqual(date,2025-03-10)" in pushed and "LessThanOrEqual(date,2025-03-12)" in pushed


def test_column_pruning(spark, tables):
    plan = _plan(jobs.page_transitions(spark, tables))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    read_schema = scan.split("ReadSchema:")[1]
    assert "search_keyword" not in read_schema and "click_product_id" not in read_schema


def test_top_k_nodes(spark, tables):
    assert "TakeOrderedAndProject" in _plan(jobs.top_categories(spark, tables))
    assert "WindowGroupLimit" in _plan(jobs.top_sessions_per_category(spark, tables))
    assert "WindowGroupLimit" in _plan(jobs.stratified_sample(spark, tables))


@pytest.mark.parametrize(
    "name",
    ["session_summary", "session_distribution", "category_scorecard", "top_session_details", "session_details",
     "page_transitions", "conversion_summary", "sample_quotas", "approx_top_keywords", "ranked_categories",
     "stratified_sample", "daily_category_scorecard", "approx_distinct_sessions_per_category",
     "approx_visit_length_quantiles", "all_task_session_stats", "all_task_conversion"],
)
def test_no_python_evaluation(spark, tables, name):
    job = getattr(jobs, name) if hasattr(jobs, name) else getattr(batch, name)
    plan = _plan(job(spark, tables))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_validation_needs_no_shuffle_and_transitions_spread_a_session(spark, tables):
    assert "Exchange" not in _plan(jobs.normalize_actions(spark, tables))
    exchanges = [line for line in _plan(jobs.page_transitions(spark, tables)).splitlines() if "Exchange hashpartitioning(session_id" in line]
    assert any("slot" in line.split(", ")[1] for line in exchanges)


def test_only_actions_with_a_category_are_joined_to_the_cohort(spark, tables):
    assert "isnotnull(click_category_id" in _plan(jobs.category_scorecard(spark, tables)).split("LeftSemi", 1)[1]


def test_actions_are_not_sorted_to_join_the_cohort(spark):
    actions = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), (None, 3)], "session_id string, page_id bigint")
    cohort = spark.createDataFrame([("a",), ("a",), (None,)], "session_id string")
    broadcast = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(broadcast)
    spark.conf.set(broadcast, "-1")
    try:
        joined = ses.cohort_actions(actions, cohort)
        assert "Sort" not in _plan(joined)
        assert [tuple(row) for row in joined.collect()] == [("a", 1), ("a", 1)]
    finally:
        spark.conf.set(broadcast, before)


def test_only_rows_of_chosen_sessions_are_typed(spark, tables):
    plan = _plan(jobs.top_session_details(spark, tables))
    assert plan.index("transform(") < plan.index("BroadcastHashJoin")


def test_valid_rows_are_found_without_naming_reasons(spark, tables):
    assert "no_session" not in _plan(jobs.category_scorecard(spark, tables))
