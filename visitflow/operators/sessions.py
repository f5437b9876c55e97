"""Visits: roll actions up into one row per session, attach the user, select a cohort.

The summary is a single hash aggregation keyed by session: Spark combines partial
aggregates on the map side, so even a session holding a large share of the log
ships only one partial row per input partition through the shuffle. The user
join runs after that aggregation (Catalyst will not move an aggregate below a
join), so it sees one row per session rather than one per action.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitflow.functions.columns import seconds_between
from visitflow.schemas import COHORT_COLUMNS, SESSION_COLUMNS
from visitflow.sources.tasks import TaskParams


def session_summary(actions: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per session: least user, sorted keyword and click sets, start, end, duration, action count.

    `by` adds leading grouping columns, for example a task id when one pass
    summarises the sessions of many tasks at once.
    """
    agg = actions.groupBy(*by, "session_id").agg(
        F.min("user_id").alias("user_id"),
        F.sort_array(F.collect_set("search_keyword")).alias("search_keywords"),
        F.sort_array(F.collect_set("click_category_id")).alias("click_category_ids"),
        F.min("action_time").alias("start_time"),
        F.max("action_time").alias("end_time"),
        F.count(F.lit(1)).alias("step_length"),
    )
    return agg.select(
        *by,
        "session_id",
        "user_id",
        "search_keywords",
        "click_category_ids",
        "start_time",
        "end_time",
        seconds_between("start_time", "end_time").alias("visit_length"),
        F.col("step_length").cast("bigint").alias("step_length"),
    )


def session_partials(actions: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per-session partial summary of some actions, in a form that merges by union, min, max and sum."""
    return actions.groupBy(*by, "session_id").agg(
        F.min("user_id").alias("user_id"),
        F.collect_set("search_keyword").alias("search_keywords"),
        F.collect_set("click_category_id").alias("click_category_ids"),
        F.min("action_time").alias("start_time"),
        F.max("action_time").alias("end_time"),
        F.count(F.lit(1)).cast("bigint").alias("step_length"),
    )


def merged_partials(partials: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Session summaries from partial ones: the same rows as `session_summary` of all their actions."""

    def union_sorted(name: str) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(F.collect_list(name)))).alias(name)

    merged = partials.groupBy(*by, "session_id").agg(
        F.min("user_id").alias("user_id"),
        union_sorted("search_keywords"),
        union_sorted("click_category_ids"),
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.sum("step_length").cast("bigint").alias("step_length"),
    )
    return merged.withColumn("visit_length", seconds_between("start_time", "end_time")).select(*by, *SESSION_COLUMNS)


def sessions_with_users(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Sessions with their user's age, occupation, city and gender; unknown users drop out.

    The user table grows with the business, so no broadcast is forced: adaptive
    execution picks a broadcast only when the filtered user side is measured small.
    """
    profiles = users.select("user_id", "age", "occupation", "city", "gender")
    return sessions.join(profiles, "user_id", "inner").select(*COHORT_COLUMNS)


def _listed(values: Sequence | None) -> list | None:
    if values is None:
        return None
    values = [v for v in values if v is not None]
    return values or None


def age_condition(min_age: int | None, max_age: int | None) -> Column | None:
    """min <= age <= max when both bounds are given; otherwise no filter."""
    if min_age is None or max_age is None:
        return None
    return F.col("age").between(F.lit(int(min_age)), F.lit(int(max_age)))


def in_list_condition(column: str, values: Sequence[str] | None) -> Column | None:
    """Exact match against any listed value; an empty or missing list means no filter."""
    values = _listed(values)
    if values is None:
        return None
    return F.col(column).isin([str(v) for v in values])


def equal_condition(column: str, value: str | None) -> Column | None:
    if value is None or value == "":
        return None
    return F.col(column) == F.lit(value)


def overlap_condition(column: str, values: Sequence | None, element_type: str) -> Column | None:
    """The session's set shares at least one whole value with the list."""
    values = _listed(values)
    if values is None:
        return None
    wanted = F.array(*[F.lit(v) for v in values]).cast(f"array<{element_type}>")
    return F.coalesce(F.arrays_overlap(F.col(column), wanted), F.lit(False))


def _apply(df: DataFrame, cond: Column | None) -> DataFrame:
    return df if cond is None else df.where(F.coalesce(cond, F.lit(False)))


def filter_age(cohort: DataFrame, min_age: int | None, max_age: int | None) -> DataFrame:
    return _apply(cohort, age_condition(min_age, max_age))


def filter_occupation(cohort: DataFrame, occupations: Sequence[str] | None) -> DataFrame:
    return _apply(cohort, in_list_condition("occupation", occupations))


def filter_city(cohort: DataFrame, cities: Sequence[str] | None) -> DataFrame:
    return _apply(cohort, in_list_condition("city", cities))


def filter_gender(cohort: DataFrame, gender: str | None) -> DataFrame:
    return _apply(cohort, equal_condition("gender", gender))


def filter_keywords(cohort: DataFrame, keywords: Sequence[str] | None) -> DataFrame:
    return _apply(cohort, overlap_condition("search_keywords", keywords, "string"))


def filter_categories(cohort: DataFrame, category_ids: Sequence[int] | None) -> DataFrame:
    return _apply(cohort, overlap_condition("click_category_ids", category_ids, "bigint"))


def cohort_condition(params: TaskParams) -> Column | None:
    """The AND of every filter the task sets, as one predicate."""
    conds = [
        age_condition(params.min_age, params.max_age),
        in_list_condition("occupation", params.occupations),
        in_list_condition("city", params.cities),
        equal_condition("gender", params.gender),
        overlap_condition("search_keywords", params.keywords, "string"),
        overlap_condition("click_category_ids", params.category_ids, "bigint"),
    ]
    out = None
    for c in conds:
        if c is not None:
            c = F.coalesce(c, F.lit(False))
            out = c if out is None else out & c
    return out


def session_cohort(sessions_users: DataFrame, params: TaskParams) -> DataFrame:
    """Sessions (with user attributes) passing every filter the task sets."""
    return _apply(sessions_users, cohort_condition(params))


def cohort_actions(actions: DataFrame, cohort: DataFrame) -> DataFrame:
    """Every in-range action of the cohort's sessions, repeats kept.

    A left semi join: each action appears once however the cohort side is shaped,
    and adaptive skew handling can split a hot session on the action side.
    A task keeps only its share of the cohort's session ids in memory; the actions,
    which are many more, pass by them unsorted.
    """
    ids = cohort.select("session_id").hint("shuffle_hash")
    return actions.join(ids, "session_id", "left_semi").select(*actions.columns)
