"""Reading and validating the raw action log.

The log arrives as text: dates and times as strings, id lists as comma text. One
`select` types every row and names the first reason a row cannot be used; accepted
and rejected rows are then two filters over that same projection, so together they
account for every input row exactly once.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.functions.columns import id_list, id_list_ok, strict_date, strict_time
from visitflow.schemas import ID_LIST_COLUMNS, RAW_ACTION_COLUMNS, RAW_ACTIONS

REJECT_REASONS = ["no_session", "bad_date", "bad_time", "bad_list"]


def read_raw_actions(spark: SparkSession, path: str) -> DataFrame:
    """The raw log at `path` (Parquet), read with its declared schema."""
    return spark.read.schema(RAW_ACTIONS).parquet(path)


def _checks() -> dict[str, Column]:
    """What must hold for a row to be valid, in order, by the reason given if it does not; none is ever null."""
    session = F.col("session_id")
    return {
        "no_session": session.isNotNull() & (session != ""),
        "bad_date": strict_date("date").isNotNull(),
        "bad_time": strict_time("action_time").isNotNull(),
        "bad_list": reduce(and_, map(id_list_ok, ID_LIST_COLUMNS)),
    }


def _reason() -> Column:
    return F.coalesce(*(F.when(~ok, F.lit(reason)) for reason, ok in _checks().items()))


def classify_actions(raw: DataFrame) -> DataFrame:
    """Raw rows with a `reason` column: null for a valid row, else the first failed check."""
    return raw.select(*[F.col(c) for c in RAW_ACTION_COLUMNS], _reason().alias("reason"))


def _typed(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    keyword = F.col("search_keyword")
    return df.select(
        strict_date("date").alias("date"),
        F.col("user_id"),
        F.col("session_id"),
        F.col("page_id"),
        strict_time("action_time").alias("action_time"),
        F.when(keyword != "", keyword).alias("search_keyword"),
        F.col("click_category_id"),
        F.col("click_product_id"),
        *[id_list(c).alias(c) for c in ID_LIST_COLUMNS],
        *keep,
    )


def normalize_actions(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed actions: every raw row that passes validation, repeats included; `keep` names further columns to pass on."""
    # Separate conditions are cheaper than looking for the first reason.
    return _typed(raw.where(reduce(and_, _checks().values())), keep)


def action_rejects(raw: DataFrame) -> DataFrame:
    """Every raw row that fails validation, unchanged, with the first reason it fails."""
    return classify_actions(raw).where(F.col("reason").isNotNull())


def _as_date(value) -> dt.date | None:
    if isinstance(value, dt.datetime):
        return value.date()
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def raw_in_range(raw: DataFrame, start=None, end=None) -> DataFrame:
    """Raw rows whose log-date text can lie in [start, end].

    Valid dates are `yyyy-MM-dd`, whose text order is date order, so this string
    predicate is exact for every row that survives validation; it reaches the
    Parquet scan as a pushed filter and prunes row groups and date partitions.
    """
    start, end = _as_date(start), _as_date(end)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("date") >= start.isoformat())
    if end is not None:
        cond = cond & (F.col("date") <= end.isoformat())
    return raw.where(cond)


def actions_by_date(raw: DataFrame, start=None, end=None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid actions whose log date lies in the inclusive range; None leaves a side open."""
    return typed_in_range(normalize_actions(raw_in_range(raw, start, end), keep), start, end)


def typed_in_range(typed: DataFrame, start=None, end=None) -> DataFrame:
    """Typed actions whose log date lies in the inclusive range; on an ingested table only those dates are read."""
    start, end = _as_date(start), _as_date(end)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("date") >= F.lit(start.isoformat()).cast("date"))
    if end is not None:
        cond = cond & (F.col("date") <= F.lit(end.isoformat()).cast("date"))
    return typed.where(cond)


def is_kind(kind: str) -> Column:
    """Whether an action is a 'click', 'order' or 'pay'; kinds are not exclusive."""
    if kind == "click":
        return F.col("click_category_id").isNotNull()
    if kind in ("order", "pay"):
        return F.size(F.coalesce(f"{kind}_category_ids", F.array())) > 0
    raise ValueError(f"unknown action kind {kind!r}; expected 'click', 'order' or 'pay'")


def actions_by_kind(actions: DataFrame, kind: str) -> DataFrame:
    """Click, order or payment actions; kinds are not exclusive."""
    return actions.where(is_kind(kind))
