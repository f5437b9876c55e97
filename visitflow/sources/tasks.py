"""Analysis tasks: the stored request rows and their JSON parameters.

A task's `task_param` is a JSON object whose values may be strings, numbers,
comma lists or JSON arrays. `task_params` turns a whole task table into typed
columns with one DataFrame expression, so it runs the same for one task or for
millions; `TaskParams` is the frozen driver-side copy of one parsed row.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.functions.columns import DATE_SHAPE
from visitflow.schemas import TASKS

PARAM_KEYS = [
    "select_start_date",
    "select_end_date",
    "min_Age",
    "max_Age",
    "occupations",
    "cities",
    "gender",
    "keywords",
    "categoryIds",
    "target_PageFlow",
]

_PARAM_STRUCT = "struct<" + ", ".join(f"`{k}`: string" for k in PARAM_KEYS) + ">"
_INTEGER = r"^-?[0-9]+\z"


class TaskError(ValueError):
    """A task that is missing, of the wrong type, or whose parameters cannot run."""


def read_tasks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TASKS).parquet(path)


def task_lookup(tasks: DataFrame, task_id: int) -> DataFrame:
    """The one task row with this id; an unknown id raises TaskError naming it."""
    row = tasks.where(F.col("task_id") == F.lit(task_id)).limit(2).collect()
    if not row:
        raise TaskError(f"task {task_id} does not exist")
    return tasks.where(F.col("task_id") == F.lit(task_id))


def _is_one_value(text: Column) -> Column:
    """Whether a text is one JSON value with nothing after it: followed by another item, it makes an array of two."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2, F.lit(False))


def _items(value: Column) -> Column:
    """Items of a parameter value: a JSON array's elements, else the comma list's parts."""
    as_array = F.when(_is_one_value(value), F.from_json(value, "array<string>"))
    return F.coalesce(F.when(value.startswith("["), as_array), F.split(value, ",", -1))


def _text_items(value: Column) -> Column:
    items = F.filter(_items(value), lambda x: x.isNotNull() & (x != ""))
    return F.when(F.size(items) > 0, items)


def _int_items(value: Column) -> Column:
    items = F.filter(_items(value), lambda x: x.rlike(_INTEGER) & x.try_cast("bigint").isNotNull())
    return F.transform(items, lambda x: x.try_cast("bigint"))


def _date(value: Column) -> Column:
    return F.when(value.rlike(DATE_SHAPE), value.try_cast("date"))


def _int(value: Column) -> Column:
    return F.when(value.rlike(_INTEGER), value.try_cast("int"))


def task_params(tasks: DataFrame) -> DataFrame:
    """One row per task with typed parameters and `problem` (null when the task can run)."""
    p = F.from_json(F.col("task_param"), _PARAM_STRUCT)
    is_object = F.json_object_keys("task_param").isNotNull() & _is_one_value(F.col("task_param"))
    parsed = tasks.select(
        "task_id",
        "task_type",
        is_object.alias("_object"),
        p.alias("_p"),
    )

    def v(key: str) -> Column:
        return F.col(f"_p.`{key}`")

    lo, hi = _int(v("min_Age")), _int(v("max_Age"))
    both = lo.isNotNull() & hi.isNotNull()
    gender = v("gender")
    flow = _int_items(v("target_PageFlow"))
    out = parsed.select(
        "task_id",
        "task_type",
        "_object",
        _date(v("select_start_date")).alias("start_date"),
        _date(v("select_end_date")).alias("end_date"),
        F.when(both, lo).alias("min_age"),
        F.when(both, hi).alias("max_age"),
        _text_items(v("occupations")).alias("occupations"),
        _text_items(v("cities")).alias("cities"),
        F.when(gender != "", gender).alias("gender"),
        _text_items(v("keywords")).alias("keywords"),
        _int_items(v("categoryIds")).alias("category_ids"),
        flow.alias("page_flow"),
    )
    problem = (
        F.when(~F.coalesce(F.col("_object"), F.lit(False)), F.lit("bad_json"))
        .when(F.col("start_date").isNull() | F.col("end_date").isNull(), F.lit("no_dates"))
        .when(
            (F.col("task_type") == "page") & (F.coalesce(F.size("page_flow"), F.lit(0)) < 2),
            F.lit("bad_flow"),
        )
    )
    return out.withColumn("problem", problem).drop("_object")


@dataclass(frozen=True)
class TaskParams:
    """Typed parameters of one task. Unset filters are None and pass everything."""

    start_date: dt.date | None = None
    end_date: dt.date | None = None
    min_age: int | None = None
    max_age: int | None = None
    occupations: tuple[str, ...] | None = None
    cities: tuple[str, ...] | None = None
    gender: str | None = None
    keywords: tuple[str, ...] | None = None
    category_ids: tuple[int, ...] | None = None
    page_flow: tuple[int, ...] | None = None

    @classmethod
    def from_row(cls, row) -> "TaskParams":
        def t(x):
            return tuple(x) if x is not None else None

        return cls(
            start_date=row["start_date"],
            end_date=row["end_date"],
            min_age=row["min_age"],
            max_age=row["max_age"],
            occupations=t(row["occupations"]),
            cities=t(row["cities"]),
            gender=row["gender"],
            keywords=t(row["keywords"]),
            category_ids=t(row["category_ids"]),
            page_flow=t(row["page_flow"]),
        )


def load_task(tasks: DataFrame, task_id: int, task_type: str) -> TaskParams:
    """Parameters of one runnable task of the given type; anything else raises TaskError."""
    rows = task_params(tasks.where(F.col("task_id") == F.lit(task_id))).limit(2).collect()
    if not rows:
        raise TaskError(f"task {task_id} does not exist")
    row = rows[0]
    if row["task_type"] != task_type:
        raise TaskError(f"task {task_id} is of type {row['task_type']!r}, not {task_type!r}")
    if row["problem"] is not None:
        raise TaskError(f"task {task_id} cannot run: {row['problem']}")
    return TaskParams.from_row(row)
