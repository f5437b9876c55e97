"""The user dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitflow.schemas import USER_COLUMNS, USERS


def read_users(spark: SparkSession, path: str) -> DataFrame:
    """Every user row at `path` (Parquet) with its seven attributes as stored."""
    return spark.read.schema(USERS).parquet(path).select(*USER_COLUMNS)
