"""Schemas of the raw inputs and of the typed frames every operator works on."""

from __future__ import annotations

from pyspark.sql import types as T

# The action log as it is filed: every column nullable, times and id lists as text.
RAW_ACTIONS = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("action_time", T.StringType()),
        T.StructField("search_keyword", T.StringType()),
        T.StructField("click_category_id", T.LongType()),
        T.StructField("click_product_id", T.LongType()),
        T.StructField("order_category_ids", T.StringType()),
        T.StructField("order_product_ids", T.StringType()),
        T.StructField("pay_category_ids", T.StringType()),
        T.StructField("pay_product_ids", T.StringType()),
    ]
)

RAW_ACTION_COLUMNS = [f.name for f in RAW_ACTIONS.fields]
ID_LIST_COLUMNS = ["order_category_ids", "order_product_ids", "pay_category_ids", "pay_product_ids"]

# The validated, typed action log.
ACTIONS = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("action_time", T.TimestampNTZType()),
        T.StructField("search_keyword", T.StringType()),
        T.StructField("click_category_id", T.LongType()),
        T.StructField("click_product_id", T.LongType()),
        T.StructField("order_category_ids", T.ArrayType(T.LongType())),
        T.StructField("order_product_ids", T.ArrayType(T.LongType())),
        T.StructField("pay_category_ids", T.ArrayType(T.LongType())),
        T.StructField("pay_product_ids", T.ArrayType(T.LongType())),
    ]
)

ACTION_COLUMNS = [f.name for f in ACTIONS.fields]

USERS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("occupation", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("gender", T.StringType()),
    ]
)

USER_COLUMNS = [f.name for f in USERS.fields]

TASKS = T.StructType(
    [
        T.StructField("task_id", T.LongType()),
        T.StructField("task_name", T.StringType()),
        T.StructField("create_time", T.StringType()),
        T.StructField("start_time", T.StringType()),
        T.StructField("finish_time", T.StringType()),
        T.StructField("task_type", T.StringType()),
        T.StructField("task_status", T.StringType()),
        T.StructField("task_param", T.StringType()),
    ]
)

# One row per attempt to replace a task's rows in a result table.
REPORT_WRITES = T.StructType(
    [
        T.StructField("write_id", T.LongType()),
        T.StructField("task_id", T.LongType()),
        T.StructField("output", T.StringType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("replaced_at", T.TimestampNTZType()),
        T.StructField("row_count", T.LongType()),
    ]
)

SESSION_COLUMNS = [
    "session_id",
    "user_id",
    "search_keywords",
    "click_category_ids",
    "start_time",
    "end_time",
    "visit_length",
    "step_length",
]

SESSIONS = T.StructType(
    [
        T.StructField("session_id", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("search_keywords", T.ArrayType(T.StringType())),
        T.StructField("click_category_ids", T.ArrayType(T.LongType())),
        T.StructField("start_time", T.TimestampNTZType()),
        T.StructField("end_time", T.TimestampNTZType()),
        T.StructField("visit_length", T.LongType()),
        T.StructField("step_length", T.LongType()),
    ]
)

PROFILE_COLUMNS = ["age", "occupation", "city", "gender"]
COHORT_COLUMNS = SESSION_COLUMNS + PROFILE_COLUMNS

# Duration buckets in seconds, inclusive bounds; None means no upper bound.
VISIT_BUCKETS = [
    ("1s_3s", 1, 3),
    ("4s_6s", 4, 6),
    ("7s_9s", 7, 9),
    ("10s_30s", 10, 30),
    ("30s_60s", 31, 60),
    ("1m_3m", 61, 180),
    ("3m_10m", 181, 600),
    ("10m_30m", 601, 1800),
    ("30m", 1801, None),
]

# Depth buckets in actions per session, inclusive bounds.
STEP_BUCKETS = [
    ("1_3", 1, 3),
    ("4_6", 4, 6),
    ("7_9", 7, 9),
    ("10_30", 10, 30),
    ("30_60", 31, 60),
    ("60", 61, None),
]

VISIT_COUNT_COLUMNS = [f"visit_length_{label}_count" for label, _, _ in VISIT_BUCKETS]
STEP_COUNT_COLUMNS = [f"step_length_{label}_count" for label, _, _ in STEP_BUCKETS]
VISIT_RATIO_COLUMNS = [f"visit_length_{label}_ratio" for label, _, _ in VISIT_BUCKETS]
STEP_RATIO_COLUMNS = [f"step_length_{label}_ratio" for label, _, _ in STEP_BUCKETS]
