"""A small hand-built click log with known results, used by several test modules.

All users, sessions and keywords here are made up for the tests.
"""

from __future__ import annotations

from visitflow.schemas import RAW_ACTIONS, USERS

# (user, session, page, action_time, keyword, click, order list, pay list)
GOLDEN_ROWS = [
    (1, "s1", 1, "2024-01-01 09:00:00", "notebooks", None, None, None),
    (1, "s1", 2, "2024-01-01 09:00:01", "books", None, None, None),
    (1, "s1", 3, "2024-01-01 09:00:02", None, 12, None, None),
    (1, "s1", 1, "2024-01-01 09:00:03", None, 1, None, None),
    (1, "s1", 2, "2024-01-01 09:00:03", None, 1, None, None),
    (2, "s2", 1, "2024-01-01 09:30:00", None, 1, None, None),
    (2, "s2", 1, "2024-01-01 09:30:10", None, None, "1,2,2", None),
    (2, "s2", 2, "2024-01-01 09:30:30", None, None, None, "2"),
    (3, "s3", 2, "2024-01-01 10:00:00", None, 2, None, None),
    (3, "s3", 3, "2024-01-01 10:30:01", None, None, None, "7"),
    (1, "s4", 1, "2024-01-02 00:00:00", None, None, None, None),
    (9, "s5", 1, "2024-01-02 08:00:00", None, 1, None, None),
    (9, "s5", 2, "2024-01-02 08:00:05", None, None, None, None),
    (2, "s6", 4, "2024-01-02 23:59:58", None, 12, None, None),
    (2, "s6", 1, "2024-01-03 00:00:02", None, 12, None, None),
]

# (id, age, occupation, city, gender); user 9 is deliberately absent.
GOLDEN_USERS = [
    (1, 20, "eng", "north", "female"),
    (2, 40, "doc", "south", "male"),
    (3, 41, "eng", "south", "male"),
]

START, END = "2024-01-01", "2024-01-02"


def raw_row(user, session, page, time, keyword=None, click=None, orders=None, pays=None, date=None):
    """One raw log row; the log date defaults to the day of the action time."""
    if date is None and time is not None:
        date = time[:10]
    return (date, user, session, page, time, keyword, click, None if click is None else 100 + click,
            orders, orders, pays, pays)


def golden_raw(spark):
    return spark.createDataFrame([raw_row(*r) for r in GOLDEN_ROWS], RAW_ACTIONS)


def golden_users(spark):
    rows = [(u, f"user{u}", f"name{u}", age, occ, city, g) for u, age, occ, city, g in GOLDEN_USERS]
    return spark.createDataFrame(rows, USERS)


def write_tables(spark, folder, raw, users, tasks=None):
    """Write frames as the three input tables under `folder`."""
    raw.write.mode("overwrite").parquet(f"{folder}/user_visit_action.parquet")
    users.write.mode("overwrite").parquet(f"{folder}/user_info.parquet")
    if tasks is not None:
        tasks.write.mode("overwrite").parquet(f"{folder}/task_info.parquet")
    return folder
