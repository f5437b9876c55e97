"""Visits from gaps, retention, product pairs, city rankings and report status, against plain Python."""

import datetime as dt
import os
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from golden import raw_row
from pyspark.sql import functions as F

from visitflow.operators import products, visits
from visitflow.plans import jobs
from visitflow.schemas import RAW_ACTIONS
from visitflow.sources import catalog


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def actions(spark, tables):
    return jobs.normalize_actions(spark, tables).collect()


def visits_of(rows, gap):
    """(user, start, end, seconds, actions, sessions) of each visit of (user, time, session) rows."""
    users = defaultdict(list)
    for user, time, session in rows:
        users[user].append((time, session))
    found = []
    for user, seen in users.items():
        seen.sort(key=lambda r: r[0])
        visit = [seen[0]]
        for row in [*seen[1:], None]:
            if row is None or (row[0] - visit[-1][0]).total_seconds() > gap:
                start, end = visit[0][0], visit[-1][0]
                sessions = {s for _, s in visit} - {None, ""}
                found.append((user, start, end, int((end - start).total_seconds()), len(visit), len(sessions)))
                visit = []
            visit.append(row)
    return sorted(found)


@pytest.mark.parametrize("gap", [0, 1800, 7200])
def test_inactivity_visits(spark, tables, gap):
    raw = catalog.raw_actions(spark, tables)
    time = F.when(F.col("action_time").rlike(r"^\d{4}-\d\d-\d\d \d{1,2}:\d\d:\d\d\z"), F.expr("try_cast(action_time as timestamp_ntz)"))
    rows = raw.select("user_id", time.alias("t"), "session_id").where("user_id is not null and t is not null").collect()
    found = sorted(map(tuple, jobs.inactivity_visits(spark, tables, gap).collect()))
    assert found == visits_of(rows, gap) and sum(r[4] for r in found) == len(rows)


def test_visits_of_a_very_active_user(spark):
    """Made-up times at slice borders, exact gaps, days of activity without a pause, and a third of all rows on one user."""
    draw, start = random.Random(3), dt.datetime(2025, 1, 1)
    rows = [(7, start + dt.timedelta(seconds=draw.randint(0, 200_000)), draw.choice(["a", "b", "", None])) for _ in range(2000)]
    rows += [(u, start + dt.timedelta(seconds=draw.choice([0, 1799, 1800, 3599, 3600, 5400, 5401, 9000]) + 3600 * draw.randint(0, 9)), "c") for u in range(100, 500) for _ in range(8)]
    raw = spark.createDataFrame([raw_row(u, s, 1, t.strftime("%Y-%m-%d %H:%M:%S")) for u, t, s in rows], RAW_ACTIONS).repartition(7)
    for gap in (60, 1800, 3600, 9000):
        assert sorted(map(tuple, visits.inactivity_visits(raw, gap).collect())) == visits_of(rows, gap)


def test_user_retention(spark, tables, actions):
    weeks = defaultdict(set)
    for r in actions:
        if r.user_id is not None:
            day = r.action_time.date()
            weeks[r.user_id].add(day - dt.timedelta(days=day.weekday()))
    active, everyone = Counter(), Counter(min(w) for w in weeks.values())
    for seen in weeks.values():
        active.update((min(seen), (week - min(seen)).days // 7) for week in seen)
    found = jobs.user_retention(spark, tables).collect()
    assert {(r.cohort_week, r.week_number): r.active_users for r in found} == active
    for r in found:
        assert r.cohort_users == everyone[r.cohort_week]
        assert r.retention == (200 * r.active_users + r.cohort_users) // (2 * r.cohort_users) / 100


def pairs_of(baskets):
    """(a, b): (sessions of both, of a, of b, lift)"""
    both = Counter(pair for basket in baskets for pair in combinations(sorted(basket), 2))
    each = Counter(product for basket in baskets for product in basket)
    return {(a, b): (n, each[a], each[b], n * len(baskets) / (each[a] * each[b])) for (a, b), n in both.items()}


def test_products_ordered_together(spark, tables, actions):
    baskets = defaultdict(set)
    for r in actions:
        baskets[r.session_id].update(r.order_product_ids or [])
    expected = pairs_of([b for b in baskets.values() if b])
    found = jobs.products_ordered_together(spark, tables).collect()
    assert len(found) == len(expected)
    assert {(r.product_a, r.product_b): (r.session_count, r.sessions_a, r.sessions_b, pytest.approx(r.lift)) for r in found} == expected


def test_a_session_of_very_many_products_spreads(spark, monkeypatch):
    monkeypatch.setattr(products, "BLOCK_PRODUCTS", 20)
    baskets = [set(range(300)), {1, 2, 999}, {5}, {2, 1}]
    rows = [(str(i), sorted(basket) * 2) for i, basket in enumerate(baskets)]
    found = products.products_ordered_together(spark.createDataFrame(rows, "session_id string, order_product_ids array<bigint>")).collect()
    assert len(found) == 300 * 299 // 2 + 2
    assert {(r.product_a, r.product_b): (r.session_count, r.sessions_a, r.sessions_b, r.lift) for r in found} == pairs_of(baskets)


def test_top_products_by_city(spark, tables, actions):
    cities = {r.user_id: r.city for r in catalog.users(spark, tables).collect()}
    clicks = defaultdict(list)
    for r in actions:
        if r.click_product_id is not None and cities.get(r.user_id) is not None:
            clicks[cities[r.user_id], r.click_product_id].append(r.user_id)
    ranked = defaultdict(list)
    for (city, product), users in sorted(clicks.items(), key=lambda c: (-len(c[1]), c[0][1])):
        ranked[city].append((product, len(users), len(set(users))))
    expected = {(city, i): row for city, rows in ranked.items() for i, row in enumerate(rows[:3], 1)}
    found = jobs.top_products_by_city(spark, tables, n=3).collect()
    assert len(found) == len(expected)
    assert {(r.city, r.position): (r.product_id, r.click_count, r.user_count) for r in found} == expected


def test_task_report_status(spark, tables):
    latest = {}
    for r in spark.read.parquet(f"{tables}/report_write.parquet").collect():
        if r.replaced_at is not None:
            key = (r.task_id, r.output)
            latest[key] = max(latest.get(key, (dt.datetime.min, 0, None)), (r.replaced_at, r.write_id, r.row_count), key=lambda w: w[:2])
    found = jobs.task_report_status(spark, tables).collect()
    assert len(found) == 6 * catalog.tasks(spark, tables).count()
    for r in found:
        time, _, count = latest.get((r.task_id, r.output), (None, 0, 0))
        assert (r.last_replaced, r.row_count, r.has_rows) == (time, count, bool(count))
