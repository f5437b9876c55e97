"""Page views by start hour, the purchase funnel and what searches lead to, against plain Python over the untidy tables."""

import os
from collections import Counter, defaultdict

import pytest

from visitflow.plans import jobs


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def visits(spark, tables):
    found = defaultdict(list)
    for row in jobs.normalize_actions(spark, tables).collect():
        found[row.session_id].append(row)
    return found


def test_hourly_page_views(spark, tables, visits):
    expected = Counter()
    for rows in visits.values():
        hour = min(r.action_time for r in rows).hour
        expected.update((r.page_id, hour) for r in rows if r.page_id is not None)
    found = {(r.page_id, r.start_hour): r.views for r in jobs.hourly_page_views(spark, tables).collect()}
    assert found == expected


def test_purchase_funnel(spark, tables, visits):
    expected = defaultdict(lambda: [0, 0, 0])
    for rows in visits.values():
        for category in {r.click_category_id for r in rows} - {None}:
            since = min(r.action_time for r in rows if r.click_category_id == category)
            reached = expected[category]
            reached[0] += 1
            for stage, column in enumerate(("order_category_ids", "pay_category_ids"), 1):
                times = [r.action_time for r in rows if category in (r[column] or []) and r.action_time >= since]
                if not times:
                    break
                reached[stage] += 1
                since = min(times)
    found = jobs.purchase_funnel(spark, tables).collect()
    assert {r.category_id: [r.clicked_sessions, r.ordered_sessions, r.paid_sessions] for r in found} == expected
    assert any(r.paid_sessions for r in found)
    assert all((r.pay_rate is None) == (r.ordered_sessions == 0) for r in found)


def test_search_outcomes(spark, tables, visits):
    expected = defaultdict(lambda: [0, 0, 0, 0])
    for rows in visits.values():
        searches = {(r.action_time, r.search_keyword): set() for r in rows if r.search_keyword is not None}
        for r in rows:
            since = max((t for t, _ in searches if t <= r.action_time), default=None)
            done = {1: r.click_category_id is not None, 2: bool(r.order_category_ids), 3: bool(r.pay_category_ids)}
            for (time, _), reached in searches.items():
                if time == since:
                    reached |= {stage for stage, was in done.items() if was}
        for (_, keyword), reached in searches.items():
            for stage in {0} | reached:
                expected[keyword][stage] += 1
    found = jobs.search_outcomes(spark, tables).collect()
    assert {r.keyword: [r.searches, r.clicked_searches, r.ordered_searches, r.paid_searches] for r in found} == expected
    assert any(r.paid_searches for r in found)
    assert all(r.order_rate == int(200 * r.ordered_searches / r.searches + 1) // 2 / 100 for r in found)
