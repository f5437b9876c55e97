"""The hand-built 15-row log: every report stage against results worked out by hand."""

import datetime as dt

import pytest

from golden import END, START, golden_raw, golden_users
from visitflow.operators import categories as cat
from visitflow.operators import sessions as ses
from visitflow.sources import actions as act
from visitflow.sources.tasks import TaskParams


@pytest.fixture(scope="module")
def ranged(spark):
    return act.actions_by_date(golden_raw(spark), START, END).cache()


@pytest.fixture(scope="module")
def cohort(spark, ranged):
    return ses.session_cohort(ses.sessions_with_users(ses.session_summary(ranged), golden_users(spark)), TaskParams())


@pytest.fixture(scope="module")
def details(ranged, cohort):
    return ses.cohort_actions(ranged, cohort)


def test_session_summary(ranged):
    rows = {r.session_id: r for r in ses.session_summary(ranged).collect()}
    got = {
        s: (r.user_id, r.search_keywords, r.click_category_ids, r.visit_length, r.step_length)
        for s, r in rows.items()
    }
    assert got == {
        "s1": (1, ["books", "notebooks"], [1, 12], 3, 5),
        "s2": (2, [], [1], 30, 3),
        "s3": (3, [], [2], 1801, 2),
        "s4": (1, [], [], 0, 1),
        "s5": (9, [], [1], 5, 2),
        "s6": (2, [], [12], 0, 1),
    }


def test_range_cuts_session(ranged):
    assert ranged.where("session_id = 's6'").count() == 1


def test_top_categories(details):
    top = cat.top_categories(cat.category_scorecard(details), 10).collect()
    assert [(r.category_id, r.click_count, r.order_count, r.payment_count, r.rank) for r in top] == [
        (1, 3, 1, 0, 1),
        (12, 2, 0, 0, 2),
        (2, 1, 2, 1, 3),
        (7, 0, 0, 1, 4),
    ]


def test_mentions_law(details):
    card = cat.category_scorecard(details).collect()
    total = sum(r.click_count + r.order_count + r.payment_count for r in card)
    assert total == cat.category_mentions(details).count()


def test_top_sessions(details):
    top = cat.top_categories(cat.category_scorecard(details), 10)
    clicks = cat.top_category_session_clicks(cat.session_category_clicks(details), top)
    winners = cat.top_sessions_per_category(clicks, 10).collect()
    assert sorted((r.category_id, r.session_id, r.click_count) for r in winners) == [
        (1, "s1", 2),
        (1, "s2", 1),
        (2, "s3", 1),
        (12, "s1", 1),
        (12, "s6", 1),
    ]


@pytest.mark.parametrize(
    "params, expected",
    [
        (TaskParams(min_age=20, max_age=40), {"s1", "s2", "s4", "s6"}),
        (TaskParams(min_age=30), {"s1", "s2", "s3", "s4", "s6"}),
        (TaskParams(occupations=("eng",)), {"s1", "s3", "s4"}),
        (TaskParams(cities=("south",)), {"s2", "s3", "s6"}),
        (TaskParams(gender="female"), {"s1", "s4"}),
        (TaskParams(keywords=("books",)), {"s1"}),
        (TaskParams(keywords=("book",)), set()),
        (TaskParams(category_ids=(1,)), {"s1", "s2"}),
        (TaskParams(category_ids=(7,)), set()),
        (TaskParams(min_age=41, max_age=20), set()),
    ],
)
def test_cohort_filters(spark, ranged, params, expected):
    everyone = ses.sessions_with_users(ses.session_summary(ranged), golden_users(spark))
    got = {r.session_id for r in ses.session_cohort(everyone, params).collect()}
    assert got == expected


def test_start_time_type(ranged):
    row = ses.session_summary(ranged).where("session_id = 's3'").collect()[0]
    assert row.start_time == dt.datetime(2024, 1, 1, 10, 0, 0)


def test_top_session_details_distinct(details):
    top = cat.top_categories(cat.category_scorecard(details), 10)
    clicks = cat.top_category_session_clicks(cat.session_category_clicks(details), top)
    winners = cat.top_sessions_per_category(clicks, 10)
    assert cat.top_session_details(details, winners, distinct_sessions=True).count() == 11
