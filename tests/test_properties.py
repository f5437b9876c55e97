"""Property checks of the column rules against plain-Python statements of the same rules."""

from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from visitflow.functions.columns import id_list, id_list_ok, rate_text, ratio

PAIRS = st.lists(st.tuples(st.integers(0, 10**6), st.integers(0, 10**6)), min_size=1, max_size=60)


def _half_up_hundredths(n, d):
    if d == 0:
        return None
    q = Fraction(100 * n, d)
    return int(q + Fraction(1, 2)) if q >= 0 else None


@settings(max_examples=15, deadline=None)
@given(PAIRS)
def test_ratio_is_exact_half_up(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    rows = df.select("n", "d", ratio("n", "d").alias("r"), rate_text("n", "d").alias("t")).collect()
    for r in rows:
        h = _half_up_hundredths(r.n, r.d)
        if h is None:
            assert r.r is None and r.t == "null"
        else:
            assert r.r == h / 100
            whole, frac = divmod(h, 100)
            expected = f"{whole}.0" if frac == 0 else (f"{whole}.{frac // 10}" if frac % 10 == 0 else f"{whole}.{frac:02d}")
            assert r.t == expected


ITEM = st.one_of(
    st.integers(0, 10**20).map(str),
    st.sampled_from(["", " 1", "x", "-3", "1.5", "007", "9223372036854775807", "9223372036854775808"]),
)
LISTS = st.lists(st.lists(ITEM, max_size=5).map(",".join).map(lambda s: s), min_size=1, max_size=40)


def _python_list(text):
    t = text[1:] if text.startswith(",") else text
    t = t[:-1] if t.endswith(",") else t
    if t == "":
        return True, None
    items = t.split(",")
    ok = all(i.isdigit() and i.isascii() and int(i) <= 2**63 - 1 for i in items)
    return ok, [int(i) for i in items] if ok else None


@settings(max_examples=15, deadline=None)
@given(LISTS, st.booleans(), st.booleans())
def test_id_list_rules(spark, texts, lead, trail):
    texts = [("," if lead else "") + t + ("," if trail else "") for t in texts]
    df = spark.createDataFrame([(t,) for t in texts], "l string")
    rows = df.select("l", id_list_ok("l").alias("ok"), id_list("l").alias("ids")).collect()
    for r in rows:
        ok, ids = _python_list(r.l)
        assert r.ok == ok, r.l
        if ok:
            assert r.ids == ids, r.l


ROWS = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "c"]),
        st.integers(0, 400),
        st.one_of(st.none(), st.integers(1, 4)),
    ),
    min_size=1,
    max_size=80,
)


def _brute_pairs(rows):
    from collections import Counter, defaultdict

    by_session = defaultdict(list)
    for session, second, page in rows:
        by_session[session].append((second, page))
    counts = Counter()
    for items in by_session.values():
        items.sort(key=lambda r: (r[0], r[1] is not None, r[1] or 0))
        for (_, a), (_, b) in zip(items, items[1:]):
            if a is not None and b is not None:
                counts[(a, b)] += 1
    return dict(counts)


def test_unusual_id_lists(spark):
    good = ["", ",", ",,", ",1,", "0000000000000000000000012", "9223372036854775807,1", None]
    bad = [",,,", "1,,2", "1,,", "9223372036854775808", "1,99999999999999999999", "-1", "1 ", "1\n"]
    rows = spark.createDataFrame([(x,) for x in good + bad], "l string").select(id_list_ok("l")).collect()
    assert [ok for (ok,) in rows] == [True] * len(good) + [False] * len(bad)
