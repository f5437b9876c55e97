"""The stratified draw with a real budget equals a plain-Python draw over the same cohort."""

import hashlib
import os
from collections import defaultdict

from visitflow.plans import jobs


def test_sample_of_thousand_matches_python(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    cohort = [(r.session_id, r.start_time) for r in jobs.session_cohort(spark, tables).collect()]
    strata = defaultdict(list)
    for sid, start in cohort:
        strata[(start.date(), start.hour)].append(sid)
    days = defaultdict(int)
    for (day, _), sids in strata.items():
        days[day] += len(sids)
    per_day = 1000 // len(days)
    expected = set()
    for (day, _), sids in strata.items():
        quota = min(len(sids), len(sids) * per_day // days[day])
        ranked = sorted(sids, key=lambda s: (hashlib.md5(f"42:{s}".encode()).hexdigest(), s))
        expected.update(ranked[:quota])
    got = {r.session_id for r in jobs.stratified_sample(spark, tables, sample_size=1000, seed=42).collect()}
    assert len(expected) > 100
    assert got == expected
