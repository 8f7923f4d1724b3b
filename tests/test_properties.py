"""Property tests against pure-Python brute force on generated rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from roadlens.operators.ranking import frequency
from roadlens.plans import analytics
from tests.rows import feed

VALUES = st.one_of(st.none(), st.sampled_from(["CLEAR", "clear", " CLEAR", "CLEAR ", "RAIN", "Ä", "B", "a" * 120]))


def _code_point_key(value):
    return (value is not None, value or "")


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(VALUES, min_size=0, max_size=40))
def test_frequency_matches_brute_force(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "w string")
    got = [tuple(r) for r in frequency(df, "w", "n").orderBy("rank").collect()]
    counts = Counter(values)
    expected_order = sorted(counts, key=lambda v: (-counts[v], _code_point_key(v)))
    assert got == [(i, v, counts[v]) for i, v in enumerate(expected_order, start=1)]


def test_latest_report_wins_and_copies_collapse(spark):
    # Made-up reports: id "a" sent twice as an exact copy, id "b" corrected later.
    rows = [
        dict(crash_record_id="a", received_at=dt.datetime(2024, 1, 1), injuries_no_indication=1.0),
        dict(crash_record_id="a", received_at=dt.datetime(2024, 1, 1), injuries_no_indication=1.0),
        dict(crash_record_id="b", received_at=dt.datetime(2024, 1, 1), injuries_no_indication=1.0),
        dict(crash_record_id="b", received_at=dt.datetime(2024, 2, 1), injuries_no_indication=3.0),
    ]
    got = {r["crash_record_id"]: (r["injuries_no_indication"], r["report_count"])
           for r in analytics.latest_reports(feed(spark, rows)).collect()}
    assert got == {"a": (1.0, 2), "b": (3.0, 2)}


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["CLEAR", "RAIN", None]),
                          st.one_of(st.none(), st.integers(0, 3)),
                          st.one_of(st.none(), st.integers(0, 5))), max_size=30))
def test_class_shares_match_brute_force(spark, rows):
    from roadlens.operators.shares import class_shares
    df = spark.createDataFrame([(w, None if a is None else float(a), None if b is None else float(b))
                                for w, a, b in rows], "w string, a double, b double")
    got = {(r["w"], r["cls"]): (r["total"], r["pct"])
           for r in class_shares(df, [("x", "a"), ("y", "b")], ["w"], pct_name="pct",
                                 class_name="cls").collect()}
    expected = {}
    for w in {r[0] for r in rows}:
        ta = float(sum(a for ww, a, _ in rows if ww == w and a is not None))
        tb = float(sum(b for ww, _, b in rows if ww == w and b is not None))
        total = ta + tb
        for cls, t in (("x", ta), ("y", tb)):
            expected[(w, cls)] = (t, 0.0 if total == 0 else t / total * 100.0)
    assert got == expected
