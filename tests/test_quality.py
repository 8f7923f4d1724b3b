"""Quality rules: each kind passing and failing, and checkpoints against a brute-force evaluator."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from roadlens import jobs
from roadlens.operators.quality import (
    QualityGateError,
    Rule,
    domain_checks,
    evaluate_rules,
    foreign_key_checks,
    gate,
    primary_key_check,
)


def _by_id(df):
    return {r["rule_id"]: (r["element_count"], r["unexpected_count"], r["success"]) for r in df.collect()}


def test_not_null_unique_and_primary_key(spark):
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    df = spark.createDataFrame([(d1,), (d1,), (d2,), (None,)], "date date")
    rules = [Rule(1, "s", "not_null", "date"), Rule(2, "s", "unique", "date")]
    assert _by_id(evaluate_rules(df, "date", rules)) == {1: (4, 1, False), 2: (4, 2, False)}
    pk = primary_key_check(df, "date", "date").first()
    assert (pk["null_count"], pk["duplicate_count"], pk["success"]) == (1, 2, False)


def test_between_ignores_nulls(spark):
    df = spark.createDataFrame([(0,), (1,), (12,), (13,), (None,)], "month int")
    got = _by_id(evaluate_rules(df, "date", [Rule(3, "s", "between", "month", 1.0, 12.0)]))
    assert got == {3: (5, 2, False)}
    ok = _by_id(evaluate_rules(df.where("month between 1 and 12"), "date",
                               [Rule(3, "s", "between", "month", 1.0, 12.0)]))
    assert ok == {3: (2, 0, True)}


def test_type_in_and_exists(spark):
    numeric_types = ("integer", "float", "int64", "float64")
    text = spark.createDataFrame([("1.0",), ("many",), (None,)], "injuries_fatal string")
    assert _by_id(evaluate_rules(text, "crash", [Rule(4, "s", "type_in", "injuries_fatal", type_list=numeric_types)])) \
        == {4: (3, 2, False)}
    num = spark.createDataFrame([(1.0,), (None,)], "injuries_fatal double")
    assert _by_id(evaluate_rules(num, "crash", [Rule(4, "s", "type_in", "injuries_fatal", type_list=numeric_types)])) \
        == {4: (2, 0, True)}
    mart = spark.createDataFrame([(1, 2.0)], "total_crashes long, avg_fatal_injuries double")
    rules = [Rule(18, "s", "exists", "total_crashes"), Rule(20, "s", "exists", "sum_fatal_injuries"),
             Rule(21, "s", "not_null", "sum_fatal_injuries")]
    assert _by_id(evaluate_rules(mart, "crash_factors", rules)) == {
        18: (1, None, True), 20: (None, None, False), 21: (None, None, False)}


def test_gate_raises_after_materializing(spark):
    df = spark.createDataFrame([(None,)], "a string")
    with pytest.raises(QualityGateError) as failed:
        gate(evaluate_rules(df, "t", [Rule(1, "s", "not_null", "a")]))
    assert failed.value.failed == 1 and failed.value.results.count() == 1
    assert gate(evaluate_rules(df, "t", [Rule(1, "s", "exists", "a")])).count() == 1


def test_foreign_keys_and_domains(spark):
    fact = spark.createDataFrame([(1, 1), (2, 99), (3, None), (4, 1)], "id long, road_id long")
    road = spark.createDataFrame([(1,), (1,), (2,)], "id long")
    row = foreign_key_checks(fact, [("road_id", road, "id")]).first()
    assert (row["element_count"], row["unexpected_count"], row["success"]) == (3, 1, False)
    df = spark.createDataFrame([("x" * 41, 1.5), ("x" * 40, 2.0), (None, None)], "alignment string, n double")
    got = {r["column_name"]: (r["element_count"], r["unexpected_count"])
           for r in domain_checks(df, [("alignment", "max_length_40"), ("n", "whole_int")]).collect()}
    assert got == {"alignment": (2, 1), "n": (2, 1)}


# --- brute force -------------------------------------------------------------

NUMERIC_DUCKDB = {"INTEGER", "BIGINT", "DOUBLE", "FLOAT", "SMALLINT", "TINYINT"}


def _table(data_dir, name):
    con = duckdb.connect()
    cur = con.execute(f"SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    names = [d[0] for d in cur.description]
    types = {d[0]: str(d[1]) for d in cur.description}
    rows = [dict(zip(names, r)) for r in cur.fetchall()]
    rules = con.execute(f"SELECT * FROM read_parquet('{data_dir}/quality_rules.parquet')").fetchall()
    con.close()
    return rows, types, rules


def _brute(rows, types, kind, col, lo, hi):
    n = len(rows)
    if col not in types:
        return (None, None, False)
    values = [r[col] for r in rows]
    if kind == "not_null":
        u = sum(v is None for v in values)
    elif kind == "unique":
        c = Counter(v for v in values if v is not None)
        u = sum(k for k in c.values() if k > 1)
    elif kind == "between":
        u = sum(v is not None and ((lo is not None and v < lo) or (hi is not None and v > hi)) for v in values)
    elif kind == "type_in":
        u = 0 if types[col] in NUMERIC_DUCKDB else sum(v is not None for v in values)
    else:
        return (n, None, True)
    return (n, u, u == 0)


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_warehouse_checkpoint_matches_brute_force(spark, data):
    from tests.conftest import data_root
    data_dir = f"{data_root()}/{data}"
    expected = {}
    for suite, table in [("crash", "crash_fact"), ("date", "calendar_dim"), ("roadway", "road_dim")]:
        rows, types, rules = _table(data_dir, table)
        for rule in rules:
            rule_id, suite_name, kind, col, lo, hi, _ = rule
            if suite_name == suite:
                expected[rule_id] = _brute(rows, types, kind, col, lo, hi)
    got = _by_id(jobs.warehouse_checkpoint(spark, data_dir))
    assert got == expected
    verdict = jobs.quality_gate(spark, data_dir).first()
    failed = sum(1 for v in expected.values() if not v[2])
    assert (verdict["rule_count"], verdict["failed_rules"], verdict["passed"]) == (len(expected), failed, failed == 0)


def test_suite_runs_on_built_tables(spark, odd_dir):
    date = _by_id(jobs.date_suite_run(spark, odd_dir))
    assert set(date) == {9, 10, 11, 12, 13}
    assert date[9][1] == 0 and date[11][1] == 0 and date[12][1] == 0 and date[13][1] == 0
    roadway = jobs.roadway_suite_run(spark, odd_dir).collect()
    assert len(roadway) == 4 and all(r["element_count"] == roadway[0]["element_count"] for r in roadway)
    crash = _by_id(jobs.crash_suite_run(spark, odd_dir))
    assert crash[1] == (crash[1][0], 0, True) and crash[2][1] == 0
    assert all(crash[i][1] == 0 for i in range(3, 9))
    marts = _by_id(jobs.mart_checkpoint(spark, odd_dir))
    assert len(marts) == 13 and all(v[2] for v in marts.values())


def _extended_plan(df) -> str:
    import contextlib
    import io
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(True)
    return out.getvalue()


def test_checked_broadcast_bound(spark):
    from roadlens.operators.joins import checked_broadcast
    small = spark.range(10)
    big = spark.range(50)
    hint = "ResolvedHint (strategy=broadcast)"
    assert hint in _extended_plan(small.join(checked_broadcast(small, max_rows=10), "id"))
    assert hint not in _extended_plan(big.join(checked_broadcast(big, max_rows=10), "id"))


def test_key_set_splits_rows(spark):
    from roadlens.operators.joins import key_set, split_by_keys

    rows = spark.range(1000).selectExpr("CAST(id AS STRING) AS id")
    hashes = rows.where("id < 300").select(F.hash("id").alias("hash"))
    within, others = split_by_keys(rows, "id", key_set(hashes))
    assert (within.count(), others.count()) == (300, 700)
    assert within.agg(F.max(F.col("id").cast("int"))).first()[0] == 299
    assert key_set(hashes, max_keys=299) is None
    within, others = split_by_keys(rows, "id", None)
    assert (within.count(), others.count()) == (1000, 0)
