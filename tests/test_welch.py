"""Welch's t-test: known values, closed forms and a brute-force check."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadlens.functions.stats import student_t_two_sided_p
from roadlens.operators.welch import welch_t_test


def _samples(spark, a, b):
    rows = [("A", float(v)) for v in a] + [("B", float(v)) for v in b] + [("A", None), ("C", 5.0)]
    return spark.createDataFrame(rows, "g string, v double")


def test_known_values(spark):
    r = welch_t_test(_samples(spark, [0, 1, 2, 1], [0, 0, 1, 0, 0]), "g", "v", "A", "B").first()
    assert (r["n_a"], r["n_b"]) == (4, 5)
    assert r["t"] == pytest.approx(1.759765380, rel=1e-8)
    assert r["df"] == pytest.approx(4.421779141, rel=1e-8)
    assert r["p_value"] == pytest.approx(0.146385384, rel=1e-7)
    assert r["significant"] is False


@pytest.mark.parametrize("t,df,p", [(1.0, 1.0, 0.5), (2.0, 2.0, 1 - 2 / math.sqrt(6)), (0.0, 5.0, 1.0)])
def test_closed_forms(spark, t, df, p):
    got = spark.range(1).select(student_t_two_sided_p(F.lit(t), F.lit(df))).first()[0]
    assert got == pytest.approx(p, abs=1e-12)


def test_untestable_groups(spark):
    one = welch_t_test(_samples(spark, [1], [0, 1, 2]), "g", "v", "A", "B").first()
    assert one["mean_a"] == 1.0 and one["t"] is None and one["p_value"] is None
    flat = welch_t_test(_samples(spark, [2, 2], [3, 3, 3]), "g", "v", "A", "B").first()
    assert flat["t"] is None and flat["significant"] is None
    empty = welch_t_test(_samples(spark, [], [1, 2]), "g", "v", "A", "B").first()
    assert empty["n_a"] == 0 and empty["mean_a"] is None


def _brute_p(t: float, df: float) -> float:
    """Two-sided tail by integrating the Student t density numerically."""
    x = np.linspace(abs(t), abs(t) + 400.0, 2_000_001)
    c = math.gamma((df + 1) / 2) / (math.sqrt(df * math.pi) * math.gamma(df / 2))
    dens = c * (1 + x * x / df) ** (-(df + 1) / 2)
    return float(2 * np.trapezoid(dens, x))


def test_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    a = rng.poisson(0.4, 60)
    b = rng.poisson(0.2, 45)
    r = welch_t_test(_samples(spark, a, b), "g", "v", "A", "B").first()
    va, vb = a.var(ddof=1) / len(a), b.var(ddof=1) / len(b)
    t = (a.mean() - b.mean()) / math.sqrt(va + vb)
    df = (va + vb) ** 2 / (va ** 2 / (len(a) - 1) + vb ** 2 / (len(b) - 1))
    assert r["t"] == pytest.approx(t, rel=1e-9)
    assert r["df"] == pytest.approx(df, rel=1e-9)
    assert r["p_value"] == pytest.approx(_brute_p(t, df), abs=1e-6)
