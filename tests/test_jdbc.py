"""JDBC edges: connection settings come from the caller; key splits cover every row once."""

from __future__ import annotations

import duckdb
import pytest

from roadlens.sources.jdbc import Connection, key_range_predicates


@pytest.mark.parametrize("low, high, parts", [(0, 100, 8), (-9, 8, 4), (5, 5, 8), (1, 3, 64), (-(2**62), 2**62, 7), (0, 0, 1)])
def test_ranges_cover_each_key_exactly_once(low, high, parts):
    predicates = key_range_predicates("id", low, high, parts)
    assert len(predicates) <= max(2, parts + 1)
    keys = [None, 0, 1, 2, 5, 7, 8, 99, -1, -9, 2**62, -(2**62), 10**15 + 3, low, high]
    for key in keys:
        hits = duckdb.execute("SELECT " + " + ".join(f"coalesce(({p})::int, 0)" for p in predicates)
                              + " FROM (SELECT $1::bigint AS id)", [key]).fetchone()[0]
        assert hits == 1, key


def test_connection_settings_come_from_the_caller():
    # Made-up connection settings for the test.
    conn = Connection("jdbc:postgresql://db.example/warehouse", {"user": "reader", "password": "not-a-secret"})
    opts = conn.options(dbtable="crash")
    assert opts["url"].endswith("/warehouse") and opts["dbtable"] == "crash" and opts["user"] == "reader"
