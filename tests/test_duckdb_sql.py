"""Each query against its independent DuckDB SQL on the smallest tables and on the
odd-rows tables (NULLs, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from compare import compare
from stopcast.plans import core, jobs, modeling
from stopcast.plans.sql import oracle_statements

STATEMENTS = oracle_statements()


def query(name):
    for module in (core, modeling, jobs):
        if hasattr(module, name) and callable(getattr(module, name)):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_small_tables(spark, sf_small, name):
    assert compare(query(name)(spark, sf_small), sf_small, STATEMENTS[name], digits=4) is None


ODD_SUBSET = [
    "standardize_pings", "standardize_stops", "dedup_pings", "duplicate_keys", "row_and_distinct_counts",
    "route_stop_checks", "unknown_route_pings", "trip_id_reuse", "clean_and_snap", "extract_arrivals",
    "link_history", "feature_table", "gps_jump_pings", "feed_latency_profile", "trip_report_gaps",
]


@pytest.mark.parametrize("name", ODD_SUBSET)
def test_odd_tables(spark, odd_dir, name):
    assert compare(query(name)(spark, odd_dir), odd_dir, STATEMENTS[name], digits=4) is None
