"""Dimension lookups against reference SQL, and the as-of join alone."""

from __future__ import annotations

import pytest

from laneshift.operators.lookups import asof_join
from laneshift.plans import dimensions
from tests.oracle import assert_same_rows, duckdb_frame, reference_sql

CASES = {
    "window_join": dimensions.window_join_job,
    "static_lookup": dimensions.static_lookup_job,
    "refreshed_lookup": dimensions.refreshed_lookup_job,
    "asof_lookup": dimensions.asof_lookup_job,
    "speeding_asof_limits": dimensions.speeding_asof_limits_job,
    "watchlist_trace_owner": dimensions.watchlist_trace_owner_job,
    "co_map_lookup": dimensions.co_map_lookup_job,
    "monitor_snapshot_merge": dimensions.monitor_snapshot_merge_job,
    "jdbc_dimension": dimensions.jdbc_dimension_job,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, name):
    path = request.getfixturevalue(folder)
    got = CASES[name](spark, path)
    want = duckdb_frame(path, reference_sql(name))
    assert_same_rows(got, want)


def test_asof_join_edges(spark):
    # Lookup before any change, then after X, then after Y; two changes at
    # the same instant resolve by their order column.
    changes = spark.createDataFrame(
        [("k", 10, 1, "X"), ("k", 20, 2, "Y"), ("k", 20, 3, "Z")],
        "key string, at bigint, ord bigint, v string",
    )
    facts = spark.createDataFrame(
        [(1, "k", 5), (2, "k", 10), (3, "k", 19), (4, "k", 20), (5, "k", None), (6, None, 30)],
        "id bigint, key string, t bigint",
    )
    got = {r.id: r.val for r in asof_join(facts, changes, ["key"], "t", "at", ["ord"], {"val": changes["v"]}).collect()}
    assert got == {1: None, 2: "X", 3: "X", 4: "Z", 5: None, 6: None}
