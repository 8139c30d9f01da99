"""Most calls at once per station, against reference SQL and on small rows."""

from __future__ import annotations

import pytest

from laneshift.plans import calls
from laneshift.sources.tables import SCHEMAS, read_table
from tests.oracle import assert_same_rows, duckdb_frame, reference_sql


@pytest.mark.parametrize("slot_ms", [1_000, 3_600_000])
@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_matches_reference_sql_whatever_the_slots(spark, request, folder, slot_ms):
    path = request.getfixturevalue(folder)
    got = calls.station_peak_load(read_table(spark, path, "calls"), slot_ms)
    assert_same_rows(got, duckdb_frame(path, reference_sql("station_peak_load")))


@pytest.mark.parametrize("slot_ms", [700, 10**9])
def test_calls_that_touch_do_not_overlap(spark, slot_ms):
    """Made-up calls: two touch, two overlap much later, one repeats a row and others do not count."""
    made = [(0, 2), (2_000, 3), (90_000, 10), (95_000, 10), (95_000, 10), (1_000, 0), (None, 5), (1_000, None)]
    rows = [("s", "a", "b", "success", t, d) for t, d in made] + [("s", "a", "b", "fail", 0, 900)]
    got = calls.station_peak_load(spark.createDataFrame(rows, SCHEMAS["calls"]), slot_ms).collect()
    assert [tuple(r) for r in got] == [("s", 4, 2, 95_000, 5_000, 20_000)]
