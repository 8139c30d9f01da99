"""Traffic jobs against reference SQL over the stored tables."""

from __future__ import annotations

import pytest

from laneshift.plans import traffic
from tests.oracle import assert_same_rows, duckdb_frame, reference_sql

CASES = {
    "monitor_avg_speed": traffic.monitor_avg_speed_job,
    "network_avg_speed": traffic.network_avg_speed_job,
    "speeding_vehicles": traffic.speeding_vehicles_job,
    "limit_enrichment": traffic.limit_enrichment_job,
    "top_speeds": traffic.top_speeds_job,
    "cloned_plate": traffic.cloned_plate_job,
    "watchlist_trace": traffic.watchlist_trace_job,
    "dangerous_driver": traffic.dangerous_driver_job,
    "speeding_by_area": traffic.speeding_by_area_job,
    "gate_hourly_report": traffic.gate_hourly_report_job,
    "gate_transit": traffic.gate_transit_job,
}


def test_gate_transit_with_split_plates(spark, small_dir):
    from laneshift.sources.tables import read_table

    got = traffic.gate_transit(read_table(spark, small_dir, "passes"), hot_rows=3)
    assert_same_rows(got, duckdb_frame(small_dir, reference_sql("gate_transit")))


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, name):
    path = request.getfixturevalue(folder)
    got = CASES[name](spark, path)
    want = duckdb_frame(path, reference_sql(name))
    assert_same_rows(got, want)
