"""Per-key pass jobs against reference SQL, including the split of hot keys."""

from __future__ import annotations

import pytest

from laneshift.plans import keyed, logins, traffic
from laneshift.sources.tables import read_table
from tests.oracle import assert_same_rows, duckdb_frame, reference_sql

CASES = {
    "speed_jump": keyed.speed_jump_job,
    "trajectory_ttl": keyed.trajectory_ttl_job,
    "delayed_alert": keyed.delayed_alert_job,
    "running_sum": keyed.running_sum_job,
    "changelog": keyed.changelog_job,
    "custom_aggregate": keyed.custom_aggregate_job,
    "count_window": keyed.count_window_job,
    "monitor_flow": keyed.monitor_flow_job,
    "monitor_flow_sliding": keyed.monitor_flow_sliding_job,
    "window_apply": keyed.window_apply_job,
    "filter_rows": keyed.filter_rows_job,
    "split_select": keyed.split_select_job,
    "side_output": keyed.side_output_job,
    "iterate_until": keyed.iterate_until_job,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, name):
    path = request.getfixturevalue(folder)
    got = CASES[name](spark, path)
    want = duckdb_frame(path, reference_sql(name))
    assert_same_rows(got, want)


# With a tiny hot-key threshold every busy key is cut into segments, so
# these runs exercise the carry-in between segments.
SPLIT = {
    "running_sum": lambda p: keyed.running_sum(p, hot_rows=7),
    "changelog": lambda p: keyed.changelog(p, hot_rows=7),
    "count_window": lambda p: keyed.count_window(p, hot_rows=7),
    "speed_jump": lambda p: keyed.speed_jump(p, hot_rows=3),
    "cloned_plate": lambda p: traffic.cloned_plate(p, hot_rows=3),
}


@pytest.mark.parametrize("name", sorted(SPLIT))
def test_hot_key_split_keeps_results(spark, small_dir, name):
    passes = read_table(spark, small_dir, "passes")
    got = SPLIT[name](passes)
    want = duckdb_frame(small_dir, reference_sql(name))
    assert_same_rows(got, want)


@pytest.mark.parametrize("name", ["every_third_failure", "consecutive_failures"])
def test_hot_user_split_keeps_results(spark, small_dir, name):
    rows = read_table(spark, small_dir, "logins")
    got = getattr(logins, name)(rows, hot_rows=5)
    want = duckdb_frame(small_dir, reference_sql(name))
    assert_same_rows(got, want)


def test_trajectory_expiry(spark):
    # Gates m1 at 0, m2 at 9999 and m3 at 10000 ms of arrival time.
    rows = [(1, 0, "m1"), (2, 9999, "m2"), (3, 10000, "m3")]
    df = spark.createDataFrame(rows, "seq bigint, ms bigint, monitor_id string").selectExpr(
        "seq", "timestamp_millis(ms) AS ingest_ts", "'car' AS car_no", "monitor_id"
    )
    got = sorted(tuple(r) for r in keyed.trajectory_ttl(df).collect())
    assert got == [(1, "car", "m1"), (2, "car", "m1--->m2"), (3, "car", "m2--->m3")]


def test_window_function_forms_agree(spark, small_dir):
    passes = read_table(spark, small_dir, "passes")
    want = duckdb_frame(small_dir, reference_sql("window_apply"))
    assert_same_rows(keyed.window_apply_rows(passes), want)
    assert_same_rows(keyed.window_apply_pandas(passes), want)
