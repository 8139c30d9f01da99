"""Watchlist and gate jobs against reference SQL, and their stored tables after odd loads."""

from __future__ import annotations

import pandas as pd
import pytest

from laneshift.plans import gates, watchlist
from laneshift.session import work_dir
from laneshift.sources.tables import SCHEMAS, read_table
from laneshift.streaming.jobs import run_to_end
from tests.oracle import assert_same_rows, duckdb_frame, reference_sql

CASES = {
    "watchlist_companions": watchlist.watchlist_companions_job,
    "watchlist_routes": watchlist.watchlist_routes_job,
    "gate_limit_history": gates.gate_limit_history_job,
    "gate_delay_report": gates.gate_delay_report_job,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, name):
    path = request.getfixturevalue(folder)
    want = duckdb_frame(path, reference_sql(name))
    assert_same_rows(CASES[name](spark, path), want)


def test_companions_are_found(spark, small_dir, tmp_path):
    """Made-up vehicles follow the listed ones, some closely enough and some nearly so."""
    passes = pd.read_parquet(f"{small_dir}/passes.parquet")
    listed = pd.read_parquet(f"{small_dir}/watchlist.parquet")
    led = passes[passes.car_no.isin(listed.car_no)].drop_duplicates("seq")
    parts = [passes]
    for i, gap in enumerate((0, 9999, -9999, 10_000, -10_000), 1):
        parts.append(led.assign(car_no=f"behind {gap}", seq=led.seq + i * 10**9, action_time=led.action_time + gap))
    listed.loc[len(listed), "car_no"] = "behind 0"  # two listed vehicles meet
    pd.concat([*parts, parts[1]]).to_parquet(tmp_path / "passes.parquet")
    listed.to_parquet(tmp_path / "watchlist.parquet")
    want = duckdb_frame(str(tmp_path), reference_sql("watchlist_companions"))
    assert {"behind 0", "behind 9999", "behind -9999"} <= set(want.car_no)
    assert_same_rows(watchlist.watchlist_companions_job(spark, str(tmp_path)), want)


@pytest.mark.parametrize("step_ms", [1, 50, 10**9])
def test_delays_do_not_depend_on_the_steps(spark, tiny_dir, step_ms):
    got = gates.gate_delay_report(read_table(spark, tiny_dir, "passes"), step_ms)
    assert_same_rows(got, duckdb_frame(tiny_dir, reference_sql("gate_delay_report")))


def test_history_is_the_same_whatever_the_portions(spark, odd_dir):
    """Portions of the log come out of order and twice, and one load is repeated."""
    path = work_dir(spark, "history-test")
    log = pd.read_parquet(f"{odd_dir}/monitor_updates.parquet").sample(frac=1, random_state=4)
    third = len(log) // 3
    parts = [log[third : 2 * third], log[:third], log[third : 2 * third], log[2 * third :]]
    for load_id, part in enumerate(parts):
        changes = spark.createDataFrame(part.astype({"limit_speed": "Int32"}), SCHEMAS["monitor_updates"])
        for _ in range(1 + (load_id == 1)):
            gates.merge_changes(changes, load_id, path)
    want = duckdb_frame(odd_dir, reference_sql("gate_limit_history"))
    assert_same_rows(gates.read_gate_history(spark, path), want)


def test_late_and_repeated_passes_take_their_place_in_the_route(spark, tiny_dir):
    base = work_dir(spark, "routes-test")
    passes = pd.read_parquet(f"{tiny_dir}/passes.parquet").sample(frac=1, random_state=2)
    listed = read_table(spark, tiny_dir, "watchlist")
    half = len(passes) // 2
    for part in (passes[half:], passes[: half + 200]):
        spark.createDataFrame(part, SCHEMAS["passes"]).coalesce(2).write.mode("append").parquet(f"{base}/in")
        stream = spark.readStream.schema(SCHEMAS["passes"]).option("maxFilesPerTrigger", 1).parquet(f"{base}/in")
        run_to_end(watchlist.watchlist_routes_stream(stream, listed, f"{base}/routes", f"{base}/checkpoint"))
    assert_same_rows(watchlist.read_routes(spark, f"{base}/routes"), duckdb_frame(tiny_dir, reference_sql("watchlist_routes")))
