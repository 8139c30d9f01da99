"""Dangerous drivers from a stream cut into batches in several ways, and vehicle files, against reference SQL."""

from __future__ import annotations

import pandas as pd
import pytest

from laneshift.plans import suspects
from laneshift.session import work_dir
from laneshift.sources.tables import SCHEMAS, read_table
from laneshift.streaming.jobs import run_to_end
from tests.oracle import assert_same_rows, duckdb_frame, reference_sql


def _reckless(passes: pd.DataFrame) -> pd.DataFrame:
    """Add made-up bursts of fast passes: some together, some exactly at the limit of 30 s, some hours late."""
    made = []
    for i, p in enumerate(passes.dropna(subset="action_time")[::150].itertuples()):
        for k, gap in enumerate((0, 9_000, 9_000, 20_999, 29_999, 30_000, 30_500), 1):
            time = int(p.action_time) + 60_000 + gap - (i % 4 == 3) * 20_000_000
            made.append((p.seq * 10 + k, p.ingest_ts, time, "no such gate", f"fast {i % 3}", 180.0 + i))
    columns = ["seq", "ingest_ts", "action_time", "monitor_id", "car_no", "speed"]
    return pd.concat([passes.assign(seq=passes.seq * 10), pd.DataFrame(made, columns=columns)], ignore_index=True)


def _save(frame: pd.DataFrame, spark, path: str) -> None:
    rows = spark.createDataFrame(frame.astype({"action_time": "Int64"}), SCHEMAS["passes"])
    rows.coalesce(1).write.mode("append").parquet(path)


@pytest.fixture(scope="module")
def bursts(spark, tiny_dir, odd_dir, tmp_path_factory):
    """Folders of tables whose passes hold such bursts."""
    out = {}
    for folder in (tiny_dir, odd_dir):
        made = tmp_path_factory.mktemp("bursts")
        for name in ("monitors", "watchlist", "owners"):
            pd.read_parquet(f"{folder}/{name}.parquet").to_parquet(made / f"{name}.parquet")
        passes = _reckless(pd.read_parquet(f"{folder}/passes.parquet"))
        columns = [f.split()[0] for f in SCHEMAS["passes"].split(", ")]
        passes[columns].astype({"action_time": "Int64"}).to_parquet(made / "passes.parquet", coerce_timestamps="us")
        out[folder] = str(made)
    return out


@pytest.mark.parametrize(("folder", "delay_ms"), [("tiny_dir", 5_000), ("odd_dir", suspects.DELAY_MS)])
def test_runs_do_not_depend_on_the_batches(spark, request, bursts, folder, delay_ms):
    """Portions arrive in order, each with passes that were delivered before; the stream starts anew for some."""
    path = bursts[request.getfixturevalue(folder)]
    base = work_dir(spark, "runs-test")
    monitors = read_table(spark, path, "monitors")
    passes = pd.read_parquet(f"{path}/passes.parquet").sort_values("seq", kind="stable")
    at = [0, *(int(c * len(passes)) for c in (0.2, 0.21, 0.7, 0.95)), len(passes)]
    for i, (a, b) in enumerate(zip(at, at[1:], strict=False)):
        _save(pd.concat([passes[a:b], passes[a // 2 : a]]).sample(frac=1, random_state=a), spark, f"{base}/in")
        if i != 1:  # otherwise two batches in one go
            stream = spark.readStream.schema(SCHEMAS["passes"]).option("maxFilesPerTrigger", 1).parquet(f"{base}/in")
            run_to_end(suspects.dangerous_driver_stream(stream, monitors, f"{base}/out", f"{base}/checkpoint", delay_ms))
    want = duckdb_frame(path, reference_sql("dangerous_driver_stream").replace("90000000", str(delay_ms)))
    assert len(want) > 10
    assert_same_rows(suspects.read_dangerous_drivers(spark, f"{base}/out", delay_ms), want)


def test_waiting_passes_are_released(spark, bursts, tiny_dir):
    base = work_dir(spark, "release-test")
    path = bursts[tiny_dir]
    passes = pd.read_parquet(f"{path}/passes.parquet").dropna(subset="action_time").sort_values("action_time")
    passes["seq"] = range(len(passes))
    for i in range(6):
        _save(passes[i * len(passes) // 6 : (i + 1) * len(passes) // 6], spark, f"{base}/in")
    stream = spark.readStream.schema(SCHEMAS["passes"]).option("maxFilesPerTrigger", 1).parquet(f"{base}/in")
    monitors = read_table(spark, path, "monitors")
    run_to_end(suspects.dangerous_driver_stream(stream, monitors, f"{base}/out", f"{base}/checkpoint", 1_000))
    left = spark.read.parquet(f"{base}/out/waiting").select("batch_id").distinct().count()
    assert left < 6


@pytest.mark.parametrize("hot_rows", [3, 2_000_000])
@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_vehicle_files(spark, request, bursts, folder, hot_rows):
    path = bursts[request.getfixturevalue(folder)]
    tables = (read_table(spark, path, name) for name in ("passes", "monitors", "watchlist", "owners"))
    want = duckdb_frame(path, reference_sql("vehicle_case_file"))
    assert (want.danger_cnt > 0).sum() >= 3
    assert_same_rows(suspects.vehicle_case_file(*tables, hot_rows=hot_rows), want)


@pytest.mark.parametrize("name", ["dangerous_driver_stream", "vehicle_case_file"])
def test_jobs_match_reference_sql(spark, small_dir, name):
    job = {
        "dangerous_driver_stream": suspects.dangerous_driver_stream_job,
        "vehicle_case_file": suspects.vehicle_case_file_job,
    }[name]
    assert_same_rows(job(spark, small_dir), duckdb_frame(small_dir, reference_sql(name)))
