"""Streams and parsers on input that arrives out of order or is unusual (all made up here)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from laneshift.plans import dimensions, keyed
from laneshift.sources import queue, tables
from laneshift.sources.delimited import TRAFFIC_LINE, parse_delimited
from laneshift.sinks import tables as keyed_tables
from laneshift.streaming import jobs


def _passes(spark, seqs):
    row = "named_struct('ingest_ts', timestamp'2026-03-02', 'action_time', 1L, 'monitor_id', '0001', 'camera_id', 'c', 'car_no', 'x', 'speed', 50D, 'road_id', 'r', 'area_id', 'a')"
    return spark.createDataFrame([(i,) for i in seqs], "seq long").select("seq", F.expr(f"inline(array({row}))"))


def test_gate_counts_do_not_depend_on_file_order(spark, tmp_path):
    source = f"{tmp_path}/passes.parquet"
    for seqs in (range(100, 200), range(100), range(50, 60)):
        _passes(spark, seqs).coalesce(1).write.mode("append").parquet(source)
    stream = spark.readStream.schema(tables.SCHEMAS["passes"]).option("maxFilesPerTrigger", 1).parquet(source)
    jobs.run_to_end(jobs.gate_count_upsert(stream, f"{tmp_path}/table", f"{tmp_path}/ckpt"))
    found = keyed_tables.read_latest(spark, f"{tmp_path}/table")
    assert [tuple(r) for r in found.select("monitor_id", "count").collect()] == [("0001", 200)]


def test_unfinished_stream_is_an_error():
    class Endless:
        stopped = False

        def awaitTermination(self, timeout=None):
            return False

        def stop(self):
            self.stopped = True

    query = Endless()
    with pytest.raises(TimeoutError):
        jobs.run_to_end(query, 0.1)
    assert query.stopped


def test_numbers_of_unusual_length_or_ending(spark):
    lines = [
        "0000001772409600000,g,c,p,50,r,a",
        "1772409600000\u2028,g,c,p,50,r,a",
        "1772409600000,g,c,p," + "9" * 400 + ",r,a",
        "9" * 30 + ",g,c,p,50,r,a",
    ]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    found = parse_delimited(df, F.col("line"), TRAFFIC_LINE).select("status", "action_time").collect()
    assert [tuple(r) for r in found] == [("good", 1772409600000), ("reject", None), ("reject", None), ("reject", None)]


def test_long_ids_match_as_whole_numbers(spark):
    ids = spark.createDataFrame([(x,) for x in ("0000000000000000000007", " 7", "-0", "7\u2028", "x", None)], "id string")
    assert [r[0] for r in ids.select(dimensions.integer_key(F.col("id"))).collect()] == ["7", "7", "0", None, None, None]


def test_invalid_bytes_become_replacement_characters(spark):
    df = spark.createDataFrame([(bytearray(b"a\xffb"),)], "v binary")
    assert df.select(F.hex(queue.utf8(F.col("v")))).first()[0] == "a\ufffdb".encode().hex().upper()


def test_trail_lists_no_later_delivery(spark):
    rows = [(1, 5.0, "g1"), (2, 1.0, "g2")]
    df = spark.createDataFrame(rows, "seq long, t double, monitor_id string").select(
        "seq", F.timestamp_seconds("t").alias("ingest_ts"), F.lit("p").alias("car_no"), "monitor_id"
    )
    found = {r["seq"]: r["trajectory"] for r in keyed.trajectory_ttl(df).collect()}
    assert found == {1: "g1", 2: "g2"}
