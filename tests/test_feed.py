"""Queue-record jobs against plain-Python decoders over the same rows."""

from __future__ import annotations

import re
from datetime import datetime, timedelta, timezone

import pandas as pd
import pytest
from pyspark.sql import functions as F

from laneshift.plans import feed, traffic
from laneshift.sources.tables import read_table
from tests.oracle import assert_same_rows

WHOLE = re.compile(r"[+-]?[0-9]{1,18}")
DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
ASCII_SPACE = " \t\n\x0b\x0c\r"


def _text(b):
    return None if b is None else bytes(b).decode("utf-8", errors="replace")


def _records(path, topic=None, distinct=True):
    df = pd.read_parquet(f"{path}/traffic_feed.parquet")
    if topic:
        df = df[df.topic == topic]
    if distinct:
        df = df.drop_duplicates(["topic", "kafka_partition", "kafka_offset"])
    return df


def ingest_model(path):
    out = []
    for r in _records(path, "traffic_pass").itertuples():
        raw = _text(r.msg_value)
        row = [r.kafka_partition, r.kafka_offset, "reject"] + [None] * 7 + [raw]
        if raw is not None:
            parts = [p.strip(ASCII_SPACE) for p in raw.split(",")]
            if (
                len(parts) == 7
                and WHOLE.fullmatch(parts[0])
                and DECIMAL.fullmatch(parts[4])
                and all(parts[i] for i in (1, 2, 3, 5, 6))
            ):
                row = [r.kafka_partition, r.kafka_offset, "good", int(parts[0]), parts[1], parts[2],
                       parts[3], float(parts[4]), parts[5], parts[6], raw]
        out.append(row)
    return pd.DataFrame(out, columns=["kafka_partition", "kafka_offset", "status", "action_time",
                                      "monitor_id", "camera_id", "car_no", "speed", "road_id",
                                      "area_id", "raw"])


def clean_model(path):
    out = []
    for r in _records(path, "car_flow_export").itertuples():
        if r.msg_value is None:
            continue
        parts = _text(r.msg_value).split(",")
        if len(parts) < 7:
            out.append((r.kafka_partition, r.kafka_offset, "reject", None))
        else:
            out.append((r.kafka_partition, r.kafka_offset, "good",
                        "\t".join(parts[i].replace("'", "") for i in (0, 2, 4, 6))))
    return pd.DataFrame(out, columns=["kafka_partition", "kafka_offset", "status", "line"])


def values_model(path):
    df = _records(path, "traffic_pass", distinct=False)
    return pd.DataFrame({"kafka_partition": df.kafka_partition, "kafka_offset": df.kafka_offset,
                         "value": [_text(v) for v in df.msg_value]})


def key_values_model(path):
    out = []
    for r in _records(path, distinct=False).itertuples():
        ok = r.msg_key is not None and r.msg_value is not None
        out.append((r.topic, r.kafka_partition, r.kafka_offset, "good" if ok else "reject",
                    f"{_text(r.msg_key)} : {_text(r.msg_value)}" if ok else None))
    return pd.DataFrame(out, columns=["topic", "kafka_partition", "kafka_offset", "status", "text"])


def normalize_model(path):
    out = []
    tz = timezone(timedelta(hours=8))
    for r in _records(path, "car_flow_export").itertuples():
        if r.msg_value is None:
            continue
        parts = _text(r.msg_value).split(",")
        ms = None
        if len(parts) > 4:
            try:
                t = datetime.strptime(parts[4].replace("'", ""), "%Y-%m-%d %H:%M:%S").replace(tzinfo=tz)
                ms = int(t.timestamp() * 1000)
            except ValueError:
                ms = None
        out.append(("export", r.kafka_partition, r.kafka_offset, ms))
    orders = pd.read_parquet(f"{path}/order_events.parquet").drop_duplicates("seq")
    for r in orders.itertuples():
        ms = None if pd.isna(r.action_time) else int(r.action_time) * 1000
        out.append(("order", None, r.seq, ms))
    return pd.DataFrame(out, columns=["source", "kafka_partition", "id", "event_ms"])


MODELS = {
    "traffic_feed_ingest": (feed.traffic_feed_ingest_job, ingest_model),
    "car_flow_clean": (feed.car_flow_clean_job, clean_model),
    "kafka_values": (feed.kafka_values_job, values_model),
    "kafka_key_values": (feed.kafka_key_values_job, key_values_model),
    "normalize_event_time": (feed.normalize_event_time_job, normalize_model),
}


@pytest.mark.parametrize("name", sorted(MODELS))
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_python_model(spark, request, folder, name):
    path = request.getfixturevalue(folder)
    job, model = MODELS[name]
    assert_same_rows(job(spark, path), model(path))


def test_feed_mean_speed_equals_gate_job_on_decoded_rows(spark, small_dir):
    """The end-to-end job equals the gate job run on decoded good rows
    numbered by broker arrival."""
    got = feed.feed_to_avg_speed_job(spark, small_dir)
    decoded = feed.traffic_feed_ingest_job(spark, small_dir).where(F.col("status") == "good")
    arrival = (
        read_table(spark, small_dir, "traffic_feed")
        .where(F.col("topic") == "traffic_pass")
        .select("kafka_partition", "kafka_offset", "broker_ts")
        .distinct()
    )
    ranked = decoded.join(arrival, ["kafka_partition", "kafka_offset"]).toPandas()
    ranked = ranked.sort_values(["broker_ts", "kafka_partition", "kafka_offset"]).reset_index(drop=True)
    ranked["seq"] = range(len(ranked))
    passes = spark.createDataFrame(ranked[["seq", "action_time", "monitor_id", "speed"]])
    want = traffic.monitor_avg_speed(passes).toPandas()
    assert_same_rows(got, want)
