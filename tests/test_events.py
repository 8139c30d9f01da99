"""Login and order jobs against reference SQL and plain-Python models."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from laneshift.plans import logins, orders
from laneshift.session import work_dir
from laneshift.sources.tables import SCHEMAS
from laneshift.streaming import jobs
from tests.oracle import assert_same_rows, duckdb_frame, reference_sql

CASES = {
    "repeated_failures": logins.repeated_failures_job,
    "consecutive_failures": logins.consecutive_failures_job,
    "every_third_failure": logins.every_third_failure_job,
    "order_timeout_pattern": orders.order_timeout_pattern_job,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, small_dir, name):
    got = CASES[name](spark, small_dir)
    want = duckdb_frame(small_dir, reference_sql(name))
    assert_same_rows(got, want)


def order_state_model(events: pd.DataFrame, timeout_s: int = 900) -> pd.DataFrame:
    """Straight-line model: all orders' events one after another."""
    events = events.drop_duplicates("seq")
    events = events[events.status.notna() & events.action_time.notna()].sort_values("seq")
    out, opened, latest = [], {}, None
    for row in events.itertuples():
        t = int(row.action_time)
        create = opened.get(row.oid)
        if create and create[1] + timeout_s <= latest:
            out.append((row.oid, create[0], "15mins unpay", create[1], 0))
            create = opened.pop(row.oid) and None
        if row.status == "create" and not create:
            opened[row.oid] = (int(row.seq), t)
        elif row.status == "pay" and create and t < create[1] + timeout_s:
            out.append((row.oid, create[0], "pay ok", create[1], t))
            del opened[row.oid]
        latest = t if latest is None else max(latest, t)
    out += [(oid, seq, "15mins unpay", t, 0) for oid, (seq, t) in opened.items()]
    return pd.DataFrame(out, columns=["oid", "create_seq", "msg", "create_time", "pay_time"])


@pytest.mark.parametrize("folder", ["tiny_dir", "small_dir", "odd_dir"])
def test_order_state_matches_model(spark, request, folder):
    path = request.getfixturevalue(folder)
    events = pd.read_parquet(f"{path}/order_events.parquet")
    got = orders.order_timeout_state_job(spark, path)
    assert_same_rows(got, order_state_model(events))


@pytest.mark.parametrize("cuts", [[0.5], [0.1, 0.11, 0.7]])
def test_order_stream_matches_model_wherever_batches_begin(spark, small_dir, cuts):
    """Also after a restart and when events are delivered again in a later batch."""
    base = work_dir(spark, "order-stream")
    events = pd.read_parquet(f"{small_dir}/order_events.parquet").sort_values("seq")
    at = [0, *(int(c * len(events)) for c in cuts), len(events)]
    for a, b in zip(at, at[1:], strict=False):
        part = pd.concat([events[a:b], events[max(0, a - 50) : a]])
        spark.createDataFrame(part, SCHEMAS["order_events"]).coalesce(1).write.mode("append").parquet(f"{base}/in")
        stream = spark.readStream.schema(SCHEMAS["order_events"]).parquet(f"{base}/in")
        jobs.run_to_end(
            jobs.order_timeout_stream(stream, f"{base}/paid", f"{base}/unpaid", f"{base}/open", f"{base}/_checkpoint")
        )
    still_open = jobs.open_orders(spark, f"{base}/open", len(cuts)).withColumn("msg", F.lit(orders.UNPAID))
    closed = [spark.read.parquet(f"{base}/{name}").drop("batch_id") for name in ("paid", "unpaid")]
    assert all(c.count() for c in closed)
    assert_same_rows(closed[0].unionByName(closed[1]).unionByName(still_open), order_state_model(events))


def test_order_state_edge_cases(spark):
    # Orders made up for the test.
    rows = [
        ("a", "create", 0, 1), ("a", "pay", 899, 2),       # paid just in time
        ("c", "create", 0, 3), ("c", "create", 10, 4), ("c", "pay", 20, 5),
        ("b", "create", 0, 6), ("b", "pay", 900, 7),       # one second late
        ("d", "pay", 5, 8),                                # pay with nothing open
        ("e", "create", 0, 9), ("e", "pay", 20, 10),       # timed out by another order's event
    ]
    df = spark.createDataFrame(rows, "oid string, status string, action_time bigint, seq bigint")
    got = {tuple(r) for r in orders.order_timeout_state(df).collect()}
    assert got == {
        ("a", 1, "pay ok", 0, 899),
        ("b", 6, "15mins unpay", 0, 0),
        ("c", 3, "pay ok", 0, 20),
        ("e", 9, "15mins unpay", 0, 0),
    }
    pattern = {tuple(r) for r in orders.order_timeout_pattern(df).collect()}
    assert ("c", 4, "pay ok", 10, 20) in pattern and ("c", 3, "pay ok", 0, 20) in pattern
