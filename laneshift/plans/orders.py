"""Unpaid-order detection.

Two readings of "a create must be paid within fifteen minutes":

* :func:`order_timeout_state` - a state machine per order in arrival order:
  one open create at a time, closed by a timely pay, or timed out as soon as
  the event time of all orders together has passed its deadline.
* :func:`order_timeout_pattern` - every create, repeated ones included, is
  paired with the first pay after it in event-time order.

Paid orders and timeouts are written to outputs of their own.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laneshift.operators.watermarks import watermark_before
from laneshift.session import work_dir
from laneshift.sinks.files import write_split
from laneshift.sources.tables import deliveries, read_table

# The per-order function runs on executors; ship it by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAID = "pay ok"
UNPAID = "15mins unpay"
TIMEOUT_S = 900

MATCHED = "oid string, create_seq long, msg string, create_time long, pay_time long"


def timed_order_events(order_events: DataFrame) -> DataFrame:
    """The columns and rows that count: those with a status and a time."""
    return order_events.select("oid", "seq", "status", "action_time").where(
        F.col("status").isNotNull() & F.col("action_time").isNotNull()
    )


def match_orders(events: DataFrame, timeout_s: int = TIMEOUT_S) -> DataFrame:
    """One row per opened create, from events that carry the ``watermark``
    before them; ``msg`` is null for those still open after the last event.

    Each task runs through its events sorted by order and arrival and
    remembers a single open create, so an order may have any number of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {"oid": pa.string(), "create_seq": pa.int64(), "msg": pa.string(), "create_time": pa.int64(), "pay_time": pa.int64()}
        )
        order = opened = None
        out: list[tuple] = []

        def done(msg: str | None, pay_time: int = 0) -> None:
            nonlocal opened
            out.append((order, opened[0], msg, opened[1], pay_time))
            opened = None

        def rows() -> pa.RecordBatch:
            columns = zip(*out, strict=True) if out else [[]] * len(schema)
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

        for batch in batches:
            for oid, seq, status, time, watermark in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if oid != order:
                    if opened:
                        done(None)
                    order = oid
                if opened and watermark is not None and watermark >= opened[1] + timeout_s:
                    done(UNPAID)
                if status == "create":
                    opened = opened or (seq, time)
                elif opened and time < opened[1] + timeout_s:
                    done(PAID, time)
            yield rows()
            out.clear()
        if opened:
            done(None)
        yield rows()

    ordered = (
        events.where(F.col("status").isin("create", "pay"))
        .select("oid", "seq", "status", "action_time", "watermark")
        .repartition("oid")
        .sortWithinPartitions("oid", "seq")
    )
    return ordered.mapInArrow(run, MATCHED)


def order_timeout_state(order_events: DataFrame, timeout_s: int = TIMEOUT_S) -> DataFrame:
    """Per order, in arrival order: ``create`` opens a deadline of its time
    plus ``timeout_s`` unless one is open, and a ``pay`` before the deadline
    closes it as paid. Before each row, every open create whose deadline is
    not after the largest time seen so far, of any order and status, times
    out; so do those open at the end. Status is compared exactly. One output
    row per opened create."""
    events = watermark_before(timed_order_events(order_events), "action_time", 0, dedup=True)
    return match_orders(events, timeout_s).withColumn("msg", F.coalesce("msg", F.lit(UNPAID)))


def order_timeout_pattern(order_events: DataFrame, timeout_s: int = TIMEOUT_S) -> DataFrame:
    """Each create (case-insensitive status) paired with the first later pay
    in ``(action_time, seq)`` order: paid when under ``timeout_s`` later,
    otherwise timed out with pay time 0."""
    rows = deliveries(order_events).where(
        F.col("status").isNotNull() & F.col("action_time").isNotNull()
    )
    status = F.lower("status")
    # Scanning in descending order turns "first pay after" into a running
    # minimum, which the window computes in one pass.
    later = Window.partitionBy("oid").orderBy(
        F.col("action_time").desc(), F.col("seq").desc()
    ).rowsBetween(Window.unboundedPreceding, -1)
    pay = F.when(status == "pay", F.struct(F.col("action_time").alias("t"), F.col("seq").alias("s")))
    paired = rows.withColumn("_next_pay", F.min(pay).over(later)).where(status == "create")
    ok = F.col("_next_pay").isNotNull() & (F.col("_next_pay.t") - F.col("action_time") < timeout_s)
    return paired.select(
        "oid",
        F.col("seq").alias("create_seq"),
        F.when(ok, F.lit(PAID)).otherwise(F.lit(UNPAID)).alias("msg"),
        F.col("action_time").alias("create_time"),
        F.when(ok, F.col("_next_pay.t")).otherwise(F.lit(0)).cast("bigint").alias("pay_time"),
    )


def _paid_and_unpaid(result: DataFrame, name: str) -> DataFrame:
    """Write paid orders and timeouts to a folder each and read both back."""
    paid = F.when(F.col("msg") == PAID, F.lit("paid")).otherwise(F.lit("timeouts"))
    return write_split(result, paid, work_dir(result.sparkSession, name))


def order_timeout_state_job(spark: SparkSession, folder: str) -> DataFrame:
    return _paid_and_unpaid(order_timeout_state(read_table(spark, folder, "order_events")), "order-timeout-state")


def order_timeout_pattern_job(spark: SparkSession, folder: str) -> DataFrame:
    return _paid_and_unpaid(order_timeout_pattern(read_table(spark, folder, "order_events")), "order-timeout-pattern")
