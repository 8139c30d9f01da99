"""Restartable streams from raw traffic records to results.

All of them take each record once, however often it is delivered, write
malformed records to a quarantine table, and append what each batch adds to a
result table under the batch's id. A batch that is worked on again after a
failure replaces what it wrote before, and a new start from the same checkpoint
carries on where the last one stopped.

Result tables hold partial results where later batches can add to a window;
the ``read_`` functions merge them.

Batches must follow each other in the order in which the broker took the
records, as they do when read from the broker. Within a batch, and for records
delivered again, any order will do.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from laneshift.functions.time import window_starts
from laneshift.operators.lookups import sized
from laneshift.operators.watermarks import accepted_windows, is_open
from laneshift.plans import traffic
from laneshift.sinks.tables import append_once
from laneshift.sources import queue
from laneshift.streaming.progress import watermark_across_batches

# Order in which the broker took the records.
ARRIVAL = ["arrival_us", "kafka_partition", "kafka_offset"]
WINDOW = "window_start long, window_end long, monitor_id string"
PARTIAL_SUMS = f"{WINDOW}, speed_sum struct<millionths:long,decimals:decimal(38,18),doubles:double>, car_cnt long"
PARTIAL_TOPS = (
    f"{WINDOW}, rank int, speed double, arrival_us long, kafka_partition int, kafka_offset long, "
    "car_no string, action_time long"
)
ALERTS = (
    "kafka_partition int, kafka_offset long, car_no string, area_id string, road_id string, "
    "monitor_id string, speed double, limit_speed int, action_time long"
)


def _good_records(
    records: DataFrame, reject_path: str, checkpoint: str, handle: Callable[[DataFrame, int], None]
) -> StreamingQuery:
    """Decode each batch's new traffic records, quarantine the malformed ones
    and give the others to ``handle``."""
    new = records.where(F.col("topic") == queue.TRAFFIC_TOPIC).dropDuplicates(["kafka_partition", "kafka_offset"])

    def write(batch: DataFrame, batch_id: int) -> None:
        timed = batch.withColumn("arrival_us", F.unix_micros("broker_ts"))
        decoded = queue.decode_traffic(timed, keep=("arrival_us",)).persist()
        try:
            good, rejects = queue.split_by_status(decoded)
            append_once(rejects.select("kafka_partition", "kafka_offset", "raw"), batch_id, reject_path)
            handle(good, batch_id)
        finally:
            decoded.unpersist()

    return (
        new.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )


def avg_speed_from_feed(
    records: DataFrame, out_path: str, reject_path: str, checkpoint: str, delay_ms: int = 5_000
) -> StreamingQuery:
    """Sliding mean speed per gate; see :func:`laneshift.plans.traffic.monitor_avg_speed`."""

    def handle(good: DataFrame, batch_id: int) -> None:
        rows = watermark_across_batches(good, batch_id, f"{out_path}/progress", "action_time", delay_ms, ARRIVAL)
        append_once(traffic.speed_sums(rows), batch_id, f"{out_path}/sums")

    return _good_records(records, reject_path, checkpoint, handle)


def read_avg_speed(spark: SparkSession, out_path: str) -> DataFrame:
    return traffic.merged_mean_speeds(spark.read.schema(PARTIAL_SUMS).parquet(f"{out_path}/sums"))


def top_speeds_from_feed(
    records: DataFrame,
    out_path: str,
    late_path: str,
    reject_path: str,
    checkpoint: str,
    size_ms: int = 5_000,
    slide_ms: int = 2_000,
    delay_ms: int = 2_000,
    lateness_ms: int = 2_000,
    n: int = 2,
) -> StreamingQuery:
    """The ``n`` highest speeds per gate and sliding window; see
    :func:`laneshift.plans.traffic.top_speeds`. Records that come too late for
    all of their windows go to ``late_path``."""

    def handle(good: DataFrame, batch_id: int) -> None:
        rows = watermark_across_batches(
            good, batch_id, f"{out_path}/progress", "action_time", delay_ms, ARRIVAL
        ).persist()
        starts = window_starts(F.col("action_time"), size_ms, slide_ms)
        still_open = F.exists(starts, lambda s: is_open(s + F.lit(size_ms), F.col("watermark"), lateness_ms))
        append_once(rows.where(~still_open).drop("status", "raw"), batch_id, late_path)
        win = accepted_windows(rows, "action_time", size_ms, slide_ms, lateness_ms)
        append_once(traffic.best_speeds(win, ARRIVAL, n), batch_id, f"{out_path}/tops")
        rows.unpersist()

    return _good_records(records, reject_path, checkpoint, handle)


def read_top_speeds(spark: SparkSession, out_path: str, n: int = 2) -> DataFrame:
    parts = spark.read.schema(PARTIAL_TOPS).parquet(f"{out_path}/tops")
    return traffic.best_speeds(parts, ARRIVAL, n).drop("arrival_us")


def speeding_alerts_from_feed(
    records: DataFrame, monitors: DataFrame, out_path: str, reject_path: str, checkpoint: str, factor: float = 1.1
) -> StreamingQuery:
    """Append an alert for every record faster than ``factor`` times its gate's
    positive limit, however late it comes. The gates' limits are read once,
    before the first record."""
    limits = monitors.where(F.col("limit_speed") > 0).select("monitor_id", "limit_speed").dropDuplicates(["monitor_id"])
    limits = sized(limits.persist())  # counting its rows loads it

    def handle(good: DataFrame, batch_id: int) -> None:
        fast = good.join(limits, "monitor_id").where(F.col("speed") > F.col("limit_speed").cast("double") * F.lit(factor))
        append_once(fast.select(*[f.split()[0] for f in ALERTS.split(", ")]), batch_id, out_path)

    return _good_records(records, reject_path, checkpoint, handle)


def read_speeding_alerts(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.schema(ALERTS).parquet(out_path).drop("batch_id")
