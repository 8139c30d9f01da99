"""Typed access to the traffic tables stored as Parquet.

Each table lives at ``<folder>/<name>.parquet``. Reads go through
``spark.read.parquet`` so that projections and filters written downstream
reach the scan (column pruning and pushed filters).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column layout of each table, in stored order.
SCHEMAS: dict[str, str] = {
    "passes": (
        "seq bigint, ingest_ts timestamp, action_time bigint, monitor_id string, "
        "camera_id string, car_no string, speed double, road_id string, area_id string"
    ),
    "traffic_feed": (
        "topic string, kafka_partition int, kafka_offset bigint, msg_key binary, "
        "msg_value binary, broker_ts timestamp"
    ),
    "monitors": "monitor_id string, area_id string, road_id string, limit_speed int",
    "monitor_updates": (
        "change_seq bigint, changed_at bigint, op string, monitor_id string, "
        "area_id string, road_id string, limit_speed int"
    ),
    "watchlist": "car_no string, msg string, create_time bigint",
    "areas": "area_id string, area_name string",
    "owners": "seq bigint, changed_at bigint, car_no string, owner_name string",
    "logins": "id bigint, seq bigint, username string, login_type string, login_time bigint",
    "order_events": "oid string, status string, pay_id string, action_time bigint, seq bigint",
    "calls": (
        "sid string, call_out string, call_id string, call_type string, "
        "call_time bigint, duration bigint"
    ),
    "text_lines": (
        "seq bigint, ingest_ts timestamp, event_ms bigint, source_id string, line string"
    ),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table; columns come back in the layout of :data:`SCHEMAS`."""
    df = spark.read.parquet(table_path(folder, name))
    if name in SCHEMAS:
        cols = [c.strip().split(" ")[0] for c in SCHEMAS[name].split(",")]
        df = df.select(*[F.col(c) for c in cols])
    return df


def deliveries(df: DataFrame) -> DataFrame:
    """One row per delivery.

    At-least-once redelivery repeats whole rows under the same arrival
    position, so rows equal in ``seq`` are identical copies and a
    whole-row distinct removes them. That plans as a hash aggregate with
    map-side combining, where ``dropDuplicates(["seq"])`` would need a
    sort-based ``first()`` per column."""
    return df.distinct()
