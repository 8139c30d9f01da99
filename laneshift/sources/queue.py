"""Message-queue records: reading, decoding and validating.

Records carry ``topic, kafka_partition, kafka_offset, msg_key, msg_value,
broker_ts`` - the columns a Kafka source yields (``partition``/``offset``
renamed, see :func:`from_kafka`). Redelivery repeats a record under the same
(topic, partition, offset); those rows are identical copies.

Decoding and validation are Column expressions, so malformed records are
routed to a rejects output inside the JVM instead of failing a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laneshift.sources.delimited import GOOD, REJECT, TRAFFIC_LINE, parse_delimited, split_by_status, strip

TRAFFIC_TOPIC = "traffic_pass"
EXPORT_TOPIC = "car_flow_export"



def read_kafka(spark: SparkSession, servers: str, topic: str, starting: str = "earliest") -> DataFrame:
    """A streaming Kafka source in the record layout used here (needs the
    Kafka connector on the classpath)."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .load()
    )
    return from_kafka(raw)


def from_kafka(raw: DataFrame) -> DataFrame:
    return raw.select(
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.col("timestamp").alias("broker_ts"),
    )


def utf8(value: Column) -> Column:
    """Bytes decoded as UTF-8; malformed sequences become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def decode_traffic(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed passes from ``action_time,monitor_id,camera_id,car_no,speed,
    road_id,area_id`` values (see :func:`parse_delimited`): exactly seven
    fields whose trimmed values give a whole-number time, a finite decimal
    speed and non-empty other fields; anything else is a reject with null
    typed columns. ``raw`` keeps the decoded text; ``keep`` names record
    columns carried through unchanged."""
    parsed = parse_delimited(
        records, utf8(F.col("msg_value")), TRAFFIC_LINE, ",",
        keep=("kafka_partition", "kafka_offset", *keep),
    )
    return parsed.select(
        "kafka_partition", "kafka_offset", "status", *[name for name, _ in TRAFFIC_LINE], "raw", *keep
    )


def clean_export_line(value: Column, keep: tuple[int, ...] = (0, 2, 4, 6)) -> tuple[Column, Column]:
    """(status, line) for a quoted camera-export value: fields ``keep`` with
    every ``'`` removed, joined by tabs; fewer than ``max(keep) + 1`` fields
    is a reject with a null line."""
    parts = F.split(utf8(value), ",", -1)
    ok = F.size(parts) >= max(keep) + 1
    line = F.concat_ws("\t", *[F.regexp_replace(F.get(parts, i), "'", "") for i in keep])
    return (
        F.when(ok, F.lit(GOOD)).otherwise(F.lit(REJECT)),
        F.when(ok, line),
    )


def key_value_text(key: Column, value: Column, separator: str = " : ") -> tuple[Column, Column]:
    """(status, text): ``key : value`` when both are present, else a reject."""
    ok = key.isNotNull() & value.isNotNull()
    return (
        F.when(ok, F.lit(GOOD)).otherwise(F.lit(REJECT)),
        F.when(ok, F.concat(utf8(key), F.lit(separator), utf8(value))),
    )


__all__ = [
    "EXPORT_TOPIC", "GOOD", "REJECT", "TRAFFIC_TOPIC", "clean_export_line", "decode_traffic",
    "from_kafka", "key_value_text", "read_kafka", "split_by_status", "strip", "utf8",
]
