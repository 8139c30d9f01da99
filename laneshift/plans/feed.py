"""Jobs over raw message-queue records: ingest with quarantine, cleaning
of camera exports, key/value decoding, event-time normalisation, and traffic
results computed end to end from a stream of raw records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laneshift.functions.time import local_text_to_millis
from laneshift.session import work_dir
from laneshift.sources import queue
from laneshift.sources.tables import read_table
from laneshift.streaming import feeds
from laneshift.streaming.jobs import run_to_end, stream_table

# Wall-clock offset of the camera export's local time text.
EXPORT_UTC_OFFSET = "+08:00"


def _topic(feed: DataFrame, topic: str) -> DataFrame:
    return feed.where(F.col("topic") == topic)


def traffic_feed_ingest(feed: DataFrame) -> DataFrame:
    """One row per distinct traffic record: typed pass or reject."""
    records = _topic(feed, queue.TRAFFIC_TOPIC).distinct()
    return queue.decode_traffic(records)


def car_flow_clean(feed: DataFrame) -> DataFrame:
    """Tab-separated gate, plate, time and speed from quoted exports."""
    records = _topic(feed, queue.EXPORT_TOPIC).where(F.col("msg_value").isNotNull()).distinct()
    status, line = queue.clean_export_line(F.col("msg_value"))
    return records.select("kafka_partition", "kafka_offset", status.alias("status"), line.alias("line"))


def kafka_values(feed: DataFrame, topic: str = queue.TRAFFIC_TOPIC) -> DataFrame:
    """Every record of a topic with its value as text, tombstones as null."""
    return _topic(feed, topic).select(
        "kafka_partition", "kafka_offset", queue.utf8(F.col("msg_value")).alias("value")
    )


def kafka_key_values(feed: DataFrame) -> DataFrame:
    """Every record as ``key : value`` text, or a reject without a key or
    value."""
    status, text = queue.key_value_text(F.col("msg_key"), F.col("msg_value"))
    return feed.select(
        "topic", "kafka_partition", "kafka_offset", status.alias("status"), text.alias("text")
    )


def normalize_event_time(feed: DataFrame, order_events: DataFrame) -> DataFrame:
    """Epoch-millisecond event times from export local-time text (field 4)
    and from order events given in seconds."""
    exports = _topic(feed, queue.EXPORT_TOPIC).where(F.col("msg_value").isNotNull()).select(
        "kafka_partition", "kafka_offset", "msg_value"
    ).distinct()
    text = F.regexp_replace(F.get(F.split(queue.utf8(F.col("msg_value")), ",", -1), 4), "'", "")
    from_exports = exports.select(
        F.lit("export").alias("source"),
        "kafka_partition",
        F.col("kafka_offset").alias("id"),
        local_text_to_millis(text, EXPORT_UTC_OFFSET).alias("event_ms"),
    )
    from_orders = order_events.select("seq", "action_time").distinct().select(
        F.lit("order").alias("source"),
        F.lit(None).cast("int").alias("kafka_partition"),
        F.col("seq").alias("id"),
        (F.col("action_time") * 1000).alias("event_ms"),
    )
    return from_exports.unionByName(from_orders)


def traffic_feed_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    return traffic_feed_ingest(read_table(spark, folder, "traffic_feed"))


def car_flow_clean_job(spark: SparkSession, folder: str) -> DataFrame:
    return car_flow_clean(read_table(spark, folder, "traffic_feed"))


def kafka_values_job(spark: SparkSession, folder: str) -> DataFrame:
    return kafka_values(read_table(spark, folder, "traffic_feed"))


def kafka_key_values_job(spark: SparkSession, folder: str) -> DataFrame:
    return kafka_key_values(read_table(spark, folder, "traffic_feed"))


def normalize_event_time_job(spark: SparkSession, folder: str) -> DataFrame:
    return normalize_event_time(
        read_table(spark, folder, "traffic_feed"), read_table(spark, folder, "order_events")
    )


def feed_to_avg_speed_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sliding mean speed per gate from a stream of raw records, as stored."""
    base = work_dir(spark, "feed-to-avg-speed")
    records = stream_table(spark, folder, "traffic_feed")
    run_to_end(feeds.avg_speed_from_feed(records, f"{base}/out", f"{base}/rejects", f"{base}/checkpoint"))
    return feeds.read_avg_speed(spark, f"{base}/out")


def feed_to_top_speeds_job(spark: SparkSession, folder: str) -> DataFrame:
    """Highest speeds per gate and window from a stream of raw records, as stored."""
    base = work_dir(spark, "feed-to-top-speeds")
    records = stream_table(spark, folder, "traffic_feed")
    run_to_end(
        feeds.top_speeds_from_feed(records, f"{base}/out", f"{base}/late", f"{base}/rejects", f"{base}/checkpoint")
    )
    return feeds.read_top_speeds(spark, f"{base}/out")


def feed_to_speeding_alerts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Speeding alerts from a stream of raw records, as stored."""
    base = work_dir(spark, "feed-to-speeding-alerts")
    records, monitors = stream_table(spark, folder, "traffic_feed"), read_table(spark, folder, "monitors")
    run_to_end(
        feeds.speeding_alerts_from_feed(records, monitors, f"{base}/alerts", f"{base}/rejects", f"{base}/checkpoint")
    )
    return feeds.read_speeding_alerts(spark, f"{base}/alerts")
