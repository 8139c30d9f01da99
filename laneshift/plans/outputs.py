"""Jobs whose product is an output: file layouts, rolling text files,
topics, key-value stores, user-defined partition writers and keyed tables
maintained by streams. Each job writes under a fresh folder of the shared
checkpoint storage and returns what a reader of the output sees."""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laneshift.operators.ordered import DEFAULT_HOT_ROWS, running_count, segment_hot_keys
from laneshift.functions.text import words
from laneshift.plans.text import keyed_reduce
from laneshift.session import work_dir
from laneshift.sinks import files, stores, tables, topic
from laneshift.sinks.lines import LineFiles
from laneshift.sources import queue
from laneshift.sources.tables import read_table
from laneshift.streaming import jobs as streams

# Partition-writer code runs on executors; ship it by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORD_COUNT_HASH = "word_count"
WORD_COUNT_TOPIC = "word_count"


def _pass_keys(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "passes").select("seq", "monitor_id")


def write_balanced_job(spark: SparkSession, folder: str, n: int = 8) -> DataFrame:
    path = work_dir(spark, "write_balanced")
    files.write_balanced(_pass_keys(spark, folder), path, n)
    return spark.read.parquet(path)


def write_clustered_job(spark: SparkSession, folder: str, n: int = 8) -> DataFrame:
    path = work_dir(spark, "write_clustered")
    files.write_clustered(_pass_keys(spark, folder), path, "monitor_id", n)
    return spark.read.parquet(path)


def write_compacted_job(spark: SparkSession, folder: str, n: int = 1) -> DataFrame:
    path = work_dir(spark, "write_compacted")
    files.write_compacted(_pass_keys(spark, folder), path, n)
    return spark.read.parquet(path)


def export_gate_counts(feed: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Running record count per gate of the camera export, in broker arrival
    order: gate is field 0 without quotes; empty gates are skipped."""
    records = (
        feed.where((F.col("topic") == queue.EXPORT_TOPIC) & F.col("msg_value").isNotNull())
        .select("kafka_partition", "kafka_offset", "broker_ts", "msg_value")
        .distinct()
    )
    gate = F.regexp_replace(F.get(F.split(queue.utf8(F.col("msg_value")), ",", -1), 0), "'", "")
    rows = records.select(
        "kafka_partition", "kafka_offset", "broker_ts",
        F.unix_micros("broker_ts").alias("_arrival"), gate.alias("monitor_id"),
    ).where(F.length("monitor_id") > 0)
    seg = segment_hot_keys(rows, ["monitor_id"], "_arrival", hot_rows)
    return running_count(seg, ["_arrival", "kafka_partition", "kafka_offset"], "count")


def rolling_file_sink_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write ``gate,count`` lines into hourly folders of the time of writing,
    then read back the largest count per gate. A line break in a gate's name
    is written as ``%0A`` and ``%`` as ``%25``."""
    path = work_dir(spark, "rolling_file_sink")
    counts = export_gate_counts(read_table(spark, folder, "traffic_feed"))
    line = F.concat_ws(",", files.escape_line(F.col("monitor_id")), F.col("count").cast("string"))
    files.write_rolling_text(counts, path, line, F.current_timestamp())
    back = files.read_text_lines(spark, path)
    gate = F.regexp_replace("value", r",[0-9]+\z", "")
    parsed = back.select(
        files.unescape_line(gate).alias("monitor_id"),
        F.substring_index("value", ",", -1).cast("long").alias("count"),
    )
    return parsed.groupBy("monitor_id").agg(F.max("count").alias("count"))


def kafka_sink_job(spark: SparkSession, folder: str, servers: str | None = None) -> DataFrame:
    """Publish running word counts (key word, value count) from a stream of
    the text lines, then read back the latest value per key."""
    log = work_dir(spark, "kafka_sink")
    lines = streams.stream_table(spark, folder, "text_lines")
    query = streams.word_count_to_topic(lines, WORD_COUNT_TOPIC, f"{log}/_checkpoint", servers, log)
    streams.run_to_end(query)
    return topic.latest_per_key(spark, log, WORD_COUNT_TOPIC)


def kv_hash_sink_job(spark: SparkSession, folder: str, client_factory=None) -> DataFrame:
    """Word counts written into one hash (field word, value count), one
    connection per task; returns the hash as stored."""
    store = work_dir(spark, "kv_hash_sink")
    factory = client_factory or stores.log_store_factory(store)
    counts = keyed_reduce(read_table(spark, folder, "text_lines"))
    stores.hset_rows(counts, WORD_COUNT_HASH, "word", "cnt", factory)
    latest = stores.latest_values(stores.read_log_store(spark, store), "hset", ["key", "field"])
    return latest.where(F.col("key") == WORD_COUNT_HASH).select(
        F.col("field").alias("word"), F.col("value").cast("long").alias("cnt")
    )


def kv_write_through_job(spark: SparkSession, folder: str, client_factory=None) -> DataFrame:
    """Store each word's total under its own key while passing the words
    on: returns one row per word occurrence with its line and position."""
    store = work_dir(spark, "kv_write_through")
    factory = client_factory or stores.log_store_factory(store)
    lines = read_table(spark, folder, "text_lines")
    occurrences = lines.select(
        "seq", F.posexplode(words(F.col("line"))).alias("pos", "word")
    )
    stores.set_rows(keyed_reduce(lines), "word", "cnt", factory)
    return occurrences.select("seq", F.col("pos").cast("int"), "word")


def running_word_counts(text_lines: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """``word - count`` for every word as it occurs, counted up to there."""
    occurrences = text_lines.select("seq", F.posexplode(words(F.col("line"))).alias("pos", "word"))
    counts = running_count(segment_hot_keys(occurrences, ["word"], "seq", hot_rows), ["seq", "pos"], "cnt")
    return counts.select(F.concat_ws(" - ", "word", "cnt").alias("line"))


def partition_writer_job(spark: SparkSession, folder: str) -> DataFrame:
    """Running word counts through a user-defined writer that opens one
    connection per task. Returns the last line written per word."""
    path = work_dir(spark, "partition_writer")
    spark.dataSource.register(LineFiles)
    lines = running_word_counts(read_table(spark, folder, "text_lines"))
    lines.write.format("line_files").mode("append").save(path)
    written = spark.read.text(path)
    count = F.substring_index("value", " - ", -1).cast("long")
    word = F.regexp_replace("value", r" - [0-9]+\z", "")
    return written.groupBy(word.alias("word")).agg(F.max_by("value", count).alias("line"))


def resumable_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Streamed word count with checkpointed state, stopped and started
    again on the same checkpoint; returns the table it maintains."""
    base = work_dir(spark, "resumable_count")
    table, checkpoint = f"{base}/table", f"{base}/_checkpoint"
    for _ in range(2):
        lines = streams.stream_table(spark, folder, "text_lines", max_bytes_per_trigger=streams.BATCH_BYTES)
        streams.run_to_end(streams.resumable_word_count(lines, table, checkpoint))
    return tables.read_latest(spark, table, "word string, cnt long")


def monitor_count_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct deliveries per gate kept in a keyed table by a stream that
    upserts each micro-batch; run twice on one checkpoint to show a
    restart neither loses nor double-counts."""
    base = work_dir(spark, "monitor_count_upsert")
    table, checkpoint = f"{base}/table", f"{base}/_checkpoint"
    for _ in range(2):
        passes = streams.stream_table(spark, folder, "passes", max_bytes_per_trigger=streams.BATCH_BYTES)
        streams.run_to_end(streams.gate_count_upsert(passes, table, checkpoint))
    return tables.read_latest(spark, table, "monitor_id string, count long")
