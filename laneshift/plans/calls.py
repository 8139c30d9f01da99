"""Base-station call-log jobs: windowed counts and sums, SQL over a
registered table, projections and whole-row distinct.

A call is successful when ``call_type`` is exactly ``success``. The call
log carries no arrival order, so no row is ever late here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laneshift.functions.time import window_start
from laneshift.sources.tables import read_table

SUCCESS = "success"
CALLS_VIEW = "station_calls"

# SQL over the registered call table: total duration of successful calls
# per station and five-second tumbling window of event time.
TUMBLE_DURATION_SQL = f"""
SELECT sid,
       unix_millis(window.start) AS window_start,
       unix_millis(window.end) AS window_end,
       sum(duration) AS total_duration
FROM {CALLS_VIEW}
WHERE call_type = '{SUCCESS}'
GROUP BY sid, window(call_ts, '5 seconds')
"""

# The same sum over ten-second windows sliding every five seconds.
HOP_DURATION_SQL = f"""
SELECT sid,
       unix_millis(window.start) AS window_start,
       unix_millis(window.end) AS window_end,
       sum(duration) AS total_duration
FROM {CALLS_VIEW}
WHERE call_type = '{SUCCESS}'
GROUP BY sid, window(call_ts, '10 seconds', '5 seconds')
"""

# Successful calls per station over the whole stream.
GROUP_COUNT_SQL = f"""
SELECT sid, count(sid) AS call_cnt
FROM {CALLS_VIEW}
WHERE call_type = '{SUCCESS}'
GROUP BY sid
"""

# Per station, all rows counted and durations summed.
STATION_TOTALS_SQL = f"""
SELECT sid, count(*) AS call_cnt, sum(duration) AS total_duration
FROM {CALLS_VIEW}
GROUP BY sid
"""


def register_calls(calls: DataFrame, name: str = CALLS_VIEW) -> DataFrame:
    """Expose the call log as a SQL table with ``call_ts``, the event-time
    attribute derived from ``call_time``; returns the registered frame."""
    table = calls.withColumn("call_ts", F.timestamp_millis("call_time"))
    table.createOrReplaceTempView(name)
    return table


def schema_text(df: DataFrame) -> str:
    """The tree rendering of a table schema, as ``printSchema`` shows it."""
    return df.schema.treeString()


def station_calls_tumbling(calls: DataFrame, size_ms: int = 5_000) -> DataFrame:
    """Successful calls per station and tumbling event-time window."""
    ok = calls.where((F.col("call_type") == SUCCESS) & F.col("call_time").isNotNull())
    start = window_start(F.col("call_time"), size_ms)
    counts = ok.groupBy("sid", start.alias("window_start")).agg(F.count(F.lit(1)).alias("call_cnt"))
    return counts.select(
        "sid", "window_start", (F.col("window_start") + size_ms).alias("window_end"), "call_cnt"
    )


def _sql(calls: DataFrame, query: str) -> DataFrame:
    spark = calls.sparkSession
    register_calls(calls.where(F.col("call_time").isNotNull()))
    return spark.sql(query)


def sql_tumble_duration(calls: DataFrame) -> DataFrame:
    return _sql(calls, TUMBLE_DURATION_SQL)


def sql_hop_duration(calls: DataFrame) -> DataFrame:
    return _sql(calls, HOP_DURATION_SQL)


def sql_group_count(calls: DataFrame) -> DataFrame:
    spark = calls.sparkSession
    register_calls(calls)
    return spark.sql(GROUP_COUNT_SQL)


def stream_as_table(calls: DataFrame) -> DataFrame:
    """Register the calls with an event-time attribute, answer a SQL
    query over the table."""
    spark = calls.sparkSession
    register_calls(calls)
    return spark.sql(STATION_TOTALS_SQL)


def distinct_rows(calls: DataFrame) -> DataFrame:
    """Distinct successful call records; nulls compare equal."""
    return calls.where(F.col("call_type") == SUCCESS).distinct()


def project_fields(calls: DataFrame, positions: tuple[int, ...] = (0, 3)) -> DataFrame:
    """Columns picked by position."""
    return calls.select(*[calls.columns[i] for i in positions])


def table_filter_select(calls: DataFrame, station: str = "station_1") -> DataFrame:
    """Equality filter and named columns over the registered table."""
    spark = calls.sparkSession
    register_calls(calls)
    return (
        spark.table(CALLS_VIEW)
        .where(F.col("sid") == station)
        .select("call_out", "call_type", "duration")
    )


def rename_add_columns(calls: DataFrame) -> DataFrame:
    """Successful calls with columns renamed ``a``..``f`` and ``g = a || b``."""
    ok = calls.where(F.col("call_type") == SUCCESS)
    renamed = ok.toDF("a", "b", "c", "d", "e", "f")
    return renamed.withColumn("g", F.concat("a", "b"))


def station_peak_load(calls: DataFrame, slot_ms: int = 3_600_000) -> DataFrame:
    """Per station the most successful calls that ran at once, since when and for
    how long, and how long it was busy at all. A call runs from its start until
    just before its end.

    The number of running calls changes where calls start or end. These changes
    are added up within time slots, and each slot takes over the calls still
    running from the slots before it, so a busy station is spread over its slots."""
    runs = distinct_rows(calls).where("call_time IS NOT NULL AND duration > 0")
    ends = F.array(
        F.struct(F.col("call_time").alias("t"), F.lit(1).alias("change"), F.lit(1).alias("started")),
        F.struct((F.col("call_time") + F.col("duration") * 1000).alias("t"), F.lit(-1).alias("change"), F.lit(0).alias("started")),
    )
    changes = (
        runs.select("sid", F.inline(ends))
        .groupBy("sid", F.floor(F.col("t") / slot_ms).alias("slot"), "t")
        .agg(F.sum("change").alias("change"), F.sum("started").alias("started"))
    )
    slots = Window.partitionBy("sid").orderBy("slot")
    around = changes.groupBy("sid", "slot").agg(F.sum("change").alias("change"), F.min("t").alias("t")).select(
        "sid", "slot", (F.sum("change").over(slots) - F.col("change")).alias("before"), F.lead("t").over(slots).alias("after")
    )
    within = Window.partitionBy("sid", "slot").orderBy("t")
    until = F.coalesce(F.lead("t").over(within), "after", "t")
    levels = changes.join(around, ["sid", "slot"]).select(
        "sid", "t", "started", (F.col("before") + F.sum("change").over(within)).alias("running"), (until - F.col("t")).alias("ms")
    )
    by_level = levels.groupBy("sid", "running").agg(
        F.min("t").alias("since"), F.sum("ms").alias("ms"), F.sum("started").alias("started")
    )
    return by_level.groupBy("sid").agg(
        F.sum("started").alias("call_cnt"),
        F.max("running").alias("peak_cnt"),
        F.max_by("since", "running").alias("peak_start"),
        F.max_by("ms", "running").alias("peak_ms"),
        F.sum(F.when(F.col("running") > 0, F.col("ms")).otherwise(0)).alias("busy_ms"),
    )


def station_peak_load_job(spark: SparkSession, folder: str) -> DataFrame:
    return station_peak_load(read_table(spark, folder, "calls"))


def station_calls_tumbling_job(spark: SparkSession, folder: str) -> DataFrame:
    return station_calls_tumbling(read_table(spark, folder, "calls"))


def sql_tumble_duration_job(spark: SparkSession, folder: str) -> DataFrame:
    return sql_tumble_duration(read_table(spark, folder, "calls"))


def sql_hop_duration_job(spark: SparkSession, folder: str) -> DataFrame:
    return sql_hop_duration(read_table(spark, folder, "calls"))


def sql_group_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return sql_group_count(read_table(spark, folder, "calls"))


def stream_as_table_job(spark: SparkSession, folder: str) -> DataFrame:
    return stream_as_table(read_table(spark, folder, "calls"))


def distinct_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_rows(read_table(spark, folder, "calls"))


def project_fields_job(spark: SparkSession, folder: str) -> DataFrame:
    return project_fields(read_table(spark, folder, "calls"))


def table_filter_select_job(spark: SparkSession, folder: str) -> DataFrame:
    return table_filter_select(read_table(spark, folder, "calls"))


def rename_add_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    return rename_add_columns(read_table(spark, folder, "calls"))
