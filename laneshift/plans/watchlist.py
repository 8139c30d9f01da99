"""Where watchlisted vehicles go, and who travels with them.

Plates are compared exactly, and a vehicle that is listed several times counts
as one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from laneshift.operators.lookups import sized
from laneshift.session import work_dir
from laneshift.sinks.tables import append_once
from laneshift.sources.tables import read_table
from laneshift.streaming.jobs import run_to_end, stream_table

# Two vehicles meet if they pass a gate less than this apart.
MEETING_MS = 10_000
ROUTE_POINTS = "seq long, car_no string, monitor_id string, action_time long"


def _placed(passes: DataFrame) -> DataFrame:
    """Passes with a plate, gate and time, without the other columns."""
    known = F.col("car_no").isNotNull() & F.col("monitor_id").isNotNull() & F.col("action_time").isNotNull()
    return passes.where(known).select("seq", "car_no", "monitor_id", "action_time")


def _plates(watchlist: DataFrame) -> DataFrame:
    return watchlist.where(F.col("car_no").isNotNull()).select("car_no").distinct()


def watchlist_companions(
    passes: DataFrame, watchlist: DataFrame, within_ms: int = MEETING_MS, least_gates: int = 2
) -> DataFrame:
    """Vehicles that met a watchlisted one at ``least_gates`` or more different
    gates: how often, at how many gates, and the watched vehicle's first and
    last time there.

    Passes are dealt by gate and time slot, so a busy gate is spread over all
    its slots. Only the watched vehicles' passes are repeated, for the slot
    before and after their own; each then meets the passes of those slots, never
    the whole gate."""
    slot = F.floor(F.col("action_time") / within_ms)
    # Copies of a delivery lie in one slot, so no further shuffle removes them.
    everyone = _placed(passes).withColumn("slot", slot).repartition("monitor_id", "slot").distinct()
    watched = (
        _placed(passes)
        .join(sized(_plates(watchlist)), "car_no", "left_semi")
        .distinct()
        .select(
            F.col("car_no").alias("watched_car"), F.col("action_time").alias("watched_time"), "monitor_id",
            F.explode(F.sequence(slot - 1, slot + 1)).alias("slot"),
        )
    )
    together = (F.abs(F.col("action_time") - F.col("watched_time")) < within_ms) & (F.col("car_no") != F.col("watched_car"))
    meetings = everyone.join(watched, ["monitor_id", "slot"]).where(together)
    at_gates = meetings.groupBy("watched_car", "car_no", "monitor_id").agg(
        F.count("*").alias("n"), F.min("watched_time").alias("first"), F.max("watched_time").alias("last")
    )
    return (
        at_gates.groupBy("watched_car", "car_no")
        .agg(
            F.count("*").alias("gate_cnt"), F.sum("n").alias("meet_cnt"),
            F.min("first").alias("first_time"), F.max("last").alias("last_time"),
        )
        .where(F.col("gate_cnt") >= least_gates)
    )


def watchlist_routes_stream(
    passes: DataFrame, watchlist: DataFrame, routes_path: str, checkpoint: str
) -> StreamingQuery:
    """Keep the gates that watchlisted vehicles pass in a table that
    :func:`read_routes` reads.

    The watchlist is read once, before the first pass. Each batch appends its
    points under its id, so a batch worked on again replaces them. The points
    have no order in the table; a pass that comes days late, or again, is put in
    its place when routes are read, and no state is kept for it."""
    plates = sized(_plates(watchlist).persist())  # counting its rows loads it

    def write(batch: DataFrame, batch_id: int) -> None:
        append_once(_placed(batch).join(plates, "car_no", "left_semi"), batch_id, routes_path)

    return (
        passes.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )


def read_routes(spark: SparkSession, routes_path: str) -> DataFrame:
    """One row per vehicle: its gates and times in order of time and arrival."""
    points = spark.read.schema(ROUTE_POINTS).parquet(routes_path).drop("batch_id").distinct()
    route = F.array_sort(F.collect_list(F.struct("action_time", "seq", "monitor_id")))
    return points.groupBy("car_no").agg(route.alias("route")).select(
        "car_no", F.size("route").cast("long").alias("pass_cnt"),
        F.col("route.monitor_id").alias("monitors"), F.col("route.action_time").alias("times"),
    )


def watchlist_companions_job(spark: SparkSession, folder: str) -> DataFrame:
    return watchlist_companions(read_table(spark, folder, "passes"), read_table(spark, folder, "watchlist"))


def watchlist_routes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Routes from a stream of the passes, as stored."""
    base = work_dir(spark, "watchlist-routes")
    passes, watchlist = stream_table(spark, folder, "passes"), read_table(spark, folder, "watchlist")
    run_to_end(watchlist_routes_stream(passes, watchlist, f"{base}/routes", f"{base}/checkpoint"))
    return read_routes(spark, f"{base}/routes")
