"""Dangerous drivers as their passes stream in, and one file per suspicious vehicle."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from laneshift.operators.ordered import DEFAULT_HOT_ROWS, previous_rows, segment_hot_keys
from laneshift.plans import traffic
from laneshift.session import work_dir
from laneshift.sinks.tables import remove_batch
from laneshift.sources.tables import deliveries, read_table
from laneshift.streaming.jobs import run_to_end, stream_table
from laneshift.streaming.progress import latest_time, watermark_across_batches

# Cameras hand in passes up to a day late; the stream waits an hour longer.
DELAY_MS = 25 * 3_600_000
BEFORE_ALL = -(1 << 62)
RECKLESS = "seq long, car_no string, monitor_id string, speed double, action_time long"
RUNS = (
    "car_no string, first_seq long, last_seq long, pass_cnt int, first_time long, last_time long, "
    "monitors array<string>, speeds array<double>"
)


def dangerous_driver_stream(
    passes: DataFrame, monitors: DataFrame, out_path: str, checkpoint: str, delay_ms: int = DELAY_MS
) -> StreamingQuery:
    """:func:`laneshift.plans.traffic.dangerous_driver` on passes that arrive in
    the order of ``seq``; :func:`read_dangerous_drivers` reads the result.

    A pass more than ``delay_ms`` behind the latest event time before it is
    dropped. A run is written as soon as the watermark reaches its last pass,
    since nothing can come in between any more. Until then its reckless passes
    wait in a table: each batch adds its own and reads only those that the
    watermark has reached since the batch before. Where batches begin makes no
    difference, and a batch that is worked on again replaces what it wrote.

    Batches of waiting passes are deleted once the watermark is past them. After
    a restart, those of the run before stay, but are not read."""
    gates = monitors.select("monitor_id", "limit_speed").persist()
    gates.count()  # loads them before the first pass
    progress, waiting = f"{out_path}/progress", f"{out_path}/waiting"
    written: dict[int, int | None] = {}

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = _reached(latest_time(spark, batch_id - 1, progress), delay_ms)
        for done in [i for i, latest in written.items() if _reached(latest, 0) <= before - traffic.RUN_MS]:
            remove_batch(spark, done, waiting)
            del written[done]
        rows = deliveries(batch.select(*[f.split()[0] for f in RECKLESS.split(", ")]).where("action_time IS NOT NULL"))
        rows = rows.persist()
        timed = watermark_across_batches(rows, batch_id, progress, "action_time", delay_ms)
        on_time = timed.where("watermark IS NULL OR action_time > watermark")
        traffic.reckless_passes(on_time, gates).write.mode("overwrite").parquet(f"{waiting}/batch_id={batch_id}")
        rows.unpersist()
        written[batch_id] = latest_time(spark, batch_id, progress)
        runs = _runs_ending(spark, waiting, before, _reached(written[batch_id], delay_ms))
        runs.write.mode("overwrite").parquet(f"{out_path}/runs/batch_id={batch_id}")

    return (
        passes.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )


def _reached(latest: int | None, delay_ms: int) -> int:
    return BEFORE_ALL if latest is None else latest - delay_ms


def _runs_ending(spark: SparkSession, waiting: str, after: int, upto: int | None = None) -> DataFrame:
    """Runs of waiting passes whose last one is later than ``after`` and not later than ``upto``."""
    rows = spark.read.schema(RECKLESS).parquet(waiting).where(F.col("action_time") > after - traffic.RUN_MS)
    if upto is not None:
        rows = rows.where(F.col("action_time") <= upto)
    # A delivery can wait twice if it came again in a later batch.
    return traffic.reckless_runs(deliveries(rows.drop("batch_id"))).where(F.col("last_time") > after)


def read_dangerous_drivers(spark: SparkSession, out_path: str, delay_ms: int = DELAY_MS) -> DataFrame:
    """All runs up to now: those written, and those that passes still waiting would give if no more came."""
    latest = spark.read.schema("latest long").parquet(f"{out_path}/progress").agg(F.max("latest")).first()[0]
    written = spark.read.schema(RUNS).parquet(f"{out_path}/runs").drop("batch_id")
    return written.unionByName(_runs_ending(spark, f"{out_path}/waiting", _reached(latest, delay_ms)))


def passes_in_runs(reckless: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """car_no and seq of each reckless pass that belongs to a dangerous run.

    A pass in any run is also in a run of exactly three. So each pass is only
    compared with the second before it, however many runs overlap or nest."""
    cars = segment_hot_keys(reckless, ["car_no"], "action_time", hot_rows)
    two = traffic.RUN_PASSES - 1
    earlier = previous_rows(cars, ["action_time", "seq"], F.struct("action_time", "seq"), two, "earlier")
    closing = earlier.where(F.size("earlier") == two).where(
        F.col("action_time") - F.get("earlier", F.lit(0))["action_time"] < traffic.RUN_MS
    )
    return closing.select("car_no", F.explode(F.concat("earlier.seq", F.array("seq"))).alias("seq")).distinct()


def vehicle_case_file(
    passes: DataFrame,
    monitors: DataFrame,
    watchlist: DataFrame,
    owners: DataFrame,
    hot_rows: int = DEFAULT_HOT_ROWS,
) -> DataFrame:
    """One row per vehicle that was speeding, may have a cloned plate, was driven
    dangerously or is on the watchlist: how often, its last sighting and owner.

    Every source is first reduced to one row per vehicle; a single shuffle then
    brings these small rows together."""
    car = F.col("car_no").isNotNull()
    n = F.count("*")
    sighting = F.when(F.col("action_time").isNotNull(), F.struct("action_time", "seq", "monitor_id"))
    seen = deliveries(passes.where(car).select("seq", "car_no", "monitor_id", "action_time"))
    danger = passes_in_runs(traffic.reckless_passes(passes, monitors), hot_rows)
    parts = [
        seen.groupBy("car_no").agg(n.alias("pass_cnt"), F.max(sighting).alias("last")),
        traffic.speeding_vehicles(passes, monitors).where(car).groupBy("car_no").agg(n.alias("speeding_cnt")),
        traffic.cloned_plate(passes, hot_rows=hot_rows).groupBy("car_no").agg(n.alias("cloned_cnt")),
        danger.groupBy("car_no").agg(n.alias("danger_cnt")),
        watchlist.where(car).distinct().groupBy("car_no").agg(n.alias("listed_cnt")),
        owners.where(car).groupBy("car_no").agg(F.max(F.struct("changed_at", "seq", "owner_name")).alias("owner")),
    ]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    reasons = ["speeding_cnt", "cloned_cnt", "danger_cnt", "listed_cnt"]
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("pass_cnt", *reasons)]
    files = together.groupBy("car_no").agg(*sums, F.max("last").alias("last"), F.max("owner").alias("owner"))
    return files.where(" OR ".join(f"{c} > 0" for c in reasons)).select(
        "car_no", "owner.owner_name", "pass_cnt", *reasons,
        F.col("last.monitor_id").alias("last_monitor"), F.col("last.action_time").alias("last_time"),
    )


def dangerous_driver_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Dangerous runs from a stream of the passes, as stored."""
    base = work_dir(spark, "dangerous-driver")
    passes, monitors = stream_table(spark, folder, "passes"), read_table(spark, folder, "monitors")
    run_to_end(dangerous_driver_stream(passes, monitors, f"{base}/out", f"{base}/checkpoint"))
    return read_dangerous_drivers(spark, f"{base}/out")


def vehicle_case_file_job(spark: SparkSession, folder: str) -> DataFrame:
    names = ("passes", "monitors", "watchlist", "owners")
    return vehicle_case_file(*(read_table(spark, folder, name) for name in names))
