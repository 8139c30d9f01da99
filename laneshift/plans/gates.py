"""What is known of each camera gate: its past settings and how late its passes arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from laneshift.operators.lookups import sized
from laneshift.operators.watermarks import watermark_before
from laneshift.session import work_dir
from laneshift.sinks.tables import append_once
from laneshift.sources.tables import read_table
from laneshift.streaming.jobs import run_to_end, stream_table

PERIODS = (
    "monitor_id string, valid_from long, valid_to long, change_seq long, deleted boolean, "
    "area_id string, road_id string, limit_speed int"
)
# Lags are first counted in steps of this many ms, then exactly within one step.
LAG_STEP_MS = 8192


def merge_changes(changes: DataFrame, load_id: int, history_path: str) -> None:
    """Merge a portion of the gate change log into the stored history.

    The periods of every gate that the portion names are worked out anew from
    its stored periods and the portion, and appended under ``load_id``; the
    newest load of a gate is the one that counts. So portions may come in any
    order and more than once, and a load that is repeated after a failure
    replaces itself. Load ids count up from 0."""
    spark = changes.sparkSession
    op = F.lower(F.trim("op"))
    portion = changes.where(op.isin("upsert", "delete")).select(
        "monitor_id", F.col("changed_at").alias("valid_from"), "change_seq", (op == "delete").alias("deleted"),
        "area_id", "road_id", "limit_speed",
    )
    if load_id:
        named = sized(portion.select("monitor_id").distinct())
        stored = _newest_periods(spark, history_path, load_id).join(named, "monitor_id", "left_semi")
        portion = portion.unionByName(stored.drop("valid_to"))
    settings = F.struct("change_seq", "deleted", "area_id", "road_id", "limit_speed")
    effective = portion.groupBy("monitor_id", "valid_from").agg(F.max_by(settings, "change_seq").alias("s"))
    following = F.lead("valid_from").over(Window.partitionBy("monitor_id").orderBy("valid_from"))
    periods = effective.select("monitor_id", "valid_from", following.alias("valid_to"), "s.*")
    append_once(periods, load_id, history_path)


def _newest_periods(spark: SparkSession, history_path: str, before: int | None = None) -> DataFrame:
    """Each gate's periods, deletions included, as its newest load (before load ``before``) left them."""
    rows = spark.read.schema(f"{PERIODS}, batch_id long").parquet(history_path)
    if before is not None:
        rows = rows.where(F.col("batch_id") < before)
    newest = rows.groupBy("monitor_id").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(newest, ["monitor_id", "batch_id"], "left_semi").drop("batch_id")


def read_gate_history(spark: SparkSession, history_path: str) -> DataFrame:
    """One row per period in which a gate had the same settings; ``valid_to`` is
    null for those still in force. A gate has none while it is deleted."""
    return _newest_periods(spark, history_path).where(~F.col("deleted")).select(
        "monitor_id", "valid_from", "valid_to", "area_id", "road_id", "limit_speed"
    )


def gate_history_stream(changes: DataFrame, history_path: str, checkpoint: str) -> StreamingQuery:
    """Merge changes into the history as they are logged."""
    return (
        changes.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: merge_changes(batch, batch_id, history_path))
        .trigger(availableNow=True)
        .start()
    )


def _reached(rows: DataFrame, keys: list[str], order: str, before: Column, share: int) -> Column:
    """True for the first row of ``keys``, by ``order``, up to which at least
    ``share`` percent of the gate's ``pass_cnt`` passes lie; ``before`` of them
    lie before the first row."""
    upto = before + F.sum("n").over(Window.partitionBy(*keys).orderBy(order))
    return (upto * 100 >= F.col("pass_cnt") * share) & ((upto - F.col("n")) * 100 < F.col("pass_cnt") * share)


def gate_delay_report(passes: DataFrame, step_ms: int = LAG_STEP_MS) -> DataFrame:
    """Per gate, how far its passes lie behind the largest event time that came
    before them, at any gate: exact median, 99th percentile and maximum, and how
    many passes are ahead of their own time of arrival.

    A percentile is the smallest lag that the given share of passes does not
    exceed. It is found by counting: first in which step of lags it lies, then
    where within that step. So only counts of distinct lags are sorted, a step of
    one gate at a time, and no gate's passes are gathered."""
    timed = passes.where(F.col("action_time").isNotNull()).select("seq", "action_time", "ingest_ts", "monitor_id")
    rows = watermark_before(timed, "action_time", 0, dedup=True).where(F.col("monitor_id").isNotNull())
    lag = F.greatest(F.coalesce(F.col("watermark") - F.col("action_time"), F.lit(0)), F.lit(0))
    ahead = F.col("action_time") * 1000 > F.unix_micros("ingest_ts")
    step = F.floor(F.col("lag") / step_ms)
    lags = rows.groupBy("monitor_id", lag.alias("lag")).agg(F.count("*").alias("n"), F.count_if(ahead).alias("ahead"))
    steps = lags.groupBy("monitor_id", step.alias("step")).agg(
        F.sum("n").alias("n"), F.sum("ahead").alias("ahead"), F.max("lag").alias("largest")
    )
    gate = Window.partitionBy("monitor_id")
    steps = steps.withColumn("pass_cnt", F.sum("n").over(gate))
    found = steps.select(
        "*",
        (F.sum("n").over(gate.orderBy("step")) - F.col("n")).alias("before"),
        *[_reached(steps, ["monitor_id"], "step", F.lit(0), s).alias(f"has_{s}") for s in (50, 99)],
    )
    chosen = found.where("has_50 or has_99").select("monitor_id", "step", "pass_cnt", "before", "has_50", "has_99")
    within = lags.withColumn("step", step).join(chosen, ["monitor_id", "step"])
    hit = [F.col(f"has_{s}") & _reached(within, ["monitor_id", "step"], "lag", F.col("before"), s) for s in (50, 99)]
    percentiles = within.select("monitor_id", *[F.when(h, F.col("lag")).alias(f"p{s}") for h, s in zip(hit, (50, 99), strict=True)])
    percentiles = percentiles.groupBy("monitor_id").agg(F.max("p50").alias("lag_median"), F.max("p99").alias("lag_p99"))
    totals = steps.groupBy("monitor_id").agg(
        F.sum("n").alias("pass_cnt"), F.sum("ahead").alias("ahead_cnt"), F.max("largest").alias("lag_max")
    )
    return totals.join(percentiles, "monitor_id").select(
        "monitor_id", "pass_cnt", "ahead_cnt", "lag_median", "lag_p99", "lag_max"
    )


def gate_limit_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """The history of all gates from a stream of their changes, as stored."""
    base = work_dir(spark, "gate-history")
    run_to_end(gate_history_stream(stream_table(spark, folder, "monitor_updates"), f"{base}/history", f"{base}/checkpoint"))
    return read_gate_history(spark, f"{base}/history")


def gate_delay_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return gate_delay_report(read_table(spark, folder, "passes"))
