"""Per-key state over camera passes: previous readings, expiring
trajectories, timers, running counts and changelogs, count windows, gate
flows and user functions over windows, plus routing of rows to outputs.

Order-dependent jobs process a key's deliveries in ``seq`` order; busy
keys (a gate carrying a large share of traffic, fleet plates seen
everywhere) are split across tasks by :mod:`laneshift.operators.ordered`.
"""

from __future__ import annotations

import sys

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark import cloudpickle
from pyspark.sql import functions as F

from laneshift.functions.numeric import exact_sum, sum_to_double
from laneshift.functions.time import window_start, window_starts
from laneshift.operators import patterns
from laneshift.operators.ordered import (
    DEFAULT_HOT_ROWS,
    previous_rows,
    running_count,
    segment_hot_keys,
)
from laneshift.operators.watermarks import accepted_windows, watermark_before
from laneshift.session import work_dir
from laneshift.sinks.files import write_split
from laneshift.sources.tables import deliveries, read_table

# Python functions of this module run on executors; ship them by value so
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TRAJECTORY_SEPARATOR = "--->"
# Plate used by the filter job unless another is given.
DEFAULT_PLATE = "京A07919"


def speed_jump(passes: DataFrame, jump: float = 50.0, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Alert when a plate's reading exceeds its previous one by more than
    ``jump``; drops never alert and the first reading has no previous."""
    raw = passes.select("seq", "car_no", "speed").where(
        F.col("car_no").isNotNull() & F.col("speed").isNotNull()
    )
    seg = segment_hot_keys(deliveries(raw), ["car_no"], "seq", hot_rows, stats_source=raw)
    prev = previous_rows(seg, "seq", F.col("speed"), 1, "_prev")
    alerts = prev.where((F.size("_prev") == 1) & (F.col("speed") - F.get(F.col("_prev"), 0) > jump))
    return alerts.select("seq", "car_no", F.get(F.col("_prev"), 0).alias("prev_speed"), "speed")


def trajectory_ttl(passes: DataFrame, ttl_ms: int = 10_000) -> DataFrame:
    """For each delivery, the plate's gates of the deliveries that arrived
    at or before it, in time and position, and less than ``ttl_ms`` of
    arrival time earlier, in arrival order, joined by arrows."""
    rows = deliveries(
        passes.select("seq", "ingest_ts", "car_no", "monitor_id").where(
            F.col("car_no").isNotNull() & F.col("monitor_id").isNotNull()
        )
    ).withColumn("_t_us", F.unix_micros("ingest_ts"))
    reach_us = ttl_ms * 1000
    item = F.struct(
        F.col("_t_us").alias("t"), F.col("seq").alias("o"), F.col("monitor_id").alias("m")
    )
    listed = patterns.trailing_list(rows, ["car_no"], "_t_us", reach_us, item)
    earlier = F.filter("_trail", lambda e: e["o"] <= F.col("seq"))
    in_seq_order = F.array_sort(F.transform(earlier, lambda e: F.struct(e["o"], e["m"])))
    return listed.select(
        "seq",
        "car_no",
        F.array_join(F.transform(in_seq_order, lambda e: e["m"]), TRAJECTORY_SEPARATOR).alias(
            "trajectory"
        ),
    )


def delayed_alert(passes: DataFrame, threshold: float = 100.0, delay_ms: int = 2_000) -> DataFrame:
    """A timer ``delay_ms`` of arrival time after each reading above
    ``threshold``; timers of one plate at the same instant merge."""
    fast = passes.where((F.col("speed") > threshold) & F.col("car_no").isNotNull())
    fire = F.timestamp_micros(F.unix_micros("ingest_ts") + F.lit(delay_ms * 1000))
    return fast.select("car_no", fire.alias("fire_ts")).distinct()


def running_sum(passes: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Per gate, the running delivery count, one output per delivery."""
    raw = passes.select("seq", "monitor_id").where(F.col("monitor_id").isNotNull())
    seg = segment_hot_keys(deliveries(raw), ["monitor_id"], "seq", hot_rows, stats_source=raw)
    return running_count(seg, "seq", "count").select("seq", "monitor_id", "count")


def changelog(passes: DataFrame, adds_only: bool = False, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """The running per-gate count as a retract stream: each new count
    retracts the previous one (``is_add`` false) and adds itself."""
    counts = running_sum(passes, hot_rows)
    add = counts.select("seq", F.lit(True).alias("is_add"), "monitor_id", "count")
    if adds_only:
        return add
    retract = counts.where(F.col("count") > 1).select(
        "seq", F.lit(False).alias("is_add"), "monitor_id", (F.col("count") - 1).alias("count")
    )
    return retract.unionByName(add)


def window_aggregate(
    rows: DataFrame,
    keys: list[str],
    time_col: str,
    size_ms: int,
    accumulate: dict[str, Column],
    finish: dict[str, Column],
) -> DataFrame:
    """A mergeable aggregate per key and tumbling window: ``accumulate``
    holds built-in aggregate expressions (partially aggregated before the
    shuffle and merged after it), ``finish`` the result expressions over
    the accumulators."""
    start = window_start(F.col(time_col), size_ms).alias("window_start")
    acc = rows.groupBy(*keys, start).agg(*[expr.alias(name) for name, expr in accumulate.items()])
    return acc.select(*keys, "window_start", *[expr.alias(name) for name, expr in finish.items()])


def custom_aggregate(passes: DataFrame, size_ms: int = 60_000) -> DataFrame:
    """Per gate and one-minute window: deliveries, speed sum and mean. The
    sum is exact, so the result does not depend on the
    order partial aggregates are merged in."""
    rows = deliveries(
        passes.select("seq", "monitor_id", "action_time", "speed").where(
            F.col("monitor_id").isNotNull() & F.col("action_time").isNotNull()
        )
    )
    out = window_aggregate(
        rows,
        ["monitor_id"],
        "action_time",
        size_ms,
        accumulate={
            "_cnt": F.count(F.lit(1)),
            "_sum": exact_sum(F.col("speed")),
            "_n": F.count("speed"),
        },
        finish={
            "cnt": F.col("_cnt"),
            "speed_sum": sum_to_double(F.col("_sum")),
            "avg_speed": F.when(F.col("_n") > 0, sum_to_double(F.col("_sum")) / F.col("_n")),
        },
    )
    return out.select("monitor_id", "window_start", "cnt", "speed_sum", "avg_speed")


def count_window(
    passes: DataFrame, size: int = 3, slide: int = 2, hot_rows: int = DEFAULT_HOT_ROWS
) -> DataFrame:
    """At every ``slide``-th delivery of a gate, the sum of non-null speeds
    of its last ``size`` deliveries (fewer near the start; null when all
    are null)."""
    raw = passes.select("seq", "monitor_id", "speed").where(F.col("monitor_id").isNotNull())
    seg = segment_hot_keys(deliveries(raw), ["monitor_id"], "seq", hot_rows, stats_source=raw)
    numbered = running_count(seg, "seq", "n")
    seg2 = seg.with_df(numbered)
    with_prev = previous_rows(seg2, "seq", F.col("speed"), size - 1, "_prev")
    fire = with_prev.where(F.col("n") % slide == 0)
    speeds = F.filter(F.concat(F.col("_prev"), F.array(F.col("speed"))), lambda s: s.isNotNull())
    total = F.when(
        F.size(speeds) > 0, F.aggregate(speeds, F.lit(0.0).cast("double"), lambda a, s: a + s)
    )
    return fire.select("monitor_id", "seq", F.col("n").cast("long"), total.alias("speed_sum"))


def monitor_flow(passes: DataFrame, size: str = "20 seconds") -> DataFrame:
    """Deliveries per gate and tumbling window of arrival time."""
    rows = deliveries(
        passes.select("seq", "ingest_ts", "monitor_id").where(F.col("monitor_id").isNotNull())
    )
    agg = rows.groupBy(F.window("ingest_ts", size).alias("w"), "monitor_id").agg(
        F.count(F.lit(1)).alias("car_cnt")
    )
    return agg.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "monitor_id", "car_cnt",
    )


def monitor_flow_sliding(
    passes: DataFrame, size_ms: int = 10_000, slide_ms: int = 5_000, delay_ms: int = 2_000
) -> DataFrame:
    """Deliveries per gate over sliding event-time windows of rows accepted
    under a ``delay_ms`` bounded-disorder watermark."""
    rows = passes.select("seq", "action_time", "monitor_id").where(
        F.col("action_time").isNotNull() & F.col("monitor_id").isNotNull()
    )
    rows = watermark_before(rows, "action_time", delay_ms, dedup=True)
    win = accepted_windows(rows, "action_time", size_ms, slide_ms)
    return win.groupBy("window_start", "window_end", "monitor_id").agg(
        F.count(F.lit(1)).alias("car_cnt")
    )


WindowAggregates = Callable[[], dict[str, Column]]
WindowFunction = Callable[[Column, Column, Column, Column], dict[str, Column]]


def gate_window_aggregates() -> dict[str, Column]:
    """Default window function: deliveries and the largest speed (null
    when every speed is null)."""
    return {"cnt": F.count(F.lit(1)), "max_speed": F.max("speed")}


def _gate_windows(passes: DataFrame, size_ms: int, slide_ms: int) -> DataFrame:
    rows = deliveries(
        passes.select("seq", "monitor_id", "action_time", "speed").where(
            F.col("monitor_id").isNotNull() & F.col("action_time").isNotNull()
        )
    )
    return rows.withColumn(
        "window_start", F.explode(window_starts(F.col("action_time"), size_ms, slide_ms))
    ).withColumn("window_end", F.col("window_start") + F.lit(size_ms))


def window_apply(
    passes: DataFrame,
    fn: WindowAggregates = gate_window_aggregates,
    size_ms: int = 10_000,
    slide_ms: int = 5_000,
) -> DataFrame:
    """Run a window function over all rows of each gate's sliding window,
    with the key and bounds as output columns. ``fn`` returns named
    aggregate expressions over the window's rows; being mergeable, they
    are partially aggregated before the shuffle, so a busy gate's window
    is never gathered in one place."""
    win = _gate_windows(passes, size_ms, slide_ms)
    aggs = fn()
    return win.groupBy("monitor_id", "window_start", "window_end").agg(
        *[expr.alias(name) for name, expr in aggs.items()]
    )


def gate_window_summary(key: Column, start: Column, end: Column, rows: Column) -> dict[str, Column]:
    """Row-level counterpart of :func:`gate_window_aggregates`."""
    return {
        "cnt": F.size(rows).cast("long"),
        "max_speed": F.array_max(F.transform(rows, lambda r: r["speed"])),
    }


def window_apply_rows(
    passes: DataFrame,
    fn: WindowFunction = gate_window_summary,
    size_ms: int = 10_000,
    slide_ms: int = 5_000,
) -> DataFrame:
    """For window functions that need every row at once (not mergeable):
    ``fn`` receives the key, the bounds and the window's rows (an array of
    structs in arrival order) as Columns and returns named result Columns,
    evaluated inside the JVM. A window's rows are held together, so this
    suits windows of bounded size."""
    win = _gate_windows(passes, size_ms, slide_ms)
    grouped = win.groupBy("monitor_id", "window_start", "window_end").agg(
        F.array_sort(F.collect_list(F.struct("seq", "action_time", "speed"))).alias("_rows")
    )
    out = fn(F.col("monitor_id"), F.col("window_start"), F.col("window_end"), F.col("_rows"))
    return grouped.select(
        "monitor_id", "window_start", "window_end", *[expr.alias(n) for n, expr in out.items()]
    )


PandasWindowFunction = Callable[[pd.DataFrame], pd.DataFrame]
GATE_WINDOW_KEYS = ["monitor_id", "window_start", "window_end"]


def pandas_gate_window_summary(windows: pd.DataFrame) -> pd.DataFrame:
    """Pandas counterpart of :func:`gate_window_aggregates`, vectorised over
    many complete windows at once."""
    out = (
        windows.groupby(GATE_WINDOW_KEYS, sort=False, dropna=False)
        .agg(cnt=("seq", "size"), max_speed=("speed", "max"))
        .reset_index()
    )
    return out.astype({"cnt": "int64", "max_speed": "float64"})


def window_apply_pandas(
    passes: DataFrame,
    fn: PandasWindowFunction = pandas_gate_window_summary,
    schema: str = "monitor_id string, window_start bigint, window_end bigint, cnt bigint, max_speed double",
    size_ms: int = 10_000,
    slide_ms: int = 5_000,
) -> DataFrame:
    """Arbitrary pandas code over gate windows. Rows are clustered by
    window and sorted; each task streams its Arrow batches and hands
    ``fn`` frames holding only complete windows (a window straddling two
    batches is carried into the next), so ``fn`` can work vectorised on
    many windows per call."""
    keys = GATE_WINDOW_KEYS
    win = _gate_windows(passes, size_ms, slide_ms)
    ordered = win.repartition(*keys).sortWithinPartitions(*keys, "seq")

    def run(batches):
        pending = None
        for batch in batches:
            frame = batch if pending is None else pd.concat([pending, batch], ignore_index=True)
            if frame.empty:
                continue
            last = frame.iloc[-1]
            tail = (
                (frame["monitor_id"] == last["monitor_id"])
                & (frame["window_start"] == last["window_start"])
                & (frame["window_end"] == last["window_end"])
            )
            pending = frame[tail]
            done = frame[~tail]
            if not done.empty:
                yield fn(done)
        if pending is not None and not pending.empty:
            yield fn(pending)

    return ordered.mapInPandas(run, schema)


def filter_rows(passes: DataFrame, plate: str = DEFAULT_PLATE) -> DataFrame:
    """Deliveries whose plate equals ``plate`` ignoring case only."""
    hit = passes.where(F.lower(F.col("car_no")) == F.lower(F.lit(plate)))
    return deliveries(hit.select("seq", "car_no"))


def parity_labels(value: Column) -> Column:
    return F.array(F.when(value % 2 == 0, F.lit("even")).otherwise(F.lit("odd")))


def split_select(
    df: DataFrame, labels: Column, selected: tuple[str, ...] = ("even", "odd")
) -> DataFrame:
    """Give each row a list of labels and keep the rows carrying a selected
    one, with each selected label it carries."""
    chosen = F.array(*[F.lit(s) for s in selected])
    tagged = df.withColumn("_labels", labels).where(F.arrays_overlap("_labels", chosen))
    return tagged.withColumn(
        "label", F.explode(F.array_intersect("_labels", chosen))
    ).drop("_labels")


def split_select_passes(passes: DataFrame, selected: tuple[str, ...] = ("even", "odd")) -> DataFrame:
    rows = deliveries(passes.select("seq"))
    return split_select(rows, parity_labels(F.col("seq")), selected).select("seq", "label")


def side_output(passes: DataFrame) -> DataFrame:
    """Odd values to the main output, even ones to the side output."""
    rows = deliveries(passes.select("seq"))
    return rows.select(
        "seq", F.when(F.col("seq") % 2 == 1, F.lit("main")).otherwise(F.lit("side")).alias("branch")
    )


def iterate_until(monitor_updates: DataFrame) -> DataFrame:
    """Feed each value through a minus-one step, at least once, while the
    result stays above zero. The loop has a closed form, so it runs as one
    projection instead of one job per round: ``max(1, v)`` steps, exiting
    at ``v - 1`` when ``v <= 1`` and at 0 otherwise."""
    rows = monitor_updates.where(F.col("limit_speed").isNotNull())
    v = F.col("limit_speed")
    return rows.select(
        "change_seq",
        v.alias("start_value"),
        F.when(v <= 1, v - 1).otherwise(F.lit(0)).cast("int").alias("exit_value"),
        F.greatest(F.lit(1), v).cast("int").alias("steps"),
    )


# Jobs over stored tables -------------------------------------------------


def _passes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "passes")


def speed_jump_job(spark: SparkSession, folder: str) -> DataFrame:
    return speed_jump(_passes(spark, folder))


def trajectory_ttl_job(spark: SparkSession, folder: str) -> DataFrame:
    return trajectory_ttl(_passes(spark, folder))


def delayed_alert_job(spark: SparkSession, folder: str) -> DataFrame:
    return delayed_alert(_passes(spark, folder))


def running_sum_job(spark: SparkSession, folder: str) -> DataFrame:
    return running_sum(_passes(spark, folder))


def changelog_job(spark: SparkSession, folder: str) -> DataFrame:
    return changelog(_passes(spark, folder))


def custom_aggregate_job(spark: SparkSession, folder: str) -> DataFrame:
    return custom_aggregate(_passes(spark, folder))


def count_window_job(spark: SparkSession, folder: str) -> DataFrame:
    return count_window(_passes(spark, folder))


def monitor_flow_job(spark: SparkSession, folder: str) -> DataFrame:
    return monitor_flow(_passes(spark, folder))


def monitor_flow_sliding_job(spark: SparkSession, folder: str) -> DataFrame:
    return monitor_flow_sliding(_passes(spark, folder))


def window_apply_job(spark: SparkSession, folder: str) -> DataFrame:
    return window_apply(_passes(spark, folder))


def filter_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return filter_rows(_passes(spark, folder))


def split_select_job(spark: SparkSession, folder: str) -> DataFrame:
    return split_select_passes(_passes(spark, folder))


def side_output_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each branch is written to an output of its own."""
    return write_split(side_output(_passes(spark, folder)), F.col("branch"), work_dir(spark, "side-output"))


def iterate_until_job(spark: SparkSession, folder: str) -> DataFrame:
    return iterate_until(read_table(spark, folder, "monitor_updates"))
