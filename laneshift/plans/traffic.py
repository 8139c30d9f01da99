"""Road-traffic monitoring jobs over camera passes.

Each job has a DataFrame-to-DataFrame core and a ``*_job(spark, folder)``
form that reads the stored tables. Redelivered passes share ``seq`` and are
counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laneshift.functions.numeric import exact_sum, half_up_mean, merged_sum
from laneshift.operators import lookups, patterns
from laneshift.operators.ordered import (
    DEFAULT_HOT_ROWS,
    prefix_max_by_key,
    previous_rows,
    segment_hot_keys,
)
from laneshift.operators.watermarks import accepted_windows, watermark_before
from laneshift.sources.tables import deliveries, read_table

# Fixed warning text for a suspected cloned plate ("suspected cloned plate").
CLONED_PLATE_MSG = "涉嫌套牌"
# Area name given when an area id has no entry.
AREA_MISS = "not find..."
DEFAULT_LIMIT = 60
# A driver is dangerous after so many reckless passes in less than this time.
RUN_PASSES = 3
RUN_MS = 30_000


def monitor_avg_speed(
    passes: DataFrame,
    size_ms: int = 300_000,
    slide_ms: int = 60_000,
    delay_ms: int = 5_000,
    order: str | list[str] = "seq",
) -> DataFrame:
    """Mean speed (exact, half up to 2 places) and pass count per gate over
    sliding event-time windows, keeping only rows that arrive before their
    window fires under a ``delay_ms`` bounded-disorder watermark. Arrival
    order is ``order``; redelivered copies are dropped."""
    cols = [order] if isinstance(order, str) else list(order)
    rows = passes.select(*cols, "action_time", "monitor_id", "speed").where(
        F.col("action_time").isNotNull()
    )
    rows = watermark_before(rows, "action_time", delay_ms, order=cols, dedup=True)
    return _mean_speeds(speed_sums(rows, size_ms, slide_ms))


def speed_sums(rows: DataFrame, size_ms: int = 300_000, slide_ms: int = 60_000) -> DataFrame:
    """Sum (in exact parts) and number of speeds per gate and window that takes
    them, from rows with their ``watermark``. Rows without a gate or speed are
    left out here, but have moved the watermark."""
    rows = rows.where(F.col("monitor_id").isNotNull() & F.col("speed").isNotNull())
    win = accepted_windows(rows, "action_time", size_ms, slide_ms)
    return win.groupBy("window_start", "window_end", "monitor_id").agg(
        exact_sum(F.col("speed")).alias("speed_sum"), F.count(F.lit(1)).alias("car_cnt")
    )


def merged_mean_speeds(sums: DataFrame) -> DataFrame:
    """Mean speeds from :func:`speed_sums` of several portions of the rows."""
    return _mean_speeds(
        sums.groupBy("window_start", "window_end", "monitor_id").agg(
            merged_sum(F.col("speed_sum")).alias("speed_sum"), F.sum("car_cnt").alias("car_cnt")
        )
    )


def _mean_speeds(sums: DataFrame) -> DataFrame:
    mean = half_up_mean(F.col("speed_sum"), F.col("car_cnt")).alias("avg_speed")
    return sums.select("window_start", "window_end", "monitor_id", mean, "car_cnt")


def network_avg_speed(
    passes: DataFrame,
    size_ms: int = 5_000,
    slide_ms: int = 2_000,
    delay_ms: int = 5_000,
) -> DataFrame:
    """Network-wide mean speed per sliding window with integer arithmetic:
    the sum of each speed's floor, integer-divided by the pass count."""
    rows = passes.select("seq", "action_time", "speed").where(
        F.col("action_time").isNotNull()
    )
    rows = watermark_before(rows, "action_time", delay_ms, dedup=True)
    rows = rows.where(F.col("speed").isNotNull() & (F.col("speed") >= 0))
    win = accepted_windows(rows, "action_time", size_ms, slide_ms)
    agg = win.groupBy("window_start", "window_end").agg(
        F.sum(F.floor("speed").cast("long")).alias("_sum"),
        F.count(F.lit(1)).alias("pass_cnt"),
    )
    return agg.select(
        "window_start",
        "window_end",
        F.expr("_sum div pass_cnt").alias("avg_speed"),
        "pass_cnt",
    )


def speeding_vehicles(passes: DataFrame, monitors: DataFrame, factor: float = 1.1) -> DataFrame:
    """Passes faster than ``factor`` times their gate's positive limit.

    The gate table is reduced to one row per gate with a positive limit and
    joined by broadcast when small; area and road come from the pass."""
    limits = (
        monitors.where(F.col("limit_speed") > 0)
        .select("monitor_id", "limit_speed")
        .dropDuplicates(["monitor_id"])
    )
    rows = passes.select(
        "seq", "car_no", "area_id", "road_id", "monitor_id", "speed", "action_time"
    ).where(F.col("speed").isNotNull())
    fast = lookups.join_dimension(rows, limits, ["monitor_id"], "inner").where(F.col("speed") > F.col("limit_speed").cast("double") * F.lit(factor))
    return deliveries(fast).select(
        "seq", "car_no", "area_id", "road_id", "monitor_id", "speed", "limit_speed",
        "action_time",
    )


def limit_enrichment(passes: DataFrame, monitors: DataFrame, default_limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Every delivery with its gate limit; unknown gates and null limits get
    ``default_limit`` and a limit of 0 is kept."""
    limits = monitors.select("monitor_id", "limit_speed").dropDuplicates(["monitor_id"])
    rows = deliveries(passes.select("seq", "car_no", "monitor_id", "speed", "action_time"))
    rows = lookups.join_dimension(rows, limits, ["monitor_id"], "left")
    return rows.select(
        "seq", "car_no", "monitor_id", "speed",
        F.coalesce(F.col("limit_speed"), F.lit(default_limit)).alias("limit_speed"),
        "action_time",
    )


def top_speeds(
    passes: DataFrame,
    n: int = 2,
    size_ms: int = 5_000,
    slide_ms: int = 2_000,
    delay_ms: int = 2_000,
    lateness_ms: int = 2_000,
) -> DataFrame:
    """Per gate and sliding window, the passes holding the ``n`` highest
    distinct speeds; of equal speeds the first to arrive is reported."""
    rows = passes.select("seq", "action_time", "monitor_id", "speed", "car_no").where(
        F.col("action_time").isNotNull()
    )
    rows = watermark_before(rows, "action_time", delay_ms, dedup=True)
    rows = rows.where(F.col("monitor_id").isNotNull() & F.col("speed").isNotNull())
    win = accepted_windows(rows, "action_time", size_ms, slide_ms, lateness_ms)
    return best_speeds(win, ["seq"], n).select(
        "window_start", "window_end", "monitor_id", "rank", "speed", "car_no", "seq", "action_time"
    )


def best_speeds(win: DataFrame, order: list[str], n: int = 2) -> DataFrame:
    """The first row, by ``order``, for each of the ``n`` highest distinct
    speeds per gate and window. The best of several portions' best are those
    of all rows, so results of portions can be merged by calling this again."""
    # One candidate per distinct speed: partial aggregation shrinks hot gates.
    firsts = win.groupBy("window_start", "window_end", "monitor_id", "speed").agg(
        F.min(F.struct(*order, "car_no", "action_time")).alias("_first")
    )
    highest = Window.partitionBy("window_start", "monitor_id").orderBy(F.col("speed").desc())
    ranked = firsts.withColumn("rank", F.row_number().over(highest)).where(F.col("rank") <= n)
    return ranked.select(
        "window_start", "window_end", "monitor_id", F.col("rank").cast("int"), "speed", "_first.*"
    )


def cloned_plate(
    passes: DataFrame, gap_ms: int = 10_000, hot_rows: int = DEFAULT_HOT_ROWS
) -> DataFrame:
    """Warn when a plate's pass is under ``gap_ms`` of event time from the
    plate's earlier-arrived pass with the greatest event time (earliest
    arrival on ties). Hot plates are split across tasks."""
    raw = passes.select("seq", "car_no", "monitor_id", "action_time").where(
        F.col("car_no").isNotNull() & F.col("action_time").isNotNull()
    )
    seg = segment_hot_keys(deliveries(raw), ["car_no"], "seq", hot_rows, stats_source=raw)
    best = F.struct(
        F.col("action_time").alias("t"), (-F.col("seq")).alias("neg_seq"),
        F.col("monitor_id").alias("m"),
    )
    prev = prefix_max_by_key(seg, "seq", best, "_prev")
    hit = prev.where(
        F.col("_prev").isNotNull()
        & (F.abs(F.col("action_time") - F.col("_prev.t")) < F.lit(gap_ms))
    )
    # Ordered by event time; on a tie the current row comes first.
    current_first = F.col("action_time") <= F.col("_prev.t")
    return hit.select(
        "seq", "car_no",
        F.when(current_first, F.col("monitor_id")).otherwise(F.col("_prev.m")).alias("first_monitor"),
        F.when(current_first, F.col("action_time")).otherwise(F.col("_prev.t")).alias("first_monitor_time"),
        F.when(current_first, F.col("_prev.m")).otherwise(F.col("monitor_id")).alias("second_monitor"),
        F.when(current_first, F.col("_prev.t")).otherwise(F.col("action_time")).alias("second_monitor_time"),
        F.lit(CLONED_PLATE_MSG).alias("msg"),
        "action_time",
    )


def watchlist_trace(passes: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Every delivery of a watchlisted plate (exact match), once each."""
    plates = watchlist.select("car_no").where(F.col("car_no").isNotNull()).distinct()
    return deliveries(lookups.semi_join(passes, plates, ["car_no"]))


def reckless_passes(
    passes: DataFrame, monitors: DataFrame, factor: float = 1.2, default_limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Deliveries of known vehicles above ``factor`` times the gate limit;
    unknown gates and null limits count as ``default_limit``."""
    rows = passes.select("seq", "car_no", "monitor_id", "speed", "action_time").where(
        F.col("car_no").isNotNull() & F.col("speed").isNotNull() & F.col("action_time").isNotNull()
    )
    limits = monitors.select("monitor_id", "limit_speed").dropDuplicates(["monitor_id"])
    limit = F.coalesce(F.col("limit_speed"), F.lit(default_limit)).cast("double")
    fast = lookups.join_dimension(rows, limits, ["monitor_id"], "left").where(F.col("speed") > limit * F.lit(factor))
    return deliveries(fast.select(*rows.columns))


def reckless_runs(reckless: DataFrame, within_ms: int = RUN_MS, min_len: int = RUN_PASSES) -> DataFrame:
    """Every run of ``min_len`` or more consecutive :func:`reckless_passes` of
    one car spanning under ``within_ms`` of event time."""
    runs = patterns.runs_within(
        reckless,
        keys=["car_no"],
        time_col="action_time",
        within_ms=within_ms,
        min_len=min_len,
        payload={"m": F.col("monitor_id"), "s": F.col("speed")},
    )
    return runs.select(
        "car_no",
        F.col("run")[0]["o"].alias("first_seq"),
        F.element_at("run", -1)["o"].alias("last_seq"),
        F.size("run").alias("pass_cnt"),
        F.col("run")[0]["t"].alias("first_time"),
        F.element_at("run", -1)["t"].alias("last_time"),
        F.transform("run", lambda e: e["m"]).alias("monitors"),
        F.transform("run", lambda e: e["s"]).alias("speeds"),
    )


def dangerous_driver(passes: DataFrame, monitors: DataFrame) -> DataFrame:
    """Every run of three or more passes of one car in a row, each faster than
    1.2 times the gate limit, within 30 s of event time."""
    return reckless_runs(reckless_passes(passes, monitors))


def speeding_by_area(
    passes: DataFrame, monitors: DataFrame, areas: DataFrame, hour_ms: int = 3_600_000
) -> DataFrame:
    """Hourly speeding counts per area, named from the area table."""
    fast = speeding_vehicles(passes, monitors).where(F.col("action_time").isNotNull())
    counts = fast.groupBy(
        (F.col("action_time") - F.pmod("action_time", F.lit(hour_ms))).alias("hour_start"),
        "area_id",
    ).agg(F.count(F.lit(1)).alias("speeding_cnt"))
    names = areas.select("area_id", "area_name").dropDuplicates(["area_id"])
    named = lookups.join_dimension(counts, names, ["area_id"], "left")
    return named.select(
        "hour_start", "area_id",
        F.coalesce(F.col("area_name"), F.lit(AREA_MISS)).alias("area_name"),
        "speeding_cnt",
    )


def gate_hourly_report(
    passes: DataFrame, monitors: DataFrame, hour_ms: int = 3_600_000, factor: float = 1.1
) -> DataFrame:
    """Per gate and hour of event time: deliveries, distinct plates, exact
    mean speed (half up to 2 places, over non-null speeds) and the number
    of deliveries faster than ``factor`` times the gate's positive limit.
    One pass over the deliveries, aggregated partially before the shuffle;
    the gate table is joined by size-checked broadcast."""
    rows = deliveries(
        passes.select("seq", "monitor_id", "car_no", "speed", "action_time").where(
            F.col("monitor_id").isNotNull() & F.col("action_time").isNotNull()
        )
    )
    limits = monitors.where(F.col("limit_speed") > 0).select("monitor_id", "limit_speed")
    rows = lookups.join_dimension(rows, limits.dropDuplicates(["monitor_id"]), ["monitor_id"], "left")
    hour = (F.col("action_time") - F.pmod("action_time", F.lit(hour_ms))).alias("hour_start")
    fast = F.col("speed") > F.col("limit_speed").cast("double") * F.lit(factor)
    agg = rows.groupBy("monitor_id", hour).agg(
        F.count(F.lit(1)).alias("pass_cnt"),
        F.countDistinct("car_no").alias("plate_cnt"),
        exact_sum(F.col("speed")).alias("_sum"),
        F.count("speed").alias("_n"),
        F.count(F.when(fast, F.lit(1))).alias("speeding_cnt"),
    )
    return agg.select(
        "monitor_id", "hour_start", "pass_cnt", "plate_cnt",
        F.when(F.col("_n") > 0, half_up_mean(F.col("_sum"), F.col("_n"))).alias("avg_speed"),
        "speeding_cnt",
    )


def gate_transit(
    passes: DataFrame, max_gap_ms: int = 1_800_000, hot_rows: int = DEFAULT_HOT_ROWS
) -> DataFrame:
    """Travel between gates: for each plate, consecutive deliveries in
    ``(action_time, seq)`` order at two different gates no more than
    ``max_gap_ms`` apart form one transit; per (from, to) gate pair report
    the number of transits and their mean, shortest and longest time.
    Plates seen everywhere are split across tasks like any hot key."""
    raw = passes.select("seq", "car_no", "monitor_id", "action_time").where(
        F.col("car_no").isNotNull() & F.col("monitor_id").isNotNull() & F.col("action_time").isNotNull()
    )
    seg = segment_hot_keys(deliveries(raw), ["car_no"], "action_time", hot_rows, stats_source=raw)
    item = F.struct(F.col("monitor_id").alias("m"), F.col("action_time").alias("t"))
    prev = previous_rows(seg, ["action_time", "seq"], item, 1, "_prev").where(F.size("_prev") == 1)
    gap = F.col("action_time") - F.get(F.col("_prev"), 0)["t"]
    transits = prev.where(
        (F.get(F.col("_prev"), 0)["m"] != F.col("monitor_id")) & (gap <= max_gap_ms)
    ).select(
        F.get(F.col("_prev"), 0)["m"].alias("from_monitor"), F.col("monitor_id").alias("to_monitor"), gap.alias("_gap")
    )
    agg = transits.groupBy("from_monitor", "to_monitor").agg(
        F.count(F.lit(1)).alias("transit_cnt"),
        F.sum("_gap").alias("_sum"),
        F.min("_gap").alias("min_transit_ms"),
        F.max("_gap").alias("max_transit_ms"),
    )
    return agg.select(
        "from_monitor", "to_monitor", "transit_cnt",
        (F.col("_sum").cast("double") / F.col("transit_cnt")).alias("avg_transit_ms"),
        "min_transit_ms", "max_transit_ms",
    )


# Jobs over stored tables -------------------------------------------------


def monitor_avg_speed_job(spark: SparkSession, folder: str) -> DataFrame:
    return monitor_avg_speed(read_table(spark, folder, "passes"))


def network_avg_speed_job(spark: SparkSession, folder: str) -> DataFrame:
    return network_avg_speed(read_table(spark, folder, "passes"))


def speeding_vehicles_job(spark: SparkSession, folder: str) -> DataFrame:
    return speeding_vehicles(read_table(spark, folder, "passes"), read_table(spark, folder, "monitors"))


def limit_enrichment_job(spark: SparkSession, folder: str) -> DataFrame:
    return limit_enrichment(read_table(spark, folder, "passes"), read_table(spark, folder, "monitors"))


def top_speeds_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_speeds(read_table(spark, folder, "passes"))


def cloned_plate_job(spark: SparkSession, folder: str) -> DataFrame:
    return cloned_plate(read_table(spark, folder, "passes"))


def watchlist_trace_job(spark: SparkSession, folder: str) -> DataFrame:
    return watchlist_trace(read_table(spark, folder, "passes"), read_table(spark, folder, "watchlist"))


def dangerous_driver_job(spark: SparkSession, folder: str) -> DataFrame:
    return dangerous_driver(read_table(spark, folder, "passes"), read_table(spark, folder, "monitors"))


def speeding_by_area_job(spark: SparkSession, folder: str) -> DataFrame:
    return speeding_by_area(
        read_table(spark, folder, "passes"),
        read_table(spark, folder, "monitors"),
        read_table(spark, folder, "areas"),
    )


def gate_hourly_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return gate_hourly_report(read_table(spark, folder, "passes"), read_table(spark, folder, "monitors"))


def gate_transit_job(spark: SparkSession, folder: str) -> DataFrame:
    return gate_transit(read_table(spark, folder, "passes"))
