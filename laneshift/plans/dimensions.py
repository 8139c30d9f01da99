"""Lookups against changing dimensions: area names, gate limits and
vehicle owners, either as a snapshot or as they stood at a fact's time.

Dimension tables are reduced to one row per key before a snapshot join
and broadcast only after their size is counted
(:func:`laneshift.operators.lookups.sized`). Time-dependent lookups use
the bucketed as-of join, which never pairs all facts and changes of a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laneshift.operators import lookups
from laneshift.sources.tables import deliveries, read_table

# Area name given by the load-once lookup when an id has no entry.
STATIC_MISS = "not find..."
# Area name given by the periodically re-read lookup on a miss.
REFRESHED_MISS = "not found..."
NOT_FOUND = "not found"
FOUND = "found"
UPDATED = "updated"
OWNER_WINDOW_MS = 10_000


def window_join(passes: DataFrame, owners: DataFrame, size_ms: int = OWNER_WINDOW_MS) -> DataFrame:
    """Passes paired with ownership changes of the same plate falling in
    the same tumbling window; the window number is part of the join key,
    so a busy plate spreads over its windows."""
    p = deliveries(passes.select("seq", "car_no", "action_time")).where(
        F.col("car_no").isNotNull() & F.col("action_time").isNotNull()
    )
    p = p.select(
        F.col("seq").alias("pass_seq"), "car_no",
        F.floor(F.col("action_time") / size_ms).cast("long").alias("_w"),
    )
    o = owners.where(F.col("car_no").isNotNull()).select(
        F.col("seq").alias("owner_seq"), F.col("car_no").alias("_car"),
        F.floor(F.col("changed_at") / size_ms).cast("long").alias("_ow"), "owner_name",
    )
    o = lookups.sized(o)
    joined = p.join(o, (p["car_no"] == o["_car"]) & (p["_w"] == o["_ow"]), "inner")
    return joined.select(
        "pass_seq", "owner_seq", "car_no", (F.col("_w") * size_ms).alias("window_start"), "owner_name"
    )


def static_lookup(passes: DataFrame, areas: DataFrame) -> DataFrame:
    """Area name per delivery from a dimension loaded once; exact ids."""
    names = areas.select("area_id", "area_name").dropDuplicates(["area_id"])
    rows = deliveries(passes.select("seq", "area_id"))
    joined = lookups.join_dimension(rows, names, ["area_id"], "left")
    return joined.select(
        "seq", "area_id", F.coalesce(F.col("area_name"), F.lit(STATIC_MISS)).alias("area_name")
    )


def integer_key(value: Column) -> Column:
    """The digits of a text id that is a whole number of any length, after
    trimming white space and leading zeros; null when it is not one (so ``7``
    and ``007`` meet)."""
    trimmed = F.regexp_replace(value, r"^\s+|\s+$", "")
    digits = F.regexp_replace(trimmed, r"\A[+-]?0*(?=[0-9])", "")
    negative = trimmed.startswith("-") & (digits != "0")
    return F.when(trimmed.rlike(r"\A[+-]?[0-9]+\z"), F.concat(F.when(negative, "-").otherwise(""), digits))


def refreshed_lookup(passes: DataFrame, areas: DataFrame) -> DataFrame:
    """Area name per delivery, matching ids as integers. The streaming
    form re-reads the dimension before every micro-batch
    (:func:`laneshift.streaming.jobs.refreshed_lookup_stream`)."""
    names = (
        areas.select(integer_key(F.col("area_id")).alias("_k"), "area_id", "area_name")
        .where(F.col("_k").isNotNull())
        .groupBy("_k")
        .agg(F.max(F.struct("area_id", "area_name")).alias("_v"))
        .select("_k", F.col("_v.area_name").alias("area_name"))
    )
    rows = deliveries(passes.select("seq", "area_id")).withColumn(
        "_k", integer_key(F.col("area_id"))
    )
    joined = lookups.join_dimension(rows, names, ["_k"], "left")
    return joined.select(
        "seq", "area_id", F.coalesce(F.col("area_name"), F.lit(REFRESHED_MISS)).alias("area_name")
    )


def gate_limits_asof(facts: DataFrame, monitor_updates: DataFrame, time_col: str) -> DataFrame:
    """Attach ``limit_speed``: the gate's limit in the latest change with
    ``changed_at <= time_col`` (by ``changed_at, change_seq``); null when
    there is none, it is a delete (any case) or its limit is null."""
    limit = F.when(F.lower(F.col("op")) != "delete", F.col("limit_speed"))
    return lookups.asof_join(
        facts, monitor_updates, ["monitor_id"], time_col, "changed_at", ["change_seq"],
        {"_limit": limit},
    ).withColumnRenamed("_limit", "limit_speed")


def asof_lookup(passes: DataFrame, monitor_updates: DataFrame) -> DataFrame:
    """Each delivery's gate limit as the change log stood on arrival."""
    # Copies look up the same limit, so they are removed after the lookup;
    # the lookup's time span then comes from a plain scan.
    rows = passes.select("seq", "monitor_id", "ingest_ts").withColumn(
        "_t", F.unix_millis("ingest_ts")
    )
    out = deliveries(gate_limits_asof(rows, monitor_updates, "_t"))
    return out.select(
        "seq", "monitor_id",
        F.when(F.col("limit_speed").isNotNull(), F.lit(FOUND)).otherwise(F.lit(NOT_FOUND)).alias("status"),
        "limit_speed",
    )


def speeding_asof_limits(passes: DataFrame, monitor_updates: DataFrame, factor: float = 1.1) -> DataFrame:
    """Speeding judged against the gate limit in force on arrival."""
    rows = passes.select(
        "seq", "car_no", "monitor_id", "speed", "action_time", "ingest_ts"
    ).withColumn("_t", F.unix_millis("ingest_ts"))
    out = gate_limits_asof(rows, monitor_updates, "_t")
    fast = deliveries(out.drop("ingest_ts", "_t")).where(
        (F.col("limit_speed") > 0)
        & (F.col("speed") > F.col("limit_speed").cast("double") * F.lit(factor))
    )
    return fast.select("seq", "car_no", "monitor_id", "speed", "limit_speed", "action_time")


def owners_asof(facts: DataFrame, owners: DataFrame, time_col: str) -> DataFrame:
    """Attach ``owner_name`` registered for the fact's plate at
    ``time_col``: the latest change by ``(changed_at, seq)`` with
    ``changed_at <= time_col``."""
    return lookups.asof_join(
        facts, owners, ["car_no"], time_col, "changed_at", ["seq"],
        {"owner_name": F.col("owner_name")},
    )


def watchlist_trace_owner(passes: DataFrame, watchlist: DataFrame, owners: DataFrame) -> DataFrame:
    """Watchlisted deliveries with the owner registered at pass time."""
    plates = watchlist.select("car_no").where(F.col("car_no").isNotNull()).distinct()
    listed = lookups.semi_join(
        passes.select("seq", "car_no", "monitor_id", "action_time"), plates, ["car_no"]
    )
    out = deliveries(owners_asof(listed, owners, "action_time"))
    return out.select("seq", "car_no", "monitor_id", "action_time", "owner_name")


def co_map_lookup(passes: DataFrame, owners: DataFrame) -> DataFrame:
    """Passes and ownership changes merged in time order (changes first at
    equal times): a change acknowledges itself, a pass reports its plate's
    current owner or a miss."""
    p = passes.select("seq", "car_no", "action_time").where(F.col("action_time").isNotNull())
    looked = deliveries(owners_asof(p, owners, "action_time"))
    pass_rows = looked.select(
        F.lit("pass").alias("side"), "seq", "car_no",
        F.coalesce(F.col("owner_name"), F.lit(NOT_FOUND)).alias("text"),
    )
    owner_rows = owners.select(F.lit("owner").alias("side"), "seq", "car_no", F.lit(UPDATED).alias("text"))
    return pass_rows.unionByName(owner_rows)


def monitor_snapshot_merge(monitors: DataFrame, monitor_updates: DataFrame) -> DataFrame:
    """The gate table after applying the change log to the snapshot: the
    last applicable change per gate (by ``changed_at, change_seq``)
    decides; upserts replace the whole row, deletes remove it. The last
    change is found with a partial aggregate, so busy gates combine
    map-side."""
    op = F.lower(F.trim(F.col("op")))
    last = (
        monitor_updates.where(op.isin("upsert", "delete"))
        .groupBy("monitor_id")
        .agg(
            F.max(
                F.struct("changed_at", "change_seq", op.alias("op"), "area_id", "road_id", "limit_speed")
            ).alias("_u")
        )
    )
    merged = monitors.join(last, "monitor_id", "full_outer")
    has_update = F.col("_u").isNotNull()
    return merged.where(~has_update | (F.col("_u.op") == "upsert")).select(
        "monitor_id",
        F.when(has_update, F.col("_u.area_id")).otherwise(F.col("area_id")).alias("area_id"),
        F.when(has_update, F.col("_u.road_id")).otherwise(F.col("road_id")).alias("road_id"),
        F.when(has_update, F.col("_u.limit_speed")).otherwise(F.col("limit_speed")).alias("limit_speed"),
    )


# The limit query the gate poller runs against the relational store.
LIMIT_QUERY = "SELECT area_id, road_id, monitor_id, limit_speed FROM monitors WHERE limit_speed > 0"


def jdbc_dimension(monitors: DataFrame) -> DataFrame:
    """One poll of the gate limit query: gates with a positive limit."""
    return monitors.where(F.col("limit_speed") > 0).select(
        "area_id", "road_id", "monitor_id", "limit_speed"
    )


# Jobs over stored tables -------------------------------------------------


def window_join_job(spark: SparkSession, folder: str) -> DataFrame:
    return window_join(read_table(spark, folder, "passes"), read_table(spark, folder, "owners"))


def static_lookup_job(spark: SparkSession, folder: str) -> DataFrame:
    return static_lookup(read_table(spark, folder, "passes"), read_table(spark, folder, "areas"))


def refreshed_lookup_job(spark: SparkSession, folder: str) -> DataFrame:
    return refreshed_lookup(read_table(spark, folder, "passes"), read_table(spark, folder, "areas"))


def asof_lookup_job(spark: SparkSession, folder: str) -> DataFrame:
    return asof_lookup(read_table(spark, folder, "passes"), read_table(spark, folder, "monitor_updates"))


def speeding_asof_limits_job(spark: SparkSession, folder: str) -> DataFrame:
    return speeding_asof_limits(
        read_table(spark, folder, "passes"), read_table(spark, folder, "monitor_updates")
    )


def watchlist_trace_owner_job(spark: SparkSession, folder: str) -> DataFrame:
    return watchlist_trace_owner(
        read_table(spark, folder, "passes"),
        read_table(spark, folder, "watchlist"),
        read_table(spark, folder, "owners"),
    )


def co_map_lookup_job(spark: SparkSession, folder: str) -> DataFrame:
    return co_map_lookup(read_table(spark, folder, "passes"), read_table(spark, folder, "owners"))


def monitor_snapshot_merge_job(spark: SparkSession, folder: str) -> DataFrame:
    return monitor_snapshot_merge(
        read_table(spark, folder, "monitors"), read_table(spark, folder, "monitor_updates")
    )


def jdbc_dimension_job(spark: SparkSession, folder: str) -> DataFrame:
    return jdbc_dimension(read_table(spark, folder, "monitors"))
