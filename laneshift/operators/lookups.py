"""Dimension lookups: size-checked broadcast joins and as-of lookups.

A fact sees a dimension either as a current snapshot (plain equi-join) or
as it stood at the fact's time (as-of). Spark has no as-of join, and the
textbook rewrite (join on the key, keep the latest earlier change) pairs
every fact of a key with every change of that key; one busy key then
explodes. :func:`asof_join` instead turns the change log into validity
intervals; for busy keys it cuts them at time-bucket boundaries and
equi-joins on ``(key, bucket)``, so each fact meets only the few intervals
overlapping its own bucket and a hot key's facts spread over many buckets
and tasks. Quiet keys keep whole intervals and join on the key alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped whole to every task.
MAX_BROADCAST_ROWS = 2_000_000
# Default width of the time buckets used to cut validity intervals.
ASOF_BUCKET_MS = 3_600_000
# Upper bound on buckets per interval; wider spans get wider buckets.
ASOF_MAX_BUCKETS = 256
# Keys with more facts or changes than this are joined per time bucket.
ASOF_HOT_ROWS = 100_000


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Count the rows of a small side to decide whether to broadcast it."""
    return df.count() <= max_rows


def sized(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when its counted size allows one;
    otherwise unchanged, so the planner shuffles (and AQE may still
    switch to a broadcast at run time from the real shuffle size)."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def join_dimension(
    facts: DataFrame, dim: DataFrame, keys: list[str], how: str = "left"
) -> DataFrame:
    """Equi-join facts to a dimension reduced to one row per key."""
    return facts.join(sized(dim), keys, how)


def semi_join(facts: DataFrame, keys_df: DataFrame, keys: list[str]) -> DataFrame:
    """Facts whose key occurs in ``keys_df`` (each fact at most once)."""
    return facts.join(sized(keys_df), keys, "left_semi")


def asof_join(
    facts: DataFrame,
    changes: DataFrame,
    keys: list[str],
    fact_time: str,
    change_time: str,
    change_order: list[str],
    values: dict[str, Column],
    bucket_ms: int = ASOF_BUCKET_MS,
    hot_rows: int = ASOF_HOT_ROWS,
) -> DataFrame:
    """Left-join to each fact the values of the latest change of its key
    with ``change_time <= fact_time``, latest by ``(change_time,
    *change_order)``. Facts with no such change (or a null time or key)
    get nulls. ``values`` maps output names to expressions over
    ``changes``; they must not clash with fact columns.

    Keys with more than ``hot_rows`` facts or changes are joined per time
    bucket (their validity intervals cut at bucket bounds), so their facts
    spread over many tasks and each meets only the intervals of its own
    bucket. Every other key joins on the key alone: it has few facts and
    few changes, so the pairs it forms stay few, and its intervals are
    never cut."""
    order = [F.col(change_time), *[F.col(c) for c in change_order]]
    present = F.col(change_time).isNotNull()
    for k in keys:
        present = present & F.col(k).isNotNull()
    renamed = [F.col(k).alias(f"_key_{k}") for k in keys]
    intervals = changes.where(present).select(
        *renamed,
        F.col(change_time).alias("_from"),
        F.lead(change_time).over(Window.partitionBy(*keys).orderBy(*order)).alias("_to"),
        *[expr.alias(name) for name, expr in values.items()],
    )
    # Superseded at the same instant: the interval is empty.
    intervals = intervals.where(F.col("_to").isNull() | (F.col("_to") > F.col("_from")))
    span = facts.agg(F.min(fact_time), F.max(fact_time)).first()
    if span[0] is None:
        return facts.select(
            "*", *[F.lit(None).cast(intervals.schema[n].dataType).alias(n) for n in values]
        )
    t_lo, t_hi = int(span[0]), int(span[1])
    width = max(bucket_ms, -(-(t_hi - t_lo + 1) // ASOF_MAX_BUCKETS))

    key_cols = [f"_key_{k}" for k in keys]
    busy_facts = facts.groupBy([F.col(k).alias(f"_key_{k}") for k in keys]).count()
    busy_changes = intervals.groupBy(*key_cols).count()
    hot = (
        busy_facts.where(F.col("count") > hot_rows).select(*key_cols)
        .unionByName(busy_changes.where(F.col("count") > hot_rows).select(*key_cols))
        .distinct()
        .withColumn("_hot", F.lit(True))
    )
    hot = sized(hot, MAX_BROADCAST_ROWS)

    cold_bucket = F.lit(-1).cast("long")
    lo = F.greatest(F.col("_from"), F.lit(t_lo))
    hi = F.least(F.coalesce(F.col("_to") - 1, F.lit(t_hi)), F.lit(t_hi))
    cut = (
        intervals.join(hot, key_cols, "left")
        .withColumn(
            "_ibucket",
            F.explode(
                F.when(
                    F.col("_hot").isNotNull(),
                    F.when(
                        lo <= hi,
                        F.sequence(F.floor(lo / width).cast("long"), F.floor(hi / width).cast("long")),
                    ).otherwise(F.array().cast("array<long>")),
                ).otherwise(F.array(cold_bucket))
            ),
        )
        .drop("_hot")
    )

    t = F.col(fact_time)
    hot_facts = hot.select(*[F.col(c).alias(f"_fh{c}") for c in key_cols], F.col("_hot").alias("_fact_hot"))
    tagged = facts.join(
        hot_facts, [F.col(k) == F.col(f"_fh_key_{k}") for k in keys], "left"
    ).withColumn(
        "_fbucket",
        F.when(F.col("_fact_hot").isNotNull(), F.floor(t / width).cast("long")).otherwise(cold_bucket),
    ).drop(*[f"_fh{c}" for c in key_cols], "_fact_hot")
    left = tagged.alias("_facts")
    right = sized(cut).alias("_ivs")
    ft = F.col(f"_facts.{fact_time}")
    cond = [F.col(f"_facts.{k}") == F.col(f"_ivs._key_{k}") for k in keys] + [
        F.col("_facts._fbucket") == F.col("_ivs._ibucket"),
        ft >= F.col("_ivs._from"),
        F.col("_ivs._to").isNull() | (ft < F.col("_ivs._to")),
    ]
    joined = left.join(right, cond, "left")
    return joined.select(
        *[F.col(f"_facts.{c}") for c in facts.columns], *[F.col(f"_ivs.{n}") for n in values]
    )
