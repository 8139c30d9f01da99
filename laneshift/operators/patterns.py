"""Sequence patterns over keyed rows.

:func:`runs_within` reports every run of ``min_len`` or more consecutive
rows of a key (in ``(time, order)`` order) whose first and last times are
less than ``within_ms`` apart. That is what a "three or more events
within d" pattern with skipping and overlapping matches emits.

Scaling: the rows of one key are not gathered into one task. Time is cut
into buckets of ``bucket_ms`` (at least ``within_ms``); a row is processed
in its own bucket and, when it lies within ``within_ms`` of the next
bucket, also copied there as context (a halo). Every run is reported once,
in the bucket of its last row, and only rows within ``within_ms`` of that
row are ever buffered. A hot key's rows spread over all its buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _halo_buckets(t: Column, bucket_ms: int, reach_ms: int) -> tuple[Column, Column]:
    home = ((t - F.pmod(t, F.lit(bucket_ms))) / F.lit(bucket_ms)).cast("long")
    near_next = (t - home * F.lit(bucket_ms)) > F.lit(bucket_ms - reach_ms)
    buckets = F.when(near_next, F.array(home, home + 1)).otherwise(F.array(home))
    return home, buckets


def trailing_list(
    rows: DataFrame,
    keys: list[str],
    time_col: str,
    reach_ms: int,
    item: Column,
    order_col: str = "seq",
    bucket_ms: int | None = None,
) -> DataFrame:
    """For each row, ``_trail``: array of ``item`` structs of the same key's
    rows ``j`` with ``time_i - reach_ms < time_j`` and ``(time_j, order_j) <=
    (time_i, order_i)``, sorted by ``(time, order)``. ``item`` must start
    with fields ``t`` (time) and ``o`` (order)."""
    width = max(bucket_ms or 10 * reach_ms, reach_ms)
    t = F.col(time_col)
    home, buckets = _halo_buckets(t, width, reach_ms)
    spread = rows.withColumn("_home", home).withColumn("_tb", F.explode(buckets))
    w = (
        Window.partitionBy(*keys, "_tb")
        .orderBy(time_col)
        .rangeBetween(-(reach_ms - 1), 0)
    )
    listed = spread.withColumn("_raw", F.collect_list(item).over(w)).where(
        F.col("_tb") == F.col("_home")
    )
    me_t, me_o = F.col(time_col), F.col(order_col)
    trail = F.array_sort(
        F.filter("_raw", lambda e: (e["t"] < me_t) | ((e["t"] == me_t) & (e["o"] <= me_o)))
    )
    return listed.withColumn("_trail", trail).drop("_raw", "_tb", "_home")


def runs_within(
    rows: DataFrame,
    keys: list[str],
    time_col: str,
    within_ms: int,
    min_len: int,
    payload: dict[str, Column],
    order_col: str = "seq",
    bucket_ms: int | None = None,
) -> DataFrame:
    """One row per run with ``keys`` and ``run``: array of structs
    ``(t, o, *payload)`` in order. Runs may overlap and nest."""
    item = F.struct(
        F.col(time_col).alias("t"),
        F.col(order_col).alias("o"),
        *[expr.alias(name) for name, expr in payload.items()],
    )
    listed = trailing_list(rows, keys, time_col, within_ms, item, order_col, bucket_ms)
    n = F.size("_trail")
    starts = F.when(
        n >= min_len, F.sequence(F.lit(1), n - F.lit(min_len - 1))
    ).otherwise(F.array().cast("array<int>"))
    runs = listed.select(*keys, "_trail", F.explode(starts).alias("_start"))
    return runs.select(
        *keys, F.slice("_trail", F.col("_start"), F.size("_trail") - F.col("_start") + 1).alias("run")
    )
