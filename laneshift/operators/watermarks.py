"""Event-time watermarks and window acceptance over arrival order.

A bounded-disorder watermark before a row is the largest event time among
earlier-arrived rows minus a delay. A row joins an event-time window only
if the window had not yet fired when the row arrived, i.e. its last
millisecond (``end - 1``), extended by any allowed lateness, is still
ahead of the watermark.

Batch forms compute the watermark exactly, row by row, with the bucketed
prefix scan of :mod:`laneshift.operators.ordered`; the stream forms in
:mod:`laneshift.streaming` use ``withWatermark`` at the same delay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laneshift.functions.time import window_start, window_starts
from laneshift.operators.ordered import BUCKET, prefix_max, scan_bucket


def arrival_buckets(
    df: DataFrame, order_col: str = "seq", dedup: bool = False, n_buckets: int | None = None
) -> DataFrame:
    """Partition rows into contiguous arrival ranges; with ``dedup`` also
    keep one row per ``order_col`` (redelivered copies are identical rows
    sharing it), reusing the same shuffle."""
    bucket, nb = scan_bucket(df, order_col, n_buckets)
    out = df.withColumn(BUCKET, bucket).repartition(nb, BUCKET)
    if dedup:
        # Copies are identical rows; the hash partitioning on the bucket
        # already clusters them, so this adds no exchange.
        out = out.distinct()
    return out


def watermark_before(
    df: DataFrame,
    ts_col: str,
    delay_ms: int,
    out_col: str = "watermark",
    order: str | list[str] = "seq",
    dedup: bool = False,
) -> DataFrame:
    """Add ``out_col``: the largest ``ts_col`` of earlier-arrived rows minus
    ``delay_ms`` (null for the first row). Arrival order is ``order`` (one
    column or several, unique together). Rows with null ``ts_col`` must be
    removed beforehand: they carry no time and move nothing."""
    cols = [order] if isinstance(order, str) else list(order)
    bucket, nb = scan_bucket(df, cols[0])
    tagged = df.withColumn(BUCKET, bucket)
    clustered = tagged.repartition(nb, BUCKET)
    if dedup:
        # Copies are identical rows already clustered by bucket: no exchange.
        clustered = clustered.distinct()
    scanned = prefix_max(clustered, cols, ts_col, "_max_before", summary_source=tagged)
    return scanned.withColumn(out_col, F.col("_max_before") - F.lit(delay_ms)).drop(
        "_max_before", BUCKET
    )


def accepted_windows(
    df: DataFrame,
    ts_col: str,
    size_ms: int,
    slide_ms: int | None = None,
    lateness_ms: int = 0,
    watermark_col: str = "watermark",
) -> DataFrame:
    """One row per (row, window) the row is accepted into, with
    ``window_start`` and ``window_end``. A window accepts a row while
    ``end - 1 + lateness > watermark``; a null watermark accepts all."""
    ts = F.col(ts_col)
    if slide_ms is None or slide_ms == size_ms:
        starts = F.array(window_start(ts, size_ms))
    else:
        starts = window_starts(ts, size_ms, slide_ms)
    exploded = df.withColumn("window_start", F.explode(starts)).withColumn(
        "window_end", F.col("window_start") + F.lit(size_ms)
    )
    return exploded.where(is_open(F.col("window_end"), F.col(watermark_col), lateness_ms))


def is_open(window_end: Column, watermark: Column, lateness_ms: int = 0) -> Column:
    """True while a window ending at ``window_end`` still accepts rows."""
    return watermark.isNull() | (window_end - F.lit(1) + F.lit(lateness_ms) > watermark)


def lateness_class(window_end: Column, watermark: Column, lateness_ms: int) -> Column:
    """``on_time``, ``late`` (accepted within the allowed lateness) or
    ``too_late`` for a row of a window ending at ``window_end``."""
    fire_at = window_end - F.lit(1)
    return (
        F.when(watermark.isNull() | (watermark < fire_at), F.lit("on_time"))
        .when(watermark < fire_at + F.lit(lateness_ms), F.lit("late"))
        .otherwise(F.lit("too_late"))
    )
