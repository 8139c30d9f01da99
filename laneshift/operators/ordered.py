"""Scans in arrival order that scale past one task.

Many stream semantics are prefix computations over arrival order: the
watermark before a row is the largest event time among *all* earlier rows,
a running count is the number of earlier rows of the same key, the
previous reading is the last earlier row of the key. Written naively as
``Window.orderBy(seq)`` (global) or ``Window.partitionBy(key)`` (one hot
key holding a third of the data) they run in a single task.

Two building blocks avoid that:

* :func:`add_scan_buckets` cuts the order column into contiguous ranges
  (deterministic from its min and max, so a retried task sees the same
  buckets) and hash-partitions by range. A prefix is then an in-bucket
  window plus a carry-in from all earlier buckets, taken from a table with
  one row per bucket. That table has at most :data:`MAX_BUCKETS` rows, so
  broadcasting it is safe.
* :func:`segment_hot_keys` finds keys holding more than ``hot_rows`` rows
  and cuts each into ``ceil(rows / hot_rows)`` contiguous order ranges
  (segments); cold keys keep one segment. Per-key prefixes become an
  in-segment window plus a carry-in from the key's earlier segments. The
  segment summary has at most ``total_rows / hot_rows`` rows; it is
  broadcast only when its counted size is below :data:`MAX_BROADCAST_ROWS`
  and joined by shuffle otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laneshift.session import default_parallelism

BUCKET = "_scan_bucket"
SEGMENT = "_segment"
HOT = "_hot"
MAX_BUCKETS = 100_000
MAX_BROADCAST_ROWS = 1_000_000
# Rows per arrival bucket aimed at when the bucket count is not given.
ROWS_PER_BUCKET = 100_000
# A key with more rows than this is split across several tasks.
DEFAULT_HOT_ROWS = 2_000_000


def _range_index(value: Column, lo: Column, width: Column) -> Column:
    offset = value - lo
    return ((offset - F.pmod(offset, width)) / width).cast("long")


def scan_bucket(
    df: DataFrame, order_col: str, n_buckets: int | None = None
) -> tuple[Column, int]:
    """The bucket expression cutting ``order_col`` into contiguous ranges,
    and the number of buckets: ``n_buckets`` when given, else about
    :data:`ROWS_PER_BUCKET` rows each, at most four per shuffle partition
    and :data:`MAX_BUCKETS`. ``order_col`` must be non-null."""
    spark = df.sparkSession
    lo, hi, rows = df.agg(F.min(order_col), F.max(order_col), F.count(F.lit(1))).first()
    if lo is None:
        lo, hi, rows = 0, 0, 0
    if n_buckets:
        nb = n_buckets
    else:
        nb = min(4 * default_parallelism(spark), -(-int(rows) // ROWS_PER_BUCKET))
    nb = max(1, min(MAX_BUCKETS, nb))
    width = max(1, -(-(int(hi) - int(lo) + 1) // nb))
    return _range_index(F.col(order_col), F.lit(int(lo)), F.lit(width)), nb


def add_scan_buckets(
    df: DataFrame, order_col: str, n_buckets: int | None = None
) -> DataFrame:
    """Add :data:`BUCKET`, contiguous ranges of ``order_col``, and
    hash-partition by it. ``order_col`` must be non-null."""
    bucket, nb = scan_bucket(df, order_col, n_buckets)
    return df.withColumn(BUCKET, bucket).repartition(nb, BUCKET)


def prefix_max(
    df: DataFrame,
    order: str | list[str],
    value: str,
    out_col: str,
    inclusive: bool = False,
    summary_source: DataFrame | None = None,
) -> DataFrame:
    """Largest ``value`` over rows ordered before each row (and the row
    itself when ``inclusive``), across the whole table; null when there is
    none. ``df`` must carry :data:`BUCKET` from :func:`add_scan_buckets`,
    cut on the first ``order`` column, and ``order`` must be unique.

    ``summary_source`` may give the same rows (copies allowed) tagged with
    :data:`BUCKET` but not yet repartitioned: the per-bucket maxima are
    then partially aggregated before their shuffle, which moves a few rows
    per task instead of every row."""
    cols = [order] if isinstance(order, str) else list(order)
    end = 0 if inclusive else -1
    in_bucket = Window.partitionBy(BUCKET).orderBy(*cols).rowsBetween(
        Window.unboundedPreceding, end
    )
    local = F.max(value).over(in_bucket)
    # One row per bucket; the carry-in is the maximum of all earlier buckets.
    source = df if summary_source is None else summary_source
    summary = source.groupBy(BUCKET).agg(F.max(value).alias("_bucket_max"))
    carry = summary.select(
        BUCKET,
        F.max("_bucket_max")
        .over(Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carry"),
    )
    return (
        df.withColumn("_local", local)
        .join(F.broadcast(carry), BUCKET, "left")
        .withColumn(out_col, F.greatest(F.col("_local"), F.col("_carry")))
        .drop("_local", "_carry")
    )


@dataclass
class Segmented:
    """Rows tagged with :data:`SEGMENT`; ``hot`` lists the split keys."""

    df: DataFrame
    keys: list[str]
    hot: DataFrame
    broadcast_ok: bool
    has_hot: bool = True

    def with_df(self, df: DataFrame) -> "Segmented":
        return Segmented(df, self.keys, self.hot, self.broadcast_ok, self.has_hot)

    def hot_rows(self) -> DataFrame:
        """Rows of split keys only; carries never concern the others."""
        return self.df.where(F.col(HOT))

    def window(self, order: str | list[str]) -> Window:
        cols = [order] if isinstance(order, str) else list(order)
        return Window.partitionBy(*self.keys, SEGMENT).orderBy(*cols)

    def join_carry(self, carry: DataFrame) -> DataFrame:
        """Left-join a per-(key, segment) carry table onto the rows."""
        right = F.broadcast(carry) if self.broadcast_ok else carry
        return self.df.join(right, [*self.keys, SEGMENT], "left")


def segment_hot_keys(
    df: DataFrame,
    keys: list[str],
    order_col: str,
    hot_rows: int = DEFAULT_HOT_ROWS,
    stats_source: DataFrame | None = None,
) -> Segmented:
    """Tag rows with a segment number: 0 for keys of at most ``hot_rows``
    rows, and for hotter keys one of ``ceil(rows / hot_rows)`` contiguous
    ranges of ``order_col``. ``order_col`` must be non-null.

    ``stats_source`` may give the same rows before copies were removed: key
    sizes and ranges are then taken from a plain scan instead of computing
    the de-duplication twice (copies only make a split slightly finer)."""
    stats = (
        (df if stats_source is None else stats_source)
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.min(order_col).alias("_lo"),
            F.max(order_col).alias("_hi"),
        )
        .where(F.col("_rows") > F.lit(hot_rows))
        .select(
            *keys,
            "_lo",
            F.ceil(F.col("_rows") / F.lit(hot_rows)).cast("long").alias("_parts"),
            (F.col("_hi") - F.col("_lo") + 1).alias("_span"),
        )
    )
    sizes = stats.agg(F.count(F.lit(1)), F.sum("_parts")).first()
    n_hot, n_parts = int(sizes[0] or 0), int(sizes[1] or 0)
    broadcast_ok = n_parts <= MAX_BROADCAST_ROWS
    if n_hot == 0:
        tagged = df.withColumn(SEGMENT, F.lit(0).cast("long")).withColumn(HOT, F.lit(False))
        return Segmented(tagged, keys, stats, True, False)
    if df.sparkSession.sparkContext.getCheckpointDir():
        # Reused below; write the small key table once to the shared
        # checkpoint folder instead of aggregating the input again.
        stats = stats.checkpoint(eager=True)
    right = F.broadcast(stats) if broadcast_ok else stats
    width = F.ceil(F.col("_span") / F.col("_parts")).cast("long")
    tagged = (
        df.join(right, keys, "left")
        .withColumn(
            SEGMENT,
            F.when(F.col("_lo").isNull(), F.lit(0).cast("long")).otherwise(
                _range_index(F.col(order_col), F.col("_lo"), width)
            ),
        )
        .withColumn(HOT, F.col("_lo").isNotNull())
        .drop("_lo", "_parts", "_span")
    )
    return Segmented(tagged, keys, stats, broadcast_ok, True)


def running_count(seg: Segmented, order_col: str, out_col: str) -> DataFrame:
    """Number of rows of the same key ordered at or before each row."""
    local = F.count(F.lit(1)).over(
        seg.window(order_col).rowsBetween(Window.unboundedPreceding, 0)
    )
    if not seg.has_hot:
        return seg.df.withColumn(out_col, local)
    summary = seg.hot_rows().groupBy(*seg.keys, SEGMENT).agg(F.count(F.lit(1)).alias("_n"))
    carry = summary.select(
        *seg.keys,
        SEGMENT,
        F.sum("_n")
        .over(
            Window.partitionBy(*seg.keys)
            .orderBy(SEGMENT)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        .alias("_carry"),
    ).where(F.col("_carry").isNotNull())
    return (
        seg.with_df(seg.df.withColumn("_local", local))
        .join_carry(carry)
        .withColumn(out_col, F.col("_local") + F.coalesce(F.col("_carry"), F.lit(0)))
        .drop("_local", "_carry")
    )


def previous_rows(
    seg: Segmented, order: str | list[str], value: Column, k: int, out_col: str
) -> DataFrame:
    """Array of ``value`` for the ``k`` rows of the same key ordered just
    before each row, oldest first (shorter near the start of a key).
    ``order`` must be unique within a key; its first column must be the
    one the segments were cut on."""
    cols = [order] if isinstance(order, str) else list(order)
    w = seg.window(cols)
    item = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(cols)], value.alias("v"))
    local = F.collect_list(item).over(w.rowsBetween(-k, -1))
    if not seg.has_hot:
        return seg.df.withColumn(out_col, F.transform(local, lambda s: s["v"]))
    # Last k rows of each segment, carried into the following segments.
    per_segment = (
        seg.hot_rows().withColumn(
            "_rn_desc",
            F.row_number().over(
                Window.partitionBy(*seg.keys, SEGMENT).orderBy(*[F.col(c).desc() for c in cols])
            ),
        )
        .where(F.col("_rn_desc") <= k)
        .groupBy(*seg.keys, SEGMENT)
        .agg(F.array_sort(F.collect_list(item)).alias("_tail"))
    )
    carry = per_segment.select(
        *seg.keys,
        SEGMENT,
        F.flatten(
            F.collect_list("_tail").over(
                Window.partitionBy(*seg.keys).orderBy(SEGMENT).rowsBetween(-k, -1)
            )
        ).alias("_carry"),
    )
    carry = carry.where(F.size("_carry") > 0)
    joined = seg.with_df(seg.df.withColumn("_local", local)).join_carry(carry)
    empty = F.array().cast(joined.schema["_local"].dataType)
    merged = F.concat(F.coalesce(F.col("_carry"), empty), F.col("_local"))
    last_k = F.slice(merged, F.greatest(F.size(merged) - k + 1, F.lit(1)), k)
    return joined.withColumn(out_col, F.transform(last_k, lambda s: s["v"])).drop(
        "_local", "_carry"
    )


def prefix_max_by_key(
    seg: Segmented, order_col: str, value: Column, out_col: str
) -> DataFrame:
    """Largest ``value`` (any orderable type, e.g. a struct) over the rows
    of the same key ordered strictly before each row; null for the first."""
    w = seg.window(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = F.max(value).over(w)
    if not seg.has_hot:
        return seg.df.withColumn(out_col, local)
    summary = seg.hot_rows().groupBy(*seg.keys, SEGMENT).agg(F.max(value).alias("_seg_max"))
    carry = summary.select(
        *seg.keys,
        SEGMENT,
        F.max("_seg_max")
        .over(
            Window.partitionBy(*seg.keys)
            .orderBy(SEGMENT)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        .alias("_carry"),
    ).where(F.col("_carry").isNotNull())
    return (
        seg.with_df(seg.df.withColumn("_local", local))
        .join_carry(carry)
        .withColumn(out_col, F.greatest(F.col("_local"), F.col("_carry")))
        .drop("_local", "_carry")
    )
