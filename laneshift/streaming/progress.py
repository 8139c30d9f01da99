"""Row-exact watermarks for streams that are worked on batch by batch.

``withWatermark`` moves between micro-batches, so which rows count as late
depends on where batches begin. Here the watermark before a row is the largest
event time of all earlier rows, in the row's own batch and in all batches
before it. For this, each batch leaves one row behind: the largest event time
so far. Batches must follow each other in the order of arrival; within a batch
rows may come in any order.

A batch that is worked on again after a failure reads what the batch before it
left, not its own traces, so it gives the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laneshift.operators.watermarks import watermark_before


def latest_time(spark: SparkSession, batch_id: int, progress_path: str) -> int | None:
    """Largest event time up to the end of a batch; none before the first."""
    if batch_id < 0:
        return None
    return spark.read.schema("latest long").parquet(f"{progress_path}/batch_id={batch_id}").first()["latest"]


def watermark_across_batches(
    batch: DataFrame,
    batch_id: int,
    progress_path: str,
    ts_col: str,
    delay_ms: int,
    order: str | list[str] = "seq",
) -> DataFrame:
    """:func:`~laneshift.operators.watermarks.watermark_before` for one batch
    of a stream whose earlier batches were given to this function with the
    same ``progress_path``."""
    spark = batch.sparkSession
    earlier = latest_time(spark, batch_id - 1, progress_path)
    own = batch.agg(F.max(ts_col)).first()[0]
    latest = max((t for t in (earlier, own) if t is not None), default=None)
    spark.range(1).select(F.lit(latest).cast("long").alias("latest")).write.mode("overwrite").parquet(
        f"{progress_path}/batch_id={batch_id}"
    )
    before = F.lit(None if earlier is None else earlier - delay_ms).cast("long")
    return watermark_before(batch, ts_col, delay_ms, order=order).withColumn("watermark", F.greatest("watermark", before))
