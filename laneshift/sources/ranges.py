"""A parallel integer sequence source, both ends inclusive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sequence(spark: SparkSession, start: int, end: int, partitions: int | None = None) -> DataFrame:
    """Rows ``value`` from ``start`` to ``end`` inclusive, generated in
    parallel across ``partitions`` tasks (no data is read)."""
    return spark.range(start, end + 1, numPartitions=partitions).withColumnRenamed("id", "value")
