"""Relational sources: a query read over JDBC, and the same read repeated
on a schedule (see :func:`laneshift.streaming.jobs.poll_dimension`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_query(
    spark: SparkSession, url: str, query: str, properties: dict[str, str] | None = None
) -> DataFrame:
    """Rows of ``query`` run by the database; filters written into the
    query run there too."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()
