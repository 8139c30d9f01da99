"""File sources: plain text read once, typed delimited tables, and the
folder-watching text stream (see
:func:`laneshift.streaming.jobs.watch_text_folder`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text file(s) at ``path``; lines end only at
    ``\\n`` and empty lines are kept."""
    return spark.read.option("lineSep", "\n").text(path)


def register_delimited(
    spark: SparkSession, path: str, schema: str, name: str, sep: str = " "
) -> DataFrame:
    """Register a typed, delimited text file as table ``name`` (no header,
    no schema inference) and return a scan of it."""
    table = spark.read.schema(schema).option("sep", sep).option("header", "false").csv(path)
    table.createOrReplaceTempView(name)
    return spark.table(name)
