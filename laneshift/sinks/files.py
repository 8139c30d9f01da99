"""File outputs and their layout.

The layout choices a Spark user makes when writing a table:

* balanced - ``repartition(n)`` deals rows round robin, so every file
  holds about the same number of rows whatever the key skew;
* clustered - ``repartition(n, key)`` puts every row of a key in one file;
* compacted - ``coalesce(n)`` merges partitions without a shuffle (it
  can only shrink the count); ``n = 1`` gathers everything into one file.

The rolling text sink writes lines into time folders, capping rows per
file so files roll by size; Spark's commit protocol makes a file visible
only once its task commits, so no partial file survives a restart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def write_balanced(df: DataFrame, path: str, n: int = 8) -> None:
    df.repartition(n).write.mode("errorifexists").parquet(path)


def write_clustered(df: DataFrame, path: str, key: str, n: int = 8) -> None:
    df.repartition(n, key).write.mode("errorifexists").parquet(path)


def write_compacted(df: DataFrame, path: str, n: int = 1) -> None:
    df.coalesce(n).write.mode("errorifexists").parquet(path)


def file_row_counts(spark, path: str) -> DataFrame:
    """Rows per written file, for checking a layout."""
    return (
        spark.read.parquet(path)
        .groupBy(F.input_file_name().alias("file"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def write_rolling_text(
    df: DataFrame,
    path: str,
    line: Column,
    folder_time: Column,
    max_rows_per_file: int = 1_000_000,
) -> None:
    """Write ``line`` as text into ``hour=yyyy-MM-dd--HH`` folders of
    ``folder_time`` (a timestamp), rolling to a new file every
    ``max_rows_per_file`` rows. Every task writes its own files, so an hour
    with many rows is written by many tasks."""
    out = df.select(
        line.alias("value"), F.date_format(folder_time, "yyyy-MM-dd--HH").alias("hour")
    )
    (
        out.write.mode("append")
        .option("maxRecordsPerFile", max_rows_per_file)
        .option("lineSep", "\n")
        .partitionBy("hour")
        .text(path)
    )


def escape_line(text: Column) -> Column:
    """Text without line breaks that :func:`unescape_line` turns back."""
    return F.replace(F.replace(text, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def unescape_line(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def read_text_lines(spark, path: str) -> DataFrame:
    """Lines of every text file under ``path``, split only at ``\\n``."""
    return spark.read.option("lineSep", "\n").text(path)


def write_split(df: DataFrame, output: Column, path: str) -> DataFrame:
    """Write each row to the output that ``output`` names, a folder
    ``output=<name>`` of Parquet files under ``path``, all in one pass. Returns
    all outputs together, as written."""
    df.withColumn("output", output).write.partitionBy("output").parquet(path)
    stored = StructType([*df.schema, StructField("output", StringType())])
    return df.sparkSession.read.schema(stored).parquet(path).drop("output")
