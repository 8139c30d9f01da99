"""Keyed tables updated by micro-batches, idempotently.

:func:`upsert` merges a batch of keyed rows into a table stored as
Parquet versions under one folder: the new version is the previous one
with the batch's keys replaced or inserted, written to ``v=<batch_id>``,
after which a commit marker for the batch is written. Readers take the
highest committed version, so a batch that died half-way is invisible,
and a replayed batch whose marker exists is skipped. This is the
MERGE-by-key a ``foreachBatch`` sink needs when the store has no MERGE
statement; with a relational store, :func:`upsert_jdbc_staging` stages the
batch for a single merge statement instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def _commits(path: str) -> str:
    return f"{path}/_commits"


def committed_batches(spark: SparkSession, path: str) -> list[int]:
    try:
        rows = spark.read.parquet(_commits(path)).select("batch_id").collect()
    except AnalysisException:
        return []
    return sorted(int(r.batch_id) for r in rows)


def read_latest(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The last committed version, or None before the first commit."""
    batches = committed_batches(spark, path)
    if not batches:
        if schema is None:
            return None
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{path}/v={batches[-1]}")


def upsert(batch: DataFrame, batch_id: int, path: str, keys: list[str]) -> bool:
    """Merge ``batch`` into the table at ``path``; returns False when the
    batch was already committed (a replay) and nothing was written."""
    spark = batch.sparkSession
    done = committed_batches(spark, path)
    if done and batch_id <= done[-1]:
        return False
    current = read_latest(spark, path)
    updates = batch.dropDuplicates(keys)
    merged = updates if current is None else current.join(updates.select(*keys), keys, "left_anti").unionByName(updates)
    merged.write.mode("overwrite").parquet(f"{path}/v={batch_id}")
    spark.createDataFrame([(batch_id,)], "batch_id long").write.mode("append").parquet(_commits(path))
    return True


def upsert_jdbc_staging(batch: DataFrame, url: str, staging_table: str, properties: dict) -> None:
    """Stage a batch in a relational table; the caller then runs one
    ``MERGE``/``INSERT ... ON CONFLICT`` from staging into the target."""
    batch.write.mode("overwrite").jdbc(url, staging_table, properties=properties)


def append_once(batch: DataFrame, batch_id: int, path: str) -> None:
    """Append a batch's rows as the partition folder ``batch_id=<id>``; a
    replay overwrites that folder instead of appending twice, and no other
    batch's folder is touched. Empty batches write nothing."""
    if batch.isEmpty():
        return
    batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def remove_batch(spark: SparkSession, batch_id: int, path: str) -> None:
    """Delete the partition folder of a batch that the caller wrote."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/batch_id={batch_id}")
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
