"""Deal rows into shards under a byte limit by extendible hashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from laneshift.llm.rows import read_documents, stored

SHARD_BYTES = 32 << 20
# Bits by which one pass can deepen the directory; only rows of buckets that
# are still too large take part in the next pass.
STEP_BITS = 12
MOST_BITS = 60


def _directory(rows: DataFrame, low: int, high: int, limit: int) -> DataFrame:
    """For each ``high``-bit prefix the shallowest bucket that holds it and fits.

    A bucket too large at every depth up to ``high`` has a null depth.
    """
    leaves = rows.groupBy("leaf").agg(F.sum("size").alias("size"))
    depths = F.explode(F.sequence(F.lit(low), F.lit(high))).alias("depth")
    prefix = F.expr(f"shiftrightunsigned(leaf, {high} - depth)")
    bucket = Window.partitionBy("depth", "prefix")
    found = (
        leaves.select("leaf", "size", depths)
        .withColumn("prefix", prefix)
        .withColumn("shard_bytes", F.sum("size").over(bucket))
    )
    fits = F.when(F.col("shard_bytes") <= limit, F.struct("depth", "prefix", "shard_bytes"))
    return found.groupBy("leaf").agg(F.min(fits).alias("bucket"), F.sum(F.when(F.col("depth") == high, F.col("shard_bytes"))).alias("leaf_bytes"))


def _bits(prefix: Column, depth: Column) -> Column:
    """The prefix as a string of ``depth`` bits."""
    return F.when(depth == 0, "").otherwise(F.lpad(F.bin(prefix), depth, F.lit("0")))


def assign_shards(
    docs: DataFrame, key: str = "doc_id", text: str = "text", limit: int = SHARD_BYTES
) -> DataFrame:
    """Name the shard of every row so that no shard's texts exceed ``limit`` bytes.

    Adds ``shard`` (the hash prefix as a string of bits), ``shard_bytes``
    and ``fits``; columns of these names are replaced. A bucket that is too
    large splits on the next bit of the hash and the others stay, so shards
    are between half full and full when texts are small against the limit.

    The hash covers key and text: a frequent or null key still spreads. Only
    a single text above the limit, or rows equal in both, can make a shard
    that does not fit; it holds nothing else and has ``fits`` false. Null
    texts count 0 bytes. An empty table gives no rows.
    """
    rest = docs.drop("shard", "shard_bytes", "fits")
    columns = rest.columns
    rest = rest.withColumn("_hash", F.xxhash64(key, text)).withColumn(
        "_size", F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    )
    done: list[DataFrame] = []
    depth = 0
    while True:
        low, depth = depth + bool(depth), depth + STEP_BITS
        leaf = F.shiftrightunsigned("_hash", 64 - depth)
        directory = stored(
            _directory(rest.select(leaf.alias("leaf"), F.col("_size").alias("size")), low, depth, limit), "directory"
        )
        more = depth < MOST_BITS and bool(directory.where("bucket IS NULL").head(1))
        placed = rest.withColumn("_leaf", leaf).join(directory.withColumnRenamed("leaf", "_leaf"), "_leaf")
        b = F.col("bucket")
        done.append(
            (placed.where(b.isNotNull()) if more else placed).select(
                *columns,
                F.coalesce(_bits(b["prefix"], b["depth"]), _bits(F.col("_leaf"), F.lit(depth))).alias("shard"),
                F.coalesce(b["shard_bytes"], "leaf_bytes").alias("shard_bytes"),
                b.isNotNull().alias("fits"),
            )
        )
        if not more:
            break
        rest = placed.where(b.isNull()).select(*columns, "_hash", "_size")
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out


def shards_job(spark: SparkSession, folder: str, limit: int = SHARD_BYTES) -> DataFrame:
    """The shard of every document."""
    return assign_shards(read_documents(spark, folder), limit=limit).select(
        "doc_id", "shard", F.length("shard").cast("long").alias("depth"), "shard_bytes", "fits"
    )
