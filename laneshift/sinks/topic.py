"""Publishing keyed records to a message topic.

With Kafka servers configured, records go through Spark's Kafka sink
(key and value as UTF-8 bytes, at-least-once). Without them the topic is
a log folder: each publish appends its records with the publishing batch
and a sequence, which is how the latest value per key is read back.
Consumers of an at-least-once topic must treat the latest record per key
as the value, so replays are harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def publish(
    df: DataFrame,
    key: str,
    value: str,
    topic: str,
    batch_id: int = 0,
    servers: str | None = None,
    log_folder: str | None = None,
) -> None:
    records = df.select(F.col(key).cast("string").alias("key"), F.col(value).cast("string").alias("value"))
    if servers:
        (
            records.write.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("topic", topic)
            .save()
        )
        return
    if not log_folder:
        raise ValueError("either Kafka servers or a topic log folder is required")
    (
        records.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .withColumn("offset", F.monotonically_increasing_id())
        .write.mode("append")
        .parquet(f"{log_folder}/{topic}")
    )


def latest_per_key(spark: SparkSession, log_folder: str, topic: str) -> DataFrame:
    """Latest published value per key of a topic log."""
    log = spark.read.parquet(f"{log_folder}/{topic}")
    last = Window.partitionBy("key").orderBy(F.col("batch_id").desc(), F.col("offset").desc())
    return (
        log.withColumn("_rank", F.row_number().over(last))
        .where(F.col("_rank") == 1)
        .select("key", "value")
    )
