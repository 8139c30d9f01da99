"""Session factory and shared working folders.

Jobs that write intermediate tables (sinks read back, lineage cuts, stream
checkpoints) put them under the folder the cluster names in
``spark.checkpoint.dir``. That folder must be shared storage on a cluster;
the library never falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every laneshift job relies on: UTC so epoch-millisecond
# arithmetic and timestamps agree, AQE for runtime re-planning and skewed
# join splitting, RocksDB so streaming state spills instead of living on
# the JVM heap.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "laneshift",
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a SparkSession configured for laneshift jobs.

    ``master`` is left to spark-submit when None. ``conf`` overrides or
    extends :data:`DEFAULT_CONF`.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: ``spark.checkpoint.dir``
    (or the context's checkpoint folder) when set, otherwise a folder in the
    SQL warehouse, which every executor must reach anyway because managed
    tables live there."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_laneshift_work"
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/laneshift/{name}-{uuid.uuid4().hex[:12]}"


def default_parallelism(spark: SparkSession) -> int:
    """Number of shuffle partitions the session plans with."""
    value = spark.conf.get("spark.sql.shuffle.partitions", "200")
    try:
        return max(1, int(value))
    except ValueError:
        return 200
