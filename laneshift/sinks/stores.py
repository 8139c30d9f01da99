"""Writers to external stores with one connection per task.

A store client is opened once per partition (``foreachPartition``), used
for every row of it, and closed at the end, the same life cycle as a
streaming ``foreach`` writer (``open`` / ``process`` / ``close``). Writes
are idempotent overwrites of a key, so a replayed task or batch leaves
the store as it was.

:class:`LogStoreClient` is a dependency-free store for environments
without a key-value server: each connection appends ``op``, ``key``,
``field`` and ``value`` records to its own file under a shared folder, and
:func:`read_log_store` replays them (last write wins by write order). It
writes with plain file I/O, so on a cluster the folder must be a shared
file system mounted on every executor; pass ``client_factory`` to write
to a real server instead.
"""

from __future__ import annotations

import json
import os
import sys
import time
import uuid
from collections.abc import Callable, Iterable

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Client code runs on executors; ship it by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class LogStoreClient:
    """A connection that records hash and key writes in its own file."""

    def __init__(self, folder: str):
        if folder.startswith("file:"):
            folder = folder[len("file:"):]
        if "://" in folder:
            raise ValueError(f"the log store needs a mounted folder, not {folder!r}")
        os.makedirs(folder, exist_ok=True)
        self.path = os.path.join(folder, f"conn-{uuid.uuid4().hex}.jsonl")
        self.handle = open(self.path, "a", encoding="utf-8")
        self.written = 0

    def hset(self, name: str, field: str, value: str) -> None:
        self._write({"op": "hset", "key": name, "field": field, "value": value})

    def set(self, key: str, value: str) -> None:
        self._write({"op": "set", "key": key, "field": None, "value": value})

    def _write(self, record: dict) -> None:
        record["t"] = time.time_ns()
        record["n"] = self.written
        self.handle.write(json.dumps(record, ensure_ascii=False) + "\n")
        self.written += 1

    def close(self) -> None:
        self.handle.close()


def log_store_factory(folder: str) -> Callable[[], LogStoreClient]:
    return lambda: LogStoreClient(folder)


def write_partitions(
    df: DataFrame,
    client_factory: Callable[[], object],
    write_row: Callable[[object, object], None],
) -> None:
    """Open one client per task, write every row with ``write_row(client,
    row)``, close the client."""

    def run(rows: Iterable) -> None:
        client = client_factory()
        try:
            for row in rows:
                write_row(client, row)
        finally:
            client.close()

    df.foreachPartition(run)


def hset_rows(df: DataFrame, name: str, field: str, value: str, client_factory) -> None:
    """Write ``field -> value`` of every row into hash ``name``."""
    write_partitions(
        df, client_factory, lambda c, r: c.hset(name, str(r[field]), str(r[value]))
    )


def set_rows(df: DataFrame, key: str, value: str, client_factory) -> None:
    """Write ``key -> value`` of every row as its own store key."""
    write_partitions(df, client_factory, lambda c, r: c.set(str(r[key]), str(r[value])))


def read_log_store(spark: SparkSession, folder: str) -> DataFrame:
    """All records written to a log store, in write order per connection."""
    schema = "op string, key string, field string, value string, t long, n long"
    return spark.read.schema(schema).json(folder).withColumn("conn", F.input_file_name())


def latest_values(records: DataFrame, op: str, key_cols: list[str]) -> DataFrame:
    """The last value written per key (by write time, then write order)."""
    latest = Window.partitionBy(*key_cols).orderBy(F.col("t").desc(), F.col("n").desc())
    return (
        records.where(F.col("op") == op)
        .withColumn("_rank", F.row_number().over(latest))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )
