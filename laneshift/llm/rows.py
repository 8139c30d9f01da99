"""Arrow plumbing and table access shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextvars import ContextVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from laneshift.operators.lookups import sized
from laneshift.session import work_dir

# Texts are worked on in slices of about this many bytes, so a task's memory
# does not depend on how many long rows one Arrow batch happens to hold.
SLICE_BYTES = 8 << 20
# Largest list of rows to drop, each a number, that every task gets.
DROPPED_ROWS = 1_000_000
# Functions that free what a Python worker keeps from task to task.
KEPT: list[Callable[[], None]] = []


def let_go() -> None:
    """Free what earlier tasks left in this Python worker, for steps that need the room.

    Spark hands workers on from one step to the next, with all they hold."""
    for free in KEPT:
        free()
    pa.default_memory_pool().release_unused()


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes in ``column``;
    a longer single row stands alone."""
    start = total = 0
    for i, size in enumerate(_lengths(batch[column])):
        if total and total + size > limit:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += size
    if start < batch.num_rows:
        yield batch.slice(start)


def _lengths(texts: pa.Array) -> list[int]:
    return pc.fill_null(pc.binary_length(texts), 0).to_pylist()


def raw_texts(texts: pa.Array) -> list[bytes | None]:
    """The texts as UTF-8 bytes, None for null."""
    return texts.cast(pa.large_binary() if pa.types.is_large_string(texts.type) else pa.binary()).to_pylist()


def append_columns(
    df: DataFrame,
    text: str,
    fields: str,
    types: list[pa.DataType],
    make: Callable[[], Callable[[pa.Array], list]],
) -> DataFrame:
    """Add columns computed from the text column, keeping all others.

    ``make`` runs once in each task and returns a function from an array of
    texts to one list (or Arrow array) per new column. ``fields`` gives the
    new columns as a DDL string.
    """
    index = df.columns.index(text)
    schema = StructType([*df.schema.fields, *StructType.fromDDL(fields).fields])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            for part in slices(batch.rename_columns([str(i) for i in range(batch.num_columns)]), str(index)):
                new = [
                    x if isinstance(x, pa.Array) else pa.array(x, t)
                    for x, t in zip(compute(part.column(index)), types, strict=True)
                ]
                yield pa.RecordBatch.from_arrays([*part.columns, *new], names=names)

    return df.mapInArrow(run, schema)


def read_documents(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


_STORED: ContextVar[list[str] | None] = ContextVar("stored", default=None)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result to the shared work folder and read it back.

    Cuts the lineage: later steps read finished files, which outlive any
    executor, instead of computing the rows again.
    """
    path = work_dir(df.sparkSession, name)
    if (paths := _STORED.get()) is not None:
        paths.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def settled(spark: SparkSession, name: str, make: Callable[[], DataFrame]) -> DataFrame:
    """Store what ``make`` returns and remove the tables that it stored on the way.

    Shuffle files also go as soon as the table that needed them is written, so
    a job of many steps takes no more disk than its largest one.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, paths = spark.conf.get(setting), []
    token = _STORED.set(paths)
    spark.conf.set(setting, "true")
    try:
        rows = make()
        path = work_dir(spark, name)
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)
    finally:
        spark.conf.set(setting, before)
        _STORED.reset(token)
        for made in paths:
            folder = spark._jvm.org.apache.hadoop.fs.Path(made)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def numbered(docs: DataFrame, doc_id: str) -> tuple[DataFrame, str]:
    """The documents, and a column that gives each row a number of its own.

    That is ``doc_id`` if all ids are whole numbers and differ. Else rows are
    numbered in the order of their ids, null last, and stored with the numbers."""
    if isinstance(docs.schema[doc_id].dataType, IntegralType):
        ids = docs.select(F.col(doc_id).alias("id"))
        if ids.groupBy("id").count().where("id IS NULL OR count > 1").isEmpty():
            return docs, doc_id
    ordered = docs.orderBy(F.asc_nulls_last(doc_id)).withColumn("_row", F.monotonically_increasing_id())
    return stored(ordered, "documents"), "_row"


def without_rows(docs: DataFrame, dropped: DataFrame, number: str) -> DataFrame:
    """The documents whose ``number`` is not in ``dropped``. Only a long list moves the documents to other tasks."""
    return docs.join(sized(dropped, DROPPED_ROWS), number, "left_anti")
