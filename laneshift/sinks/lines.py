"""A Spark data source that writes lines of text through one connection per task.

Register :class:`LineFiles` and write a DataFrame with one text column::

    spark.dataSource.register(LineFiles)
    lines.write.format("line_files").mode("append").save("/data/out")

Each task opens one file in a hidden folder, writes its rows and closes it. The
files move to their place when all tasks have ended, so a failed task or write
leaves no visible lines, and a repeated task adds none twice.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Row
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage
from pyspark.sql.types import StructType

# The writer runs on executors; ship it by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class LinesWritten(WriterCommitMessage):
    name: str


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path.replace("file:/", "/", 1) if path.startswith("file:/") else path)


class LineWriter(DataSourceWriter):
    def __init__(self, path: str):
        self.path = path.rstrip("/")
        # Readers skip folders whose names begin with an underscore.
        self.staged = f"{self.path}/_writing-{uuid.uuid4().hex}"
        store, folder = _open(self.staged)
        store.create_dir(folder)

    def write(self, iterator: Iterator[Row]) -> LinesWritten:
        store, folder = _open(self.staged)
        name = f"{uuid.uuid4().hex}.txt"
        with store.open_output_stream(f"{folder}/{name}") as connection:
            for row in iterator:
                connection.write(f"{row[0]}\n".encode())
        return LinesWritten(name)

    def commit(self, messages: list[LinesWritten | None]) -> None:
        store, folder = _open(self.staged)
        for message in messages:
            if message:
                store.move(f"{folder}/{message.name}", f"{_open(self.path)[1]}/{message.name}")
        store.delete_dir(folder)

    def abort(self, messages: list[LinesWritten | None]) -> None:
        store, folder = _open(self.staged)
        store.delete_dir(folder)


class LineFiles(DataSource):
    @classmethod
    def name(cls) -> str:
        return "line_files"

    def writer(self, schema: StructType, overwrite: bool) -> LineWriter:
        if overwrite:
            raise ValueError("lines can only be added: use mode('append')")
        return LineWriter(self.options["path"])
