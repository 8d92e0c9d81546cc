"""Base class for Python data sources that read files as byte ranges across tasks.

Files are opened with PyArrow, so paths can be local paths or HDFS, S3, GCS or Azure URIs.
"""

import io
import itertools
import json
import os
from abc import abstractmethod
from collections.abc import Iterable, Iterator, Sequence
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_TASK_BYTES = 2**27

_BUFFER_BYTES = 2**20
_BATCH_CHARS = 2**22


class ByteRange(NamedTuple):
    file_name: str
    start: int
    end: int


def plan_byte_ranges(
    paths: Iterable[str], range_bytes: int, suffix: str = ""
) -> list[ByteRange]:
    """Split the files at `paths` into ordered byte ranges. An empty file gets one range.

    Directories are listed recursively for files ending in `suffix`, skipping hidden files and
    subdirectories (names starting with `_` or `.`).
    """
    sizes = {}
    for path in (str(path).rstrip("/") for path in paths):
        name = path if ":/" in path else os.path.abspath(path)
        file_system, root = _resolve_filesystem(name)
        entry = file_system.get_file_info(root)
        if entry.type == fs.FileType.NotFound:
            raise FileNotFoundError(f"input files not found at {path}")
        if entry.is_file:
            sizes[name] = entry.size
            continue
        for entry in file_system.get_file_info(fs.FileSelector(root, recursive=True)):
            subpath = entry.path.removeprefix(root)
            if (
                entry.is_file
                and subpath.endswith(suffix)
                and "/_" not in subpath
                and "/." not in subpath
            ):
                sizes[name + subpath] = entry.size
    return [
        ByteRange(name, start, min(start + range_bytes, size))
        for name, size in sorted(sizes.items())
        for start in range(0, size or 1, range_bytes)
    ]


class RangeSource(DataSource):
    """Byte-range data source. Subclasses define `schema` and implement `rows` to read a range."""

    @staticmethod
    @abstractmethod
    def rows(file: BinaryIO, byte_range: ByteRange) -> Iterator[dict]:
        """Yield rows for the records that start in the range, even if they extend past its end.

        Missing keys are read as null.
        """

    @classmethod
    def load(cls, spark: SparkSession, ranges: Sequence[ByteRange]) -> DataFrame:
        """Read `ranges` into a DataFrame, packing them into enough tasks to use all cores."""
        spark.dataSource.register(cls)
        offsets = list(
            itertools.accumulate((end - start for _, start, end in ranges), initial=0)
        )
        task_bytes = min(
            offsets[-1] // spark.sparkContext.defaultParallelism + 1, MAX_TASK_BYTES
        )
        by_task = itertools.groupby(
            zip(offsets, ranges), lambda pair: pair[0] // task_bytes
        )
        tasks = [[byte_range for _, byte_range in pairs] for _, pairs in by_task]
        return spark.read.load(format=cls.name(), tasks=json.dumps(tasks or [[]]))

    def reader(self, schema: StructType) -> DataSourceReader:
        return _RangeReader(
            type(self), to_arrow_schema(schema), json.loads(self.options["tasks"])
        )


class _RangeReader(DataSourceReader):
    def __init__(
        self, source: type[RangeSource], schema: pa.Schema, tasks: list
    ) -> None:
        self._source = source
        self._schema = schema
        self._tasks = tasks

    def __getstate__(self) -> dict:
        """Omit the task list when pickling, since each task gets its ranges from its partition."""
        return {**vars(self), "_tasks": None}

    def partitions(self) -> list[InputPartition]:
        return list(map(InputPartition, self._tasks))

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        batch, n_chars = [], 0
        for byte_range in itertools.starmap(ByteRange, partition.value):
            file_system, path = _resolve_filesystem(byte_range.file_name)
            with io.BufferedReader(
                file_system.open_input_file(path), _BUFFER_BYTES
            ) as file:
                for row in self._source.rows(file, byte_range):
                    batch.append(row)
                    n_chars += 1000 + sum(
                        len(x) for x in row.values() if isinstance(x, str)
                    )
                    if n_chars >= _BATCH_CHARS:
                        yield pa.RecordBatch.from_pylist(batch, self._schema)
                        batch, n_chars = [], 0
        if batch:
            yield pa.RecordBatch.from_pylist(batch, self._schema)


def _resolve_filesystem(name: str) -> tuple[fs.FileSystem, str]:
    return (
        (fs.LocalFileSystem(), name)
        if name.startswith("/")
        else fs.FileSystem.from_uri(name)
    )
