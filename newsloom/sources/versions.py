"""Atomic commits across multiple outputs: readers see either all of a version or none of it.

A job writes each output version to a new directory, `<output>/version=<id>/run_date=<day>`, and
never modifies existing ones. A manifest maps each output and day to its current directory. The job
commits by renaming a new manifest into `manifests/`, where the highest-numbered one is current.
A failure during any write therefore leaves the published state unchanged, and readers keep a
consistent snapshot while new versions are published.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import json
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from newsloom.runtime import create_empty_df
from newsloom.schemas import RECORD_SCHEMA
from newsloom.sources.files import Folder, generate_unique_name

# Manifest key for outputs that are not partitioned by date.
_UNPARTITIONED = "all"
# Partition value that Spark uses for rows with a null run date.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class ConcurrentUpdateError(RuntimeError):
    """Raised when another job has committed a change to an output that a draft depends on."""


@dataclasses.dataclass(frozen=True)
class Output:
    """An output table in the subdirectory `name`, with an added run_date column if `is_dated`."""

    name: str
    columns: str
    file_format: str = "parquet"
    is_dated: bool = True

    @classmethod
    def like(cls, name: str, rows: DataFrame, file_format: str = "parquet") -> Output:
        """Create a date-partitioned output with the schema of `rows`."""
        return cls(
            name, ", ".join(map(" ".join, rows.drop("run_date").dtypes)), file_format
        )

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns + ", run_date date" * self.is_dated)


# Daily JSON Lines files written by the collection stage and read by annotation. doc_no identifies
# a record within its day; for the same URL, a higher doc_no means a later record.
SNAPSHOTS = Output(
    "snapshots",
    f"doc_no bigint, layout string, site string, url string, {RECORD_SCHEMA}",
    "json",
)


@dataclasses.dataclass(frozen=True)
class Manifest:
    """The point-in-time state of all outputs under `path`. `number` is 0 until the first commit.

    `outputs` maps each output and day to its version, or to None if the day has no rows.
    """

    spark: SparkSession
    path: str
    number: int = 0
    outputs: Mapping[str, Mapping[str, str | None]] = dataclasses.field(
        default_factory=dict
    )
    properties: Mapping[str, Any] = dataclasses.field(default_factory=dict)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, number: int | None = None
    ) -> Manifest:
        """Load the manifest with the given `number`, or the latest one by default."""
        folder = Folder(spark, f"{path}/manifests")
        name = folder.last("[0-9]*.json") if number is None else _file_name(number)
        payload = json.loads(folder.read_text(name)) if name else {}
        return cls(spark, str(path), **payload)

    def versions(self, output: Output) -> dict[dt.date, str | None]:
        entries = self.outputs.get(output.name, {})
        return {
            dt.date.fromisoformat(day): entries[day]
            for day in sorted(entries)
            if day != _NULL_PARTITION
        }

    def days(self, output: Output) -> list[dt.date]:
        """List the published run dates of `output`, including those with no rows."""
        return list(self.versions(output))

    def folders(
        self, output: Output, days: Iterable[dt.date] | None = None
    ) -> list[str]:
        """List the data directories for `days` (all by default), ordered by date, nulls last."""
        root = f"{self.path}/{output.name}"
        versions = self.outputs.get(output.name, {})
        if not output.is_dated:
            parts = sorted(versions.items())
            return [f"{root}/version={version}" for _, version in parts if version]
        selected_days = filter(
            versions.get, sorted(versions if days is None else set(map(str, days)))
        )
        return [
            f"{root}/version={versions[day]}/run_date={day}" for day in selected_days
        ]

    def read(self, output: Output, days: Iterable[dt.date] | None = None) -> DataFrame:
        """Read the rows for `days` (all by default) without listing or opening other partitions."""
        if not (folders := self.folders(output, days)):
            return create_empty_df(self.spark, output.schema)
        root = f"{self.path}/{output.name}"
        df = self.spark.read.load(
            folders, output.file_format, output.schema, basePath=root
        )
        return df.drop("version")

    def unused_folders(self) -> list[str]:
        """List version directories that are superseded, uncommitted or still being written."""
        return [
            f"{self.path}/{name}/version={version}"
            for name, versions in self.outputs.items()
            for version in Folder(self.spark, f"{self.path}/{name}").partition_values(
                "version"
            )
            if version not in versions.values()
        ]


class Draft:
    """A job's staged changes to the `base` manifest, invisible to readers until `commit`."""

    def __init__(self, base: Manifest) -> None:
        self.base = base
        self.version = generate_unique_name()
        self.properties: dict[str, Any] = {}
        self._changes: dict[str, dict[str, str | None]] = {}

    def write_days(
        self,
        output: Output,
        rows: DataFrame,
        days: Iterable[dt.date] | None = None,
        regroup: bool = True,
        file_no: Column | None = None,
        options: Mapping[str, str] | None = None,
    ) -> None:
        """Overwrite the run_date partitions in `rows`, and clear any of `days` that have no rows.

        `regroup` first rebalances by run date to limit the file count, splitting large days across
        tasks. Disable it if the rows are already clustered by day. With `file_no`, each task writes
        a separate file per file number. `options` are passed to the file format's writer.
        """
        folder = self._folder(output)
        rows = rows.select(*output.schema.names)
        df = rows.hint("rebalance", "run_date") if regroup else rows
        partition_cols = ["run_date"]
        if file_no is not None:
            df = df.withColumn("file_no", file_no)
            partition_cols = [*partition_cols, "file_no"]
        df.write.save(
            folder, output.file_format, partitionBy=partition_cols, **(options or {})
        )
        written_days = Folder(self.base.spark, folder).partition_values("run_date")
        self._changes[output.name] = dict.fromkeys(map(str, days or ()))
        self.claim(output, written_days)

    def replace(self, output: Output) -> str:
        """Stage a full overwrite of an undated output and return the directory to write to."""
        self.claim(output, [_UNPARTITIONED])
        return self._folder(output)

    def append(self, output: Output) -> str:
        """Stage a new part for a queue-style output and return the directory to write to."""
        self.claim(output, [_part_name(self.base.number + 1)])
        return self._folder(output)

    def drop_oldest(self, output: Output) -> None:
        """Dequeue the oldest part of a queue-style output."""
        parts = self.base.outputs[output.name]
        self._changes.setdefault(output.name, {})[min(filter(parts.get, parts))] = None

    def claim(self, output: Output, days: Iterable[dt.date | str]) -> None:
        """Point the `days` partitions of `output` at this draft's version."""
        self._changes.setdefault(output.name, {}).update(
            {str(day): self.version for day in days}
        )

    def preview(self) -> Manifest:
        """Return the base manifest plus staged changes, so a job can read its own writes."""
        return self._applied_to(self.base)

    def commit(self, *dependencies: Output) -> Manifest:
        """Commit all changes atomically on top of the latest manifest.

        Raises `ConcurrentUpdateError` if any of `dependencies` changed since the base manifest.
        """
        folder = Folder(self.base.spark, f"{self.base.path}/manifests")
        while True:
            latest = Manifest.load(self.base.spark, self.base.path)
            for output in dependencies:
                if latest.outputs.get(output.name) != self.base.outputs.get(
                    output.name
                ):
                    raise ConcurrentUpdateError(
                        f"{output.name} has changed; run the job again"
                    )
            updated = self._applied_to(latest)
            payload = {
                "number": updated.number,
                "outputs": updated.outputs,
                "properties": updated.properties,
            }
            if folder.create(
                _file_name(updated.number),
                json.dumps(payload, indent=1, sort_keys=True),
            ):
                return updated

    def _applied_to(self, manifest: Manifest) -> Manifest:
        outputs = dict(manifest.outputs)
        for name, versions in list(self._changes.items()):
            outputs[name] = {**outputs.get(name, {}), **versions}
        properties = {**manifest.properties, **self.properties}
        return Manifest(
            manifest.spark, manifest.path, manifest.number + 1, outputs, properties
        )

    def _folder(self, output: Output) -> str:
        return f"{self.base.path}/{output.name}/version={self.version}"


def publish_days(
    path: str,
    output: Output,
    rows: DataFrame,
    days: Iterable[dt.date] | None = None,
    regroup: bool = True,
) -> Manifest:
    """Write a single output under `path` with `Draft.write_days` and commit it."""
    draft = Draft(Manifest.load(rows.sparkSession, path))
    draft.write_days(output, rows, days, regroup)
    return draft.commit()


def _part_name(number: int) -> str:
    return f"{number:010d}"


def _file_name(number: int) -> str:
    return f"{_part_name(number)}.json"
