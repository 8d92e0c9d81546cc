"""Table I/O. Each input table is a Parquet file or directory named `<table>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from newsloom.runtime import new_work_folder, releasing_shuffles, repartition_if_needed
from newsloom.schemas import INPUT_TABLES
from newsloom.sources.files import generate_unique_name


@dataclass(frozen=True)
class Tables:
    """Reads the input tables in `folder` using their declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(INPUT_TABLES[name]).parquet(self.path(name))

    def read_spread(self, name: str) -> DataFrame:
        """Read a table for expensive per-row work, repartitioning if needed to use all cores."""
        return repartition_if_needed(self.read(name))


def write_and_read(df: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Write `df` to `path`, which must not exist yet, and read it back."""
    df.write.save(path, file_format)
    return df.sparkSession.read.load(path, file_format, df.schema)


def materialize_compressed(df: DataFrame) -> DataFrame:
    """Materialize a large result as compressed files and release its shuffle files immediately."""
    with releasing_shuffles(df.sparkSession):
        return write_and_read(df, new_work_folder(df.sparkSession))


def write_quarantine(df: DataFrame, path: str) -> None:
    """Append a run's unreadable input to the JSON table at `path` as a new `run` partition."""
    df.write.json(f"{path}/run={generate_unique_name()}")
