"""Read the lexicon used for word segmentation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length

from newsloom.functions.dates import to_local_date
from newsloom.functions.text import strip
from newsloom.sources.files import require_path


def parse_terms(lines: DataFrame) -> DataFrame:
    """Return term and added_on for each stripped, non-blank line, keeping duplicates."""
    return lines.select(strip("line_text").alias("term"), "added_on").filter(
        col("term") != ""
    )


def aggregate_terms(lines: DataFrame) -> DataFrame:
    """Return one row per distinct term: term, n_chars, n_lines and the earliest added_on."""
    return (
        parse_terms(lines)
        .groupBy("term")
        .agg(count("*").alias("n_lines"), F.min("added_on").alias("added_on"))
        .select("term", length("term").alias("n_chars"), "n_lines", "added_on")
    )


def read_word_list(spark: SparkSession, path: str) -> DataFrame:
    """Read text files with one term per line and apply `aggregate_terms`.

    Each line's added_on is the modification date of its file.
    """
    require_path(spark, path, "word list")
    modified_date = to_local_date("_metadata.file_modification_time")
    return aggregate_terms(
        spark.read.text(path).select(
            col("value").alias("line_text"), modified_date.alias("added_on")
        )
    )
