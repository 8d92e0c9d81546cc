"""Select the latest successful capture for each URL and day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_distinct, length

from newsloom.functions.dates import to_local_date
from newsloom.operators.joins import last_row_per_key

PAGE_KEY = ("url", "run_date")
FETCH_ORDER = ("fetched_at", "capture_id")


def is_successful_capture() -> Column:
    """Return whether a capture has status 200 and non-null HTML. The result is never null."""
    return col("status").eqNullSafe(200) & col("html").isNotNull()


def with_run_date(captures: DataFrame) -> DataFrame:
    return captures.withColumn("run_date", to_local_date("fetched_at"))


def filter_successful_captures(captures: DataFrame) -> DataFrame:
    """Return the successful captures with run_date added."""
    return with_run_date(captures.filter(is_successful_capture()))


def get_latest_daily_captures(successful_captures: DataFrame) -> DataFrame:
    """Return the latest row per url and run_date. Parse pages first to avoid shuffling HTML."""
    return last_row_per_key(successful_captures, PAGE_KEY, FETCH_ORDER)


def get_daily_pages(captures: DataFrame) -> DataFrame:
    """Return the latest successful capture per URL and day, with its HTML and daily fetch count."""
    n_fetches = count_distinct("capture_id").alias("n_fetches")
    fetch_counts = with_run_date(captures).groupBy(*PAGE_KEY).agg(n_fetches)
    return (
        get_latest_daily_captures(
            filter_successful_captures(captures).drop("status")
        ).withColumn("n_chars", length("html"))
        # Both sides are already partitioned by the join key, so this join needs no shuffle.
        .join(fetch_counts.hint("merge"), list(PAGE_KEY))
    )
