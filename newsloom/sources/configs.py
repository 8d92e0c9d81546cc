"""Parse category config files: JSON objects mapping each site to an ordered list of categories."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    inline,
    lit,
    map_entries,
    posexplode,
    when,
)

from newsloom.functions.arrays import last_entry_per_key

# from_json coerces numbers to strings and ignores trailing text, so validate the structure first.
_SPACE = r"[ \t\r\n]*+"
_STRING = (
    rf'{_SPACE}"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{{XDigit}}{{4}})*+"{_SPACE}'
)
_LIST = rf"{_SPACE}\[(?:{_STRING}(?:,{_STRING})*+|{_SPACE})\]{_SPACE}"
_SITE = f"{_STRING}:{_LIST}"
_CONFIG = rf"^{_SPACE}\{{(?:{_SITE}(?:,{_SITE})*+|{_SPACE})\}}{_SPACE}\z"


def _is_valid() -> Column:
    return coalesce(col("config_json").rlike(_CONFIG), lit(False))


def categories(configs: DataFrame) -> DataFrame:
    """Explode valid configs into one row per list entry: config_id, site, cat_pos, category."""
    sites = map_entries(from_json("config_json", "map<string, array<string>>"))
    return (
        configs.filter(_is_valid())
        .select(
            "config_id", inline(last_entry_per_key(sites)).alias("site", "categories")
        )
        .select(
            "config_id", "site", posexplode("categories").alias("cat_pos", "category")
        )
    )


def find_invalid_configs(configs: DataFrame) -> DataFrame:
    """Return the configs that `categories` skips, with a reason column."""
    reason = when(col("config_json").isNull(), "no content").otherwise(
        "not a JSON object from site to a list of categories"
    )
    return configs.filter(~_is_valid()).withColumn("reason", reason)
