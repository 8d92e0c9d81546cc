"""Translates titles and bodies line by line, with a user-supplied model or phrase table."""

import functools
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    get,
    isnotnull,
    least,
    lit,
    min_by,
    posexplode,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from newsloom.functions.dates import THAI_MONTHS, THAI_MONTHS_SHORT
from newsloom.functions.money import BAHT, MILLION
from newsloom.functions.text import digest, has_content, strip
from newsloom.operators.joins import LookupTable, join_aggregate
from newsloom.operators.language.segment import Segmenter
from newsloom.runtime import broadcast_model

# A model takes a batch of lines and returns their translations.
TranslationModel = Callable[[Sequence[str]], Sequence[str]]
# A translator maps (line_key, line) rows to (line_key, translation) rows.
Translator = Callable[[DataFrame], DataFrame]

PHRASE_TABLE_SCHEMA = "phrase string, translation string"

_ENGLISH_MONTHS = (
    "January February March April May June July August September October November December"
).split()

# English translations of the Thai terms used in dates and amounts.
FINANCE_TERMS = {
    **dict(zip(THAI_MONTHS + THAI_MONTHS_SHORT, _ENGLISH_MONTHS * 2)),
    MILLION: "million",
    BAHT: "baht",
}


def build_finance_phrase_table(spark: SparkSession) -> DataFrame:
    """Return `FINANCE_TERMS` as a phrase table."""
    columns = {"phrase": [*FINANCE_TERMS], "translation": [*FINANCE_TERMS.values()]}
    return spark.createDataFrame(pa.table(columns))


def make_model_translator(load_model: Callable[[], TranslationModel]) -> Translator:
    """Create a translator that loads its model once per Python worker. Only the loader is broadcast."""

    def translator(lines: DataFrame) -> DataFrame:
        model_broadcast = broadcast_model(lines.sparkSession, _LazyModel(load_model))

        @arrow_udf("string")
        def translate(batch: pa.Array) -> pa.Array:
            return pa.array(model_broadcast.value.model(batch.to_pylist()), pa.string())

        return lines.select("line_key", translate("line").alias("translation"))

    return translator


class _LazyModel:
    def __init__(self, load_model: Callable[[], TranslationModel]) -> None:
        self._load_model = load_model

    @functools.cached_property
    def model(self) -> TranslationModel:
        return self._load_model()


def make_phrase_translator(phrases: DataFrame) -> Translator:
    """Create a translator that replaces phrases using leftmost-longest matching.

    `phrases` follows `PHRASE_TABLE_SCHEMA` and can be any size. Unmatched text is preserved and
    separated from replacements by spaces. If a phrase has several translations, the first in sort
    order is used.
    """
    cleaned = phrases.select(strip("phrase").alias("term"), "translation").dropna()
    lookup = LookupTable(
        cleaned.filter(col("term") != "")
        .groupBy("term")
        .agg(F.min("translation").alias("target"))
    )

    def render_token(current: Column, index: Column) -> Column:
        previous = get("pieces", index - 1)
        both_nonblank = has_content(previous["token"]) & has_content(current["token"])
        needs_space = both_nonblank & isnotnull(
            coalesce(previous["target"], current["target"])
        )
        return concat_ws(
            "", when(needs_space, " "), coalesce(current["target"], current["token"])
        )

    def translator(lines: DataFrame) -> DataFrame:
        tokens = Segmenter(lookup.table).token_rows(lines, ["line_key"], "line")
        sorted_tokens = sort_array(
            collect_list(struct("pos", "token", "target"))
        ).alias("pieces")
        translation = array_join(transform("pieces", render_token), "").alias(
            "translation"
        )
        joined = lookup.attach(tokens, "token", "left", term="token")
        return (
            joined.groupBy("line_key")
            .agg(sorted_tokens)
            .select("line_key", translation)
        )

    return translator


def translate_articles(articles: DataFrame, translator: Translator) -> DataFrame:
    """Return each article's article_id, url, translated title and body, and untranslated_share.

    untranslated_share is the fraction of Thai characters remaining, or 0 if there were none.
    Inference is expensive and news text is repetitive, so lines are deduplicated before
    translation. Line breaks, blank lines and nulls are preserved.
    """

    def count_thai_chars(text_col: str) -> Column:
        return regexp_count(text_col, lit(r"\p{IsThai}"))

    # Line 0 is the title, so an article without a body keeps its row.
    title_and_body = concat(array("title"), coalesce(split("body", "\n"), array()))
    lines = articles.select(
        "article_id", "url", posexplode(title_and_body).alias("line_no", "line")
    ).withColumn("line_key", digest("line"))
    nonblank_lines = lines.filter(has_content("line")).select("line_key", "line")
    translations = translator(nonblank_lines.distinct())
    line_metadata = lines.withColumns(
        {
            "n_thai": count_thai_chars("line"),
            "line": when(~has_content("line"), col("line")),
        }
    )
    text = coalesce("translation", "line").alias("text")
    body = sort_array(collect_list(when(col("line_no") > 0, struct("line_no", text))))
    untranslated_share = try_divide(
        F.sum(count_thai_chars("translation")), F.sum("n_thai")
    )
    return (
        join_aggregate(line_metadata, translations.hint("merge"), ["line_key"], "left")
        .groupBy("article_id", "url")
        .agg(
            min_by(text, "line_no").alias("title"),
            when(size(body) > 0, array_join(body["text"], "\n")).alias("body"),
            least(coalesce(untranslated_share, lit(0.0)), lit(1.0)).alias(
                "untranslated_share"
            ),
        )
    )
