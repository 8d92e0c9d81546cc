"""A Bloom filter built from column expressions, used to drop unmatched rows before a shuffle."""

import functools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    floor,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

# Gives a false positive rate of about 0.1%.
BITS_PER_KEY = 24
MAX_FILTER_BYTES = 2**29

_NUM_HASHES = 7
_WORDS_PER_PAGE = 2**10


class BloomFilter:
    """A blocked Bloom filter over `keys`, sized for about `n_keys` rows and capped at `max_bytes`.

    There are no false negatives; exceeding capacity only raises the false positive rate. All bits
    of a key fall in one 64-bit word, so the filter is built with map-side partial aggregation and
    probed with a single lookup in generated code.
    """

    def __init__(
        self, keys: DataFrame, n_keys: int, max_bytes: int = MAX_FILTER_BYTES
    ) -> None:
        n_bytes = min(n_keys * BITS_PER_KEY / 8, max_bytes)
        n_words = max(math.ceil(n_bytes / 8 / _WORDS_PER_PAGE), 1) * _WORDS_PER_PAGE
        # Cast to the build-side types, since equal numbers of different types hash differently.
        key_hash = xxhash64(
            *[col(name).cast(data_type) for name, data_type in keys.dtypes]
        )
        word_idx = pmod(key_hash, lit(n_words))
        mask = _build_bit_mask(xxhash64(key_hash))

        zero_words = keys.sparkSession.range(n_words).withColumn("word", lit(0))
        self._pages = (
            zero_words.union(keys.select(word_idx, mask))
            .groupBy("id")
            .agg(bit_or("word").alias("word"))
            .groupBy(_page_index(col("id")).alias("filter_page"))
            .agg(
                sort_array(collect_list(struct("id", "word")))["word"].alias(
                    "filter_words"
                )
            )
            .alias("bloom")
        )
        word = col("bloom.filter_words")[(word_idx % _WORDS_PER_PAGE).cast("int")]
        is_on_page = col("bloom.filter_page") == _page_index(word_idx)
        self._holds = is_on_page & (word.bitwiseAND(mask) == mask)

    def likely(self, df: DataFrame) -> DataFrame:
        """Return the rows that match a key, plus false positives, without shuffling `df`."""
        return df.join(broadcast(self._pages), self._holds, "left_semi")

    def ruled_out(self, df: DataFrame) -> DataFrame:
        """Return the rows that the filter rejects, the complement of `likely`."""
        return df.join(broadcast(self._pages), self._holds, "left_anti")


def _page_index(word_idx: Column) -> Column:
    return floor(word_idx / _WORDS_PER_PAGE)


def _build_bit_mask(hash_col: Column) -> Column:
    """Build a 64-bit mask, using six-bit groups of `hash_col` as the bit positions to set."""
    positions = [
        shiftright(hash_col, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_NUM_HASHES)
    ]
    bits = [call_function("shiftleft", lit(1).cast("bigint"), pos) for pos in positions]
    return functools.reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
