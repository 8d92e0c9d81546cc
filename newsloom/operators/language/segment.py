"""Lossless, lexicon-based word segmentation for text written without spaces.

Terms are matched left to right, longest first, but never start or end between two ASCII letters or
digits. The remaining text is split into runs of letters, numbers such as 3.5, and single other
characters. The whole algorithm is one regular expression, so segmentation stays in the JVM.
"""

import itertools
import os
import re
from collections.abc import Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    arrays_zip,
    col,
    collect_set,
    concat,
    concat_ws,
    contains,
    count,
    count_distinct,
    explode,
    expr,
    format_string,
    inline,
    left,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from newsloom.functions.arrays import array_literal, bind, with_pushdown_barrier
from newsloom.functions.text import digest, has_content
from newsloom.operators.joins import join_aggregate
from newsloom.runtime import (
    run_concurrently,
    collect_within_byte_limit,
    collect_within_row_limit,
)

MAX_COMPILED_TERMS = 250_000

# Terms of any length are compiled, but those longer than this are size-checked before collection.
_SHORT_TERM_CHARS = 200
_MAX_LONG_TERM_BYTES = 32 * 2**20
# Python and Java both recurse once per branching node on a term's path through the trie.
_MAX_BRANCH_DEPTH = 200

_NEVER_MATCH = "(?!)"
_ASCII_WORD = "[A-Za-z0-9]"
_LETTER = r"[\p{L}\p{M}]"
_BRANCHES_PER_RANGE = 8

# Placeholders: TERM matches any term; NUMERIC_TERM at least those starting with a digit or a dot.
_TOKEN = (
    r"(?s)\s"
    # Consume letters until a term starts or the letters end.
    f"|{_LETTER}*?(?:(?=(TERM))|(?!{_LETTER}))"
    # Any consumed letters form the token. Otherwise, match the term, a number or one character.
    r"(?:(?!\G)|(\1)|\p{Nd}(?:(?!NUMERIC_TERM)\.?(?!NUMERIC_TERM)\p{Nd})*+|.)"
)
_WHOLE_TOKEN, _TOKEN_IF_TERM = 0, 2
_TOKEN_PARTS = re.split("(NUMERIC_TERM|TERM)", _TOKEN)


class Segmenter:
    """Segments text using the `term` column of a lexicon.

    A lexicon of up to `max_terms` terms is compiled into a trie regex, which avoids a shuffle.
    A larger one stays distributed: a join finds the terms that occur in each text, and the text
    is split by a per-row regex built from only those terms.
    """

    def __init__(self, terms: DataFrame, max_terms: int = MAX_COMPILED_TERMS) -> None:
        self._terms = terms.select("term")
        self._patterns = None
        collected_terms = _collect_terms(self._terms, max_terms)
        if collected_terms is not None and (
            compiled := _compile_patterns(collected_terms)
        ):
            # Use a subquery instead of a literal to keep the lexicon out of printed query plans.
            self._patterns = terms.sparkSession.createDataFrame(
                pa.Table.from_pylist([compiled])
            )

    def may_contain_term(self, text_col: str) -> Column:
        """Check if `text_col` may contain a term. Always true if the lexicon is too large to compile."""
        if self._patterns is None:
            return lit(True)
        return regexp_like(text_col, self._patterns.select("any_term").scalar())

    def segment(
        self,
        docs: DataFrame,
        text_col: str = "body",
        output: str = "tokens",
        split_blank: bool = False,
    ) -> DataFrame:
        """Tokenize `text_col` into `output`. Blank text yields null unless `split_blank` is set."""
        return self._find_all(docs, text_col, {output: _WHOLE_TOKEN}, split_blank)

    def segment_with_terms(
        self,
        docs: DataFrame,
        text_col: str,
        output: str,
        terms: str,
        split_blank: bool = False,
    ) -> DataFrame:
        """Add the tokens as `output`, and a parallel array `terms` with "" for non-term tokens."""
        groups = {output: _WHOLE_TOKEN, terms: _TOKEN_IF_TERM}
        return self._find_all(docs, text_col, groups, split_blank)

    def token_rows(
        self, docs: DataFrame, key_cols: Sequence[str], text_col: str = "body"
    ) -> DataFrame:
        """Return one row per token of `text_col`: `key_cols`, pos, token."""
        tokens = posexplode(with_pushdown_barrier("tokens")).alias("pos", "token")
        return self.segment(docs, text_col).select(*key_cols, tokens)

    def flagged_token_rows(self, docs: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Return `token_rows` for the body, with an in_lexicon flag for tokens matched as terms."""
        return (
            self.segment_with_terms(docs, "body", "token", "term")
            .select(
                *key_cols, posexplode(arrays_zip("token", "term")).alias("pos", "match")
            )
            .select(
                *key_cols,
                "pos",
                "match.token",
                (col("match.term") != "").alias("in_lexicon"),
            )
        )

    def _find_all(
        self,
        docs: DataFrame,
        text_col: str,
        groups: Mapping[str, int],
        split_blank: bool,
    ) -> DataFrame:
        if self._patterns is None:
            df, pattern = self._with_own_pattern(docs, text_col), col("own_pattern")
        else:
            df, pattern = docs, self._patterns.select("next_token").scalar()
        text = (
            col(text_col) if split_blank else when(has_content(text_col), col(text_col))
        )
        match_cols = [
            regexp_extract_all(text, pattern, group).alias(name)
            for name, group in groups.items()
        ]
        return df.select(*docs.columns, *match_cols)

    def _with_own_pattern(self, docs: DataFrame, text_col: str) -> DataFrame:
        keyed = docs.withColumn("text_key", digest(text_col))
        candidates = _find_candidate_terms(
            keyed.select("text_key", col(text_col).alias("text")), self._terms
        )
        matched = F.filter("likely_terms", lambda term: contains(text_col, term))
        escaped = transform(
            matched, lambda t: regexp_replace(t, r"[\p{ASCII}&&\W]", r"\\$0")
        )
        alternation = format_string(
            "(?:%s)", concat_ws("|", escaped, lit(_NEVER_MATCH))
        )
        boundary = lit(f"(?!(?={_ASCII_WORD})(?<={_ASCII_WORD}))")

        def build_pattern(term: Column) -> Column:
            return concat(
                *[term if "TERM" in part else lit(part) for part in _TOKEN_PARTS]
            )

        joined = join_aggregate(keyed, candidates, ["text_key"], "left")
        return joined.withColumn(
            "own_pattern", bind(concat(boundary, alternation, boundary), build_pattern)
        )


def _find_candidate_terms(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Return the terms whose prefix occurs in the text, per text_key and sorted longest first.

    The join key is the term's longest prefix of 1, 2, 4, 8, ... characters, which covers at least
    half of the term. Only substrings of these few lengths have to be looked up.
    """
    prefix_length = expr("shiftleft(1, length(bin(length(term))) - 1)")
    lengths = [length for (length,) in terms.select(prefix_length).distinct().collect()]
    substrings = regexp_extract_all(
        "text", format_string("(?s)(?=(.{%d}))", "length"), 1
    )
    longest_first = sort_array(collect_set(struct(F.length("term"), "term")), asc=False)
    return (
        texts.distinct()
        .withColumn("length", explode(array_literal(lengths, "int")))
        .select("text_key", explode(array_distinct(substrings)).alias("head"))
        .join(
            terms.withColumn("head", left("term", prefix_length)).hint("merge"), "head"
        )
        .groupBy("text_key")
        .agg(longest_first["term"].alias("likely_terms"))
    )


def _collect_terms(terms: DataFrame, max_terms: int) -> list[str] | None:
    """Collect all terms to the driver, or return None if they exceed the row or byte limit."""
    is_short = F.length("term") <= _SHORT_TERM_CHARS
    short_terms = collect_within_row_limit(
        terms.select(when(is_short, col("term"))), max_terms
    )
    if short_terms is None or not short_terms[0].null_count:
        return None if short_terms is None else short_terms[0].to_pylist()
    long_terms = collect_within_byte_limit(
        terms.filter(~is_short), _MAX_LONG_TERM_BYTES
    )
    return (
        None
        if long_terms is None
        else short_terms[0].drop_null().to_pylist() + long_terms[0].to_pylist()
    )


def _compile_patterns(terms: Sequence[str]) -> dict[str, str] | None:
    """Build the next_token and any_term Java regexes, or return None if they nest too deeply."""
    sorted_terms = sorted(set(terms))
    numeric = [term for term in sorted_terms if term[0] == "." or term[0].isdecimal()]
    try:
        patterns = {
            "TERM": _build_term_pattern(sorted_terms),
            "NUMERIC_TERM": _build_term_pattern(numeric),
        }
    except RecursionError:
        return None
    next_token = "".join(patterns.get(part, part) for part in _TOKEN_PARTS)
    return {"next_token": next_token, "any_term": patterns["TERM"]}


def _is_ascii_word(char: str) -> bool:
    return char.isascii() and char.isalnum()


def _build_term_pattern(sorted_terms: Sequence[str]) -> str:
    latin = [term for term in sorted_terms if _is_ascii_word(term[0])]
    other = [term for term in sorted_terms if not _is_ascii_word(term[0])]
    at_word_start = f"(?={_ASCII_WORD})(?<!{_ASCII_WORD})"
    return f"{at_word_start}{_build_trie_pattern(latin, 0)}|{_build_trie_pattern(other, 0)}"


def _build_trie_pattern(
    sorted_terms: Sequence[str], offset: int, branch_depth: int = 0
) -> str:
    """Build a longest-match regex for `sorted_terms`, skipping `offset` already matched characters."""
    if not sorted_terms:
        return _NEVER_MATCH
    if branch_depth > _MAX_BRANCH_DEPTH:
        raise RecursionError(
            f"more than {_MAX_BRANCH_DEPTH} terms branch off {sorted_terms[0]!r}"
        )
    prefix = os.path.commonprefix([sorted_terms[0], sorted_terms[-1]])
    term_end = f"(?!{_ASCII_WORD})" if prefix and _is_ascii_word(prefix[-1]) else ""
    if len(sorted_terms) == 1:
        return re.escape(prefix[offset:]) + term_end

    is_term = sorted_terms[0] == prefix
    children = itertools.groupby(sorted_terms[is_term:], lambda term: term[len(prefix)])
    branches = {
        re.escape(char): _build_trie_pattern(list(group), len(prefix), branch_depth + 1)
        for char, group in children
    }
    alternatives = list(branches.values())
    if len(alternatives) > 2 * _BRANCHES_PER_RANGE:
        # Java tries alternatives in order; a character-range lookahead skips several at once.
        alternatives = [
            f"(?=[{chars[0]}-{chars[-1]}])(?:{'|'.join(map(branches.get, chars))})"
            for chars in itertools.batched(branches, _BRANCHES_PER_RANGE)
        ]
    return f"{re.escape(prefix[offset:])}(?:{'|'.join(alternatives + [term_end] * is_term)})"


def find_changed_segmentations(
    records: DataFrame, old_terms: DataFrame, added_terms: DataFrame
) -> DataFrame:
    """Return the articles whose segmentation changes with `added_terms`, and their new tokens.

    Only articles that contain an added term can change, so only those are segmented.
    """
    lexicons = (old_terms, added_terms, old_terms.unionByName(added_terms))
    old, added, new = run_concurrently(
        records.sparkSession, *[partial(Segmenter, t) for t in lexicons]
    )
    affected = records.withColumn(
        "body", when(added.may_contain_term("body"), col("body"))
    )
    segmented = new.segment(
        old.segment(affected, output="old_tokens"), output="new_tokens"
    )
    tokens_equal = zip_with(
        "old_tokens", "new_tokens", lambda before, after: before.eqNullSafe(after)
    )
    change = struct(
        size("old_tokens").alias("n_old"),
        size("new_tokens").alias("n_new"),
        (array_position(tokens_equal, False) - 1).cast("int").alias("first_diff_pos"),
        "new_tokens",
    )
    # Drop unchanged rows with a generator: a filter would be pushed down and repeat segmentation.
    changes = when(col("old_tokens") != col("new_tokens"), array(change))
    return segmented.select("article_id", inline(changes))


def find_lexicon_candidates(
    articles: DataFrame, terms: DataFrame, segmenter: Segmenter, min_articles: int = 2
) -> DataFrame:
    """Find words of two or more characters that recur in `articles` but are not in the lexicon."""
    tokens = segmenter.token_rows(articles, ["article_id", "site", "run_date"])
    words = tokens.filter(col("token").rlike(r"(?s)^\p{L}."))
    return (
        join_aggregate(
            words, terms.select(col("term").alias("token")), ["token"], "left_anti"
        )
        .groupBy("token", "site")
        .agg(
            count_distinct("article_id").alias("n_articles"),
            count("*").alias("n_uses"),
            F.min("run_date").alias("run_date"),
        )
        .groupBy("token")
        .agg(
            F.sum("n_articles").alias("n_articles"),
            count("*").alias("n_sites"),
            F.sum("n_uses").alias("n_uses"),
            F.min("run_date").alias("first_run_date"),
        )
        .filter(col("n_articles") >= min_articles)
    )
