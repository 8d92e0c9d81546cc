"""Annotates the `body` column of articles with tokens, part-of-speech (POS) tags and entities."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    concat,
    explode,
    inline,
    length,
    lit,
    posexplode,
    struct,
    transform,
    zip_with,
)

from newsloom.functions.spans import entity_names, runs, with_texts
from newsloom.functions.tokens import normalize, token_texts
from newsloom.operators.language.segment import Segmenter
from newsloom.operators.language.tagging import Taggers
from newsloom.schemas import ENTITY_KINDS, TASKS


@dataclass(frozen=True)
class Annotator:
    """Segments each body once and runs all taggers over its tokens, keeping one row per article."""

    segmenter: Segmenter
    taggers: Taggers

    @property
    def kinds(self) -> list[str]:
        """The entity kinds that have a tagger."""
        return [task for task in self.taggers.tasks if task in ENTITY_KINDS]

    def tag(self, articles: DataFrame) -> DataFrame:
        """Add tokens and tagger predictions. Both are null for a blank body."""
        return self.taggers.tag(self.segmenter.segment(articles))

    def entities(self, kind: str) -> Column:
        """Return the start_pos, end_pos and text of each entity of `kind` in a tagged row."""
        return with_texts(self.taggers.spans(kind), col("tokens"))

    def names(self, kind: str) -> Column:
        """Return a tagged row's entity names for `kind`, in order and including duplicates."""
        return entity_names(self.entities(kind))

    def entity_lists(self) -> list[Column]:
        """Return the ner_<kind> columns, each listing a tagged row's entity texts in order."""
        return [self.entities(kind)["text"].alias(f"ner_{kind}") for kind in self.kinds]

    def annotate(self, articles: DataFrame) -> DataFrame:
        """Add tokenized, pos_tags and the entity lists. Rows with a blank body get nulls."""
        return self.tag(articles).select(*articles.columns, *self._annotations)

    def outline(self, articles: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Return `key_cols`, n_chars, tokenized, pos_tags as strings, and all entity spans."""

        def entities_with_kind(kind: str) -> Column:
            return transform(
                self.entities(kind),
                lambda entity: struct(
                    lit(kind).alias("kind"),
                    *[
                        entity[field].alias(field)
                        for field in ("start_pos", "end_pos", "text")
                    ],
                ),
            )

        return self.tag(articles).select(
            *key_cols,
            coalesce(length("body"), lit(0)).alias("n_chars"),
            col("tokens").alias("tokenized"),
            self.taggers.labels("pos").alias("pos_tags"),
            concat(*map(entities_with_kind, sorted(self.kinds))).alias("entities"),
        )

    def token_rows(self, articles: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Return one row per token: `key_cols`, pos, token, norm and tag (the POS tag)."""
        pairs = arrays_zip("tokens", self.taggers.label_nos("pos").alias("label_no"))
        return (
            self.tag(articles)
            .select(*key_cols, posexplode(pairs).alias("pos", "pair"))
            .select(
                *key_cols,
                "pos",
                *self._pos_tag(col("pair.tokens"), col("pair.label_no")),
            )
        )

    def entity_rows(self, articles: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Return one row per entity: `key_cols`, kind, start_pos, end_pos, text."""
        return _explode_entities(
            self.tag(articles), key_cols, {k: self.entities(k) for k in self.kinds}
        )

    def name_rows(
        self, articles: DataFrame, key_cols: Sequence[str], distinct: bool = False
    ) -> DataFrame:
        """Return `key_cols`, kind and name per mention, deduplicated per article if `distinct`."""
        names = {kind: self.names(kind) for kind in self.kinds}
        if distinct:
            names = {kind: array_distinct(mentions) for kind, mentions in names.items()}
        by_kind = _unpivot_by_kind(self.tag(articles), key_cols, names)
        return by_kind.select(*key_cols, "kind", explode("found").alias("name"))

    @cached_property
    def _annotations(self) -> list[Column]:
        pos_tags = zip_with(
            "tokens",
            self.taggers.label_nos("pos"),
            lambda token, label_no: struct(*self._pos_tag(token, label_no)),
        )
        tokenized = col("tokens").alias("tokenized")
        return [tokenized, pos_tags.alias("pos_tags"), *self.entity_lists()]

    def _pos_tag(self, token: Column, label_no: Column) -> list[Column]:
        tag = self.taggers.label_name("pos", label_no)
        return [token.alias("token"), normalize(token).alias("norm"), tag.alias("tag")]


def unpack_labels(labelled_docs: DataFrame) -> DataFrame:
    """Unpack annotated tokens into plain-text `tokens`, gold_<task> labels and unit_starts."""
    gold = {f"gold_{task}": col(f"tokens.{task}_tag") for task in TASKS}
    return labelled_docs.withColumns(
        {
            **gold,
            "unit_starts": col("tokens.unit_start"),
            "tokens": token_texts("tokens.token"),
        }
    )


def extract_gold_entities(
    docs: DataFrame, kinds: Sequence[str] = ENTITY_KINDS
) -> DataFrame:
    """Extract gold entities from `unpack_labels` output: doc_id, kind, start_pos, end_pos, text."""
    entities = {
        kind: with_texts(runs(col(f"gold_{kind}")), col("tokens")) for kind in kinds
    }
    return _explode_entities(docs, ["doc_id"], entities)


def _unpivot_by_kind(
    docs: DataFrame, key_cols: Sequence[str], arrays: Mapping[str, Column]
) -> DataFrame:
    structs = [
        struct(lit(kind).alias("kind"), a.alias("found")) for kind, a in arrays.items()
    ]
    return docs.select(*key_cols, inline(array(*structs)))


def _explode_entities(
    docs: DataFrame, key_cols: Sequence[str], entities: Mapping[str, Column]
) -> DataFrame:
    return _unpivot_by_kind(docs, key_cols, entities).select(
        *key_cols, "kind", inline("found")
    )
