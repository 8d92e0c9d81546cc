"""Tests for linear and neural taggers on small random models, via broadcast and join paths."""

import dataclasses
import random
from collections import defaultdict

import numpy as np
import pytest

from newsloom.functions.tokens import casing_of_text, normalize_text
from newsloom.operators.language.annotate import Annotator
from newsloom.operators.language.network import (
    NetworkTaggers,
    WindowNetwork,
    score_tokens,
)
from newsloom.operators.language.segment import Segmenter
from newsloom.operators.language.tagging import LinearTaggers
from newsloom.plans.loading import load_annotator
from newsloom.queries import annotation
from newsloom.schemas import ENTITY_KINDS
from newsloom.sources.tables import Tables
from newsloom.sources.taggers import TaggerError, TaggerTables
from tests.support.compare import (
    assert_same_rows,
    make_df,
    make_tables,
    settings,
    collect_sorted_tuples,
)
from tests.support.language import entity_bounds
from tests.support.sites import LANGUAGE_TABLES

TOKENS = ["bank", "Bank", "ACME", "acme", "12", "3.5", ",", " ", "", "ข่าว"]
LABELS = {"cur": ["O\n", "B\n", "I\n"], "org": ["B", "O"], "odd.task": ["x"]}

# In the "org" task, two words share an ID and there is no entry for unknown tokens.
WORD_IDS = {
    "cur": {"UNKNOWN_TOKEN": 1, "num": 2**40, "<comma>": 3, "bank": 4},
    "org": {"bank": 3, "ACME": 3, "": 1},
}


def documents(spark):
    rng = random.Random(1)
    docs = [[], ["Bank"], *(rng.choices(TOKENS, k=rng.randrange(9)) for _ in range(40))]
    return docs, make_df(
        spark, "doc_id int, tokens array<string>", enumerate([*docs, None])
    )


def make_vocabulary(spark, word_ids):
    rng = random.Random(2)
    entries = [
        (task, token, word_id, [rng.random(), rng.random()])
        for task, ids in word_ids.items()
        for token, word_id in ids.items()
    ]
    return make_df(spark, "tagger_vocab", entries)


def expected_prediction(task, tokens, pos, weights):
    ids = WORD_IDS.get(task, {})
    scores = [0] * len(LABELS[task])
    for weight_task, offset, word_id, casing, label_idx, weight in weights:
        if (
            weight_task == task
            and 0 <= pos + offset < len(tokens)
            and 0 <= label_idx < len(scores)
        ):
            form = (
                normalize_text(tokens[pos + offset])
                if task == "cur"
                else tokens[pos + offset]
            )
            matched_id = ids.get(
                form, ids.get(form.lower(), ids.get("UNKNOWN_TOKEN", "none"))
            )
            scores[label_idx] += weight * (
                word_id == matched_id or casing == casing_of_text(form)
            )
    best_idx = scores.index(max(scores))
    return best_idx, LABELS[task][best_idx].strip(), max(scores)


@pytest.mark.parametrize("max_rows", [1000, 0], ids=["broadcast", "joined"])
def test_linear_taggers_match_reference_implementation(spark, max_rows):
    rng = random.Random(3)
    choices = (["cur", "org", "absent"], range(-3, 3), [None, 1, 3, 4, 99, 2**40])
    choices += ([None, None, 0, 1, 2, 4, 7], range(-1, 4), [-3, 1, 2, 2**31 - 1])
    weights = {tuple(map(rng.choice, choices)) for _ in range(300)}
    tables = TaggerTables(
        make_vocabulary(spark, WORD_IDS),
        make_df(spark, "tagger_weights", weights),
        make_df(spark, "tagger_models", LABELS.items()),
    )
    docs, docs_df = documents(spark)
    predictions = LinearTaggers(tables, max_rows=max_rows).token_decisions(
        docs_df, ["doc_id"]
    )
    assert collect_sorted_tuples(predictions) == sorted(
        (doc_id, task, pos, *expected_prediction(task, tokens, pos, weights))
        for doc_id, tokens in enumerate(docs)
        for task in LABELS
        for pos in range(len(tokens))
    )


def test_broadcast_size_is_estimated_per_tagger(spark):
    # One tagger has many words and the other many labels and offsets, but both are small.
    vocab = [("org", f"w{i}", i) for i in range(20_000)] + [("pos", "w0", 0)]
    weights = [("org", 0, 0, None, 1, 1)] + [
        ("pos", offset, 0, None, 1, 1) for offset in range(9)
    ]
    tables = TaggerTables(
        make_df(spark, "task string, token string, word_id bigint", vocab),
        make_df(spark, "tagger_weights", weights),
        make_df(
            spark,
            "tagger_models",
            [("org", ["O", "B"]), ("pos", list(map(str, range(200))))],
        ),
    )
    docs = make_df(spark, "tokens array<string>", [(["w0", "w1"],)])
    plan = (
        LinearTaggers(tables).tag(docs)._jdf.queryExecution().executedPlan().toString()
    )
    assert "Exchange" not in plan


def test_annotation_preserves_blank_body_rows_and_extracts_trailing_entity(
    spark, tmp_path
):
    annotator = load_annotator(make_tables(spark, tmp_path, **LANGUAGE_TABLES))
    bodies = make_df(
        spark, "no int, body string", enumerate([None, " \n", "up", "ACME, ACME"])
    )
    assert collect_sorted_tuples(
        annotator.annotate(bodies), "no", "tokenized", "ner_org", "ner_per"
    ) == [
        (0, None, None, None),
        (1, None, None, None),
        (2, ["up"], [], []),
        (3, ["ACME", ",", " ", "ACME"], ["ACME", "ACME"], []),
    ]


@pytest.mark.parametrize("table", ["tagger_models", "tagger_vocab", "tagger_weights"])
def test_load_annotator_raises_on_missing_tagger(spark, tmp_path, table):
    overrides = {table: [row for row in LANGUAGE_TABLES[table] if row[0] != "per"]}
    with pytest.raises(TaggerError, match="for per$"):
        load_annotator(make_tables(spark, tmp_path, **LANGUAGE_TABLES | overrides))


@pytest.fixture
def network():
    normal = np.random.default_rng(4).normal
    return WindowNetwork(
        ["O", "B", "I"], normal(size=(182, 3)), normal(size=(9, 5)), normal(size=(5, 3))
    )


def test_network_scores_are_independent_of_batching_and_broadcasting(spark, network):
    args = (
        documents(spark)[1],
        ["doc_id"],
        make_vocabulary(spark, WORD_IDS),
        {"cur": network},
    )
    expected = score_tokens(*args).toArrow()
    assert len(expected["label"].unique()) > 1
    assert_same_rows(score_tokens(*args, max_values=0), expected)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        assert_same_rows(score_tokens(*args), expected)


def test_network_shape_mismatch_raises_before_scoring(spark, network):
    models = {"cur": dataclasses.replace(network, labels=["O", "B"])}
    with pytest.raises(TaggerError, match="output_w has shape"):
        score_tokens(
            documents(spark)[1], ["doc_id"], make_vocabulary(spark, WORD_IDS), models
        )


def test_custom_model_receives_word_and_character_ids(spark):
    class CapitalisedBankModel:
        labels = ["no", "yes"]

        def check(self, vec_size):
            assert vec_size == 2

        def predict(self, inputs):
            is_match = (inputs.word_ids == 4) & (inputs.char_ids[:, 0] == 40)
            return np.eye(2)[is_match.astype(int)][inputs.tokens.codes]

    docs = make_df(
        spark, "doc_id int, tokens array<string>", [(0, ["bank", "Bank", "Bond"])]
    )
    scored = score_tokens(
        docs,
        ["doc_id"],
        make_vocabulary(spark, WORD_IDS),
        {"cur": CapitalisedBankModel()},
    )
    assert collect_sorted_tuples(scored, "pos", "label") == [
        (0, "no"),
        (1, "yes"),
        (2, "no"),
    ]

    class BankEntityModel(CapitalisedBankModel):
        labels = ["O", "B"]

    taggers = NetworkTaggers(
        make_vocabulary(spark, WORD_IDS), {"cur": BankEntityModel()}
    )
    annotator = Annotator(Segmenter(make_df(spark, "term string", [])), taggers)
    entities = annotator.entity_rows(
        make_df(spark, "no int, body string", [(0, "a Bank")]), ["no"]
    )
    assert collect_sorted_tuples(entities) == [(0, "cur", 2, 2, "Bank")]


def test_annotation_job_matches_network_predictions(spark, data_dir):
    annotated = annotation.annotate_with_networks(spark, data_dir)
    tagger_tables = TaggerTables.read(Tables(spark, data_dir))
    docs = annotated.selectExpr("article_id", "tokenized AS tokens")
    scored = score_tokens(
        docs, ["article_id"], tagger_tables.vocab, WindowNetwork.load_all(tagger_tables)
    )
    labels = defaultdict(list)
    for row in (
        scored.toArrow()
        .sort_by("pos")
        .select(["article_id", "task", "label"])
        .to_pylist()
    ):
        labels[row["article_id"], row["task"]].append(row["label"])
    rows = annotated.toArrow().to_pylist()
    assert len(rows) == Tables(spark, data_dir).read("articles").count()
    for row in filter(lambda row: row["tokenized"], rows):
        assert [entry["tag"] for entry in row["pos_tags"]] == labels[
            row["article_id"], "pos"
        ]
        for kind in ENTITY_KINDS:
            spans = sorted(entity_bounds(labels[row["article_id"], kind]))
            assert row[f"ner_{kind}"] == [
                "".join(row["tokenized"][start : end + 1]) for start, end in spans
            ]


def test_unrequested_tasks_do_not_count_toward_limits(spark, tmp_path):
    models = LANGUAGE_TABLES["tagger_models"] + [
        (f"task {i}", ["O"]) for i in range(500)
    ]
    tables = make_tables(spark, tmp_path, **LANGUAGE_TABLES | {"tagger_models": models})
    assert load_annotator(tables, ["org"]).kinds == ["org"]
