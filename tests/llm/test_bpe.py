import base64
import os
import random
from pathlib import Path

import pytest
import tiktoken
from tokenizers import Tokenizer

from newsloom.llm import bpe, queries
from tests.llm import plain
from tests.llm.samples import EDGE_CASE_ROWS, documents, make_edge_case_documents
from tests.support.compare import assert_same_rows, make_df, collect_sorted_tuples

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TEXT_FRAGMENTS = [*"    \n\t\r\x0b\x1c\x00\x7f\x85\xa0   　aZé.!7²ก日👩©’"]
TEXT_FRAGMENTS += ["'s", "'ll", "the", "ing", "<|endoftext|>", "....", "слово"]


def make_reference_encoder(name):
    lines = (Path(os.environ["TOKENIZER_DIR"]) / name).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def make_edge_case_texts(n_texts):
    rng = random.Random(1)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 25)))
        for _ in range(n_texts)
    ]


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.ByteBpe.from_ranks()


def test_token_digests_match_reference_encoder(spark, data_dir, stored):
    encoder = make_reference_encoder(bpe.DEFAULT_RANKS)
    expected = stored("documents")
    for row in expected:
        ids = encoder.encode_ordinary(row["text"] or "")
        row["n_tokens"], row["ids_sha256"] = len(ids), plain.sha256(
            " ".join(map(str, ids))
        )
        row["decoded_sha256"] = plain.sha256(row["text"] or "")
    assert_same_rows(queries.token_digests(spark, data_dir), expected)


@pytest.mark.parametrize("name", [bpe.DEFAULT_RANKS, "byte_bpe_multi_50k.tiktoken"])
def test_mixed_whitespace_and_scripts_round_trip(spark, name):
    texts = make_edge_case_texts(3000)
    encoder = make_reference_encoder(name)
    byte_bpe = bpe.ByteBpe.from_ranks(f"{os.environ['TOKENIZER_DIR']}/{name}")
    decoded_df = bpe.decode(bpe.encode(documents(spark, texts), byte_bpe), byte_bpe)
    expected = [
        (doc_id, encoder.encode_ordinary(text), text)
        for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_sorted_tuples(decoded_df, "doc_id", "token_ids", "decoded_text")
        == expected
    )


def test_offsets_match_unbatched_encoding(spark, tokenizer):
    texts = make_edge_case_texts(300)
    hf_tokenizer = Tokenizer.from_str(tokenizer.definition)
    encoded_df = bpe.encode(documents(spark, texts), tokenizer, offsets=True)
    for doc_id, starts, ends in collect_sorted_tuples(
        encoded_df, "doc_id", "token_starts", "token_ends"
    ):
        assert list(zip(starts, ends)) == hf_tokenizer.encode(texts[doc_id]).offsets


def test_decode_preserves_bytes_of_partial_characters(spark, tokenizer):
    ids = make_reference_encoder(bpe.DEFAULT_RANKS).encode_ordinary("a👩")
    rows = enumerate([ids[:-1], ids[-1:], None, [None, -1, 10**6, ids[0]]])
    decoded_df = bpe.decode(
        make_df(spark, "no int, token_ids array<int>", rows), tokenizer
    )
    _, decoded_bytes, texts = zip(
        *collect_sorted_tuples(decoded_df, "no", "decoded_bytes", "decoded_text")
    )
    assert decoded_bytes[0] + decoded_bytes[1] == "a👩".encode() and texts == (
        "a�",
        "�",
        "",
        "���a",
    )


def test_handles_edge_case_rows_and_empty_input(spark, tokenizer):
    actual = collect_sorted_tuples(
        bpe.encode_and_decode(make_edge_case_documents(spark), tokenizer),
        "text",
        "decoded_bytes",
    )
    assert len(actual) == len(EDGE_CASE_ROWS)
    assert all((text or "").encode() == decoded_bytes for text, decoded_bytes in actual)
    assert bpe.encode(documents(spark, []), tokenizer, offsets=True).collect() == []
    assert collect_sorted_tuples(
        bpe.encode(documents(spark, [None]), tokenizer), "token_ids"
    ) == [([],)]


def test_rejects_ranks_missing_single_byte_tokens(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="single bytes"):
        bpe.ByteBpe.from_ranks(str(tmp_path / "ranks"))
