"""Tests for byte-level BPE: parity with ``tokenizers`` and ``tiktoken``, and encode/decode round trips."""

import base64
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chargegrid.llm import bpe
from chargegrid.llm.vocabulary import (
    load_definition,
    bytes_to_token,
    token_to_bytes,
    get_vocabulary_path,
)
from tests.helpers import collect_dicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 'sdltZé×Жώ7٣.!_\x00🙂語",
    "  ",
    "'ll",
    "<|endoftext|>",
    "the",
    "\n\n",
]
EDGE_CASE_TEXT_LISTS = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join)
    | st.text(),
    max_size=6,
)


@pytest.fixture(scope="module")
def by_ranks(rank_vocabulary):
    lines = map(bytes.split, Path(rank_vocabulary).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def whole_texts(json_vocabulary):
    tokenizer = Tokenizer.from_file(json_vocabulary)
    tokenizer.encode_special_tokens = True
    return tokenizer


@pytest.fixture(scope="module")
def encoders(json_vocabulary, rank_vocabulary):
    return [
        bpe.BpeEncoder(load_definition(path))
        for path in (json_vocabulary, rank_vocabulary)
    ]


def split_by_bounds(values, bounds):
    return [values[start:end].tolist() for start, end in zip(bounds, bounds[1:])]


@settings(max_examples=500, deadline=None)
@given(texts=EDGE_CASE_TEXT_LISTS)
def test_ids_and_offsets_match_reference_tokenizers(
    encoders, whole_texts, by_ranks, texts
):
    column = pa.array(texts, pa.string())
    expected = [whole_texts.encode(text) for text in texts]
    ids, bounds = encoders[0].encode(column)
    assert split_by_bounds(ids, bounds) == [encoding.ids for encoding in expected]
    offsets = split_by_bounds(
        np.column_stack(encoders[0].offsets(column, ids, bounds)), bounds
    )
    assert offsets == [list(map(list, encoding.offsets)) for encoding in expected]
    assert split_by_bounds(*encoders[1].encode(column)) == [
        by_ranks.encode_ordinary(text) for text in texts
    ]


def test_merges_derived_from_ranks_match_tiktoken_on_all_adjacent_tokens(
    encoders, by_ranks
):
    texts = [
        by_ranks.decode([token_id, token_id - 1, token_id])
        for token_id in range(1, by_ranks.n_vocab)
    ]
    assert split_by_bounds(*encoders[1].encode(pa.array(texts))) == [
        by_ranks.encode_ordinary(text) for text in texts
    ]


def test_cache_eviction_does_not_change_ids(encoders, whole_texts, monkeypatch):
    monkeypatch.setattr(bpe, "_REMEMBERED_BYTES", 100)
    for seed in range(3):
        assert (
            encoders[0].encode(pa.array([random_text(seed, 50)]))[0].tolist()
            == whole_texts.encode(random_text(seed, 50)).ids
        )


def test_cache_slot_collisions_do_not_change_ids(
    json_vocabulary, whole_texts, monkeypatch
):
    monkeypatch.setattr(bpe, "_SLOT_BITS", 1)
    encoder = bpe.BpeEncoder(load_definition(json_vocabulary))
    for text in (random_text(0, 200), random_text(1, 200), random_text(0, 200)):
        assert (
            encoder.encode(pa.array([text]))[0].tolist() == whole_texts.encode(text).ids
        )


def test_round_trip_preserves_edge_case_long_and_duplicate_texts(
    spark, rank_vocabulary, by_ranks, any_corpus_size
):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, random_text(1, 400_000), "x" * 20_000]),
        (None, "twice"),
        (None, "twice"),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "ids", "starts", "decoded_text", "fields"
    )
    actual = collect_dicts(
        bpe.decode(bpe.encode(docs, rank_vocabulary), rank_vocabulary)
    )
    assert len(actual) == len(rows)
    assert_columns_preserved(actual, "fields")
    for row in actual:
        text = row["text"] or ""
        assert row["ids"] == by_ranks.encode_ordinary(text)
        assert (row["decoded_bytes"], row["decoded_text"]) == (text.encode(), text)
        assert (row["starts"][:1], row["ends"][-1:]) == (
            ([0], [len(text)]) if text else ([], [])
        )


def test_single_pass_round_trip_restores_bytes(spark, rank_vocabulary, by_ranks):
    docs = with_conflicting_columns(
        make_documents_df(spark, list(enumerate(EDGE_CASE_TEXTS))), "decoded_bytes"
    )
    actual = collect_dicts(
        bpe.encode(docs, rank_vocabulary, offsets=False, round_trip=True)
    )
    assert len(actual) == len(EDGE_CASE_TEXTS)
    for row in actual:
        text = row["text"] or ""
        assert (row["ids"], row["decoded_bytes"]) == (
            by_ranks.encode_ordinary(text),
            text.encode(),
        )


def test_decode_preserves_bytes_when_ids_split_a_character(
    spark, json_vocabulary, whole_texts
):
    ids = whole_texts.encode("a🦄").ids
    ids_df = spark.createDataFrame(
        [(ids[:2],), (ids[2:],), (None,), ([-1, None, 10**6],), ([50256],)],
        "ids array<int>",
    )
    head, tail, *edge_cases = collect_dicts(bpe.decode(ids_df, json_vocabulary))
    assert head["decoded_text"] == "a\ufffd"
    assert head["decoded_bytes"] + tail["decoded_bytes"] == "a🦄".encode()
    assert [row["decoded_text"] for row in edge_cases] == [
        "",
        "\ufffd" * 3,
        "<|endoftext|>",
    ]


def test_empty_input_returns_empty_output(spark, json_vocabulary):
    assert (
        collect_dicts(
            bpe.decode(
                bpe.encode(make_documents_df(spark, []), json_vocabulary),
                json_vocabulary,
            )
        )
        == []
    )


def test_byte_to_token_mapping_is_reversible():
    assert bytes_to_token(b" a\n") == "ĠaĊ"
    assert token_to_bytes(bytes_to_token(bytes(range(256)))) == bytes(range(256))


def test_rejects_tokenizer_that_alters_text():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        load_definition(get_vocabulary_path("word_bpe_49k.json"))
