"""Test sequence packing against a sequential reference implementation and with a token round trip."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chargegrid.llm.packing import (
    assemble_sequences,
    cut_pieces,
    pack_pieces,
    plan_sequences,
)
from tests.helpers import collect_dicts, collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)


def reference_pack(lengths, capacity):
    """Pack pieces one at a time and return the sorted fill levels of the sequences."""
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    fill_levels = []
    while large_lengths:
        fill_levels.append(large_lengths.pop())
        if candidates := [
            length for length in large_lengths if fill_levels[-1] + length <= capacity
        ]:
            large_lengths.remove(candidates[-1])
            fill_levels[-1] += candidates[-1]
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if candidates := [level for level in fill_levels if level + length <= capacity]:
            fill_levels[fill_levels.index(max(candidates))] += length
        else:
            fill_levels.append(length)
    return sorted(fill_levels)


def get_fill_levels(placements):
    """Return sorted fill levels from (sequence, offset, length) tuples, asserting that there are no gaps."""
    fill_levels = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == fill_levels[sequence_id]
        fill_levels[sequence_id] += length
    assert sorted(fill_levels) == list(range(len(fill_levels)))
    return sorted(fill_levels.values())


@settings(max_examples=300, deadline=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 12)))
def test_plan_matches_reference_packing(histogram):
    placements, ranks = [], defaultdict(list)
    for (
        length,
        first_rank,
        first_sequence,
        num_sequences,
        pieces_per_sequence,
        offset,
    ) in plan_sequences(histogram, 30):
        for i in range(num_sequences * pieces_per_sequence):
            placements.append(
                (
                    first_sequence + i // pieces_per_sequence,
                    offset + i % pieces_per_sequence * length,
                    length,
                )
            )
            ranks[length].append(first_rank + i)
    assert ranks == {length: list(range(count)) for length, count in histogram.items()}
    assert get_fill_levels(placements) == reference_pack(
        list(Counter(histogram).elements()), 30
    )


def test_plan_stays_small_for_a_trillion_pieces():
    counts = np.random.default_rng(0).integers(1, 10**9, 2048).tolist()
    assert len(plan_sequences(dict(enumerate(counts, 1)), 2048)) < 20_000


def test_documents_round_trip_through_packed_sequences(
    spark, json_vocabulary, any_corpus_size
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(seed, seed) for seed in range(40)),
        *["the same"] * 30,
    ]
    texts += [random_text(0, 100_000), " a" * 63, " a" * 64]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, enumerate(texts)), "pieces", "piece", "length", "cut"
    )
    packed_df = pack_pieces(
        cut_pieces(docs_df, json_vocabulary, capacity=64), capacity=64
    )
    pieces = sorted(collect_dicts(packed_df), key=lambda row: row["piece"])
    sequences = {
        row["sequence_id"]: np.frombuffer(row["ids"], "<u4")
        for row in collect_dicts(assemble_sequences(packed_df))
    }

    restored_tokens = defaultdict(list)
    for row in pieces:
        assert row["start"] == len(restored_tokens[row["doc_id"]])
        assert row["length"] == 64 or row["piece"] == 0
        restored_tokens[row["doc_id"]] += sequences[row["sequence_id"]][
            row["offset"] :
        ][: row["length"]].tolist()
    tokenizer = Tokenizer.from_file(json_vocabulary)
    assert restored_tokens == {
        doc_id: [*tokenizer.encode(text or "").ids, 0]
        for doc_id, text in enumerate(texts)
    }
    placements = [(row["sequence_id"], row["offset"], row["length"]) for row in pieces]
    assert get_fill_levels(placements) == reference_pack(
        [row["length"] for row in pieces], 64
    )


def test_duplicate_rows_and_null_ids_get_distinct_placements(spark):
    pieces_df = spark.createDataFrame(
        [(1, 0, 5)] * 3 + [(None, 0, 2)] * 2, "doc_id long, piece int, length long"
    )
    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df, "count", "offset", "each", "lane"),
        capacity=10,
    )
    assert collect_sorted_tuples(packed_df, "sequence_id", "offset", "length") == [
        (0, 0, 5),
        (0, 5, 5),
        (1, 0, 5),
        (1, 5, 2),
        (1, 7, 2),
    ]
    assert_columns_preserved(collect_dicts(packed_df), "count", "each", "lane")


def test_empty_input_returns_no_sequences(spark, json_vocabulary):
    assert (
        collect_dicts(
            pack_pieces(cut_pieces(make_documents_df(spark, []), json_vocabulary))
        )
        == []
    )


def test_rejects_piece_longer_than_capacity():
    with pytest.raises(ValueError, match="from 1 to 10"):
        plan_sequences({11: 1}, 10)
