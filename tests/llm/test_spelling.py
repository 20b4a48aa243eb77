"""Test spelling variant grouping against a brute-force search of all single edits. The misspellings are synthetic."""

import re
import string
from collections import Counter
from itertools import product
from random import Random

import pyarrow.parquet as pq
import pytest

from chargegrid.llm import queries
from chargegrid.llm.spelling import count_words, group_variants, extract_words
from tests.helpers import collect_dicts, collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokenize(text):
    return re.findall("[a-zÀ-ÿ]+", (text or "").translate(LOWER_CASE))


def reference_corrections(counts):
    alphabet = set("".join(counts))
    neighbours = {}
    corrections = {}
    for word, n in counts.items():
        splits = [
            (word[:i], word[i + gap :]) for i in range(len(word) + 1) for gap in (0, 1)
        ]
        edits = {
            prefix + letter + suffix
            for prefix, suffix in splits
            for letter in ("", *alphabet)
        }
        neighbours[word] = {
            candidate
            for candidate in edits
            if candidate in counts and candidate != word
        }
        best = min(
            neighbours[word],
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        corrections[word] = best if best and counts[best] >= 5 * n else None

    def find_root(word):
        return find_root(corrections[word]) if corrections[word] else word

    return [
        (
            w,
            corrections[w],
            find_root(w),
            counts[w],
            len(neighbours[w]),
            counts.get(corrections[w]),
        )
        for w in sorted(counts)
    ]


def make_vocabulary_df(spark, rows):
    return spark.createDataFrame(list(rows), "word string, n long")


def test_dense_vocabulary_with_ties_and_chained_corrections(spark, any_corpus_size):
    rng = Random(0)
    all_words = [
        "".join(letters)
        for length in range(1, 6)
        for letters in product("aé🙂", repeat=length)
    ]
    counts = {
        word: rng.choice([1, 1, 5, 5, 26, 130, 700])
        for word in rng.sample(all_words, 170)
    }
    counts |= {"spelling"[:length]: 5**length for length in range(1, 9)}
    counts |= {
        "common-" + word: 7
        for word in ("stem", "stems", "steam", "stme", "stemmed", "tem")
    }
    vocabulary_df = with_conflicting_columns(
        make_vocabulary_df(spark, counts.items()),
        "form",
        "root",
        "node",
        "position",
        "near",
    )
    assert collect_sorted_tuples(
        group_variants(vocabulary_df)
    ) == reference_corrections(counts)


def test_groups_very_long_words(spark):
    long_word = "ab" * 20_000
    with_deletion = long_word[:25_001] + long_word[25_002:]
    with_substitution = long_word[:-1] + "c"
    with_two_edits = "c" + long_word[1:-1] + "d"
    variants_df = group_variants(
        make_vocabulary_df(
            spark,
            [
                (long_word, 50),
                (with_deletion, 10),
                (with_substitution, 11),
                (with_two_edits, 1),
            ],
        )
    )
    assert {
        word: rest
        for word, *rest in collect_sorted_tuples(variants_df, "word", "form", "n_near")
    } == {
        long_word: [None, 2],
        with_deletion: [long_word, 1],
        with_substitution: [None, 1],
        with_two_edits: [None, 0],
    }


def test_sums_duplicate_words_and_ignores_invalid_rows(spark):
    rows = [
        ("cat", 3),
        ("cat", 2),
        ("cut", 1),
        ("cot", None),
        ("cit", 0),
        (None, 9),
        ("", 9),
    ]
    assert collect_sorted_tuples(
        group_variants(make_vocabulary_df(spark, rows))
    ) == reference_corrections({"cat": 5, "cut": 1})
    with pytest.raises(ValueError, match="more frequent"):
        group_variants(make_vocabulary_df(spark, rows), dominance=1)


def test_extracts_longest_tokens_and_lowercases_only_ascii(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "Élan ÉLAN élan; l'ÉLAN×2 Āb_c9d",
        "Élan ÉLAN élan",
        "Word " * 100_000,
        "x" * 100_000,
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, ((None, text) for text in texts)), "word", "n"
    )
    counts = Counter(token for text in texts for token in tokenize(text))
    assert dict(collect_sorted_tuples(count_words(extract_words(docs_df)))) == counts
    assert dict(
        collect_sorted_tuples(count_words(extract_words(docs_df, 2), 4, 3))
    ) == {"Élan": 4, "word": 100_000}


def test_empty_input_has_no_variants(spark):
    assert (
        collect_dicts(
            group_variants(count_words(extract_words(make_documents_df(spark, []))))
        )
        == []
    )


def test_matches_reference_on_sample_documents(spark, small_data):
    texts = pq.read_table(f"{small_data}/documents.parquet")["text"].to_pylist()
    counts = Counter(
        token for text in texts for token in tokenize(text) if len(token) >= 6
    )
    frequent_counts = {word: n for word, n in counts.items() if n >= 5}
    assert collect_sorted_tuples(
        queries.group_spelling_variants(spark, small_data)
    ) == reference_corrections(frequent_counts)
