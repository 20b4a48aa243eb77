"""Test near-duplicate detection against a brute-force pairwise comparison."""

import math
import re
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from chargegrid.llm import near_dedup
from chargegrid.llm.components import find_connected_components
from chargegrid.llm.minhash import CandidateFilter, MinHashConfig
from chargegrid.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from chargegrid.operators import scaling
from tests.helpers import collect_dicts, collect_sorted_tuples, work_done
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents_df,
    replace_random_words,
    random_text,
    with_conflicting_columns,
)


def get_shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def is_near_duplicate(left, right):
    intersection_size = len(left & right)
    return intersection_size and 100 * intersection_size >= 80 * (
        len(left) + len(right) - intersection_size
    )


def find_component_roots(nodes, edges):
    roots = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        roots = {node: low if root == high else root for node, root in roots.items()}
    return roots


def numbered_words(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


@pytest.mark.parametrize("width", [2, 5])
def test_groups_match_pairwise_comparison(spark, width, any_corpus_size):
    cluster_text = random_text(1, 200)
    borderline_text = random_text(2, 200)
    long_text = random_text(3, 60_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *("ONE", "É", "x y", "x y z", "X\nY"),
        *(replace_random_words(cluster_text, seed, 1) for seed in range(25)),
        *(
            replace_random_words(borderline_text, seed, 12 // width + seed % 2)
            for seed in range(25)
        ),
        *(numbered_words(8 * step, 8 * step + 100) for step in range(12)),
        *(
            numbered_words(1000, 1000 + num_shingles + width - 1)
            for num_shingles in (100, 80, 63)
        ),
        *(random_text(seed, 30) for seed in range(10, 30)),
        *(long_text, replace_random_words(long_text, 0, 500), *[cluster_text] * 40),
    ]
    Random(0).shuffle(texts)
    shingle_sets = [get_shingles(text, width) for text in texts]
    edges = [
        (i, j)
        for i, j in combinations(range(len(shingle_sets)), 2)
        if is_near_duplicate(shingle_sets[i], shingle_sets[j])
    ]
    expected = [
        (node, len(shingle_sets[node]), root, node == root)
        for node, root in find_component_roots(range(len(shingle_sets)), edges).items()
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, enumerate(texts)),
        "signature",
        "root",
        "kept",
        "version",
    )
    assert (
        collect_sorted_tuples(find_near_duplicates(docs_df, MinHashConfig(width)))
        == expected
    )


def make_templated_text(doc_id, num_unique_words):
    return numbered_words(0, 184) + "".join(
        f" own{doc_id}-{i}" for i in range(num_unique_words)
    )


def test_shuffle_size_scales_linearly_for_similar_texts_below_threshold(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(near_dedup, "BLOCK_DOCUMENTS", 128)
    monkeypatch.setattr(scaling, "BROADCAST_ROWS", 0)

    def measure_shuffle_bytes_per_doc(num_docs):
        docs_df = make_documents_df(
            spark,
            ((doc_id, make_templated_text(doc_id, 30)) for doc_id in range(num_docs)),
        )
        with work_done(spark, tmp_path) as metrics:
            assert find_near_duplicates(docs_df).filter("kept").count() == num_docs
        return metrics.bytes_shuffled / num_docs

    assert measure_shuffle_bytes_per_doc(2000) < 1.2 * measure_shuffle_bytes_per_doc(
        500
    )


def test_bare_template_connects_all_pages_within_threshold(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_DOCUMENTS", 16)
    monkeypatch.setattr(near_dedup, "CROWD", 8)
    # The bare template has 180 shingles, so it is a near-duplicate of pages with up to 225 shingles.
    unique_word_counts = [45 + doc_id % 2 for doc_id in range(150)] + [0]
    docs_df = make_documents_df(
        spark,
        (
            (doc_id, make_templated_text(doc_id, count))
            for doc_id, count in enumerate(unique_word_counts)
        ),
    )
    expected = [
        (doc_id, doc_id if count == 46 else 0)
        for doc_id, count in enumerate(unique_word_counts)
    ]
    assert (
        collect_sorted_tuples(find_near_duplicates(docs_df), "doc_id", "component_id")
        == expected
    )


def test_handles_null_and_duplicate_ids(spark):
    text_a = random_text(1, 100)
    text_b = random_text(2, 100)
    rows = [
        (None, text_a),
        (1, text_a),
        (1, text_a),
        (5, replace_random_words(text_a, 0, 1)),
        (5, text_b),
        (7, replace_random_words(text_b, 0, 1)),
        (9, None),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows), "node", "root")
    groups = collect_sorted_tuples(
        find_near_duplicates(docs_df), "doc_id", "component_id", "kept"
    )
    assert groups == [
        (None, None, True),
        *[(1, 1, True)] * 2,
        *[(5, 1, False)] * 2,
        (7, 1, False),
        (9, 9, True),
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == [
        (None,),
        (1,),
        (1,),
        (9,),
    ]
    assert_columns_preserved(collect_dicts(deduplicated_df), "node", "root")


def test_empty_input_returns_no_groups(spark):
    assert collect_dicts(find_near_duplicates(make_documents_df(spark, []))) == []


def test_connected_components_on_path_star_and_random_graphs(spark, any_corpus_size):
    rng = Random(0)
    edges = [
        *pairwise(rng.sample(range(40), 40)),
        *((150, leaf) for leaf in range(100, 200)),
    ]
    edges += [(rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(40)]
    expected = [
        (node, root)
        for node, root in find_component_roots(range(260), edges).items()
        if node != root
    ]
    assert (
        collect_sorted_tuples(
            find_connected_components(
                spark.createDataFrame(edges, "a long, b long")
            ).rows
        )
        == expected
    )


def test_signature_matches_follow_binomial_distribution():
    config = MinHashConfig(1)
    texts = [
        numbered_words(1000 * pair, 1000 * pair + size)
        for pair in range(400)
        for size in (50, 40)
    ]
    signatures = np.array(
        [list(signature) for signature in config.sketch(pa.array(texts))[2].to_pylist()]
    )
    match_rates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert match_rates.mean() == pytest.approx(0.8, abs=0.005)
    assert match_rates.std() == pytest.approx(
        math.sqrt(0.8 * 0.2 / signatures.shape[1]), rel=0.15
    )


def test_false_negative_rate_at_threshold_is_within_configured_bound():
    config = MinHashConfig(miss_probability=1e-4)
    false_negative_rate = (1 - 0.8**config.band_rows) ** config.bands
    for bands, min_matches in config.batches:
        trials = bands.stop * config.band_rows
        false_negative_rate += sum(
            math.comb(trials, matches) * 0.8**matches * 0.2 ** (trials - matches)
            for matches in range(min_matches)
        )
    assert 1e-5 < false_negative_rate <= 1e-4


def test_dissimilar_candidates_are_pruned_by_signature():
    config = MinHashConfig(1)
    sizes, _, signatures = config.sketch(
        pa.array([numbered_words(shift, shift + 100) for shift in (0, 10, 35)])
    )
    flat_signatures = np.frombuffer(b"".join(signatures.to_pylist()), np.uint8)
    candidate_filter = CandidateFilter(
        config, flat_signatures, sizes.to_numpy(), bands=np.zeros(3, int)
    )
    assert candidate_filter.survivors(np.array([0, 0]), np.array([1, 2]))[
        1
    ].tolist() == [1]
