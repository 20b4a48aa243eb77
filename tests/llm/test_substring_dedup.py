"""Test substring deduplication against a sequential sliding-window reference implementation."""

import re
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from chargegrid.llm import relay
from chargegrid.llm.substring_dedup import (
    DUPLICATE_CANDIDATE_QUERY,
    remove_repeated_passages,
)
from tests.helpers import (
    get_physical_plan,
    collect_dicts,
    collect_sorted_tuples,
    work_done,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_dedup_words(texts, window):
    seen = set()
    for words in map(words_of, texts):
        duplicate_positions = set()
        for i in range(len(words) - window + 1):
            if (passage := tuple(words[i : i + window])) in seen:
                duplicate_positions.update(range(i, i + window))
            seen.add(passage)
        yield [word for i, word in enumerate(words) if i not in duplicate_positions]


@pytest.mark.parametrize(
    "window, sizes",
    [(20, {}), (3, {"block_bytes": 30_000}), (1, {}), (5, {"block_bytes": 5000})],
)
def test_removes_all_but_first_occurrence(spark, monkeypatch, window, sizes):
    monkeypatch.setattr(relay, "FAN_OUT", 4)
    shared_text = random_text(1, 60)
    long_text = random_text(2, 50_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(
            f"{random_text(seed, seed % 25)}\n{shared_text}\t{random_text(-seed, 7)}"
            for seed in range(100, 140)
        ),
        *(random_text(3, count) for count in (19, 20, 21, 19)),
        *(
            shared_text.upper(),
            " ".join(reversed(shared_text.split())),
            "la " * 100,
            "do re mi " * 30,
            long_text,
            long_text[90_000:99_000],
        ),
    ]
    Random(0).shuffle(texts)
    deduped_rows = collect_dicts(
        remove_repeated_passages(
            make_documents_df(spark, enumerate(texts)), window, **sizes
        )
    )
    actual = sorted(
        (row["doc_id"], words_of(row["text"]), row["n_words"], row["n_removed"])
        for row in deduped_rows
    )
    assert actual == [
        (
            doc_id,
            expected_words,
            len(words_of(text)),
            len(words_of(text)) - len(expected_words),
        )
        for doc_id, (text, expected_words) in enumerate(
            zip(texts, reference_dedup_words(texts, window))
        )
    ]


def test_preserves_whitespace_edge_case_ids_and_extra_columns(spark):
    rows = [
        (-1, " a b\n"),
        (2, "x\n\na  b\ty  z "),
        (3, None),
        (4, "c d"),
        (4, "c d"),
        (None, "k c d"),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "block", "carried", "n_words", "has_text"
    )
    deduped_df = remove_repeated_passages(
        docs_df.withColumn("void", lit(None)), window=2
    )
    assert collect_sorted_tuples(
        deduped_df, "doc_id", "text", "n_words", "n_removed"
    ) == [
        (None, "k ", 3, 2),
        (-1, " a b\n", 2, 0),
        (2, "x\n\ny  z ", 5, 2),
        (3, None, 0, 0),
        (4, "", 2, 2),
        (4, "c d", 2, 0),
    ]
    assert_columns_preserved(collect_dicts(deduped_df), "block", "carried", "has_text")


def test_empty_input_returns_no_rows(spark):
    assert collect_dicts(remove_repeated_passages(make_documents_df(spark, []))) == []


def test_final_plan_has_one_file_scan(spark, small_data):
    deduped_df = remove_repeated_passages(
        spark.read.parquet(f"{small_data}/documents.parquet")
    )
    deduped_df.collect()
    assert (
        get_physical_plan(deduped_df)
        .partition("== Initial Plan ==")[0]
        .count("FileScan")
        == 1
    )


def test_null_ids_are_deduplicated_deterministically_without_skew(spark):
    docs_df = make_documents_df(
        spark,
        [
            (None, f"{random_text(seed, 30)} {random_text(0, 25)}")
            for seed in range(1, 200)
        ],
    )
    single_block_df, multi_block_df = (
        remove_repeated_passages(docs_df, block_bytes=size) for size in (2**22, 2000)
    )
    assert (
        collect_sorted_tuples(single_block_df) == collect_sorted_tuples(multi_block_df)
        and multi_block_df.filter("n_removed = 0").count() == 1
    )
    assert (
        multi_block_df.groupBy(spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 60
    )


def test_shuffled_rows_scale_linearly_with_corpus_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(relay, "FAN_OUT", 4)

    def count_extra_shuffled_rows(num_docs):
        docs_df = make_documents_df(
            spark,
            (
                (seed, f"{random_text(seed, 100)} {random_text(seed // 2, 60)}")
                for seed in range(num_docs)
            ),
        )
        with work_done(spark, tmp_path) as metrics:
            collect_dicts(remove_repeated_passages(docs_df, block_bytes=8000))
        return metrics.rows_shuffled - num_docs

    assert count_extra_shuffled_rows(800) < 2.5 * count_extra_shuffled_rows(400)


@pytest.mark.parametrize("terabytes", [0.001, 1, 100])
def test_fan_out_per_block_is_bounded_at_any_scale(terabytes):
    num_blocks = int(terabytes * 10**12) // 2**22
    network = relay.RelayNetwork.of_at_least(num_blocks, tasks=200)
    assert (
        num_blocks <= network.nodes < 1.1 * num_blocks
        and sum(network.radices) <= 2 * relay.FAN_OUT
    )


def test_merged_sketch_flags_all_duplicates_with_few_false_positives():
    keys = (
        np.random.default_rng(0).choice(2**32, 20_000, replace=False).astype(np.uint64)
        << 32
    )
    items = np.concatenate([keys, keys[:1000], keys[:500]])[None]
    merged = DUPLICATE_CANDIDATE_QUERY.merge(items)
    is_candidate = DUPLICATE_CANDIDATE_QUERY.decide(
        relay.decompress_payload(relay.squeeze(items[:, merged.passed]))
    )[merged.proxies]
    assert (
        len(merged.passed) == 21_000
        and is_candidate[:1000].all()
        and is_candidate[1000:20_000].mean() < 0.04
    )
