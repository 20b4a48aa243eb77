"""Tests for histogram-sort sharding."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from chargegrid.llm.sharding import shard_by_bytes
from tests.helpers import get_physical_plan, collect_dicts, collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)


def size_of(row):
    return len((row["text"] or "").encode()) + 1


def collect_by_shard_and_slot(sharded_df):
    """Collect rows sorted by shard and slot, asserting that each shard's slots are contiguous from zero."""
    rows = sorted(
        collect_dicts(sharded_df), key=lambda row: (row["shard"], row["slot"])
    )
    shard_counts = Counter()
    for row in rows:
        assert row["slot"] == shard_counts[row["shard"]]
        shard_counts[row["shard"]] += 1
    return rows


def test_shard_boundaries_are_within_tolerance_with_many_duplicates(
    spark, any_corpus_size
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(seed, seed % 20) for seed in range(2000)),
        *[random_text(0, 10)] * 1000,
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, enumerate(texts)), "size", "position", "shard", "cell"
    )
    rows = collect_by_shard_and_slot(shard_by_bytes(docs_df, 8, tolerance=0.01))
    assert sorted((row["doc_id"], row["text"]) for row in rows) == list(
        enumerate(texts)
    )
    assert_columns_preserved(rows, "size", "position", "cell")
    target_bytes = sum(map(size_of, rows)) / 8
    for shard in range(1, 8):
        cumulative_bytes = sum(size_of(row) for row in rows if row["shard"] < shard)
        assert cumulative_bytes == pytest.approx(
            shard * target_bytes, abs=0.01 * target_bytes
        )


def test_zero_tolerance_matches_global_sort(spark, any_corpus_size):
    ids = [-(2**63), *range(-5, 5), 2**63 - 1]
    sharded_df = shard_by_bytes(
        make_documents_df(spark, [(doc_id, "abc") for doc_id in ids]),
        3,
        col("doc_id"),
        tolerance=0,
    )
    assert collect_sorted_tuples(sharded_df, "doc_id", "shard", "slot") == [
        (doc_id, *divmod(i, 4)) for i, doc_id in enumerate(ids)
    ]


def test_small_duplicate_groups_stay_in_one_shard(spark):
    rows = collect_dicts(
        shard_by_bytes(
            make_documents_df(
                spark, [(i, random_text(i // 3, 8)) for i in range(1500)]
            ),
            8,
        )
    )
    assert len({(row["text"], row["shard"]) for row in rows}) == 500


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(None, None)],
        [(1, "twice"), (1, "twice"), (None, "")],
        [(1, "long " * 10**6), (2, "a"), (3, "b")],
    ],
)
def test_assigns_slot_to_every_edge_case_row(spark, rows):
    actual = collect_by_shard_and_slot(
        shard_by_bytes(make_documents_df(spark, rows), 8)
    )
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(rows)
    assert all(0 <= row["shard"] < 8 for row in actual)


def test_plan_has_one_shuffle_and_no_python_udfs(spark, small_data):
    plan = get_physical_plan(
        shard_by_bytes(spark.read.parquet(f"{small_data}/documents.parquet"), 8)
    )
    assert plan.count("Exchange") == 1
    assert "Python" not in plan and "Arrow" not in plan
