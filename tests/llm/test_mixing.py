"""Tests for source mixing, checked against hand-computed targets and the guarantees of systematic sampling."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from chargegrid.llm import queries
from chargegrid.llm.mixing import (
    MixConfig,
    mix_sources,
    plan_mix,
    assign_weights_round_robin,
)
from tests.helpers import collect_dicts, settings, collect_sorted_tuples, work_done
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    plans_run,
    with_conflicting_columns,
)
from tests.llm.test_substring_dedup import words_of


def make_source_docs_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, source string, text string")


def make_weights_df(spark, weights):
    return spark.createDataFrame(list(weights), "source string, weight double")


def reference_targets(sizes, weights, config):
    """Allocate the word budget by weight, repeatedly capping sources at the epoch limit and redistributing the excess."""
    capped = {}
    while True:
        remaining_budget = config.volume * sum(sizes.values()) - sum(capped.values())
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        targets = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        over_cap = [
            source
            for source in targets
            if targets[source] > config.most_epochs * sizes[source]
        ]
        if not over_cap:
            return targets | capped
        capped |= {source: config.most_epochs * sizes[source] for source in over_cap}


def assert_systematic_sample(plan, weights, config):
    by_source = defaultdict(list)
    for row in plan:
        by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in rows) for source, rows in by_source.items()
    }
    targets = reference_targets(sizes, weights, config)
    for source, rows in by_source.items():
        ((source_size, target),) = {(row["source_size"], row["target"]) for row in rows}
        assert source_size == sizes[source] and target == pytest.approx(targets[source])
        assert not any(row["copies"] for row in rows if not row["size"])
        epochs, non_empty_rows = targets[source] / max(sizes[source], 1), [
            row for row in rows if row["size"]
        ]
        assert all(
            math.floor(epochs) <= row["copies"] <= math.ceil(epochs)
            for row in non_empty_rows
        )
        for size in {row["size"] for row in non_empty_rows}:
            copies_up_to_size = [
                row["copies"] for row in non_empty_rows if row["size"] <= size
            ]
            assert abs(sum(copies_up_to_size) - epochs * len(copies_up_to_size)) < 1
        sampled_words = sum(row["copies"] * row["size"] for row in rows)
        assert abs(sampled_words - targets[source]) <= max(row["size"] for row in rows)


def test_targets_are_capped_and_met_with_skewed_source_and_edge_cases(
    spark, any_corpus_size
):
    rows = [(i, "hot", "word " * (1 + i % 7)) for i in range(900)]
    rows += [
        (1000 + i, source, "a b c " * i)
        for i in range(20)
        for source in ("small", "é", None)
    ]
    rows += [(None, "odd", text) for text in EDGE_CASE_TEXTS * 2] + [
        (7, "blank", " "),
        (8, "long", "x " * 200_000),
    ]
    weights = {
        "hot": 1.0,
        "small": 90.0,
        "é": 0.2,
        None: 0.05,
        "odd": 0.004,
        "blank": 3.0,
        "long": 55.0,
    }
    docs = with_conflicting_columns(
        make_source_docs_df(spark, rows), "size", "target", "key", "origin", "before"
    )
    config = MixConfig(volume=1.2)
    plan = collect_dicts(
        plan_mix(docs, make_weights_df(spark, weights.items()), config)
    )
    actual = Counter((row["doc_id"], row["source"], row["size"]) for row in plan)
    assert actual == Counter(
        (doc_id, source, len(words_of(text))) for doc_id, source, text in rows
    )
    assert_systematic_sample(plan, weights, config)


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    docs = make_source_docs_df(
        spark,
        [
            (1, "a", "w " * 10),
            (2, "b", "w " * 30),
            (3, "c", "w " * 60),
            (4, "unlisted", None),
        ],
    )
    weights = make_weights_df(
        spark,
        [("a", 2.0), ("a", 3.0), ("b", 2.0), ("c", 1.0), ("c", None), ("absent", 9.0)],
    )

    def get_targets(volume):
        return [
            target
            for _, target in collect_sorted_tuples(
                plan_mix(docs, weights, MixConfig(volume)), "source", "target"
            )
        ]

    assert get_targets(0.16) == [10, 4, 2, 0]
    assert get_targets(1.5) == [20, 60, 70, 0]
    assert get_targets(9) == [20, 60, 120, 0]


def test_mix_matches_plan_and_depends_only_on_seed(spark):
    rows = [(i, "ab"[i % 2], f"text {i}") for i in range(200)] + [
        (None, None, "twice over")
    ] * 2
    docs = with_conflicting_columns(
        make_source_docs_df(spark, rows), "draw", "row", "key", "col"
    ).withColumn("tags", expr("map(1, 2)"))
    weights = make_weights_df(spark, [("a", 3.0), ("b", 1.0), (None, 1.0)])
    mixed = collect_dicts(mix_sources(docs, weights))
    planned_copies = Counter()
    for doc_id, copies in collect_sorted_tuples(
        plan_mix(docs.repartition(7), weights), "doc_id", "copies"
    ):
        planned_copies[doc_id] += copies
    assert (
        Counter(row["doc_id"] for row in mixed) == +planned_copies
        and planned_copies[None] == 4
    )
    for source in ("a", "b", None):
        draws = sorted(row["draw"] for row in mixed if row["source"] == source)
        assert draws == list(range(len(draws)))
    assert_columns_preserved(mixed, "row", "key", "col")
    assert (
        Counter(
            row["doc_id"]
            for row in collect_dicts(mix_sources(docs, weights, MixConfig(seed=1)))
        )
        != +planned_copies
    )


def test_small_mix_shuffles_little_unsampled_text(spark, tmp_path):
    random_text_expr = "hex(aes_encrypt(repeat('text', 500), repeat('k', 16))) AS text"
    spark.range(5000).selectExpr(
        "id AS doc_id", "'a' AS source", random_text_expr
    ).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    with work_done(spark, tmp_path) as metrics:
        mixed = collect_dicts(
            mix_sources(
                docs, make_weights_df(spark, [("a", 1.0)]), MixConfig(volume=0.1)
            )
        )
    assert len({row["doc_id"] for row in mixed}) == len(mixed) == 500
    assert metrics.bytes_shuffled < 2 * sum(len(row["text"]) for row in mixed)


def test_heavily_duplicated_rows_are_spread_across_partitions(spark, huge_paths):
    docs = make_source_docs_df(
        spark,
        [(None, "a", "the same")] * 300
        + [(doc_id, "a", "another one") for doc_id in range(100)],
    )
    with settings(spark, {"adaptive.coalescePartitions.enabled": "false"}):
        mixed = mix_sources(
            docs, make_weights_df(spark, [("a", 1.0)]), MixConfig(volume=2)
        )
        sampled_rows = collect_sorted_tuples(
            mixed, "draw", "text", spark_partition_id()
        )
    assert [draw for draw, *_ in sampled_rows] == list(range(800))
    partition_counts = Counter(
        partition_id for _, text, partition_id in sampled_rows if text == "the same"
    )
    assert partition_counts.total() == 600 and len(partition_counts) > 2


def test_weights_are_assigned_in_code_point_order_with_nulls_last(
    spark, any_corpus_size
):
    docs = make_source_docs_df(
        spark, [(0, source, "") for source in ("b", None, "é", "B", "", "b")]
    )
    assert dict(collect_sorted_tuples(assign_weights_round_robin(docs, (5, 2, 1)))) == {
        "": 5,
        "B": 2,
        "b": 1,
        "é": 5,
        None: 2,
    }


def test_empty_input_returns_empty_mix(spark):
    empty_df = make_source_docs_df(spark, [])
    assert (
        collect_dicts(mix_sources(empty_df, assign_weights_round_robin(empty_df, (1,))))
        == []
    )


def test_mixes_sample_documents_without_python_workers(spark, medium_data):
    with plans_run(spark) as plans:
        mixed = collect_dicts(queries.mix_documents(spark, medium_data))
    sources = sorted({row["source"] for row in mixed})
    assert_systematic_sample(
        mixed,
        {source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sources)},
        MixConfig(1.5),
    )
    assert all(row["taken"] == row["copies"] * row["size"] for row in mixed)
    assert plans and not any(
        keyword in plan for plan in plans for keyword in ("Python", "Pandas", "Arrow")
    )
