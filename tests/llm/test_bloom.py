"""Tests for Bloom filter semi and anti joins, which filter by key without shuffling the non-matching rows."""

import pytest
from pyspark.sql.functions import col

from chargegrid.llm.bloom import bloom_semi_join, bloom_anti_join
from chargegrid.llm.quality import select_trusted_documents
from chargegrid.operators.scaling import materialize
from tests.helpers import collect_dicts, collect_sorted_tuples, work_done
from tests.llm.corpus import make_documents_df


def test_joins_are_exact_with_saturated_filter(spark, any_corpus_size):
    docs = make_documents_df(
        spark, [(doc_id, "text") for doc_id in (None, 3, 4, *range(300))]
    )
    keys = spark.createDataFrame(
        [(key,) for key in (None, 3, *range(0, 600, 3))], "doc_id int"
    )
    assert collect_sorted_tuples(
        bloom_semi_join(docs, col("doc_id"), materialize(keys))
    ) == collect_sorted_tuples(docs.join(keys, "doc_id", "left_semi"))
    assert collect_sorted_tuples(
        bloom_anti_join(docs, col("doc_id"), materialize(keys))
    ) == collect_sorted_tuples(docs.join(keys, "doc_id", "left_anti"))


@pytest.mark.parametrize("is_listed", [True, False])
def test_shuffles_only_texts_with_matching_keys(spark, tmp_path, huge_paths, is_listed):
    random_text_expr = "aes_encrypt(repeat('text', 250), repeat('k', 16)) AS text"
    spark.range(20_000).selectExpr("id AS doc_id", random_text_expr).write.parquet(
        str(tmp_path / "docs")
    )
    docs = spark.read.parquet(str(tmp_path / "docs"))
    labels = spark.range(0, 20_000, 20).selectExpr(
        "id AS doc_id", "1 AS quality", "0 AS toxic"
    )
    keys = materialize(labels.select("doc_id"))
    with work_done(spark, tmp_path) as metrics:
        actual = collect_dicts(
            select_trusted_documents(docs, labels)
            if is_listed
            else bloom_anti_join(docs, col("doc_id"), keys)
        )
    assert sorted(row["doc_id"] for row in actual) == [
        n for n in range(20_000) if (n % 20 == 0) == is_listed
    ]
    assert metrics.bytes_shuffled < 1.5 * keys.size * len(actual[0]["text"])


def test_semi_join_shuffles_little_text_with_high_match_rate_and_hot_key(
    spark, tmp_path, huge_paths
):
    random_text_expr = "aes_encrypt(repeat('text', 500), repeat('k', 16)) AS text"
    spark.range(15_000).selectExpr(
        "IF(id < 5000, 0, id) AS doc_id", random_text_expr
    ).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    keys = materialize(spark.range(0, 15_000, 2))
    with work_done(spark, tmp_path) as metrics:
        actual = collect_dicts(bloom_semi_join(docs, col("doc_id"), keys))
    assert sorted(row["doc_id"] for row in actual) == [0] * 5000 + list(
        range(5000, 15_000, 2)
    )
    assert metrics.bytes_shuffled < 0.05 * len(actual) * len(actual[0]["text"])
