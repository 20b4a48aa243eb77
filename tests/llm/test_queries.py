"""Test the corpus queries on the sample tables."""

import hashlib
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from chargegrid.llm import queries, queries_sql
from chargegrid.llm.vocabulary import load_definition
from tests.helpers import assert_same_rows, collect_dicts, collect_sorted_tuples
from tests.llm.test_pii import REFERENCE_PATTERNS, reference_find_pii

SQL_BY_QUERY = {
    queries.filter_urls: queries_sql.URL_VERDICTS_SQL,
    queries.group_near_duplicates: queries_sql.NEAR_DUPLICATE_GROUPS_SQL,
    queries.search_exactly: queries_sql.TOP_QUANTISED_SCORES_SQL,
    queries.remove_repeats: queries_sql.SUBSTRING_DEDUP_SQL,
}


@pytest.fixture(scope="module")
def texts(medium_data):
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{medium_data}/documents.parquet").to_pylist()
    }


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, medium_data, query):
    with duckdb.connect(
        config={"threads": 4, "memory_limit": "2GB", "temp_directory": ""}
    ) as conn:
        for table in ("documents", "embeddings", "pages"):
            conn.read_parquet(f"{medium_data}/{table}.parquet").create_view(table)
        expected = conn.sql(SQL_BY_QUERY[query])
        actual_df = query(spark, medium_data)
        assert actual_df.columns == expected.columns
        assert_same_rows(collect_sorted_tuples(actual_df), expected.fetchall())


def test_packing_preserves_token_ids_with_little_padding(
    spark, medium_data, texts, json_vocabulary
):
    tokenizer = Tokenizer.from_file(json_vocabulary)
    pieces = collect_dicts(queries.pack_documents(spark, medium_data))
    token_ids = {
        doc_id: np.array([*tokenizer.encode(text).ids, 0], "<u4")
        for doc_id, text in texts.items()
    }
    assert all(
        row["ids_crc32"]
        == zlib.crc32(token_ids[row["doc_id"]][row["start"] :][: row["length"]])
        for row in pieces
    )
    total_tokens = sum(map(len, token_ids.values()))
    assert sum(row["length"] for row in pieces) == total_tokens
    assert len({row["sequence_id"] for row in pieces}) <= 1.01 * total_tokens / 2048


def test_shards_contain_all_documents_and_are_balanced_by_size(
    spark, medium_data, texts
):
    sharded_df = queries.shard_documents(spark, medium_data)
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in sorted(texts.items())
    ]
    assert collect_sorted_tuples(sharded_df, "doc_id", "size", "text_crc32") == expected
    shard_sizes = dict(sharded_df.groupBy("shard").sum("size").collect())
    assert sorted(shard_sizes) == list(range(8))
    assert max(shard_sizes.values()) - min(shard_sizes.values()) <= 2 * max(
        size for _, size, _ in expected
    )


def test_pii_counts_match_reference_and_texts_without_digits_have_no_spans(
    spark, medium_data, texts
):
    rows = collect_dicts(queries.detect_document_pii(spark, medium_data))
    assert len(rows) == len(texts)
    for row in rows:
        expected_spans = list(reference_find_pii(texts[row["doc_id"]]))
        serialized_spans = [":".join(map(str, span)) for span in expected_spans]
        assert row["base_sha256"] == sha256(",".join(serialized_spans)) and set(
            serialized_spans
        ) <= set(row["spans"].split(","))
        assert Counter(
            {kind: row[f"n_{kind}"] for kind in REFERENCE_PATTERNS}
        ) == Counter(span[0] for span in expected_spans)
        assert not row["spans"] or any(map(str.isdigit, texts[row["doc_id"]]))


def test_encoding_digests_match_reference_tokenizer(
    spark, medium_data, texts, rank_vocabulary
):
    tokenizer = Tokenizer.from_str(load_definition(rank_vocabulary))
    encoded = (
        (doc_id, text, tokenizer.encode(text).ids)
        for doc_id, text in sorted(texts.items())
    )
    expected = [
        (
            doc_id,
            len(token_ids),
            sha256(",".join(map(str, token_ids))),
            sha256(text),
            len(text),
        )
        for doc_id, text, token_ids in encoded
    ]
    assert (
        collect_sorted_tuples(queries.encode_and_decode(spark, medium_data)) == expected
    )


def test_approximate_search_reaches_90_percent_recall(spark, data_root):
    table = pq.read_table(data_root / "sf0.1" / "embeddings.parquet")
    vec_ids = table["vec_id"].to_numpy()
    embeddings = np.array(table["embedding"].to_pylist())
    scores = np.where(vec_ids[:, None] == vec_ids, -np.inf, embeddings @ embeddings.T)
    nearest_ids = vec_ids[np.argsort(-scores)[:, :20]]
    expected = {
        (query_id, vec_id)
        for query_id, neighbour_ids in zip(vec_ids, nearest_ids)
        if query_id % 20 == 0
        for vec_id in neighbour_ids
    }
    actual = collect_sorted_tuples(
        queries.search_approximate_neighbours(spark, str(data_root / "sf0.1")),
        "query_id",
        "vec_id",
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.9 * len(expected)


def test_quality_predictions_cover_all_documents_and_match_labels(
    spark, medium_data, texts
):
    predictions = dict(
        collect_sorted_tuples(
            queries.score_document_quality(spark, medium_data).selectExpr(
                "doc_id", "kept AND NOT repetitive"
            )
        )
    )
    labels = pq.read_table(f"{medium_data}/labels.parquet").to_pylist()
    assert predictions.keys() == texts.keys()
    assert (
        np.mean([predictions[label["doc_id"]] == label["quality"] for label in labels])
        > 0.98
    )
