"""End-to-end tests for the corpus pipeline. All texts, including the junk and the email address, are synthetic."""

import numpy as np
from pyspark.sql.functions import expr, length, lit
from tokenizers import Tokenizer

import corpus_pipeline
from tests.helpers import collect_dicts, collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents_df,
    replace_random_words,
    random_text,
    with_conflicting_columns,
)


def make_corpus_df(spark, rows):
    return make_documents_df(spark, rows).withColumns(
        {"lang": lit("xx"), "n_chars": length("text").cast("long")}
    )


def write_corpus(spark, data_dir, texts):
    make_corpus_df(spark, texts.items()).write.parquet(f"{data_dir}/documents.parquet")
    spark.range(10).selectExpr(
        "id AS doc_id", "1 AS quality", "0 AS toxic"
    ).write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, tmp_path, json_vocabulary):
    clean_texts = {doc_id: random_text(doc_id, 150) for doc_id in range(20)} | {
        20: random_text(20, 200_000)
    }
    dirty_texts = {
        30: random_text(30, 150).upper(),
        31: clean_texts[1],
        32: replace_random_words(clean_texts[2], 0, 1),
        33: f"{random_text(33, 100)}\n{random_text(3, 60)}\n{random_text(133, 100)}",
        34: f"{random_text(34, 100)} ann@example.org",
        35: None,
    }
    packed_df = corpus_pipeline.run(
        spark,
        write_corpus(spark, tmp_path, clean_texts | dirty_texts),
        work_dir=str(tmp_path / "work"),
    )

    expected = clean_texts | {
        33: f"{random_text(33, 100)}\n{random_text(133, 100)}",
        34: f"{random_text(34, 100)} [EMAIL]",
    }
    redacted_df = spark.read.parquet(str(tmp_path / "work" / "pii.parquet"))
    assert collect_sorted_tuples(redacted_df) == [
        (doc_id, text, "xx", len(text)) for doc_id, text in expected.items()
    ]
    tokenizer = Tokenizer.from_file(json_vocabulary)
    pieces = collect_sorted_tuples(packed_df, "doc_id", "piece", "ids")
    token_ids = np.frombuffer(b"".join(piece[2] for piece in pieces), "<u4").tolist()
    assert token_ids == [
        token_id
        for text in expected.values()
        for token_id in [*tokenizer.encode(text).ids, 0]
    ]


def test_every_stage_handles_edge_cases_extra_columns_and_empty_input(spark, tmp_path):
    data_dir = write_corpus(
        spark, tmp_path, {doc_id: random_text(doc_id, 150) for doc_id in range(10)}
    )
    extra_columns = (
        "n_words",
        "key",
        "kept",
        "spans",
        "root",
        "block",
        "length",
        "offset",
        "count",
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, random_text(50, 40)),
        *[(60, random_text(60, 40))] * 2,
    ]
    docs_df = with_conflicting_columns(
        make_corpus_df(spark, rows).withColumn(
            "lang", expr("IF(doc_id > 5, lang, NULL)")
        ),
        *extra_columns,
    )
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, docs_df, data_dir)
        if name == "packing":
            assert result_df.count() == len(rows)
        else:
            assert result_df.dtypes == docs_df.dtypes
            assert_columns_preserved(collect_dicts(result_df), *extra_columns)
            assert result_df.filter("doc_id = 60").count() == 2
        assert collect_dicts(stage(spark, docs_df.limit(0), data_dir)) == []


def test_full_gc_runs_before_packing(spark, tmp_path, monkeypatch):
    def get_full_gc_count():
        collectors = (
            spark._jvm.java.lang.management.ManagementFactory.getGarbageCollectorMXBeans()
        )
        return sum(
            collector.getCollectionCount()
            for collector in collectors
            if collector.getName() == "PS MarkSweep"
        )

    gc_counts = [get_full_gc_count()]
    original_cut_pieces = corpus_pipeline.cut_pieces
    monkeypatch.setattr(
        corpus_pipeline,
        "cut_pieces",
        lambda *args: gc_counts.append(get_full_gc_count())
        or original_cut_pieces(*args),
    )
    assert (
        corpus_pipeline.pack(
            spark, make_corpus_df(spark, [(1, random_text(1, 20))]), str(tmp_path)
        ).count()
        == 1
    )
    assert gc_counts[1] > gc_counts[0]
