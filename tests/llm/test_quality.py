"""Test the language model against the textbook Kneser-Ney formulas and the classifier on held-out labels."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, expr

from chargegrid.llm.kneser_ney import score_perplexity, train_language_model
from chargegrid.llm.quality import (
    QualityThresholds,
    classify_quality,
    filter_by_quality,
    select_trusted_documents,
)
from tests.helpers import collect_dicts, collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    random_text,
    with_conflicting_columns,
)


class ReferenceNgramModel:
    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for length in range(order, 0, -1):
            count_of_counts = Counter(counts.values())
            self.discounts[length] = (0.5, 1.0, 1.5)
            if all(count_of_counts[k] for k in (1, 2, 3, 4)):
                base_discount = count_of_counts[1] / (
                    count_of_counts[1] + 2 * count_of_counts[2]
                )
                estimates = [
                    k
                    - (k + 1)
                    * base_discount
                    * count_of_counts[k + 1]
                    / count_of_counts[k]
                    for k in (1, 2, 3)
                ]
                if min(estimates) > 0:
                    self.discounts[length] = estimates
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text):
        padded = b"\xff" * (self.order - 1) + (text or "").encode()
        return [padded[i : i + self.order] for i in range(len(padded) - self.order + 1)]

    def probability(self, ngram):
        lower_order_prob = self.probability(ngram[1:]) if len(ngram) > 1 else 1 / 256
        if not (counts := self.followers.get(ngram[:-1])):
            return lower_order_prob
        discounts = {
            byte: self.discounts[len(ngram)][min(count, 3) - 1]
            for byte, count in counts.items()
        }
        return (
            counts.get(ngram[-1], 0)
            - discounts.get(ngram[-1], 0)
            + sum(discounts.values()) * lower_order_prob
        ) / sum(counts.values())

    def perplexity(self, text):
        neg_log_probs = [
            -math.log(self.probability(ngram)) for ngram in self.grams(text)
        ]
        return (
            math.exp(sum(neg_log_probs) / len(neg_log_probs)) if neg_log_probs else None
        )


def make_language_docs_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, lang string, text string")


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        make_language_docs_df(
            spark, [(seed, "xx", random_text(seed, 200)) for seed in range(30)]
        )
    )


def test_perplexity_matches_reference_model(spark, any_corpus_size):
    trusted_by_lang = {
        "xx": [random_text(seed, 40) for seed in range(20)] + EDGE_CASE_TEXTS,
        None: ["ab ab ac"],
        "new": [],
    }
    texts = [
        *EDGE_CASE_TEXTS,
        "ab",
        random_text(0, 40),
        random_text(50, 2000),
        random_text(51, 9).upper(),
    ]
    training_df = make_language_docs_df(
        spark,
        [
            (None, lang, text)
            for lang, lang_texts in trusted_by_lang.items()
            for text in lang_texts
        ],
    )
    docs_df = make_language_docs_df(
        spark,
        [
            (doc_id, lang, text)
            for lang in trusted_by_lang
            for doc_id, text in enumerate(texts)
        ],
    )
    scores = collect_dicts(
        score_perplexity(docs_df, train_language_model(training_df), col("doc_id"))
    )

    reference_models = {
        lang or "": ReferenceNgramModel(lang_texts, 5)
        for lang, lang_texts in trusted_by_lang.items()
    }
    assert reference_models["xx"].discounts[5] != (0.5, 1.0, 1.5)
    assert sum(
        reference_models["xx"].probability(b"ment" + bytes([byte]))
        for byte in range(256)
    ) == pytest.approx(1)
    assert len(scores) == docs_df.count()
    for row in scores:
        expected = reference_models[row["lang"]].perplexity(texts[row["key"]])
        assert row["perplexity"] == (expected and pytest.approx(expected, rel=1e-5))


def test_predicts_held_out_labels(spark, medium_data):
    docs_df, labels_df = (
        spark.read.parquet(f"{medium_data}/{name}.parquet")
        for name in ("documents", "labels")
    )
    predictions_df = classify_quality(
        docs_df,
        train_language_model(
            select_trusted_documents(docs_df, labels_df.filter("doc_id % 2 = 0"))
        ),
    )
    held_out_df = predictions_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
    pass_rates_df = held_out_df.groupBy("quality").agg(
        expr("avg(int(kept))"), expr("avg(int(kept AND NOT repetitive))")
    )
    (_, junk_perplexity_pass_rate, junk_pass_rate), (_, _, clean_pass_rate) = (
        collect_sorted_tuples(pass_rates_df)
    )
    assert (
        clean_pass_rate > 0.99
        and junk_pass_rate < 0.1
        and junk_perplexity_pass_rate < 0.2
    )


def test_filter_drops_junk_and_keeps_clean_rows_regardless_of_id(
    spark, model, any_corpus_size
):
    clean_rows = [(seed, "xx", random_text(seed, 60)) for seed in range(100, 120)]
    clean_rows += [
        clean_rows[0],
        (None, "xx", random_text(1, 9)),
        (1, "xx", random_text(2, 400_000)),
    ]
    clean_rows += [(2, "xx", "bane Zyx"), (3, None, random_text(3, 500))]
    # Synthetic, deliberately corrupted text.
    junk_rows = [
        (100, "xx", random_text(4, 60).upper()),
        (None, "xx", random_text(5, 60).replace(" ", "### ")),
    ]
    junk_rows += [(4, "xx", "bane " * 200), (5, "xx", None), (6, "xx", "")]
    junk_rows += [(doc_id, "xx", "$$$ !!! " * 9) for doc_id in range(200, 260)]
    docs_df = with_conflicting_columns(
        make_language_docs_df(spark, clean_rows + junk_rows), "key", "kept", "block"
    )
    actual = collect_dicts(filter_by_quality(docs_df, model, drop_repetitive=True))
    assert Counter(
        (row["doc_id"], row["lang"], row["text"]) for row in actual
    ) == Counter(clean_rows)
    assert_columns_preserved(actual, "key", "kept", "block")


def test_classifies_by_perplexity_and_only_flags_repetitive_text(spark, model):
    rows = [(seed, "xx", random_text(seed, 60)) for seed in range(100, 110)]
    rows += [(0, "xx", "bane " * 200), (200, "xx", "$!" * 9)]
    predictions = collect_sorted_tuples(
        classify_quality(make_language_docs_df(spark, rows), model),
        "doc_id",
        "kept",
        "repetitive",
    )
    assert predictions == [
        (0, True, True),
        *((seed, True, False) for seed in range(100, 110)),
        (200, False, False),
    ]


def test_threshold_equals_quantile_without_margin(spark, model):
    docs_df = make_language_docs_df(
        spark, [(seed, "xx", random_text(seed, 60)) for seed in range(100, 120)]
    )
    predictions_df = classify_quality(
        docs_df, model, QualityThresholds(quantile=0.75, margin=1, prior_bytes=0)
    )
    assert [
        is_kept
        for _, is_kept in collect_sorted_tuples(predictions_df, "perplexity", "kept")
    ] == [True] * 15 + [False] * 5


def test_trusted_documents_require_all_labels_high_quality_and_none_toxic(spark):
    rows = [
        (1, 1, 0),
        (1, 1, 0),
        (2, 1, 1),
        (3, 0, 0),
        (4, 1, None),
        (5, None, 0),
        (6, 1, 0),
        (6, 0, 0),
        (None, 1, 0),
    ]
    labels_df = spark.createDataFrame(rows, "doc_id long, quality int, toxic int")
    assert collect_sorted_tuples(
        select_trusted_documents(spark.range(9).toDF("doc_id"), labels_df)
    ) == [(1,), (4,)]


def test_empty_input_returns_no_predictions(spark):
    empty_df = make_language_docs_df(spark, [])
    assert (
        collect_dicts(classify_quality(empty_df, train_language_model(empty_df))) == []
    )
