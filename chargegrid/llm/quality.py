"""Quality filtering: reject documents whose perplexity under a model of trusted text is unusually high for their language."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    percentile_approx,
    struct,
    try_divide,
    xxhash64,
)

from chargegrid.llm.bloom import bloom_semi_join, bloom_anti_join
from chargegrid.llm.frames import in_small_batches, sanitise_text
from chargegrid.llm.kneser_ney import LanguageModel, language_key, score_perplexity
from chargegrid.operators.scaling import lookup_join, materialize


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds that keep a document if its perplexity is at most ``margin`` times its language's ``quantile``.

    The margin lets a clean corpus pass without losses; with a margin of 1 and no prior, a fixed fraction is kept. A
    single unusual word can dominate a short text, so each text is smoothed with ``prior_bytes`` of typical text.

    An n-gram model cannot detect a text that repeats itself, so a text whose perplexity conditioned on its own prefix
    is below ``loop_perplexity`` is flagged as ``repetitive``. This flag does not affect ``kept``.
    """

    quantile: float = 0.5
    margin: float = 2.0
    prior_bytes: int = 128
    loop_perplexity: float = 2.0


def classify_quality(
    docs: DataFrame,
    model: LanguageModel,
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the size, perplexities, ``threshold``, ``kept`` and ``repetitive`` for each ``doc_id, lang, text`` row.

    Quantiles are computed over all documents after deduplicating texts. The threshold is inclusive, empty or null texts
    are rejected, and long texts are scored without truncation. A null language is reported as an empty string. In a
    language with no trusted text, no document is rejected for its perplexity. Duplicate rows and null ids are scored
    like any other row, other columns are ignored, and empty input produces empty output.
    """
    return (
        _compute_quality_flags(docs, model, limits)
        .select("key.doc_id", "*")
        .drop("key")
    )


def filter_by_quality(
    docs: DataFrame,
    model: LanguageModel,
    limits: QualityThresholds = QualityThresholds(),
    drop_repetitive: bool = False,
) -> DataFrame:
    """Return the rows that :func:`classify_quality` keeps, with all columns, optionally dropping repetitive ones."""
    is_rejected = ~col("kept") | col("repetitive") & lit(drop_repetitive)
    return bloom_anti_join(
        docs,
        _row_key(),
        materialize(
            _compute_quality_flags(docs, model, limits)
            .filter(is_rejected)
            .select("key")
        ),
    )


def select_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return documents with at least one good label and no bad or toxic labels. Other documents are not shuffled."""
    doc_labels = labels.groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max("toxic").alias("toxic")
    )
    trusted_ids = materialize(
        doc_labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1").select("doc_id")
    )
    return bloom_semi_join(docs, col("doc_id"), trusted_ids)


def _row_key() -> Column:
    """Build a join key from ``doc_id`` and a content hash, to distinguish rows with duplicate or null ids."""
    return struct("doc_id", xxhash64(language_key(), sanitise_text()).alias("version"))


@in_small_batches
def _compute_quality_flags(
    docs: DataFrame, model: LanguageModel, limits: QualityThresholds
) -> DataFrame:
    scores = materialize(score_perplexity(docs, model, _row_key())).rows
    distinct_scores = scores.select("lang", "key.version", "perplexity").distinct()
    quantiles = materialize(
        distinct_scores.groupBy("lang").agg(
            percentile_approx("perplexity", limits.quantile).alias("typical")
        )
    )
    adjusted_margin = F.pow(
        limits.margin, 1 + try_divide(lit(limits.prior_bytes), col("n_bytes"))
    )
    flags = {
        "kept": col("perplexity") <= col("threshold"),
        "repetitive": col("own_perplexity") < limits.loop_perplexity,
    }
    return (
        lookup_join(scores, quantiles.rows, ["lang"], "inner", quantiles.size)
        .withColumn("threshold", col("typical") * adjusted_margin)
        .withColumns(
            {name: coalesce(condition, lit(False)) for name, condition in flags.items()}
        )
        .drop("typical")
    )
