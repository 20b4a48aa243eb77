"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. Outputs are written to Parquet and read back, so losing an executor
recomputes at most the current stage. Stages with memory-intensive Python workers first make the executors release the
heap that earlier stages allocated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from chargegrid.llm.frames import column_named, release_executor_heaps
from chargegrid.llm.near_dedup import drop_near_duplicates
from chargegrid.llm.packing import cut_pieces, pack_pieces
from chargegrid.llm.pii.detector import redact_pii
from chargegrid.llm.quality import filter_by_quality
from chargegrid.llm.queries import PACKING_VOCABULARY, read_table, train_trusted_model
from chargegrid.llm.substring_dedup import remove_repeated_passages
from chargegrid.llm.vocabulary import get_vocabulary_path
from chargegrid.session import make_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop repetitive documents and those rejected by a model trained on the trusted documents in ``data_dir``.

    Null and empty texts are dropped, long texts are scored without truncation, and a score equal to the threshold
    passes. Duplicate rows are kept or dropped together, even if other columns are null. Extra columns pass through, and
    empty input gives empty output.
    """
    return filter_by_quality(
        docs, train_trusted_model(spark, data_dir), drop_repetitive=True
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Texts are compared without truncation, and a similarity equal to the threshold counts as a match. Rows with a null
    or blank text, a null id, or the same id as a retained document are all kept. Extra columns pass through, and empty
    input gives empty output.
    """
    release_executor_heaps(spark)
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each 20-word sequence, in texts of any length.

    Every row is kept, even if its text is null or entirely removed. Null ids sort last. Among rows with the same id,
    such as duplicate rows, only one keeps a shared passage. Extra columns pass through, and empty input gives empty
    output.
    """
    release_executor_heaps(spark)
    return _select_and_refresh_n_chars(
        remove_repeated_passages(docs, counts=False), docs.columns
    )


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace PII and access tokens with placeholders, in texts of any length.

    Overlapping matches share one placeholder. Every row is kept, including duplicates, and null or empty texts are
    unchanged. Extra columns pass through, and empty input gives empty output.
    """
    return _select_and_refresh_n_chars(redact_pii(docs), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Split documents into pieces, and return each piece's token ids and position in the packed sequences.

    A null or empty text becomes a single end-of-document token, and a very long text becomes many pieces. Pieces of
    equal length are placed in id order; duplicate rows and null ids get their own positions. Extra columns are dropped,
    and empty input gives empty output.
    """
    release_executor_heaps(spark)
    pieces = cut_pieces(docs, get_vocabulary_path(PACKING_VOCABULARY))
    return pack_pieces(pieces).select(
        "doc_id",
        "piece",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, and return the packed pieces.

    Each stage's output is written under ``work_dir``, which must not already contain it. The default is a new directory
    inside the shared scratch directory.
    """
    work_dir = work_dir or make_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}.parquet")
        docs = read_table(spark, work_dir, name)
    return docs


def _select_and_refresh_n_chars(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Select the given columns, recomputing ``n_chars`` if it is one of them."""
    return docs.withColumn("n_chars", length("text").cast("long")).select(
        *map(column_named, columns)
    )
