"""Queries that run the corpus operators on the tables in a data directory, replacing large outputs with digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    regexp_replace,
    sha2,
    transform,
    trim,
)

from chargegrid.llm import bpe
from chargegrid.llm.approximate_search import nearest_neighbours
from chargegrid.llm.exact_search import exact_top_k
from chargegrid.llm.frames import sanitise_text
from chargegrid.llm.kneser_ney import LanguageModel, train_language_model
from chargegrid.llm.minhash import MinHashConfig
from chargegrid.llm.mixing import MixConfig, plan_mix, assign_weights_round_robin
from chargegrid.llm.near_dedup import find_near_duplicates
from chargegrid.llm.packing import cut_pieces, pack_pieces
from chargegrid.llm.pii.detector import default_model, detect_pii
from chargegrid.llm.pii.patterns import STRICT_KINDS
from chargegrid.llm.prefix_trie import build_prefix_trie, with_ending_digests
from chargegrid.llm.quality import classify_quality, select_trusted_documents
from chargegrid.llm.sharding import shard_by_bytes, text_size
from chargegrid.llm.spelling import count_words, group_variants, extract_words
from chargegrid.llm.substring_dedup import remove_repeated_passages
from chargegrid.llm.url_filter import ALLOW, BLOCK, UrlRule, apply_url_rules
from chargegrid.llm.vocabulary import get_vocabulary_path

PACKING_VOCABULARY = "byte_bpe_50k.json"
MULTILINGUAL_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

URL_RULES = (
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_trusted_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    """Train a language model on all documents that are trusted according to the ``labels`` table."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return train_language_model(select_trusted_documents(documents, labels))


def pack_documents(
    spark: SparkSession,
    data_dir: str,
    capacity: int = 2048,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Tokenise documents, split them into pieces and assign each piece a position in a training sequence."""
    vocabulary_path = get_vocabulary_path(PACKING_VOCABULARY, tokenizer_dir)
    pieces = cut_pieces(
        read_table(spark, data_dir, "documents"), vocabulary_path, capacity
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Assign each document a shard and slot, balancing the shards by byte size."""
    return shard_by_bytes(read_table(spark, data_dir, "documents"), shards).select(
        "doc_id",
        text_size().alias("size"),
        coalesce(crc32("text"), lit(0)).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def filter_urls(
    spark: SparkSession, data_dir: str, rules: tuple[UrlRule, ...] = URL_RULES
) -> DataFrame:
    """Return each page's allow or block verdict and the rule that matched."""
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def group_near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 2
) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep in each group."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), MinHashConfig(shingle_words)
    )


def search_exactly(
    spark: SparkSession, data_dir: str, k: int = 5, every: int = 50
) -> DataFrame:
    """Return the exact top ``k`` matches by quantised score for each embedding whose id is a multiple of ``every``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return exact_top_k(embeddings.filter(col("vec_id") % every == 0), embeddings, k)


def remove_repeats(spark: SparkSession, data_dir: str, window: int = 20) -> DataFrame:
    """Deduplicate passages and return each document's removed word count and a digest of the remaining words."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), window
    )
    normalised_text = trim(regexp_replace(sanitise_text(), r"[\x20\x09-\x0D]+", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def detect_document_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's strict PII matches, plus all its spans of the same four kinds."""

    def format_spans(spans_col: str) -> Column:
        return array_join(
            transform(
                spans_col, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_strict_spans(kind: str) -> Column:
        return expr(
            f"bigint(size(filter(strict_spans, span -> span.kind = '{kind}'))) AS n_{kind}"
        )

    return detect_pii(
        read_table(spark, data_dir, "documents"), default_model().only(STRICT_KINDS)
    ).select(
        "doc_id",
        *map(count_strict_spans, STRICT_KINDS),
        sha2(format_spans("strict_spans"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def encode_and_decode(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through BPE, returning token and character counts and digests of the ids and decoded bytes."""
    vocabulary_path = get_vocabulary_path(MULTILINGUAL_VOCABULARY, tokenizer_dir)
    return bpe.encode(
        read_table(spark, data_dir, "documents"), vocabulary_path, round_trip=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded_bytes, 256) AS decoded_sha256",
        "coalesce(try_element_at(ends, -1) - try_element_at(starts, 1), 0) AS n_characters",
    )


def search_approximate_neighbours(
    spark: SparkSession, data_dir: str, k: int = 20, every: int = 20
) -> DataFrame:
    """Return the ``k`` approximate nearest neighbours of each embedding whose id is a multiple of ``every``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings.filter(col("vec_id") % every == 0), embeddings, k
    )


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model trained on the trusted documents, and whether it is kept."""
    return classify_quality(
        read_table(spark, data_dir, "documents"), train_trusted_model(spark, data_dir)
    )


def mix_documents(
    spark: SparkSession,
    data_dir: str,
    weights: tuple[float, ...] = (5, 2, 1),
    config: MixConfig = MixConfig(volume=1.5),
) -> DataFrame:
    """Return the number of words sampled from each document, with ``weights`` assigned to sources round-robin."""
    documents = read_table(spark, data_dir, "documents")
    plan = plan_mix(documents, assign_weights_round_robin(documents, weights), config)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "copies",
    )


def group_spelling_variants(
    spark: SparkSession, data_dir: str, min_length: int = 6, min_count: int = 5
) -> DataFrame:
    """Map each word that meets the length and count minimums to the more frequent spelling it may be a variant of."""
    occurrences = extract_words(read_table(spark, data_dir, "documents"), min_length)
    return group_variants(count_words(occurrences, min_length, min_count))


def find_shared_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct conversation prefix with its conversation count and the savings from deduplicating it."""
    return with_ending_digests(
        build_prefix_trie(read_table(spark, data_dir, "conversations"))
    )
