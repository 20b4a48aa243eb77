"""Semi-joins and anti-joins of long texts against a key table, shuffling only the rows that might match.

The keys are summarised in a blocked Bloom filter (Putze, Sanders and Singler, 2007), stored as a small table that Spark
builds and broadcasts. The filter has no false negatives, and possible false positives are resolved with an exact join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    expr,
    floor,
    get,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from chargegrid.llm.frames import spare_name
from chargegrid.operators.scaling import Materialized, materialize

# With four keys per 64-bit word, the false positive rate is 1 in 200. The filter is capped at 128 MB, which it reaches
# at 67 million keys; with four times as many keys the rate is 1 in 6.
KEYS_PER_WORD = 4
PAGE_WORDS = 2**8
MOST_PAGES = 2**16


def bloom_semi_join(rows: DataFrame, key: Column, keys: Materialized) -> DataFrame:
    """Return the rows whose ``key`` is in the single-column ``keys``. ``rows`` must be deterministic across reads.

    A key-only pass finds the filter's false positives, which go into a second filter. A row rejected by the second
    filter is a definite match (Larisch et al., 2017), so very few rows are shuffled even when most of them match.
    """
    candidates = bloom_prefilter(rows, key, keys)
    false_positives = materialize(
        _filter_by_exact_match(
            candidates.select(key.alias("key")).distinct(),
            col("key"),
            keys,
            is_listed=False,
        )
    )
    ambiguous, matched = _split_by_bloom_filter(candidates, key, false_positives)
    return matched.union(_filter_by_exact_match(ambiguous, key, keys, is_listed=True))


def bloom_anti_join(rows: DataFrame, key: Column, keys: Materialized) -> DataFrame:
    """Return the rows whose ``key`` is null or not in ``keys``. ``rows`` is read twice, so it must be deterministic."""
    candidates, unmatched = _split_by_bloom_filter(rows, key, keys)
    return unmatched.union(
        _filter_by_exact_match(candidates, key, keys, is_listed=False)
    )


def bloom_prefilter(rows: DataFrame, key: Column, keys: Materialized) -> DataFrame:
    """Return the matching rows plus a few false positives, without shuffling ``rows``."""
    candidates, _ = _split_by_bloom_filter(rows, key, keys)
    return candidates


def _filter_by_exact_match(
    rows: DataFrame, key: Column, keys: Materialized, is_listed: bool
) -> DataFrame:
    # Use a left join: the optimiser would push a semi-join or anti-join below the Bloom filter and shuffle every row.
    match_col = spare_name("listed")
    joined = rows.join(
        keys.rows.toDF(match_col).distinct().hint("merge"),
        key == col(match_col),
        "left",
    )
    return joined.filter(col(match_col).isNotNull() == is_listed).drop(match_col)


def _split_by_bloom_filter(
    rows: DataFrame, key: Column, keys: Materialized
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those that pass a Bloom filter built from ``keys`` and those that it rejects."""
    num_words = PAGE_WORDS * min(
        keys.size // (KEYS_PER_WORD * PAGE_WORDS) + 1, MOST_PAGES
    )

    def hash_to_word_and_mask(value: Column) -> tuple[Column, Column]:
        """Return a key's word index and the mask of its four bits within that word."""
        digest = xxhash64(value)
        mask = lit(0).cast("long")
        for shift in range(0, 24, 6):
            bit = shiftright(digest, shift).bitwiseAND(63).cast("int")
            mask = mask.bitwiseOR(call_function("shiftleft", lit(1).cast("long"), bit))
        return pmod(shiftright(digest, 24), lit(num_words)), mask

    # Cast to the join key's type, because equal values only hash equally when their types match.
    word_idx, mask = hash_to_word_and_mask(
        keys.rows[0].try_cast(rows.select(key).schema[0].dataType)
    )
    key_masks = keys.rows.select(word_idx.alias("id"), mask.alias("bits"))
    zero_words = rows.sparkSession.range(num_words).selectExpr("id", "0L AS bits")
    filter_words = (
        key_masks.union(zero_words).groupBy("id").agg(bit_or("bits").alias("bits"))
    )
    ordered_words = sort_array(collect_list(struct("id", "bits")))["bits"]
    pages = filter_words.groupBy(expr(f"id DIV {PAGE_WORDS}")).agg(ordered_words)

    page_col, words_col, flag_col = map(spare_name, ("page", "content", "is_possible"))
    word_idx, mask = hash_to_word_and_mask(key)
    joined = rows.join(
        broadcast(pages.toDF(page_col, words_col)),
        floor(word_idx / PAGE_WORDS) == col(page_col),
        "left",
    )
    might_contain = (
        get(words_col, (word_idx % PAGE_WORDS).cast("int")).bitwiseAND(mask) == mask
    )
    flagged = joined.withColumn(flag_col, might_contain).drop(page_col, words_col)
    passed, rejected = (
        flagged.filter(col(flag_col) == flag).drop(flag_col) for flag in (True, False)
    )
    return passed, rejected
