"""A per-language interpolated modified Kneser-Ney model (Chen and Goodman, 1998), stored as a DataFrame.

Tokens are UTF-8 bytes, so there is no vocabulary, tokeniser or out-of-vocabulary handling, and each n-gram packs into
one integer with the predicted byte lowest. The full model is never collected or broadcast. Instead, each block of
documents emits its distinct n-grams, joins against the sharded counts look up their probabilities, and the block sums
the log probabilities. N-grams are deduplicated within each block, so frequent ones do not become hot keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    least,
    lit,
    octet_length,
    shiftright,
    try_divide,
    when,
)
from pyspark.sql.types import StructType

from chargegrid.functions.numeric import total
from chargegrid.llm.arrays import byte_lengths, slice_by_size, unpack_binary
from chargegrid.llm.blocks import (
    decompress,
    get_uncompressed_sizes,
    with_compressed_text,
)
from chargegrid.llm.frames import (
    SLICE_SIZE,
    in_small_batches,
    apply_per_cogroup,
    apply_per_group,
    sanitise_text,
)
from chargegrid.operators.scaling import lookup_join, materialize, with_prefix_sum

# Upper and lower bounds on the target size of a single-language block. Blocks shrink within this range to use all cores.
BLOCK_BYTES, _FEWEST_BYTES = 2**25, 2**20
# Maximum number of block ids collected into one list for an n-gram.
_BLOCKS_PER_LIST = 1024
# Discounts for counts of 1, 2 and 3+, used when there are too few n-grams to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Start-of-text padding. This byte never occurs in valid UTF-8.
_PADDING = 0xFF


class LanguageModel(NamedTuple):
    """A trained model. ``contexts`` has ``lang, order, context``, discounted next-byte ``shares`` and ``backoff``."""

    order: int
    contexts: DataFrame
    short_entries: (
        int  # number of unigram and bigram entries, at most 256 + 256 ** 2 per language
    )


def language_key() -> Column:
    """Return ``lang`` as a join key. Null and the empty string are treated as a single separate language."""
    return sanitise_text("lang")


@in_small_batches
def train_language_model(trusted: DataFrame, order: int = 5) -> LanguageModel:
    """Count the n-grams in all ``lang, text`` rows and convert the counts to interpolation weights."""
    if not 2 <= order <= 7:
        raise ValueError("the order must be from 2 to 7")
    texts = trusted.select(language_key().alias("lang"), sanitise_text().alias("text"))
    partial_counts = texts.mapInArrow(
        _NgramKernels(order).count, "lang string, gram bigint, count bigint"
    )
    top_order_counts = materialize(
        partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    ).rows

    # Lower orders use continuation counts: the number of distinct bytes that precede the n-gram.
    extended_grams = top_order_counts.selectExpr(
        "lang", "gram", f"explode(sequence(1, {order - 1})) AS order"
    ).select("lang", "order", _last_bytes("gram", "order + 1").alias("gram"))
    continuation_counts = (
        extended_grams.distinct()
        .groupBy("lang", "order", _last_bytes("gram", "order").alias("gram"))
        .count()
    )
    counts = continuation_counts.unionByName(
        top_order_counts.withColumn("order", lit(order))
    )

    # A context has at most 256 distinct next bytes, which bounds the collected list.
    contexts = counts.groupBy(
        "lang", "order", shiftright("gram", 8).alias("context")
    ).agg(
        expr(
            "map_from_entries(collect_list(struct(int(gram & 255), count))) AS followers"
        ),
        F.sum("count").alias("total"),
        *(count_if(col("count") == freq).alias(f"seen_{freq}") for freq in range(1, 5)),
    )
    contexts = materialize(contexts).rows
    discounts = materialize(
        contexts.groupBy("lang", "order").agg(_estimate_discounts().alias("discounts"))
    )
    discount_sql = "discounts[int(least(count, 3)) - 1]"
    weights = lookup_join(
        contexts, discounts.rows, ["lang", "order"], "inner", discounts.size
    ).selectExpr(
        "lang",
        "order",
        "context",
        f"transform_values(followers, (byte, count) -> (count - {discount_sql}) / total) AS shares",
        f"aggregate(array_sort(map_values(followers)), 0D, (sum, count) -> sum + {discount_sql}) / total AS backoff",
    )
    model = materialize(
        weights, short=expr("coalesce(sum(IF(order <= 2, size(shares), 0)), 0)")
    )
    return LanguageModel(order, model.rows, model.facts["short"])


def score_perplexity(docs: DataFrame, model: LanguageModel, key: Column) -> DataFrame:
    """Score each ``lang, text`` row, returning its ``key``, ``lang``, ``n_bytes`` and per-byte ``perplexity``.

    ``own_perplexity`` is derived from the text's compressed size and estimates its perplexity given its own prefix.
    Both are null for empty or null text. For a language the model was not trained on, the perplexity is 256.
    """
    kernels = _NgramKernels(model.order)
    texts = docs.select(key.alias("key"), language_key().alias("lang"), "text")
    texts_with_block, num_partitions = _assign_blocks(texts)
    # N-gram extraction and scoring read the same columns, so Spark runs this exchange once and reuses it.
    by_block = (
        with_compressed_text(texts_with_block)
        .repartitionById(num_partitions, "block")
        .groupBy("block")
    )

    block_grams = apply_per_group(
        by_block, kernels.distinct, "lang string, block int, gram bigint"
    )
    by_gram = block_grams.groupBy("lang", "gram", expr(f"block DIV {_BLOCKS_PER_LIST}"))
    lookup_grams = by_gram.agg(collect_list("block").alias("blocks"))
    gram_costs = _with_interpolated_probability(lookup_grams, model).selectExpr(
        "explode(blocks) AS block", "gram", "float(-ln(probability)) AS cost"
    )
    metrics_schema = StructType.fromDDL(
        "lang string, n_bytes long, perplexity double, own_perplexity double"
    )
    output_schema = StructType([texts.schema["key"], *metrics_schema])
    return apply_per_cogroup(
        by_block,
        gram_costs.repartitionById(num_partitions, "block").groupBy("block"),
        kernels.add_up,
        output_schema,
    )


def _assign_blocks(texts: DataFrame) -> tuple[DataFrame, int]:
    """Return the texts with a ``block`` id that is unique across languages, and the number of partitions to use."""
    size = F.sum(coalesce(octet_length("text"), lit(0)) + 1)
    lang_sizes = materialize(
        texts.groupBy("lang").agg(size.alias("size")), bytes=total("size")
    )
    bytes_per_core = (
        lang_sizes.facts["bytes"] // texts.sparkSession.sparkContext.defaultParallelism
    )
    block_bytes = min(BLOCK_BYTES, max(_FEWEST_BYTES, bytes_per_core))
    block_counts = lang_sizes.rows.select(
        "lang", ceil(col("size") / block_bytes).alias("blocks")
    )
    block_offsets = materialize(
        with_prefix_sum(block_counts, [], ["lang"], col("blocks")),
        blocks=total("blocks"),
    )
    texts_with_block = lookup_join(
        texts, block_offsets.rows, ["lang"], "inner", block_offsets.size
    ).selectExpr(
        "key", "lang", "int(before + pmod(xxhash64(key), blocks)) AS block", "text"
    )
    # Cap the partition count by data size, so that the blocks of many small languages share partitions.
    return texts_with_block, max(
        1,
        min(
            block_offsets.facts["blocks"],
            2 * (lang_sizes.facts["bytes"] // block_bytes + 1),
        ),
    )


def _last_bytes(gram: str, count: str) -> Column:
    return expr(f"{gram} & (shiftleft(1L, 8 * ({count})) - 1)")


def _estimate_discounts() -> Column:
    """Estimate the three discounts for a language and order from the numbers of n-grams seen one to four times."""
    count_of_counts = {freq: F.sum(f"seen_{freq}") for freq in range(1, 5)}
    base_discount = try_divide(
        count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2]
    )
    estimates = [
        freq
        - (freq + 1)
        * base_discount
        * try_divide(count_of_counts[freq + 1], count_of_counts[freq])
        for freq in range(1, 4)
    ]
    is_valid = (least(*count_of_counts.values()) > 0) & (least(*estimates) > 0)
    return when(is_valid, array(*estimates)).otherwise(
        array(*map(lit, _FALLBACK_DISCOUNTS))
    )


def _with_interpolated_probability(grams: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``probability`` by interpolating from the uniform distribution up to the highest order, one join per order."""
    grams = grams.withColumn("probability", lit(1 / 256))
    join_keys = ["lang", "context"]
    for order in range(1, model.order + 1):
        weights = model.contexts.filter(col("order") == order).drop("order")
        grams = grams.withColumn(
            "context", _last_bytes("shiftright(gram, 8)", str(order - 1))
        )
        # The two lowest orders have few distinct contexts, so a plain shuffle join would be heavily skewed.
        if order <= 2:
            joined = lookup_join(grams, weights, join_keys, "left", model.short_entries)
        else:
            joined = grams.join(weights, join_keys, "left")
        interpolated = expr(
            "coalesce(shares[int(gram & 255)], 0) + coalesce(backoff, 1) * probability"
        )
        grams = joined.withColumn("probability", interpolated).drop(
            "context", "shares", "backoff"
        )
    return grams


@dataclass(frozen=True)
class _NgramKernels:
    """Arrow kernels for counting, deduplicating and scoring n-grams, one slice of text at a time."""

    order: int

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch["lang"]):
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                row_slices = slice_by_size(byte_lengths(texts), SLICE_SIZE)
                slice_counts = [
                    pc.value_counts(self._of(texts[row_slice])[0])
                    for row_slice in row_slices
                ]
                partial_counts = pa.Table.from_struct_array(
                    pa.concat_arrays(slice_counts)
                )
                sums = partial_counts.group_by("values", use_threads=False).aggregate(
                    [("counts", "sum")]
                )
                columns = {
                    "lang": pa.repeat(lang, len(sums)),
                    "gram": sums["values"],
                    "count": sums["counts_sum"],
                }
                yield from pa.table(columns).to_batches()

    def distinct(self, block: pa.Table) -> pa.Table:
        grams = pc.unique(
            pa.chunked_array(pc.unique(grams) for grams, _ in self._slices(block))
        )
        return pa.table(
            {name: pa.repeat(block[name][0], len(grams)) for name in ("lang", "block")}
            | {"gram": grams}
        )

    def add_up(self, block: pa.Table, gram_costs: pa.Table) -> pa.Table:
        gram_costs = gram_costs.sort_by("gram")
        sorted_grams = gram_costs["gram"].to_numpy()
        costs = gram_costs["cost"].to_numpy().astype(float)
        doc_costs = []
        for grams, offsets in self._slices(block):
            encoded = grams.dictionary_encode()
            byte_costs = costs[
                np.searchsorted(sorted_grams, encoded.dictionary.to_numpy())
            ][encoded.indices.to_numpy()]
            doc_costs += [
                segment.sum() for segment in np.split(byte_costs, offsets[1:-1])
            ]
        sizes = get_uncompressed_sizes(block["text"])
        nats = {
            "perplexity": np.array(doc_costs),
            "own_perplexity": np.log(256) * byte_lengths(block["text"]),
        }
        perplexities = {
            name: pa.array(np.exp(cost / np.maximum(sizes, 1)), mask=sizes == 0)
            for name, cost in nats.items()
        }
        return pa.table(
            {
                "key": block["key"],
                "lang": block["lang"],
                "n_bytes": sizes,
                **perplexities,
            }
        )

    def _slices(self, block: pa.Table) -> Iterator[tuple[pa.Array, np.ndarray]]:
        for row_slice in slice_by_size(
            get_uncompressed_sizes(block["text"]), SLICE_SIZE
        ):
            yield self._of(decompress(block["text"][row_slice]))

    def _of(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the n-gram ending at each byte, and the byte offsets of the texts."""
        data, offsets = unpack_binary(texts)
        padded = np.concatenate([np.zeros(7, np.uint8), data])
        grams = np.ndarray(len(data), ">i8", padded, strides=1) & 256**self.order - 1
        for position in range(self.order - 1):
            padding_mask = int.from_bytes(
                [_PADDING] * (self.order - 1 - position) + [0] * (position + 1)
            )
            grams[
                (offsets[:-1] + position)[np.diff(offsets) > position]
            ] |= padding_mask
        return pa.array(grams), offsets
