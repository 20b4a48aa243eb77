"""Best-fit packing of tokenised documents into training sequences.

Pieces of equal length are interchangeable, so the packing is planned on the length histogram, whose size depends only
on the capacity. Spark then ranks the pieces of each length and joins them to their placements. The result matches
packing all pieces in order on a single machine, so partitioning wastes no space.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    posexplode,
    row_number,
    struct,
    xxhash64,
)

from chargegrid.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
)
from chargegrid.llm.bpe import TOKEN_ID_DTYPE, BpeEncoder
from chargegrid.llm.frames import (
    Kernel,
    column_named,
    in_small_batches,
    spare_name,
    sanitise_text,
    with_kernel_columns,
)
from chargegrid.llm.vocabulary import load_definition
from chargegrid.operators.scaling import materialize

# Pieces of each length are ranked in hash buckets: the minimum bucket count and the approximate maximum bucket size.
FEWEST_LANES, PIECES_PER_LANE = 64, 16_384


def cut_pieces(
    docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenise each ``doc_id, text``, append ``end_id`` and split into pieces of at most ``capacity`` tokens.

    Returns ``doc_id, piece, start, length`` and the piece's ``ids`` as little-endian 32-bit integers. Only a document's
    first piece may be short. A null or empty text yields one piece containing ``end_id``. Duplicate rows and null ids
    are processed like any other row, other columns are ignored, and empty input gives an empty result.
    """
    definition = load_definition(vocabulary)

    def make_kernel() -> Kernel:
        encoder = BpeEncoder(definition)

        def kernel(texts: pa.Array) -> list[pa.Array]:
            ids, offsets = encoder.encode(texts)
            lengths = np.diff(offsets) + 1
            piece_counts = -(-lengths // capacity)
            ends = np.repeat(lengths, piece_counts) + capacity * concat_ranges(
                1 - piece_counts, piece_counts
            )
            starts = np.maximum(ends - capacity, 0)
            pieces = pack_binary(
                np.insert(ids, offsets[1:], end_id), lengths_to_offsets(ends - starts)
            )
            return [
                to_list_array(
                    pa.StructArray.from_arrays([starts, pieces], ["start", "ids"]),
                    lengths_to_offsets(piece_counts),
                )
            ]

        return kernel

    tokenised = with_kernel_columns(
        docs,
        sanitise_text(),
        make_kernel,
        pieces="array<struct<start: bigint, ids: binary>>",
    )
    return tokenised.select(
        "doc_id", posexplode("pieces").alias("piece", "cut")
    ).selectExpr(
        "doc_id",
        "piece",
        "cut.start",
        f"octet_length(cut.ids) DIV {TOKEN_ID_DTYPE.itemsize} AS length",
        "cut.ids",
    )


@in_small_batches
def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add a ``sequence_id`` and an ``offset``, both contiguous from 0, to rows of ``doc_id, piece, length``.

    Pieces of equal length are placed in a deterministic order based on their ids; duplicate rows are placed separately.
    Other columns pass through unless they share a name with an output column. A length outside 1 to ``capacity`` raises
    an error. Empty input gives an empty result.
    """
    materialized = materialize(pieces)
    bucket_col, rank_col, placement_col = map(spare_name, ("lane", "rank", "place"))
    num_buckets = max(FEWEST_LANES, materialized.size // PIECES_PER_LANE)
    bucketed = materialized.rows.withColumn(
        bucket_col, pmod(xxhash64("doc_id", "piece"), lit(num_buckets))
    )

    bucket_sizes = materialize(bucketed.groupBy("length", bucket_col).count()).rows
    placements = plan_sequences(
        dict(bucket_sizes.groupBy("length").sum("count").collect()), capacity
    )
    plan = pieces.sparkSession.createDataFrame(
        pa.table(
            list(np.array(placements, np.int64).reshape(-1, len(Placement._fields)).T),
            names=Placement._fields,
        )
    )

    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy(bucket_col)
    ) - col("count")
    rank_in_bucket = (
        row_number().over(
            Window.partitionBy("length", bucket_col).orderBy("doc_id", "piece")
        )
        - 1
    )
    ranked = bucketed.join(
        bucket_sizes.select("length", bucket_col, bucket_offset.alias(rank_col)),
        ["length", bucket_col],
    ).withColumn(rank_col, col(rank_col) + rank_in_bucket)
    relative_rank = f"({rank_col} - {placement_col}.first_rank)"
    placed = ranked.join(
        broadcast(plan.select("length", struct("*").alias(placement_col))), "length"
    ).filter(
        f"{relative_rank} BETWEEN 0 AND {placement_col}.sequences * {placement_col}.each - 1"
    )
    positions = {
        "sequence_id": expr(
            f"{placement_col}.first_sequence + {relative_rank} DIV {placement_col}.each"
        ),
        "offset": expr(
            f"{placement_col}.offset + {relative_rank} % {placement_col}.each * length"
        ),
    }
    return (
        placed.select(*map(column_named, pieces.columns), rank_col, placement_col)
        .withColumns(positions)
        .drop(rank_col, placement_col)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and the ``offsets`` and ``doc_ids`` of its pieces."""
    pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        aggregate(pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        pieces["offset"].alias("offsets"),
        pieces["doc_id"].alias("doc_ids"),
    )


class Placement(NamedTuple):
    """Assigns pieces of one length, from ``first_rank``, to consecutive sequences at ``offset``, ``each`` per sequence."""

    length: int
    first_rank: int
    first_sequence: int
    sequences: int
    each: int
    offset: int


class _SequenceRun(NamedTuple):
    """Consecutive sequences with the same free space."""

    gap: int
    first: int
    count: int


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[Placement]:
    """Compute placements from a histogram of piece lengths.

    A sequence holds at most two pieces longer than a third of the capacity. The longest remaining one is paired with
    the longest that still fits, which maximises the number of pairs. Smaller pieces are then packed best-fit
    decreasing. Each length opens only a few runs, and each placement either halves a run's free space or exhausts a
    length, so there are O(capacity * log(capacity)) placements.
    """
    if not all(length is not None and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    plan = _PackingPlan(histogram, capacity)
    lengths = sorted(histogram, reverse=True)
    large_lengths = [length for length in lengths if 3 * length > capacity]
    for length in large_lengths:
        for paired_length in (
            other for other in large_lengths if other <= min(length, capacity - length)
        ):
            num_pairs = (
                plan.left[length] // 2
                if paired_length == length
                else min(plan.left[length], plan.left[paired_length])
            )
            if num_pairs:
                plan.shelve(
                    plan.put(paired_length, plan.put(length, plan.open(num_pairs)))
                )
        if plan.left[length]:
            plan.shelve(plan.put(length, plan.open(plan.left[length])))
    for length in lengths[len(large_lengths) :]:
        while plan.left[length]:
            plan.fill_tightest(length)
    return plan.placements


class _PackingPlan:
    """Tracks the placements so far, the remaining piece counts and the sequence runs sorted by free space."""

    def __init__(self, histogram: dict[int, int], capacity: int):
        self.placements: list[Placement] = []
        self.left = Counter(histogram)
        self._histogram = histogram
        self._capacity = capacity
        self._runs: list[_SequenceRun] = []
        self._opened = 0

    def open(self, count: int) -> _SequenceRun:
        self._opened += count
        return _SequenceRun(self._capacity, self._opened - count, count)

    def put(
        self, length: int, run: _SequenceRun, per_sequence: int = 1
    ) -> _SequenceRun:
        rank = self._histogram[length] - self.left[length]
        self.placements.append(
            Placement(
                length,
                rank,
                run.first,
                run.count,
                per_sequence,
                self._capacity - run.gap,
            )
        )
        self.left[length] -= per_sequence * run.count
        return run._replace(gap=run.gap - per_sequence * length)

    def shelve(self, run: _SequenceRun) -> None:
        if run.gap and run.count:
            insort(self._runs, run)

    def fill_tightest(self, length: int) -> None:
        """Fill sequences in the best-fitting run for this length, or open new ones if no run has enough free space."""
        index = bisect_left(self._runs, (length,))
        best_fit = self._runs.pop(index) if index < len(self._runs) else None
        # Adding a piece makes a sequence an even better fit, so it takes all that fit before the next one gets any.
        per_sequence = min(
            (best_fit.gap if best_fit else self._capacity) // length, self.left[length]
        )
        run = best_fit or self.open(self.left[length] // per_sequence)
        num_filled = min(run.count, self.left[length] // per_sequence)
        self.shelve(self.put(length, run._replace(count=num_filled), per_sequence))
        self.shelve(
            _SequenceRun(run.gap, run.first + num_filled, run.count - num_filled)
        )
