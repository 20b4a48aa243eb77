"""Sharding into near-equal bytes by histogram sort (Kale and Krishnan, 1993), in built-in functions only.

Rounds of exact counting on a narrow copy of the keys find splitters that meet a tolerance. The rows themselves are
then exchanged once. Each shard is made of several key ranges, so no task holds or numbers a whole shard.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    coalesce,
    col,
    expr,
    get,
    lit,
    octet_length,
    pmod,
    row_number,
    split,
    when,
    xxhash64,
)

from chargegrid.llm.frames import get_shuffle_partitions, spare_name
from chargegrid.operators.scaling import materialize

# A task sorts about this many bytes, until there are this many ranges; beyond that the ranges grow instead.
RANGE_BYTES, MOST_RANGES = 2**28, 2**15
# Each round puts this many probes around every splitter that is still too far off, and at least this many in all.
PROBES_PER_SPLITTER, FEWEST_PROBES = 8, 2048

# A row's position in the order is its key followed by this many bits of its tie-breaker.
_TIE_BREAKER_BITS = 32
_POSITION_TYPE = "decimal(29, 0)"


class _ProbeInterval(NamedTuple):
    """The rows between two neighbouring probes."""

    lowest: int
    highest: int
    size: int
    rows: int

    @property
    def has_several_keys(self) -> bool:
        return self.lowest >> _TIE_BREAKER_BITS < self.highest >> _TIE_BREAKER_BITS

    def may_part(self, largest_whole: float) -> bool:
        return self.has_several_keys or (
            self.lowest < self.highest and self.size > largest_whole
        )


def text_size(column: str = "text") -> Column:
    """A text's UTF-8 bytes and one for its separator. Null has only the separator."""
    return coalesce(octet_length(column), lit(0)).cast("long") + 1


def shard_by_bytes(
    docs: DataFrame,
    shards: int,
    key: Column | None = None,
    tie_breaker: str = "doc_id",
    size: Column | None = None,
    tolerance: float = 0.001,
    whole_share: float = 0.05,
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` there, gapless from 0 in the order of an integer ``key``.

    The key defaults to a hash of the text, which mixes the sources and keeps equal texts side by side; a null key is 0.
    Rows with equal keys stay in one shard unless they exceed ``whole_share`` of a shard's bytes, or a task's; a larger
    group may be parted by a hash of ``tie_breaker``. Every shard boundary is within ``tolerance`` of a shard's bytes of
    its ideal place, or else as near as whole groups and rows allow, since even a very long text is never cut. Repeated
    rows stay together and get a slot each. With few rows some shards are empty, and an empty table stays so. Other
    columns pass through unless they have an output's name. ``docs`` is read twice, and must give the same rows both
    times.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    key = coalesce((xxhash64("text") if key is None else key).cast("long"), lit(0))
    tie = pmod(xxhash64(tie_breaker), lit(2**_TIE_BREAKER_BITS))
    position = (key.cast("decimal(19, 0)") * 2**_TIE_BREAKER_BITS + tie).cast(
        _POSITION_TYPE
    )
    keys = materialize(
        docs.select(
            position.alias("position"),
            (text_size() if size is None else size).alias("size"),
        )
    ).rows

    cells = _histogram(keys, [])
    total = sum(cell.size for cell in cells)
    per_shard = math.ceil(
        min(max(get_shuffle_partitions(docs), total / RANGE_BYTES), MOST_RANGES)
        / shards
    )
    count = shards * per_shard
    # Boundaries inside a shard only divide work, so they need not be precise.
    goals = [
        (
            total * at / count,
            total / count / 4 if at % per_shard else tolerance * total / shards,
        )
        for at in range(1, count)
    ]
    while probes := _refine_probes(
        cells, goals, min(whole_share * total / shards, RANGE_BYTES)
    ):
        cells = _histogram(keys, probes)

    below, rows_below = (
        [0, *accumulate(getattr(cell, name) for cell in cells)]
        for name in ("size", "rows")
    )
    edges = [cell.lowest for cell in cells] + [cells[-1].highest + 1 if cells else 0]
    cuts = [_find_nearest_index(below, wanted) for wanted, _ in goals]
    first_rows = [0, *(rows_below[cut] for cut in cuts)]
    first_slots = [
        first - first_rows[at - at % per_shard] for at, first in enumerate(first_rows)
    ]

    place = spare_name("position")
    part = spare_name("range")
    ranged = docs.withColumn(place, position).withColumn(
        part, _search_sorted([edges[cut] for cut in cuts], col(place))
    )
    within_range = row_number().over(Window.partitionBy(part).orderBy(place)) - 1
    placed = {
        "shard": expr(f"int({part} DIV {per_shard})"),
        "slot": _array_literal(first_slots, "bigint")[col(part)] + within_range,
    }
    return ranged.repartitionById(count, part).withColumns(placed).drop(place, part)


def _histogram(keys: DataFrame, probes: list[int]) -> list[_ProbeInterval]:
    """The cells that are not empty, in order. There is at most one more than there are probes."""
    cells = keys.groupBy(_search_sorted(probes, col("position")).alias("cell")).agg(
        F.min("position"),
        F.max("position"),
        coalesce(F.sum("size"), lit(0)),
        F.count("*"),
    )
    return sorted(_ProbeInterval(*map(int, row[1:])) for row in cells.collect())


def _refine_probes(
    cells: list[_ProbeInterval], goals: list[tuple[float, float]], largest_whole: float
) -> list[int]:
    """The next round's probes; none once every goal of (bytes below, slack) is met or cannot be bettered."""
    if not cells:
        return []
    below = [0, *accumulate(cell.size for cell in cells)]
    holders = [
        cells[min(bisect_right(below, wanted), len(cells)) - 1] for wanted, _ in goals
    ]
    unmet = Counter(
        cell
        for cell, (wanted, slack) in zip(holders, goals)
        if abs(below[_find_nearest_index(below, wanted)] - wanted) > slack
        and cell.may_part(largest_whole)
    )
    if not unmet:
        return []
    probes = {edge for cell in holders for edge in (cell.lowest, cell.highest + 1)}
    each = max(PROBES_PER_SPLITTER, FEWEST_PROBES // unmet.total())
    for cell, splitters in unmet.items():
        # Probes fall between keys for as long as the cell holds more than one.
        bits = _TIE_BREAKER_BITS if cell.has_several_keys else 0
        low, high, parts = cell.lowest >> bits, cell.highest >> bits, each * splitters
        probes.update(
            (low + (high - low) * at // parts + 1) << bits for at in range(1, parts)
        )
    return sorted(probes)


def _find_nearest_index(values: list[int], wanted: float) -> int:
    """The index of the rising value nearest to ``wanted``, the lower on a tie."""
    above = min(bisect_right(values, wanted), len(values) - 1)
    return min(max(above - 1, 0), above, key=lambda at: abs(values[at] - wanted))


def _search_sorted(probes: list[int], position: Column) -> Column:
    """The number of sorted probes at or below a position, by binary search."""
    table = _array_literal(probes, _POSITION_TYPE)
    strides = _array_literal(
        [2**power for power in reversed(range(len(probes).bit_length()))], "int"
    )

    def advance(passed: Column, stride: Column) -> Column:
        return when(
            get(table, passed + stride - 1) <= position, passed + stride
        ).otherwise(passed)

    return aggregate(strides, lit(0), advance)


def _array_literal(values: list[int], kind: str) -> Column:
    """A literal array, sent as one string because ``lit`` makes a call to the JVM for each element."""
    return array_remove(split(lit(",".join(map(str, values))), ","), "").cast(
        f"array<{kind}>"
    )
