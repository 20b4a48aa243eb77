"""Skew handling for conversations with a very large number of turns, such as those under a placeholder id.

Once a conversation diverges from all others, its remaining turns form a linear chain that needs no trie construction.
Turns of long conversations are numbered using range partitioning and compared in chunks of bounded length. After a
chunk that no other conversation has at the same depth, the suffix is guaranteed to be unique, so it can stay as rows
distributed across tasks. A hash collision between chunks only makes the suffix start later.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from chargegrid.operators.scaling import (
    lookup_join,
    materialize,
    with_join_hint,
    with_prefix_sum,
)

STRETCH_TURNS = 2**12


class UniqueSuffixes(NamedTuple):
    """Suffixes split off from long conversations.

    ``cuts`` has each truncated ``conv_id``, its retained ``depth`` and its original depth, ``last``. ``chains`` has the
    trie nodes below the cut.
    """

    cuts: DataFrame
    chains: DataFrame

    def under(self, nodes: DataFrame) -> DataFrame:
        """Attach the suffix chains to the truncated conversations' trie. A chain has one leaf and saves no tokens."""
        joined = nodes.join(self.cuts, ["conv_id", "depth"], "left")
        updated_nodes = joined.withColumn(
            "n_children", expr("IF(last IS NULL, n_children, 1)")
        )
        return updated_nodes.drop("last").unionByName(self.chains)

    def moved(self, endings: DataFrame) -> DataFrame:
        """Move each truncated conversation's ending to the last node of its suffix chain."""
        joined = endings.join(self.cuts, ["conv_id", "depth"], "left")
        return joined.withColumn("depth", coalesce("last", "depth")).drop("last")


def split_unique_suffixes(turns: DataFrame) -> tuple[DataFrame, UniqueSuffixes | None]:
    """Split materialized ``conv_id, turn, content`` rows into prefixes and unique suffixes.

    The suffixes are ``None`` if no conversation is longer than ``STRETCH_TURNS``.
    """
    long_convs = materialize(
        turns.groupBy("conv_id")
        .agg(count("*").alias("last"))
        .filter(col("last") > STRETCH_TURNS)
    )
    if not long_convs.size:
        return turns, None
    # Duplicate rows can be numbered in any order, so the partition id acts as a salt that spreads them across ranges.
    flagged_turns = lookup_join(
        turns.withColumn("part", spark_partition_id()),
        long_convs.rows,
        ["conv_id"],
        "left",
        long_convs.size,
    )
    long_conv_turns = materialize(flagged_turns.filter("last IS NOT NULL")).rows
    numbered_turns = materialize(
        with_prefix_sum(
            long_conv_turns, ["conv_id"], ["turn", "content", "part"], lit(1)
        )
    ).rows

    cuts = materialize(_find_first_unique_depths(numbered_turns))
    turns_with_cut = lookup_join(
        numbered_turns, cuts.rows.drop("last"), ["conv_id"], "left", cuts.size
    )
    prefix_turns = turns_with_cut.filter("depth IS NULL OR before < depth").select(
        turns.columns
    )
    chains = turns_with_cut.filter("before >= depth").selectExpr(
        "conv_id",
        "before + 1 AS depth",
        "conv_id AS parent_conv_id",
        "1L AS n_convs",
        "bigint(before + 1 < last) AS n_children",
        "1L AS n_leaves",
        "0L AS saved_tokens",
    )
    return flagged_turns.filter("last IS NULL").select(turns.columns).union(
        prefix_turns
    ), UniqueSuffixes(with_join_hint(cuts.rows, cuts.size), chains)


def _find_first_unique_depths(numbered_turns: DataFrame) -> DataFrame:
    """Return ``conv_id, last`` and the ``depth`` just after a conversation's first unique chunk, if more turns follow.

    Only long conversations reach that depth, so short ones do not need to be compared.
    """
    depth_after_chunk = expr(
        f"(before DIV {STRETCH_TURNS} + 1) * {STRETCH_TURNS} + 1 AS depth"
    )
    digest = xxhash64(sort_array(collect_list(struct("before", "content"))))
    chunks = numbered_turns.groupBy("conv_id", "last", depth_after_chunk).agg(
        digest.alias("digest")
    )
    chunk_counts = chunks.groupBy("depth", "digest").agg(
        count("*").alias("holders"),
        F.min("conv_id").alias("conv_id"),
        F.min("last").alias("last"),
    )
    return (
        chunk_counts.filter("holders = 1 AND depth < last")
        .groupBy("conv_id", "last")
        .agg(F.min("depth").alias("depth"))
    )
