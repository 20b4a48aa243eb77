"""A prefix trie over conversation turns, used to measure the savings from prefix caching or prefix deduplication.

1. Each distinct (role, text) pair is dictionary-encoded, turning a conversation into a list of ids. Very long
   conversations are truncated to little more than their shared prefix; see ``lone_tails``.
2. The lists are sorted and range-partitioned into *shards* with similar turn counts. Duplicates may span shards.
3. Each shard builds a ternary search tree and aggregates its node metrics.
4. Only nodes on the paths of a shard's first and last conversations can span shards, so only those are merged.

Each shard also receives the last conversation of the preceding shard. This tells it what has already been counted, so
it emits only its own contribution and merging is a plain sum, however many shards a node spans.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from chargegrid.functions.numeric import total
from chargegrid.llm.frames import get_shuffle_partitions, sanitise_text
from chargegrid.llm.lone_tails import split_unique_suffixes
from chargegrid.llm.ternary_tree import ROOT, TernaryTree
from chargegrid.operators.scaling import (
    Materialized,
    lookup_join,
    materialize,
    with_join_hint,
    with_prefix_sum,
)

# Approximate maximum number of turns per shard.
SHARD_TURNS = 2**18

_SUM_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
# Per-shard partial aggregate of a node. ``prefix`` is a digest of the node's turns if it may span shards, else null.
_PARTIAL_NODE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            ("shard", "conv_id", "depth", "parent_conv_id", *_SUM_COLUMNS), pa.int64()
        ),
        **dict.fromkeys(("prefix", "parent_prefix"), pa.binary()),
        "ended": pa.list_(pa.int64()),
    }
)
_DIGEST_SCHEMA = pa.schema(
    {"conv_id": pa.int64(), "depth": pa.int64(), "ends_sha256": pa.string()}
)
_DIGEST_BATCH_SIZE = 10_000


class PrefixTrie(NamedTuple):
    """A trie whose nodes are distinct turn prefixes, keyed by their conversations' minimum ``conv_id`` and ``depth``.

    ``nodes`` also has ``parent_conv_id``, the conversation count ``n_convs``, ``n_children``, and the subtree totals
    ``n_leaves`` and ``saved_tokens`` (the code points saved by storing or processing shared turns only once).
    ``endings`` lists the conversations that end at each node in ``ended``, as sorted chunks of bounded length.
    """

    nodes: DataFrame
    endings: DataFrame


def build_prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None
) -> PrefixTrie:
    """Build a trie from ``conv_id, turn, role, text`` rows. ``conversations`` may add ``conv_id`` values with no turns.

    Turns are ordered by turn number, nulls first, with ties broken by content digest. Duplicate rows count as separate
    turns. A null role or text is treated as empty, and rows with a null ``conv_id`` are dropped. Texts of any length
    are compared in full by SHA-256 and are never shuffled. Arbitrary skew in ``conv_id`` is supported. Other columns
    are ignored. If there are no conversations, the trie has no nodes, not even a root.
    """
    prefixes, suffixes = split_unique_suffixes(_hash_turns(turns))
    partials = materialize(
        _build_partial_nodes(_encode_conversations(prefixes, conversations)),
        boundary=count("prefix"),
    )
    resolved = _resolve_boundary_node_ids(partials)
    key_cols = ["conv_id", "depth", "parent_conv_id"]
    merged = (
        resolved.where("prefix IS NOT NULL")
        .groupBy(key_cols)
        .agg(*(F.sum(metric).alias(metric) for metric in _SUM_COLUMNS))
    )
    nodes = (
        resolved.where("prefix IS NULL").select(*key_cols, *_SUM_COLUMNS).union(merged)
    )
    endings = resolved.where("size(ended) > 0").select("conv_id", "depth", "ended")
    return (
        PrefixTrie(suffixes.under(nodes), suffixes.moved(endings))
        if suffixes
        else PrefixTrie(nodes, endings)
    )


def with_ending_digests(trie: PrefixTrie) -> DataFrame:
    """Add ``ends_sha256`` to each node: the hash of the sorted, comma-joined ids of the conversations that end there.

    Partial SHA-256 digests cannot be merged, so a node's id chunks are streamed through a single hasher and are never
    all held in memory.
    """
    chunks = trie.endings.repartition("conv_id", "depth").sortWithinPartitions(
        "conv_id", "depth", col("ended")[0]
    )
    serialized = chunks.selectExpr(
        "conv_id",
        "depth",
        "binary(array_join(CAST(ended AS array<string>), ',')) AS ids",
    )
    digests = serialized.mapInArrow(_hash_runs, from_arrow_schema(_DIGEST_SCHEMA))
    return trie.nodes.join(digests, ["conv_id", "depth"], "left").fillna(
        {"ends_sha256": hashlib.sha256().hexdigest()}
    )


def _hash_turns(turns: DataFrame) -> DataFrame:
    """Return ``conv_id, turn``, the ``content`` digest and the text ``length`` for each turn."""
    role = sanitise_text("role")
    text = sanitise_text("text")
    content = unhex(sha2(concat_ws(":", F.length(role), role, text), 256)).alias(
        "content"
    )
    valid_turns = turns.where("conv_id IS NOT NULL")
    return materialize(
        valid_turns.select(
            col("conv_id").cast("long"), "turn", content, F.length(text).alias("length")
        )
    ).rows


def _encode_conversations(
    hashed_turns: DataFrame, conversations: DataFrame | None
) -> Materialized:
    """Return one row per ``conv_id`` with its ``turn_ids``, text ``lengths`` and a ``weight`` for balancing shards."""
    dictionary = materialize(
        hashed_turns.select("content")
        .distinct()
        .withColumn("turn_id", monotonically_increasing_id())
    )
    encoded = lookup_join(
        hashed_turns, dictionary.rows, ["content"], "inner", dictionary.size
    )
    steps = encoded.select(
        "conv_id", struct("turn", "content", "turn_id", "length").alias("step")
    )
    if conversations is not None:
        steps = steps.unionByName(
            conversations.select(col("conv_id").cast("long")), allowMissingColumns=True
        )
    grouped = (
        steps.where("conv_id IS NOT NULL")
        .groupBy("conv_id")
        .agg(expr("sort_array(collect_list(step)) steps"))
    )
    sequences = grouped.selectExpr(
        "conv_id",
        "steps.turn_id turn_ids",
        "steps.length lengths",
        "size(steps) + 1 weight",
    )
    return materialize(sequences, weight=total("weight"))


def _build_partial_nodes(encoded: Materialized) -> DataFrame:
    total_weight = max(encoded.facts["weight"], 1)
    shard_size = min(
        SHARD_TURNS, math.ceil(total_weight / get_shuffle_partitions(encoded.rows))
    )
    with_offsets = with_prefix_sum(
        encoded.rows, [], ["turn_ids", "conv_id"], col("weight")
    )
    # Replicate each shard's last conversation to the shard where the next conversation starts.
    shard_expr = f"posexplode(array_distinct(array(before DIV {shard_size}, (before + weight) DIV {shard_size}))) AS (repeat, shard)"
    sharded = with_offsets.selectExpr("*", shard_expr).withColumn(
        "shard", col("shard").cast("int")
    )
    by_shard = sharded.repartitionById(total_weight // shard_size + 1, "shard").groupBy(
        "shard"
    )
    return by_shard.applyInArrow(
        _aggregate_shard, from_arrow_schema(_PARTIAL_NODE_SCHEMA)
    )


def _resolve_boundary_node_ids(partials: Materialized) -> DataFrame:
    """Replace each boundary node's id, including parent references, with its minimum ``conv_id`` across all shards."""
    boundary_nodes = partials.rows.where("prefix IS NOT NULL")
    n_boundary = partials.facts["boundary"]
    min_ids = boundary_nodes.groupBy("prefix").agg(F.min("conv_id").alias("least"))
    # Replicate the id mapping per shard to avoid skew: otherwise all of the root's children would land in one task.
    id_mapping = materialize(
        lookup_join(
            boundary_nodes.select("prefix", "shard"),
            min_ids,
            ["prefix"],
            "inner",
            n_boundary,
        )
    ).rows
    resolved = partials.rows
    for join_key, id_col in (
        ("prefix", "conv_id"),
        ("parent_prefix", "parent_conv_id"),
    ):
        resolved = resolved.join(
            with_join_hint(
                id_mapping.withColumnRenamed("prefix", join_key), n_boundary
            ),
            ["shard", join_key],
            "left",
        )
        resolved = resolved.withColumn(id_col, coalesce("least", id_col)).drop("least")
    return materialize(resolved).rows


def _aggregate_shard(rows: pa.Table) -> pa.Table:
    """Compute one shard's partial node aggregates, excluding anything already counted by earlier shards."""
    rows = rows.sort_by("before").to_pydict()
    tree = TernaryTree(rows["turn_ids"])
    overlap_path = tree.paths[0] if rows["repeat"][0] else []
    text_length, n_convs, n_children, n_leaves, saved_tokens = (
        [0] * len(tree) for _ in range(5)
    )
    min_conv_id = [2**63 - 1] * len(tree)
    ended = [[] for _ in range(len(tree))]
    for conv_id, path, lengths, is_replica in zip(
        rows["conv_id"], tree.paths, rows["lengths"], rows["repeat"]
    ):
        for node, length in zip(path[1:], lengths):
            text_length[node] = length
        if not is_replica:
            ended[path[-1]].append(conv_id)
            n_convs[path[-1]] += 1
            min_conv_id[path[-1]] = min(min_conv_id[path[-1]], conv_id)

    edges = list(tree.walk())
    depth = [0] * len(tree)
    parents = [None] * len(tree)
    for node, parent in edges:
        depth[node], parents[node] = depth[parent] + 1, parent
    for node, parent in reversed(edges):
        n_leaves[node] = max(n_leaves[node], 1)
        saved_tokens[node] += (n_convs[node] - 1) * text_length[node]
        min_conv_id[parent] = min(min_conv_id[parent], min_conv_id[node])
        n_convs[parent] += n_convs[node]
        n_children[parent] += 1
        n_leaves[parent] += n_leaves[node]
        saved_tokens[parent] += saved_tokens[node]
    n_leaves[ROOT] = max(n_leaves[ROOT], 1)

    # Avoid double counting: earlier shards already counted the overlap path's nodes, its leaf and one copy of its texts.
    counted_length = 0
    for node in reversed(overlap_path):
        counted_length += text_length[node]
        saved_tokens[node] += counted_length
        n_leaves[node] -= 1
        n_children[node] -= node != overlap_path[-1]

    min_conv_id = pa.array(min_conv_id, pa.int64())
    parents = pa.array(parents, pa.int64())
    prefixes = _prefix_digests(tree, overlap_path, tree.paths[-1])
    columns = [
        min_conv_id,
        depth,
        min_conv_id.take(parents),
        n_convs,
        n_children,
        n_leaves,
        saved_tokens,
    ]
    partials = pa.table(
        [
            [rows["shard"][0]] * len(tree),
            *columns,
            prefixes,
            prefixes.take(parents),
            ended,
        ],
        _PARTIAL_NODE_SCHEMA,
    )
    return partials.filter(pc.greater(partials["n_convs"], 0))


def _prefix_digests(tree: TernaryTree, *paths: list[int]) -> pa.Array:
    """Return a shard-independent digest of the turn prefix for each node on ``paths``, and null for other nodes."""
    digests = [None] * len(tree)
    for path in paths:
        hasher = hashlib.sha256()
        for node in path:
            hasher.update(tree.symbols[node].to_bytes(8))
            digests[node] = hasher.digest()
    return pa.array(digests, pa.binary())


def _hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for node_key, chunks in groupby(rows, key=lambda row: row[:2]):
            hasher = hashlib.sha256(next(chunks)[2])
            for *_, ids in chunks:
                hasher.update(b"," + ids)
            yield *node_key, hasher.hexdigest()

    digests = iter_digests()
    while batch_rows := list(islice(digests, _DIGEST_BATCH_SIZE)):
        yield pa.record_batch(list(zip(*batch_rows)), _DIGEST_SCHEMA)
