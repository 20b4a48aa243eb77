"""A distributed k-means tree index over any number of vectors, fitted and stored on the executors.

The tree is made of *subtrees* that each fit in one task. An oversized node gets a subtree fitted on a bounded sample of
its vectors, which are then assigned to that subtree's leaves. This repeats until the nodes are small enough to become
*cells*. A cell is a single row holding its vectors and a final subtree fitted on all of them. As the table grows, leaf
size therefore stays constant and the tree gets deeper.

Each node is identified by the path of leaves that leads to it, such as ``/17/3``.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, count_if, expr, lit, regexp_replace

from chargegrid.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
)
from chargegrid.llm.frames import (
    apply_per_cogroup,
    apply_per_group,
    get_shuffle_partitions,
)
from chargegrid.llm.kmeans_tree import KMeansTree
from chargegrid.llm.vectors import to_matrix, get_max_dimension
from chargegrid.operators.scaling import (
    Materialized,
    lookup_join,
    materialize,
    with_prefix_sum,
)

# Maximum vectors per cell. The limit is lowered to keep the cluster busy, but not below this many leaves' worth.
CELL_VECTORS, _FEWEST_LEAVES = 8192, 8
# Minimum and maximum target rows per salt bucket (``team``). A node's rows are salted into buckets of one task's work.
_FEWEST_IN_TEAM, TEAM_ROWS = 64, 16_384
# Vectors sampled per expected cell when fitting a subtree (subject to the sample cap), and the lower bound on the
# maximum leaf size used for that fit.
_SAMPLED_PER_CELL, _SAMPLED_PER_LEAF = 256, 16

_CELL_SCHEMA = "node string, part bigint, first_copy bigint, payload binary"
_CELL_NAME_EXPR = "concat(node, '#', part) AS node"
_TEAM_KEY_COLUMNS = ("node", "team")

CogroupFunc = Callable[[pa.Table, pa.Table], pa.Table]
# Selects the subtree leaves to route each row to, best first, given the rows' vectors and accumulated efforts.
NodeSelector = Callable[
    [KMeansTree, np.ndarray, np.ndarray], list[np.ndarray] | np.ndarray
]


@dataclass(frozen=True)
class TreeConfig:
    """Tree parameters. ``leaf_vectors`` caps leaf size; ``fit_sample`` caps the sample for subtrees above the cells."""

    branching: int = 32
    leaf_vectors: int = 128
    fit_sample: int = 32_768


class Cell(NamedTuple):
    """A cell's subtree and its vectors, sorted by leaf. ``copies_before`` counts identical vectors with lower ids."""

    tree: KMeansTree
    ids: np.ndarray
    vectors: np.ndarray
    leaves: np.ndarray
    copies_before: np.ndarray

    @classmethod
    def unpacked(cls, payload: pa.Scalar, k: int) -> Cell:
        """Deserialise a cell, dropping duplicate vectors that would always lose the tie-break for the top ``k``."""
        tree, *arrays = pickle.loads(payload.as_py())
        return cls(KMeansTree(*tree), *(array[arrays[-1] <= k] for array in arrays))


class VectorIndex(NamedTuple):
    """``node, payload`` tables for each level's subtrees and for the cells, which are named ``<node>#<part>``.

    Vectors that no subtree can separate, such as duplicates, are spread over several parts: the first occurrence of
    each distinct vector, then the second occurrences, and so on. A cell's ``first_copy`` is the minimum, over its
    vectors, of the number of identical vectors with lower ids. ``overflow`` lists ``node, part, first_copy`` for every
    part after a node's first, if there are any.
    """

    levels: list[DataFrame]
    cells: Materialized
    overflow: Materialized | None

    def cells_for(self, k: int) -> DataFrame:
        """Return the cells containing a vector that could win the tie-break for the top ``k``."""
        return self.cells.rows.filter(col("first_copy") <= k).selectExpr(
            _CELL_NAME_EXPR, "payload"
        )


def build_index(vectors: DataFrame, shape: TreeConfig = TreeConfig()) -> VectorIndex:
    """Build the index, assigning every ``id, vector`` row to a leaf."""
    assignments = materialize(_assign_root_node(vectors))
    limit = min(
        CELL_VECTORS,
        max(
            _FEWEST_LEAVES * shape.leaf_vectors,
            assignments.size // get_shuffle_partitions(vectors),
        ),
    )
    levels = []
    small_node_dfs = []
    unsplittable_dfs = []
    node_sizes = None
    while True:
        node_sizes = _compute_node_sizes(assignments.rows, node_sizes, limit)
        with_sizes = lookup_join(
            assignments.rows, node_sizes.rows, ["node"], "inner", node_sizes.size
        )
        small_node_dfs.append(
            with_sizes.filter(col("size") <= limit).selectExpr(
                "id", "vector", "node", "0L copy_no", "0L part"
            )
        )
        if node_sizes.facts["oversized"] > node_sizes.facts["splits"]:
            unsplittable_dfs.append(
                _split_oversized_nodes(
                    with_sizes.filter(f"size > {limit} AND NOT splits"), limit
                )
            )
        if not node_sizes.facts["splits"]:
            break
        sample_size_expr = (
            f"least({shape.fit_sample}, size * {_SAMPLED_PER_CELL} / {limit})"
        )
        sample = with_sizes.filter(
            f"splits AND pmod(xxhash64(id, node), size) < {sample_size_expr}"
        ).groupBy("node")
        subtrees = apply_per_group(
            sample, partial(_fit_subtree, shape, limit), "node string, payload binary"
        )
        levels.append(materialize(subtrees).rows)
        assignments = materialize(
            _descend(
                levels[-1],
                with_sizes.filter("splits"),
                lambda tree, rows, _: tree.assign(rows)[:, None],
            )
        )

    by_cell = reduce(DataFrame.union, small_node_dfs + unsplittable_dfs).groupBy(
        "node", "part"
    )
    cells = materialize(
        apply_per_group(by_cell, partial(_build_cell, shape), _CELL_SCHEMA)
    )
    overflow = (
        materialize(cells.rows.filter("part > 0").drop("payload"))
        if unsplittable_dfs
        else None
    )
    return VectorIndex(levels, cells, overflow)


def route(index: VectorIndex, queries: DataFrame, k: int, width: float) -> DataFrame:
    """Route queries to cells by best-bin-first search, returning ``id, vector, node, effort`` per query and cell.

    Each query reaches enough cells to hold ``k`` other vectors. The *effort* of reaching a leaf is the product of its
    1-based visit ranks in the subtrees on its path, and a query visits every leaf whose effort is within ``width``. The
    best branch is therefore searched widely, and later branches progressively more narrowly.
    """
    routed = _assign_root_node(queries)
    for subtrees in index.levels:
        routed = _descend(subtrees, routed, partial(leaves_within, k, width))
    if index.overflow:
        last_parts = (
            index.overflow.rows.filter(col("first_copy") <= k)
            .groupBy("node")
            .agg(F.max("part").alias("last"))
        )
        routed = lookup_join(routed, last_parts, ["node"], "left", index.overflow.size)
    part_expr = "explode(sequence(0L, coalesce(last, 0)))" if index.overflow else "0"
    return routed.withColumn("part", expr(part_expr)).selectExpr(
        "id", "vector", _CELL_NAME_EXPR, "effort"
    )


def leaves_within(
    k: int, width: float, tree: KMeansTree, queries: np.ndarray, efforts: np.ndarray
) -> list[np.ndarray]:
    return [
        tree.first_bins(query, width / effort, k + 1)
        for query, effort in zip(queries, efforts.tolist())
    ]


def cogroup_by_node(
    index_rows: DataFrame, probes: DataFrame, step: CogroupFunc, schema: str
) -> DataFrame:
    """Cogroup probes with index rows by ``node``, salting the probes by ``id``, and call ``step`` on each bucket."""
    probes = materialize(probes)
    bucket_size = min(
        TEAM_ROWS,
        max(_FEWEST_IN_TEAM, probes.size // get_shuffle_partitions(index_rows)),
    )
    bucket_counts = materialize(
        probes.rows.groupBy("node").agg(ceil(count("*") / bucket_size).alias("teams"))
    )
    probe_side, index_side = (
        lookup_join(df, bucket_counts.rows, ["node"], "inner", bucket_counts.size)
        for df in (probes.rows, index_rows)
    )
    probe_side = probe_side.withColumn("team", expr("pmod(xxhash64(id), teams)"))
    index_side = index_side.withColumn("team", expr("explode(sequence(0L, teams - 1))"))
    # A bucket is far more work than its byte size suggests, so set the partition count rather than leave it to AQE.
    num_partitions = probes.size // bucket_size + 1
    return apply_per_cogroup(
        *(
            df.repartition(num_partitions, *_TEAM_KEY_COLUMNS).groupBy(
                *_TEAM_KEY_COLUMNS
            )
            for df in (probe_side, index_side)
        ),
        step,
        schema,
    )


def _assign_root_node(vectors: DataFrame) -> DataFrame:
    return vectors.selectExpr("id", "vector", "'' AS node", "1D AS effort")


def _compute_node_sizes(
    assignments: DataFrame, parents: Materialized | None, limit: int
) -> Materialized:
    """Compute each node's ``size`` and ``splits`` flag, set if it is oversized and at most half its parent's size."""
    sizes = (
        assignments.groupBy("node")
        .agg(count("*").alias("size"))
        .withColumn("splits", col("size") > limit)
    )
    if parents:
        parent_sizes = parents.rows.selectExpr("node AS parent", "size AS parent_size")
        joined = sizes.join(
            parent_sizes,
            regexp_replace("node", "/[0-9]+$", "") == col("parent"),
            "left",
        )
        sizes = joined.selectExpr(
            "node",
            "size",
            "splits AND coalesce(2 * size <= parent_size, false) AS splits",
        )
    return materialize(
        sizes, splits=count_if("splits"), oversized=count_if(col("size") > limit)
    )


def _split_oversized_nodes(vectors: DataFrame, limit: int) -> DataFrame:
    """Split nodes into parts of ``limit`` vectors, ordered by each vector's rank among its duplicates (``copy_no``)."""
    ranked_by_vector = with_prefix_sum(
        vectors.select("id", "vector", "node"), ["vector"], ["id"], lit(1)
    )
    with_copy_no = materialize(
        ranked_by_vector.withColumnRenamed("before", "copy_no")
    ).rows
    ranked_by_node = with_prefix_sum(with_copy_no, ["node"], ["copy_no", "id"], lit(1))
    return ranked_by_node.selectExpr(
        "id", "vector", "node", "copy_no", f"before DIV {limit} AS part"
    )


def _descend(
    subtrees: DataFrame, rows: DataFrame, select_leaves: NodeSelector
) -> DataFrame:
    """Route each row to the selected leaves of its node's subtree. Rows whose node has no subtree are unchanged."""

    def assign_leaves(probes: pa.Table, subtree_rows: pa.Table) -> pa.Table:
        leaves = pa.nulls(len(probes), pa.list_(pa.int32()))
        if len(subtree_rows) and len(probes):
            tree = KMeansTree(*pickle.loads(subtree_rows["payload"][0].as_py()))
            selected = select_leaves(
                tree,
                to_matrix(probes["vector"], tree.width),
                probes["effort"].to_numpy(),
            )
            leaves = to_list_array(
                np.concatenate(selected), lengths_to_offsets(list(map(len, selected)))
            )
        return probes.select(columns).append_column("leaves", leaves)

    columns = ["id", "vector", "node", "effort"]
    schema = (
        "id bigint, vector array<double>, node string, effort double, leaves array<int>"
    )
    with_leaves = cogroup_by_node(subtrees, rows.select(columns), assign_leaves, schema)
    exploded = with_leaves.selectExpr("*", "posexplode_outer(leaves) AS (turn, leaf)")
    return exploded.selectExpr(
        "id",
        "vector",
        "concat_ws('/', node, leaf) node",
        "effort * coalesce(turn + 1, 1) effort",
    )


def _fit_subtree(shape: TreeConfig, limit: int, sample: pa.Table) -> pa.Table:
    sample_indices = np.random.default_rng(0).permutation(len(sample))[
        : shape.fit_sample
    ]
    points = to_matrix(
        sample.sort_by("id")["vector"].take(sample_indices),
        get_max_dimension(sample["vector"]),
    )
    # Target a leaf size below the limit to allow for sampling error.
    leaf_size = max(
        _SAMPLED_PER_LEAF, 0.75 * limit * len(points) / sample["size"][0].as_py()
    )
    tree = KMeansTree.fit(points, leaf_size, shape.branching)
    return pa.table(
        {"node": sample["node"][:1], "payload": [pickle.dumps(tuple(tree))]}
    )


def _build_cell(shape: TreeConfig, rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("id")
    vectors = to_matrix(rows["vector"], get_max_dimension(rows["vector"]))
    group_ids = (
        pack_binary(vectors.ravel(), vectors.shape[1] * np.arange(len(rows) + 1))
        .dictionary_encode()
        .indices.to_numpy()
    )
    counts = np.bincount(group_ids)
    copies_before = np.empty(len(rows), np.int32)
    copies_before[np.argsort(group_ids, kind="stable")] = concat_ranges(
        np.zeros_like(counts), counts
    )
    tree = KMeansTree.fit(
        vectors[copies_before == 0], shape.leaf_vectors, shape.branching
    )
    leaves = tree.assign(vectors)
    order = np.argsort(leaves, kind="stable")
    tree = tree._replace(sizes=np.bincount(leaves, minlength=len(tree.sizes)))
    payload = (
        tuple(tree),
        *(
            array[order]
            for array in (rows["id"].to_numpy(), vectors, leaves, copies_before)
        ),
    )
    cell_key = {column: rows[column][:1] for column in ("node", "part")}
    return pa.table(
        {
            **cell_key,
            "first_copy": [rows["copy_no"].to_numpy().min()],
            "payload": [pickle.dumps(payload)],
        }
    )
