"""Connected components of a spatial graph with short edges.

Edges are merged in parallel within spatial tiles. An edge is promoted to the next, much coarser, tiling only if one of
its nodes appears in multiple tiles. The number of passes therefore depends on the size of the globe rather than on
path length (at most three at walking distance), and the geometry bounds the data held by each task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, first, row_number

from chargegrid.functions.sphere import AXES
from chargegrid.operators.scaling import (
    Materialized,
    coalesce_if_small,
    lookup_join,
    materialize,
)
from chargegrid.operators.spatial.kernels import merge_linked_nodes

# First-pass tiles are 2 ** 8 cells wide, and each subsequent pass uses tiles 2 ** 6 times wider.
FIRST_TILE_BITS, NEXT_TILE_BITS = 8, 6

CELL_COLS = tuple(f"cell_{axis}" for axis in AXES)
_MERGED_SCHEMA = f"model int, {', '.join(f'{name} bigint' for name in CELL_COLS)}, node bigint, root bigint"


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``model, node, component`` for every linked node, using one of its nodes as each component's ID.

    ``links`` holds one edge list per ``model``: ``node, other_node`` and one endpoint's non-negative ``CELL_COLS``.
    """
    passes = [_merge_within_tiles(links, FIRST_TILE_BITS)]
    while passes[-1].facts["seams"]:
        boundary_nodes = coalesce_if_small(passes[-1].rows, passes[-1].size).filter(
            "root != component"
        )
        next_links = boundary_nodes.selectExpr(
            "model", *CELL_COLS, "root AS node", "component AS other_node"
        )
        passes.append(_merge_within_tiles(next_links, NEXT_TILE_BITS))

    def get_labels(merged: Materialized) -> DataFrame:
        return merged.rows.filter("sighting = 1").select("model", "node", "component")

    components = get_labels(passes[0])
    for merged in passes[1:]:
        label_mapping = get_labels(merged).toDF("model", "component", "merged")
        components = lookup_join(
            components, label_mapping, ["model", "component"], "left", merged.size
        ).selectExpr("model", "node", "coalesce(merged, component) AS component")
    return components


def _merge_within_tiles(links: DataFrame, tile_bits: int) -> Materialized:
    """Return one row per node and tile, with its local ``root`` and its minimum root across tiles as ``component``."""
    tiled = links.selectExpr(
        "model",
        *(f"shiftright({name}, {tile_bits}) AS {name}" for name in CELL_COLS),
        "node",
        "other_node",
    )
    node_window = Window.partitionBy("model", "node").orderBy("root")
    merged = (
        tiled.groupBy("model", *CELL_COLS)
        .applyInArrow(merge_linked_nodes, _MERGED_SCHEMA)
        .withColumns(
            {
                "component": first("root").over(node_window),
                "sighting": row_number().over(node_window),
            }
        )
    )
    return materialize(merged, seams=expr("count_if(root != component)"))
