"""Silhouette scores (Rousseeuw, 1987) using great-circle distance.

A clustered point scores ``(b - a) / max(a, b)``, where ``a`` is its mean distance to the rest of its cluster and ``b``
is its minimum mean distance to another cluster. Singleton clusters score 0, and noise points are excluded.

Bounds from the cluster centroids and variances prune the candidates for a site's nearest other cluster to about one.
Distances to that cluster and to the site's own are summed per pair of blocks, so no row is created per pair of sites.
This is exact at any scale, and quadratic in a cluster's distinct locations. With ``exact=False`` each cluster is first
downsampled to at most a few thousand sites, which makes the cost linear with an error well under 0.02.

Models with similar parameters share many clusters. Clusters with identical sites are deduplicated into one point cloud
(``cloud``), and distances between clouds are computed once for all models that contain them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    get,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    rint,
    shiftright,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from chargegrid.config import DbscanConfig
from chargegrid.functions.numeric import total
from chargegrid.functions.sphere import AXES, metres_to_chord, squared_chord
from chargegrid.operators.clusters import summarise_models
from chargegrid.operators.dbscan import Clustering, get_cluster_labels
from chargegrid.operators.scaling import (
    Materialized,
    coalesce_if_small,
    is_broadcastable,
    lookup_join,
    materialize,
    with_join_hint,
    repartition_by_size,
)
from chargegrid.operators.spatial.boxtree import BoxTree
from chargegrid.operators.spatial.kernels import sum_block_distances

# Each cluster is hashed into blocks of about this many sites.
BLOCK_SITES = 2048
# Number of distance calculations that cost about as much as processing one row in a typical step.
_DISTANCES_PER_ROW = 2000
# Width of a patch in multiples of the model's radius. A cluster's sites search for neighbouring clusters in one batch
# per patch. Clusters are at least about one radius apart, so few can be near any one patch.
_PATCH_RADII = 3

# Downsampling merges the sites in each grid cell; this many cells span a cluster's mean radius.
_CELLS_PER_RADIUS = 32
# A cell with more than 1 / _HEAVY_CELL of its cluster's points is split into 2 ** _FINE_BITS parts along each axis.
_HEAVY_CELL, _FINE_BITS = 64, 3

# Exceeds the rounding error of a variance computed as 1 - |centroid|^2; equivalent to about 6 m of spread.
_VARIANCE_MARGIN = 1e-12
_CLUSTER_KEYS = ["model", "cluster"]
_BLOCK_KEYS = ["target", "target_block"]
_ANGLES_SCHEMA = """
    askers array<struct<model: int, cluster: bigint>>, cloud bigint, points bigint, target bigint,
    site bigint, weight bigint, angle double"""
_SILHOUETTE_EXPR = """CASE
    WHEN b IS NULL THEN NULL
    WHEN points = 1 THEN 0
    ELSE coalesce(try_divide(b - a, greatest(a, b)), 0) END"""


def score_clusters(clustering: Clustering, exact: bool = True) -> DataFrame:
    """Return ``model, cluster, points, silhouette`` with each cluster's mean score, null for single-cluster models."""
    by_cluster = _score_sites(clustering, exact).groupBy(*_CLUSTER_KEYS, "points")
    return by_cluster.agg(expr("sum(weight * silhouette) / points AS silhouette"))


def _score_sites(clustering: Clustering, exact: bool) -> DataFrame:
    """Return ``model, cluster, points, weight, silhouette`` for each cluster member."""
    members = coalesce_if_small(clustering.members, clustering.size)
    clouds = _build_point_clouds(members)
    if not exact:
        members = _downsample_sites(members, clouds)
        clouds = _build_point_clouds(members)
    sites = _assign_blocks(members, clouds, clustering.models)
    block_pairs = _join_target_blocks(
        _build_distance_requests(sites, clouds), sites, int(clouds.facts["site_pairs"])
    )
    request_cols = ["askers", "cloud", "points", "target"]
    angles = block_pairs.select(*request_cols, "sites", "block").mapInArrow(
        sum_block_distances, _ANGLES_SCHEMA
    )
    # The intra-cluster mean includes the point itself at distance 0, so rescale it by points / (points - 1).
    return (
        angles.groupBy(*request_cols, "site", "weight")
        .agg(F.sum("angle").alias("mean"))
        .select("*", inline("askers"))
        .groupBy(*_CLUSTER_KEYS, "points", "site", "weight")
        .agg(
            expr(
                "max(IF(target = cloud, mean, NULL)) * try_divide(points, points - 1) AS a"
            ),
            expr("min(IF(target != cloud, mean, NULL)) AS b"),
        )
        .selectExpr(
            *_CLUSTER_KEYS, "points", "weight", f"{_SILHOUETTE_EXPR} AS silhouette"
        )
    )


def compute_silhouette_by_cluster(clustering: Clustering) -> DataFrame:
    """Return each cluster's score, labelled by ``first_point_id``, with its model's ``overall_silhouette``."""
    cluster_scores = materialize(score_clusters(clustering))
    model_scores = _aggregate_model_scores(
        cluster_scores.rows.withColumn("weight", col("points"))
    ).toDF("model", "overall_silhouette")
    return (
        cluster_scores.rows.join(
            with_join_hint(get_cluster_labels(clustering.members), cluster_scores.size),
            _CLUSTER_KEYS,
        )
        .join(broadcast(model_scores), "model")
        .select("model", "first_point_id", "points", "silhouette", "overall_silhouette")
    )


def evaluate_models(clustering: Clustering, exact: bool = True) -> DataFrame:
    """Return each model's summary and mean score. The score is null unless 2 <= clusters < clustered points."""
    return summarise_models(clustering).join(
        broadcast(_aggregate_model_scores(_score_sites(clustering, exact))),
        "model",
        "left",
    )


def flag_best_model(evaluations: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Flag as ``best`` the model with the lowest ``eps_m``, then ``min_samples``, within tolerance of the top score."""
    is_candidate = (
        f"coalesce(silhouette >= max(silhouette) OVER () - {tolerance!r}D, false)"
    )
    is_best = "contends AND row_number() OVER (ORDER BY contends DESC, eps_m, min_samples) = 1"
    return (
        evaluations.withColumn("contends", expr(is_candidate))
        .withColumn("best", expr(is_best))
        .drop("contends")
    )


def _aggregate_model_scores(scores: DataFrame) -> DataFrame:
    """Return the weighted mean score per model, or null if all of its clusters are singletons."""
    weighted_mean = "IF(max(points) > 1, sum(weight * silhouette) / sum(weight), NULL)"
    return scores.groupBy("model").agg(expr(f"{weighted_mean} AS silhouette"))


def _build_centroid_aggregates() -> list[Column]:
    return [expr(f"sum(weight * {axis}) / sum(weight) AS {axis}") for axis in AXES]


def _build_point_clouds(members: DataFrame) -> Materialized:
    """Return each cluster's ``cloud`` ID, point count, centroid and block count, and the total intra-cloud site pairs.

    Duplicate clusters share a cloud and are numbered from 0 in ``copy``. The checksum only has to distinguish clusters
    with the same size and first site, and each model has at most one of those.
    """
    clusters = members.groupBy(*_CLUSTER_KEYS).agg(
        F.min("site").alias("first_site"),
        count("*").alias("sites"),
        F.sum("weight").alias("points"),
        bit_xor(xxhash64("site", "weight", *AXES)).alias("checksum"),
        *_build_centroid_aggregates(),
    )
    clouds = (
        clusters.groupBy("first_site", "sites", "points", "checksum")
        .agg(sort_array(collect_list(struct(*_CLUSTER_KEYS, *AXES))).alias("clusters"))
        .withColumn("cloud", monotonically_increasing_id())
        .select("cloud", "sites", "points", posexplode("clusters").alias("copy", "one"))
        .select("one.*", "cloud", "copy", "sites", "points")
    )
    site_pairs = total(when(col("copy") == 0, F.pow("sites", 2)))
    return materialize(
        clouds.withColumn("blocks", ceil(col("sites") / BLOCK_SITES)),
        site_pairs=site_pairs,
    )


def _assign_blocks(
    members: DataFrame, clouds: Materialized, models: Sequence[DbscanConfig]
) -> Materialized:
    """Add each member's ``block_no`` and ``patch``, and its cluster's ``cloud, copy, points, blocks``."""
    centroid_cols = [f"centre_{axis}" for axis in AXES]
    cluster_stats = clouds.rows.drop("sites").withColumnsRenamed(
        dict(zip(AXES, centroid_cols))
    )
    sites = lookup_join(
        members.select(*_CLUSTER_KEYS, "site", *AXES, "weight"),
        cluster_stats,
        _CLUSTER_KEYS,
        "inner",
        clouds.size,
    )
    # Centre the patch grid on the centroid, so that a small cluster fits in a single patch.
    patch_width = get(
        lit([_PATCH_RADII * metres_to_chord(max(model.eps_m, 1)) for model in models]),
        "model",
    )
    patch_id = F.hash(
        *(
            rint((col(axis) - col(centroid_col)) / patch_width).cast("bigint")
            for axis, centroid_col in zip(AXES, centroid_cols)
        )
    )
    return materialize(
        sites.withColumns(
            {"block_no": pmod(xxhash64(*AXES), "blocks"), "patch": patch_id}
        ).drop(*centroid_cols)
    )


def _downsample_sites(members: DataFrame, clouds: Materialized) -> DataFrame:
    """Merge nearby sites of each cluster into their centroid, preserving the total weight.

    The mean distance to a cluster is never below half its mean radius, so grid cells are sized by that radius, and the
    error from using a centroid is second order in the cell size. Only a cell holding a large share of its cluster could
    add more error, so such cells are subdivided.
    """
    centroids = clouds.rows.selectExpr(
        *_CLUSTER_KEYS, "points", *(f"{axis} AS centre_{axis}" for axis in AXES)
    )
    mean_radius = F.sum(col("weight") * sqrt(squared_chord("centre_"))) / col("points")
    fine_cell_sizes = (
        lookup_join(members, centroids, _CLUSTER_KEYS, "inner", clouds.size)
        .groupBy(*_CLUSTER_KEYS, "points")
        .agg(
            greatest(mean_radius / (_CELLS_PER_RADIUS << _FINE_BITS), lit(1e-13)).alias(
                "side"
            )
        )
    )
    merge_aggs = [
        F.min("site").alias("site"),
        F.sum("weight").alias("weight"),
        *_build_centroid_aggregates(),
    ]
    cell_keys = [*_CLUSTER_KEYS, *(f"cell_{axis}" for axis in AXES)]
    is_heavy = F.sum("weight").over(Window.partitionBy(*cell_keys)) * _HEAVY_CELL > col(
        "points"
    )
    return materialize(
        lookup_join(members, fine_cell_sizes, _CLUSTER_KEYS, "inner", clouds.size)
        .groupBy(
            *_CLUSTER_KEYS,
            "points",
            *(expr(f"floor({axis} / side) AS fine_{axis}") for axis in AXES),
        )
        .agg(*merge_aggs)
        .withColumns(
            {f"cell_{axis}": shiftright(f"fine_{axis}", _FINE_BITS) for axis in AXES}
        )
        .withColumn("part", when(is_heavy, col("site")))
        .groupBy(*cell_keys, "part")
        .agg(*merge_aggs)
        .select(*_CLUSTER_KEYS, "site", *AXES, "weight")
    ).rows


def _build_distance_requests(sites: Materialized, clouds: Materialized) -> DataFrame:
    """Return one row per block and ``target`` cloud, with the ``sites`` that need their mean distance to that cloud.

    ``askers`` lists the requesting clusters. Each receives the result for all of these sites, which is harmless: the
    target is also a cluster of its model, so an extra mean distance cannot be lower than a site's minimum.
    """
    variance_expr = (
        f"greatest(1 - x * x - y * y - z * z, 0D) + {_VARIANCE_MARGIN}D AS variance"
    )
    targets = clouds.rows.selectExpr(
        "model", "cloud AS target", *AXES, "blocks AS weight", variance_expr
    )
    tree = BoxTree(targets, clouds.size, ["model"], widest=clouds.size)
    inter_cluster = tree.contenders(
        sites.rows.drop("blocks"), ["patch"], excluding="cloud"
    )
    intra_cluster = sites.rows.withColumn("target", col("cloud"))
    return (
        intra_cluster.unionByName(
            inter_cluster.withColumnRenamed("target_weight", "blocks")
        )
        .groupBy("cloud", "points", "block_no", "target", "blocks")
        .agg(
            sort_array(collect_set(struct(*_CLUSTER_KEYS))).alias("askers"),
            collect_set(struct("site", "weight", *AXES)).alias("sites"),
        )
    )


def _join_target_blocks(
    requests: DataFrame, sites: Materialized, site_pairs: int
) -> DataFrame:
    """Join each request to every ``block`` of its target, sizing partitions by the number of distances to compute."""
    block_requests = requests.withColumn(
        "target_block", expr("explode(sequence(0, blocks - 1))")
    )
    pair_keys = [*_BLOCK_KEYS, "cloud", "block_no"]
    estimated_cost = sites.size + site_pairs // _DISTANCES_PER_ROW
    if is_broadcastable(sites.size):
        return repartition_by_size(block_requests, pair_keys, estimated_cost).join(
            broadcast(_collect_blocks(sites)), _BLOCK_KEYS
        )
    # Checkpointing the blocks forces a new shuffle, which lets adaptive query execution split a hot block.
    return repartition_by_size(
        block_requests.join(
            materialize(_collect_blocks(sites)).rows.hint("merge"), _BLOCK_KEYS
        ),
        pair_keys,
        estimated_cost,
    )


def _collect_blocks(sites: Materialized) -> DataFrame:
    """Collect each block's sites into an array of coordinates, each with its ``share`` of the cloud's weight."""
    weighted_coords = collect_list(struct(*AXES, expr("weight / points AS share")))
    deduplicated_sites = coalesce_if_small(sites.rows, sites.size).filter("copy = 0")
    return (
        deduplicated_sites.groupBy("cloud", "block_no")
        .agg(weighted_coords)
        .toDF(*_BLOCK_KEYS, "block")
    )
