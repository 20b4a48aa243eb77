"""Point labels, cluster summaries and zone comparisons derived from a fitted clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    get,
    lit,
    mode,
)

from chargegrid.functions.numeric import nan_to_null, total
from chargegrid.functions.sphere import (
    AXES,
    metres_to_chord,
    is_valid_coordinate,
    squared_chord_between,
    unit_vector,
)
from chargegrid.functions.status import is_available
from chargegrid.operators.dbscan import Clustering, get_cluster_labels
from chargegrid.operators.scaling import (
    coalesce_if_small,
    lookup_join,
    with_row_number,
    materialize,
)
from chargegrid.operators.spatial.boxtree import BoxTree
from chargegrid.operators.spatial.grid import (
    BUCKET_COLS,
    assign_bucket,
    explode_to_nearby_buckets,
)

NOISE_LABEL = -1

_COORD_COLS = ["latitude", "longitude"]


def _number_clusters(clustering: Clustering, model: int) -> DataFrame:
    """Return one model's members with a zero-based ``cluster_no``, ordered by each cluster's minimum core point id."""
    members = clustering.members.filter(col("model") == model)
    sort_cols = [asc_nulls_last("first_point_id"), "cluster"]
    cluster_numbers = with_row_number(
        get_cluster_labels(members), sort_cols, "cluster_no", clustering.size
    )
    return lookup_join(
        members,
        cluster_numbers.select("cluster", "cluster_no"),
        ["cluster"],
        "inner",
        clustering.size,
    )


def label_points(
    points: DataFrame, clustering: Clustering, model: int = 0
) -> DataFrame:
    """Label points that have valid coordinates with ``cluster_no`` (-1 for noise) and ``role`` (core, border, noise)."""
    labels = _number_clusters(clustering, model).select(
        *_COORD_COLS, "cluster_no", "core"
    )
    valid_points = points.filter(is_valid_coordinate()).select("point_id", *_COORD_COLS)
    return lookup_join(
        valid_points, labels, _COORD_COLS, "left", clustering.size
    ).selectExpr(
        "point_id",
        f"coalesce(cluster_no, {NOISE_LABEL}) AS cluster_no",
        "CASE core WHEN true THEN 'core' WHEN false THEN 'border' ELSE 'noise' END AS role",
    )


def summarise_models(clustering: Clustering) -> DataFrame:
    """Return each model's parameters, cluster count and point counts by role, including models with no clusters."""
    members = coalesce_if_small(clustering.members, clustering.size)
    counts = members.groupBy("model").agg(
        count_distinct("cluster").alias("clusters"),
        expr("sum(IF(core, weight, 0)) AS core_points"),
        expr("sum(IF(core, 0, weight)) AS border_points"),
    )
    models = clustering.models
    model_params = clustering.members.sparkSession.range(
        len(models), numPartitions=1
    ).select(
        col("id").cast("int").alias("model"),
        get(lit([model.name for model in models]), "id").alias("name"),
        get(lit([float(model.eps_m) for model in models]), "id").alias("eps_m"),
        get(lit([model.min_samples for model in models]), "id").alias("min_samples"),
        lit(clustering.points).cast("bigint").alias("points"),
    )
    summary = model_params.join(broadcast(counts), "model", "left").fillna(0)
    return summary.withColumn(
        "noise_points", expr("points - core_points - border_points")
    )


def profile_clusters(
    points: DataFrame, clustering: Clustering, model: int = 0
) -> DataFrame:
    """Aggregate each cluster's size, stations, available points, power, bounding box and most common district.

    Each cluster is identified by its minimum point id.
    """
    sites = clustering.members.filter(col("model") == model).select(
        *_COORD_COLS, "cluster"
    )
    valid_points = points.filter(is_valid_coordinate()).select(
        "point_id", "station_id", "status", "power_kw", "district", *_COORD_COLS
    )
    members = lookup_join(valid_points, sites, _COORD_COLS, "inner", clustering.size)
    profiles = members.groupBy("cluster").agg(
        F.min("point_id").alias("first_point_id"),
        count("*").alias("points"),
        count_distinct("station_id").alias("stations"),
        count_if(is_available()).alias("available"),
        total(nan_to_null("power_kw")).alias("total_power_kw"),
        *(
            expr(f"{agg_func}({name}) AS {agg_func}_{name}")
            for name in _COORD_COLS
            for agg_func in ("min", "max")
        ),
        mode("district", deterministic=True).alias("main_district"),
    )
    return profiles.drop("cluster")


def assign_points(
    points: DataFrame, clustering: Clustering, model: int = 0
) -> DataFrame:
    """Assign new points to existing clusters without refitting.

    Each point with valid coordinates gets the number of clustered points within the radius (``neighbours``), the
    number of clusters they belong to (``clusters_touched``) and the lowest ``cluster_no`` among them, or -1 if there
    are none. New points do not count as neighbours of each other.
    """
    chord = metres_to_chord(clustering.models[model].eps_m)
    radius_sql = f"{chord!r}D"
    members = assign_bucket(_number_clusters(clustering, model), radius_sql)
    targets = materialize(
        members.selectExpr(
            *BUCKET_COLS,
            "cluster_no",
            "site AS target",
            *AXES,
            "weight",
            "0D AS variance",
        )
    )
    tree = BoxTree(targets.rows, targets.size, [*BUCKET_COLS, "cluster_no"])

    valid_points = materialize(
        points.filter(is_valid_coordinate()).select("point_id", *_COORD_COLS)
    )
    probes = explode_to_nearby_buckets(
        valid_points.rows.select(_COORD_COLS).distinct().withColumns(unit_vector()),
        radius_sql,
    )
    neighbour_stats = (
        tree.weights_within(probes, chord)
        .groupBy(*_COORD_COLS)
        .agg(
            F.min("cluster_no").alias("cluster_no"),
            F.sum("target_weight").alias("neighbours"),
            count_distinct("cluster_no").alias("clusters_touched"),
        )
    )
    assigned = lookup_join(
        valid_points.rows, neighbour_stats, _COORD_COLS, "left", valid_points.size
    ).drop(*_COORD_COLS)
    return assigned.fillna(
        {"cluster_no": NOISE_LABEL, "neighbours": 0, "clusters_touched": 0}
    )


def compare_zones(
    before: DataFrame, after: DataFrame, max_distance_m: float
) -> DataFrame:
    """Classify cluster changes between two outputs of :func:`assign_zones`, with one row per ``side`` and cluster.

    Clusters form a bipartite graph: an old and a new cluster are linked if they share a point that has moved by at
    most ``max_distance_m``. Isolated clusters are labelled ``vanished`` or ``appeared``. Linked groups are ``kept``
    (one-to-one), ``merged`` (many-to-one), ``split`` (one-to-many) or ``regrouped`` (many-to-many). Only a star graph
    has a single cluster on one side, so a two-hop check is enough and connected components are not needed.
    """
    squared_chord = squared_chord_between(
        "old.latitude", "old.longitude", "new.latitude", "new.longitude"
    )
    shared_points = (
        before.alias("old")
        .join(after.alias("new"), "point_id")
        .filter(squared_chord <= metres_to_chord(max_distance_m) ** 2)
    )
    links = shared_points.groupBy(
        col("old.zone").alias("old"), col("new.zone").alias("new")
    ).count()
    both_directions_sql = (
        "stack(2, 'before', old, 'after', new, 'after', new, 'before', old)"
    )
    edges = materialize(
        links.selectExpr(
            f"{both_directions_sql} AS (side, zone, other_side, partner)",
            "count AS shared",
        )
    )

    def join_partner_attributes(df: DataFrame, zone_attributes: DataFrame) -> DataFrame:
        partner_attributes = zone_attributes.withColumnsRenamed(
            {"side": "other_side", "zone": "partner"}
        )
        return lookup_join(
            df, partner_attributes, ["other_side", "partner"], "inner", edges.size
        )

    degrees = edges.rows.groupBy("side", "zone").agg(count("*").alias("their_partners"))
    linked_zones = join_partner_attributes(edges.rows, degrees).groupBy(
        "side", "zone", "other_side"
    )
    linked_zones = materialize(
        linked_zones.agg(
            F.sum("shared").alias("shared_points"),
            count("*").alias("partners"),
            expr("min_by(partner, struct(-shared, partner)) AS partner"),
            expr("max(their_partners) = 1 AS is_centre"),
        )
    ).rows
    link_stats = join_partner_attributes(
        linked_zones,
        linked_zones.selectExpr("side", "zone", "is_centre AS partner_is_centre"),
    )
    change_sql = """CASE
        WHEN partners IS NULL THEN IF(side = 'before', 'vanished', 'appeared')
        WHEN is_centre AND partner_is_centre THEN 'kept'
        WHEN is_centre OR partner_is_centre THEN IF(is_centre = (side = 'after'), 'merged', 'split')
        ELSE 'regrouped' END AS change"""
    all_points = before.selectExpr("'before' AS side", "zone").union(
        after.selectExpr("'after'", "zone")
    )
    zone_sizes = all_points.groupBy("side", "zone").agg(count("*").alias("points"))
    return zone_sizes.join(link_stats, ["side", "zone"], "left").selectExpr(
        "side",
        "zone AS first_point_id",
        "points",
        "coalesce(shared_points, 0) AS shared_points",
        "coalesce(partners, 0) AS partners",
        "partner AS main_partner",
        change_sql,
    )


def assign_zones(
    points: DataFrame, clustering: Clustering, model: int = 0
) -> DataFrame:
    """Return each clustered point's id, coordinates and ``zone``, which is its cluster's minimum core point id."""
    members = clustering.members.filter(col("model") == model)
    labelled_sites = lookup_join(
        members,
        get_cluster_labels(members),
        ["model", "cluster"],
        "inner",
        clustering.size,
    )
    valid_points = points.filter(is_valid_coordinate()).select("point_id", *_COORD_COLS)
    return lookup_join(
        valid_points,
        labelled_sites.selectExpr(*_COORD_COLS, "first_point_id AS zone"),
        _COORD_COLS,
        "inner",
        clustering.size,
    )
