"""Exact DBSCAN (Ester et al., 1996) on the globe, by the grid method of Gan and Tao (2015).

Points on one spot become one weighted *site*. Sites fall into *cells* small enough that all sites of a cell are
neighbours, so clusters are connected components of cells rather than of points. Sites of ordinary cells find their
neighbours by a bucket join. A *crowded* cell is all core and never lists its pairs: it only has to learn whether it
touches the crowded cells around it. The work is thus near-linear even if a third of all points share one car park.

Several models are fitted in the same jobs, and those with the same radius share one neighbour search.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
)

from chargegrid.config import DbscanConfig
from chargegrid.functions.numeric import total
from chargegrid.functions.sphere import (
    AXES,
    metres_to_chord,
    is_valid_coordinate,
    squared_norm_sql,
    unit_vector,
)
from chargegrid.operators.scaling import (
    Materialized,
    coalesce_if_small,
    lookup_join,
    materialize,
    with_join_hint,
    repartition_by_size,
)
from chargegrid.operators.spatial.boxtree import BoxTree
from chargegrid.operators.spatial.components import CELL_COLS, connected_components
from chargegrid.operators.spatial.grid import prefix_as_other, join_within_radius

# A cell with more sites than this is crowded.
CROWD_SITES = 64

# A radius spans this many cells: a little over the square root of 3, so that a cell's diagonal stays within it.
_CELLS_PER_RADIUS = 1.75
# Doubles cannot tell shorter chords (a few micrometres) apart well enough to grid them.
_MIN_CHORD = 1e-12

_SITE_COLS = ("site", "latitude", "longitude", *AXES, "weight", "first_id")
_LINK_COLS = ["chord", *CELL_COLS, "cell", "other_cell"]


@dataclass(frozen=True)
class Clustering:
    """The fit of some models, each known by its position as ``model``, to ``points`` located points.

    ``members`` has one row for each model and clustered site: ``site, latitude, longitude, x, y, z``, its ``weight`` in
    points, their least id ``first_id``, whether it is ``core``, and its ``cluster``, an id without further meaning.
    Noise has no row. ``size`` counts the rows.
    """

    models: tuple[DbscanConfig, ...]
    points: int
    members: DataFrame
    size: int


def fit_clusters(points: DataFrame, models: Sequence[DbscanConfig]) -> Clustering:
    """Cluster the points that have valid coordinates.

    A border point within reach of several clusters joins the one with the least core ``point_id``, as it would in a
    sequential run over points sorted by id.
    """
    if not models:
        raise ValueError("give at least one model")
    chords = sorted({_get_eps_chord(model) for model in models})
    strictest = max(model.min_samples for model in models)
    sites = materialize(_aggregate_sites(points), points=total("weight"))
    size = sites.size * len(chords)

    gridded = _assign_grid_cells(sites.rows, chords)
    cells = _aggregate_cells(coalesce_if_small(gridded, size), strictest)
    placed = lookup_join(
        gridded, cells.rows.drop("sites"), ["chord", *CELL_COLS], "inner", cells.size
    )

    # With min_samples up to 2 any neighbour makes a site core, so there are no densities to count and no borders.
    has_borders = strictest > 2
    if has_borders:
        placed = materialize(_with_density(placed, size, strictest)).rows
        found = materialize(_find_densest_neighbours(placed, size))
        contacts = coalesce_if_small(found.rows, found.size)
    else:
        placed = materialize(placed.withColumn("density", lit(strictest))).rows
        contacts = _find_neighbours(placed, size)

    links = _build_cell_links(contacts)
    if cells.facts["crowds"] > 1:
        links = links.unionByName(
            _link_dense_cells(placed.filter("crowded"), cells).withColumn(
                "density", lit(strictest)
            )
        )

    cores = _label_core_sites(placed, links, models, cells.size, has_borders)
    members = cores.rows.drop("cell")
    member_count = cores.size
    if has_borders:
        borders = materialize(
            _label_border_sites(_replicate_per_model(contacts, models), cores, sites)
        )
        members = members.unionByName(borders.rows)
        member_count = member_count + borders.size
    return Clustering(tuple(models), sites.facts["points"], members, member_count)


def get_cluster_labels(members: DataFrame) -> DataFrame:
    """``model, cluster, first_point_id``: the least id among each cluster's core points."""
    return (
        members.filter("core")
        .groupBy("model", "cluster")
        .agg(F.min("first_id").alias("first_point_id"))
    )


def _get_eps_chord(model: DbscanConfig) -> float:
    return max(metres_to_chord(model.eps_m), _MIN_CHORD)


def _replicate_per_model(rows: DataFrame, models: Sequence[DbscanConfig]) -> DataFrame:
    """One copy of each row, with ``model`` and ``min_samples``, for every model that has its ``chord``."""
    settings = ", ".join(
        f"({at}, {_get_eps_chord(model)!r}D, {model.min_samples})"
        for at, model in enumerate(models)
    )
    copies = rows.selectExpr(
        "*", f"inline(array({settings})) AS (model, model_chord, min_samples)"
    )
    return copies.filter("chord = model_chord")


def _aggregate_sites(points: DataFrame) -> DataFrame:
    """Each occupied spot with an id, its unit vector, its ``weight`` in points and their least id."""
    return (
        points.filter(is_valid_coordinate())
        .groupBy("latitude", "longitude")
        .agg(count("*").alias("weight"), F.min("point_id").alias("first_id"))
        .withColumns({"site": monotonically_increasing_id(), **unit_vector()})
    )


def _assign_grid_cells(sites: DataFrame, chords: Sequence[float]) -> DataFrame:
    """One copy of each site per radius, with its non-negative cell coordinates on the grid of that radius."""
    coordinates = (
        f"floor(({axis} + 1) * {_CELLS_PER_RADIUS}D / chord) AS cell_{axis}"
        for axis in AXES
    )
    return sites.withColumn("chord", explode(lit(list(chords)))).selectExpr(
        "*", *coordinates
    )


def _aggregate_cells(gridded: DataFrame, strictest: int) -> Materialized:
    """Each occupied cell with an id, its weight and whether it is crowded."""
    cells = gridded.groupBy("chord", *CELL_COLS).agg(
        F.min("site").alias("cell"),
        count("*").alias("sites"),
        F.sum("weight").alias("cell_weight"),
    )
    return materialize(
        cells.withColumn(
            "crowded", expr(f"sites > {CROWD_SITES} AND cell_weight >= {strictest}")
        ),
        crowds=count_if("crowded"),
        crowded_sites=expr("sum(IF(crowded, sites, 0))"),
        fullest=F.max("sites"),
    )


def _with_density(placed: DataFrame, size: int, strictest: int) -> DataFrame:
    """Add the number of points within reach of each site. A site that its own cell makes core need not count."""
    probes = placed.filter(col("cell_weight") < strictest).select(
        "chord", "site", *AXES
    )
    counts = join_within_radius(
        probes, prefix_as_other(placed, "weight"), size
    ).groupBy("chord", "site")
    densities = counts.agg(F.sum("other_weight").alias("density"))
    return placed.join(
        with_join_hint(densities, size), ["chord", "site"], "left"
    ).fillna({"density": strictest})


def _find_neighbours(placed: DataFrame, size: int) -> DataFrame:
    """Each site of an ordinary cell with its neighbours in other cells and its own."""
    probes = placed.filter("NOT crowded").select(
        "chord", "site", *AXES, *CELL_COLS, "cell", "density"
    )
    return join_within_radius(
        probes, prefix_as_other(placed, "cell", "density", "crowded"), size
    )


def _find_densest_neighbours(placed: DataFrame, size: int) -> DataFrame:
    """:func:`_neighbours`, reduced to the densest neighbour in each cell."""
    contact = [
        "chord",
        "site",
        *CELL_COLS,
        "cell",
        "density",
        "other_cell",
        "other_crowded",
    ]
    return (
        _find_neighbours(placed, size)
        .groupBy(contact)
        .agg(F.max("other_density").alias("other_density"))
    )


def _build_cell_links(contacts: DataFrame) -> DataFrame:
    """Pairs of cells in touch, once each, with the highest ``density`` that both ends of one contact have."""
    return (
        contacts.filter("cell < other_cell OR other_crowded")
        .groupBy(_LINK_COLS)
        .agg(expr("max(least(density, other_density)) AS density"))
    )


def _link_dense_cells(crowded: DataFrame, cells: Materialized) -> DataFrame:
    """Pairs of crowded cells that have two sites within reach of each other.

    The outermost sites of two cells nearly always decide. Otherwise the sites of one search a tree over the other.
    """
    pairs = materialize(
        _find_dense_cell_candidates(crowded, cells.facts["crowds"]),
        doubtful=expr("count_if(NOT certain)"),
    )
    links = pairs.rows.filter("certain").select(_LINK_COLS)
    if not pairs.facts["doubtful"]:
        return links

    site_count = cells.facts["crowded_sites"]
    search = ["chord", "other_cell", "site"]
    doubtful = pairs.rows.filter("NOT certain").select(_LINK_COLS)
    probes = lookup_join(
        crowded.select("chord", "cell", "site", *AXES),
        doubtful,
        ["chord", "cell"],
        "inner",
        pairs.size,
    )
    targets = crowded.selectExpr(
        "chord",
        "cell AS other_cell",
        "site AS target",
        *AXES,
        "weight",
        "0D AS variance",
    )
    tree = BoxTree(targets, site_count, ["chord", "other_cell"], cells.facts["fullest"])
    touching = tree.nearest(
        repartition_by_size(probes, search, site_count), search
    ).filter("squared_chord <= chord * chord")
    return links.union(touching.select(_LINK_COLS).distinct())


def _find_dense_cell_candidates(crowded: DataFrame, crowd_count: int) -> DataFrame:
    """Pairs of crowded cells whose bounding boxes are in reach, ``certain`` to touch if their rims are too.

    A cell's *rim* is its six sites that lie farthest out along the axes.
    """
    rim = array(
        *(
            expr(f"{end}_by(struct(x, y, z), {axis})")
            for end in ("min", "max")
            for axis in AXES
        )
    )
    crowds = crowded.groupBy("chord", *CELL_COLS, "cell").agg(rim.alias("rim"))
    anchored = crowds.withColumns({axis: col("rim")[0][axis] for axis in AXES})
    box_gap = squared_norm_sql(
        "greatest(array_min(rim.{a}) - array_max(other_rim.{a}), array_min(other_rim.{a}) - array_max(rim.{a}), 0D)"
    )
    in_reach = squared_norm_sql("one.{a} - two.{a}") + " <= chord * chord"
    # Any two sites of cells that touch are at most three radii apart.
    return (
        join_within_radius(
            anchored,
            prefix_as_other(anchored, "cell", "rim"),
            crowd_count,
            radius="3 * chord",
        )
        .filter(f"cell < other_cell AND {box_gap} <= chord * chord")
        .selectExpr(
            *_LINK_COLS,
            f"exists(rim, one -> exists(other_rim, two -> {in_reach})) AS certain",
        )
    )


def _label_core_sites(
    placed: DataFrame,
    links: DataFrame,
    models: Sequence[DbscanConfig],
    cell_count: int,
    has_densities: bool,
) -> Materialized:
    """Member rows, with their ``cell``, for each model's core sites. A cell without links is a cluster of its own."""
    core_links = _replicate_per_model(links, models).filter("density >= min_samples")
    components = connected_components(
        core_links.selectExpr(
            "model", *CELL_COLS, "cell AS node", "other_cell AS other_node"
        )
    )
    dense = _replicate_per_model(placed, models).filter("density >= min_samples")
    by_cell = components.withColumnRenamed("node", "cell")
    cores = lookup_join(
        dense, by_cell, ["model", "cell"], "left", cell_count * len(models)
    )
    if not has_densities:
        cores = cores.filter("component IS NOT NULL OR cell_weight >= min_samples")
    return materialize(
        cores.selectExpr(
            "model",
            *_SITE_COLS,
            "cell",
            "true AS core",
            "coalesce(component, cell) AS cluster",
        )
    )


def _label_border_sites(
    contacts: DataFrame, cores: Materialized, sites: Materialized
) -> DataFrame:
    """Member rows for the sites that are not core but have a core in reach."""
    core_sites = coalesce_if_small(cores.rows, cores.size)
    core_cells = core_sites.selectExpr(
        "model", "cell AS other_cell", "cluster"
    ).distinct()
    named_cells = lookup_join(
        core_cells,
        get_cluster_labels(core_sites),
        ["model", "cluster"],
        "inner",
        cores.size,
    )
    # Few sites can be near one cell without being core, so no key of this join is hot.
    joined = (
        contacts.filter("density < min_samples AND other_density >= min_samples")
        .join(with_join_hint(named_cells, cores.size), ["model", "other_cell"])
        .groupBy("model", "site")
        .agg(
            expr(
                "min_by(cluster, struct(first_point_id IS NULL, first_point_id)) AS cluster"
            )
        )
    )
    return joined.join(with_join_hint(sites.rows, sites.size), "site").selectExpr(
        "model", *_SITE_COLS, "false AS core", "cluster"
    )
