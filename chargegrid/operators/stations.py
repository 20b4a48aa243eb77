"""Station-level analysis: saturation, expansion planning and closure impact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    rint,
    when,
    xxhash64,
)

from chargegrid.config import AVAILABLE, OCCUPIED, CoverageConfig, CandidateGrid
from chargegrid.functions.clock import MICROS_PER_SECOND
from chargegrid.functions.sphere import (
    is_valid_coordinate,
    squared_chord_to_metres,
    unit_vector,
)
from chargegrid.functions.status import status_rank
from chargegrid.operators.history import find_status_transitions
from chargegrid.operators.scaling import (
    Materialized,
    lookup_join,
    materialize,
    apply_with_skew_split,
    repartition_by_size,
    with_prefix_sum,
)
from chargegrid.operators.spatial.boxtree import BoxTree
from chargegrid.operators.spatial.nearest import explode_to_nearby_nodes
from chargegrid.operators.timeline import (
    sum_by_timestamp,
    with_next_value,
    with_running_sums,
)

_NODE_KEYS = ["row_no", "col_no"]
_COORD_COLS = ["latitude", "longitude"]
_STATION_KEYS = ["station_id"]
_COUNT_COLS = ["free", "busy"]


def compute_station_saturation(points: DataFrame, reports: DataFrame) -> DataFrame:
    """Compute how long and how often each reporting station was saturated (at least one point occupied, none free).

    Reports are converted to deltas in the station's free and occupied counts, and only those are tracked over time.
    A station's observation period runs from its first report to its last.
    """
    return _compute_saturation(points, reports).drop("full_time")


def build_expansion_plan(
    points: DataFrame, reports: DataFrame, projection: DataFrame
) -> DataFrame:
    """Allocate each district's ``deficit`` to its stations by saturated time, using the largest remainder method.

    A station belongs to the district containing most of its points, with ties going to the lowest district. Quotas are
    exact, and equal remainders favour the lowest station ID. If no station in a district was ever saturated, the
    deficit goes to a row with a null ``station_id``.
    """
    district_counts = (
        points.filter("station_id IS NOT NULL")
        .groupBy("station_id", "district")
        .count()
    )
    primary_district = expr(
        "min_by(district, struct(-count, district)) FILTER (WHERE district IS NOT NULL) AS district"
    )
    station_sizes = district_counts.groupBy("station_id").agg(
        primary_district, F.sum("count").alias("points")
    )
    saturation = _compute_saturation(points, reports).select("station_id", "full_time")
    deficits = materialize(projection.select("district", "deficit")).rows
    station_stats = station_sizes.join(broadcast(deficits), "district").join(
        saturation, "station_id", "left"
    )
    placeholders = deficits.filter("deficit > 0")
    stations = materialize(
        station_stats.unionByName(placeholders, allowMissingColumns=True).fillna(
            0, ["points", "full_time"]
        )
    ).rows

    def with_district_sum(df: DataFrame, value_expr: str, output_col: str) -> DataFrame:
        return df.join(
            broadcast(
                df.groupBy("district").agg(expr(f"sum({value_expr}) AS {output_col}"))
            ),
            "district",
        )

    quotas = (
        with_district_sum(stations, "CAST(full_time AS decimal(19, 0))", "all_time")
        .filter("station_id IS NOT NULL OR all_time = 0")
        .withColumn(
            "claim",
            expr(
                "CAST(deficit AS decimal(19, 0)) * IF(station_id IS NULL, 1, full_time)"
            ),
        )
        .selectExpr(
            "*",
            "claim DIV greatest(all_time, 1) AS quota",
            "claim % greatest(all_time, 1) AS remainder",
        )
    )
    allocations = materialize(with_district_sum(quotas, "quota", "given")).rows
    return (
        with_prefix_sum(
            allocations, ["district"], [desc("remainder"), "station_id"], lit(1)
        )
        .withColumn("added_points", expr("quota + int(given + before < deficit)"))
        .selectExpr(
            "district",
            "station_id",
            "points",
            f"full_time / {MICROS_PER_SECOND} AS full_s",
            "deficit",
            "added_points",
        )
        .withColumn("planned_points", expr("points + added_points"))
    )


def _compute_saturation(points: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the :func:`compute_station_saturation` metrics plus the exact ``full_time`` in microseconds."""
    station_points = points.filter("station_id IS NOT NULL").selectExpr(
        "point_id AS point_key", "station_id"
    )
    changes = _compute_count_deltas(reports, station_points)
    observation_periods = (
        changes.filter("is_first OR is_last")
        .groupBy("station_id")
        .agg(
            count_if("is_first").alias("reporting"),
            ((F.max("at") - F.min("at")) / MICROS_PER_SECOND).alias("observed_s"),
            F.max("at").alias("last_at"),
        )
    )
    station_sizes = station_points.groupBy("station_id").agg(count("*").alias("points"))
    stations = materialize(station_sizes.join(observation_periods, "station_id")).rows
    interval_stats = materialize(
        apply_with_skew_split(
            changes.filter("free != 0 OR busy != 0"),
            _STATION_KEYS,
            _summarise_saturated_intervals,
        )
    ).rows
    return (
        stations.join(interval_stats, "station_id", "left")
        .withColumn("ongoing", expr("coalesce(last_at - full_since, 0)"))
        .withColumn("full_time", expr("coalesce(ended_total, 0) + ongoing"))
        .selectExpr(
            "station_id",
            "points",
            "reporting",
            "observed_s",
            "full_time",
            f"full_time / {MICROS_PER_SECOND} AS full_s",
            "coalesce(ended, 0) + int(ongoing > 0) AS episodes",
            f"greatest(ended_longest, ongoing) / {MICROS_PER_SECOND} AS longest_s",
        )
    )


def _compute_count_deltas(reports: DataFrame, station_points: DataFrame) -> DataFrame:
    """Convert each status transition to deltas in the station's ``free`` and ``busy`` point counts.

    A point's first report is flagged ``is_first``. Its last report gets a separate zero-delta row flagged ``is_last``.
    """
    is_last = col("next_at").isNull()

    def count_delta(status: str) -> Column:
        after, before = (
            col(rank_col).eqNullSafe(status_rank(lit(status)))
            for rank_col in ("next_rank", "rank")
        )
        return when(is_last, 0).otherwise(after.cast("int") - before.cast("int"))

    changes = find_status_transitions(reports, station_points).select(
        "station_id",
        coalesce("next_at", "at").alias("at"),
        count_delta(AVAILABLE).alias("free"),
        count_delta(OCCUPIED).alias("busy"),
        col("rank").isNull().alias("is_first"),
        is_last.alias("is_last"),
    )
    return materialize(changes).rows


def _summarise_saturated_intervals(changes: DataFrame, is_hot: bool) -> DataFrame:
    """Return each station's count, total and maximum duration of ended intervals, and the start of any open one."""
    counts = with_running_sums(
        sum_by_timestamp(changes, _STATION_KEYS, _COUNT_COLS, is_hot),
        _STATION_KEYS,
        _COUNT_COLS,
        is_hot,
    )
    states = counts.selectExpr(
        "station_id",
        "at",
        "busy_so_far > 0 AND free_so_far = 0 AS is_full",
        "busy_so_far > busy AND free_so_far = free AS was_full",
    )
    intervals = with_next_value(
        states.filter("is_full != was_full"), _STATION_KEYS, "is_full", is_hot
    ).filter("is_full")
    return intervals.groupBy("station_id").agg(
        expr("sum(next_at - at) AS ended_total"),
        expr("max(next_at - at) AS ended_longest"),
        expr("count(next_at) AS ended"),
        expr("max(IF(next_at IS NULL, at, NULL)) AS full_since"),
    )


def compute_closure_impact(
    points: DataFrame,
    nodes: DataFrame,
    radius_m: float = CoverageConfig().radius_m,
    lattice: CandidateGrid = CandidateGrid(),
) -> DataFrame:
    """Count the nodes each station covers and covers exclusively, with the latter's worst distance if it closed.

    Each closure is evaluated independently. Points without a station cannot close but still provide coverage.
    """
    valid_points = points.filter(is_valid_coordinate() & col("district").isNotNull())
    locations = materialize(
        valid_points.groupBy("station_id", *_COORD_COLS).agg(count("*").alias("points"))
    ).rows
    within_radius = explode_to_nearby_nodes(locations, radius_m + 1, lattice).filter(
        rint(squared_chord_to_metres(col("squared_chord"))) <= radius_m
    )
    station_nodes = materialize(
        within_radius.select("station_id", *_NODE_KEYS).distinct()
    ).rows
    coverage = materialize(
        lookup_join(
            station_nodes,
            nodes.select(*_NODE_KEYS, *_COORD_COLS).hint("merge"),
            _NODE_KEYS,
            "inner",
        )
    ).rows
    by_node = coverage.groupBy(*_NODE_KEYS, *_COORD_COLS).agg(
        count("*").alias("owners"), F.min("station_id").alias("station_id")
    )
    lost_nodes = materialize(by_node.filter("owners = 1 AND station_id IS NOT NULL"))

    def aggregate_by_station(df: DataFrame, agg_expr: str) -> DataFrame:
        return df.groupBy("station_id").agg(expr(agg_expr))

    return (
        aggregate_by_station(
            locations.filter("station_id IS NOT NULL"), "sum(points) AS points"
        )
        .join(
            aggregate_by_station(coverage, "count(*) AS covered_nodes"),
            "station_id",
            "left",
        )
        .join(
            aggregate_by_station(lost_nodes.rows, "count(*) AS lost_nodes"),
            "station_id",
            "left",
        )
        .fillna(0)
        .join(
            aggregate_by_station(
                _compute_distances_after_closure(lost_nodes, locations),
                "max(distance_m) AS worst_distance_m",
            ),
            "station_id",
            "left",
        )
    )


def _compute_distances_after_closure(
    lost_nodes: Materialized, locations: DataFrame
) -> DataFrame:
    """Return each lost node's ``station_id`` and its distance to the nearest point left after that station closes."""
    # Key each location by the hash of its station ID if it has exactly one station, otherwise by the hash of null.
    target_key = expr("xxhash64(IF(count(*) = 1, min(station_id), NULL)) AS target")
    targets = materialize(
        locations.groupBy(_COORD_COLS).agg(target_key).withColumns(unit_vector())
    )
    tree = BoxTree(
        targets.rows.selectExpr("*", "1L AS weight", "0D AS variance"), targets.size
    )
    probes = lost_nodes.rows.withColumns(
        {"closed": xxhash64("station_id"), **unit_vector()}
    )
    nearest = tree.nearest(
        repartition_by_size(probes, _NODE_KEYS, lost_nodes.size),
        _NODE_KEYS,
        excluding="closed",
    )
    return nearest.select(
        "station_id",
        rint(squared_chord_to_metres(col("squared_chord"))).alias("distance_m"),
    )
