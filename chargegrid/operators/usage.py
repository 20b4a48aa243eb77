"""Usage metrics from charge point status history: grid load per district and wait times per lattice node.

Both use a sweep-line approach. Reports are reduced to status transitions, the transitions are converted to count deltas
for the point's district or nearby nodes, and ``timeline`` computes the running sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    rint,
)

from chargegrid.config import AVAILABLE, OCCUPIED, CoverageConfig, CandidateGrid
from chargegrid.functions.clock import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    period_index,
)
from chargegrid.functions.sphere import is_valid_coordinate, squared_chord_to_metres
from chargegrid.functions.status import status_rank
from chargegrid.operators.history import find_status_transitions
from chargegrid.operators.scaling import lookup_join, materialize, apply_with_skew_split
from chargegrid.operators.spatial.nearest import explode_to_nearby_nodes
from chargegrid.operators.timeline import (
    sum_by_timestamp,
    with_next_value,
    with_running_sums,
)

# Higher values are treated as data errors, e.g. power reported in watts instead of kW.
MAX_POWER_KW = 999

_NODE_KEYS = ["row_no", "col_no"]
_COORD_COLS = ["latitude", "longitude"]
_COUNT_COLS = ["known", "free"]


def compute_daily_peak_load(points: DataFrame, reports: DataFrame) -> DataFrame:
    """Compute peak concurrent load, peak time and total energy at rated power per district and polled UTC day.

    A point is assumed to draw its full rated power from each occupied report until its next report, including across
    midnight. Points without a district or a plausible power rating are excluded. Ties for the peak resolve to the
    earliest timestamp, so a day with no load has a zero peak at midnight.
    """
    rated_points = points.filter(
        f"district IS NOT NULL AND power_kw > 0 AND power_kw <= {MAX_POWER_KW}"
    ).selectExpr(
        "point_id AS point_key", "district", "bigint(rint(power_kw * 1000)) AS watts"
    )
    occupied_delta = _compute_status_delta(OCCUPIED)
    transitions = _get_status_changes(reports, rated_points).filter(occupied_delta != 0)
    load_deltas = transitions.select(
        "district",
        "at",
        (occupied_delta * col("watts")).alias("watts"),
        occupied_delta.alias("busy"),
    )

    # collect_list is safe here: the list holds at most one entry per calendar day.
    poll_days = (
        reports.select(
            (period_index("polled_at", MICROS_PER_DAY) * MICROS_PER_DAY).alias("at")
        )
        .distinct()
        .agg(collect_list("at"))
    )
    districts = (
        rated_points.select("district")
        .distinct()
        .withColumn("days", poll_days.scalar())
    )
    day_starts = districts.selectExpr(
        "district",
        "explode(days) AS at",
        "0 AS watts",
        "0 AS busy",
        "true AS is_polled",
    )
    is_polled = bool_or("is_polled").alias("is_polled")
    grouped_deltas = load_deltas.unionByName(
        day_starts, allowMissingColumns=True
    ).groupBy("district", "at")
    changes = materialize(
        grouped_deltas.agg(
            F.sum("watts").alias("watts"), F.sum("busy").alias("busy"), is_polled
        )
    ).rows

    # Integrate load over the day: weight the midnight load and each later delta by the time remaining in the day.
    energy_expr = f"CAST(IF(pmod(at, {MICROS_PER_DAY}) = 0, watts_so_far, watts) AS decimal(19, 0)) * ({MICROS_PER_DAY} - pmod(at, {MICROS_PER_DAY}))"
    return (
        with_running_sums(changes, ["district"], ["watts", "busy"])
        .groupBy(
            "district",
            expr(
                f"date_from_unix_date(int((at - pmod(at, {MICROS_PER_DAY})) DIV {MICROS_PER_DAY})) AS day"
            ),
        )
        .agg(
            expr("max(struct(watts_so_far, -at AS earliness, busy_so_far)) AS peak"),
            expr(
                f"double(sum({energy_expr})) / {MICROS_PER_HOUR * 10**6}D AS rated_mwh"
            ),
            is_polled,
        )
        .filter("is_polled")
        .selectExpr(
            "district",
            "day",
            "peak.watts_so_far AS peak_w",
            "timestamp_micros(-peak.earliness) AS peak_at",
            "peak.busy_so_far AS peak_points",
            "rated_mwh",
        )
    )


def compute_free_point_access(
    points: DataFrame,
    reports: DataFrame,
    nodes: DataFrame,
    radius_m: float = CoverageConfig().radius_m,
    lattice: CandidateGrid = CandidateGrid(),
) -> DataFrame:
    """Compute the time with a free point and the longest wait for each lattice node with points within ``radius_m``.

    A node counts as observed while any of those points has a report in effect. ``free_pct`` is null for nodes that were
    never observed. Co-located points (a ``spot``, e.g. a car park) are pre-aggregated, so availability changes only
    propagate to nearby nodes when the location gains its first free point or loses its last.
    """
    valid_points = points.filter(is_valid_coordinate() & col("district").isNotNull())
    point_counts = valid_points.groupBy(*_COORD_COLS).agg(count("*").alias("points"))
    # Use an integer surrogate key for locations, since Spark reshuffles for every join on floating-point keys.
    locations = materialize(
        point_counts.withColumn("spot", monotonically_increasing_id())
    ).rows
    nearby_nodes = explode_to_nearby_nodes(locations, radius_m + 1, lattice).filter(
        rint(squared_chord_to_metres(col("squared_chord"))) <= radius_m
    )
    candidate_pairs = materialize(
        nearby_nodes.select(*_NODE_KEYS, "spot", "points")
    ).rows
    node_locations = materialize(
        lookup_join(
            candidate_pairs,
            nodes.select(*_NODE_KEYS, "district").hint("merge"),
            _NODE_KEYS,
            "inner",
        )
    )

    def propagate_to_nodes(changes: DataFrame, is_hot: bool) -> DataFrame:
        crossings = _find_zero_crossings(changes, ["spot"], is_hot).select(
            "spot", "at", *_COUNT_COLS
        )
        node_lookup = node_locations.rows.select("spot", *_NODE_KEYS).hint("merge")
        return lookup_join(
            materialize(crossings).rows if is_hot else crossings,
            node_lookup,
            ["spot"],
            "inner",
            may_be_hot=is_hot,
        )

    points_with_location = lookup_join(
        valid_points.select("point_id", *_COORD_COLS),
        locations.hint("merge"),
        _COORD_COLS,
        "inner",
    )
    location_lookup = materialize(
        points_with_location.selectExpr("point_id AS point_key", "spot")
    ).rows
    delta_exprs = {
        "known": expr("int(after IS NOT NULL) - int(before IS NOT NULL)"),
        "free": _compute_status_delta(AVAILABLE),
    }
    point_deltas = (
        _get_status_changes(reports, location_lookup)
        .withColumns(delta_exprs)
        .filter("known != 0 OR free != 0")
    )
    location_deltas = materialize(point_deltas.select("spot", "at", *_COUNT_COLS)).rows
    node_deltas = materialize(
        apply_with_skew_split(location_deltas, ["spot"], propagate_to_nodes).drop(
            "spot"
        )
    ).rows
    durations = materialize(
        apply_with_skew_split(node_deltas, _NODE_KEYS, _compute_node_durations)
    ).rows
    covered_nodes = (
        node_locations.rows.groupBy(*_NODE_KEYS, "district")
        .agg(F.sum("points").alias("points"))
        .join(durations, _NODE_KEYS, "left")
    )
    return covered_nodes.fillna(
        0.0, ["observed_s", "free_s", "longest_wait_s"]
    ).withColumn("free_pct", expr("try_divide(free_s, observed_s) * 100"))


def _compute_node_durations(changes: DataFrame, is_hot: bool) -> DataFrame:
    """Compute each node's observed time, free time and longest wait, in seconds, from the deltas of nearby locations."""
    state_expr = "CASE WHEN free_so_far > 0 THEN 'free' WHEN known_so_far > 0 THEN 'waiting' ELSE 'unobserved' END AS state"
    transitions = _find_zero_crossings(changes, _NODE_KEYS, is_hot).selectExpr(
        *_NODE_KEYS, "at", state_expr
    )
    intervals_by_node = with_next_value(
        transitions, _NODE_KEYS, "state", is_hot
    ).groupBy(*_NODE_KEYS)
    return intervals_by_node.agg(
        expr(
            f"sum(next_at - at) FILTER (WHERE state != 'unobserved') / {MICROS_PER_SECOND} AS observed_s"
        ),
        expr(
            f"sum(next_at - at) FILTER (WHERE state = 'free') / {MICROS_PER_SECOND} AS free_s"
        ),
        expr(
            f"max(next_at - at) FILTER (WHERE state = 'waiting') / {MICROS_PER_SECOND} AS longest_wait_s"
        ),
    )


def _find_zero_crossings(
    changes: DataFrame, keys: list[str], is_hot: bool
) -> DataFrame:
    """Find the timestamps where a key's running ``known`` or ``free`` count becomes positive (1) or drops to zero (-1)."""
    running_counts = with_running_sums(
        _aggregate_net_deltas(changes, keys, is_hot), keys, _COUNT_COLS, is_hot
    )
    crossing_exprs = {
        name: expr(f"int({name}_so_far > 0) - int({name}_so_far > {name})")
        for name in _COUNT_COLS
    }
    return running_counts.withColumns(crossing_exprs).filter("known != 0 OR free != 0")


def _get_status_changes(reports: DataFrame, points: DataFrame) -> DataFrame:
    """Return one row per status transition, with the columns of ``points``, the timestamp ``at`` and the status ranks
    ``before`` and ``after``. The rank is null before a point's first report and from its last report onwards.
    """
    return find_status_transitions(reports, points).selectExpr(
        *points.columns,
        "coalesce(next_at, at) AS at",
        "rank AS before",
        "next_rank AS after",
    )


def _compute_status_delta(status: str) -> Column:
    rank = status_rank(lit(status))
    return col("after").eqNullSafe(rank).cast("int") - col("before").eqNullSafe(
        rank
    ).cast("int")


def _aggregate_net_deltas(
    changes: DataFrame, keys: list[str], is_hot: bool
) -> DataFrame:
    return sum_by_timestamp(changes, keys, _COUNT_COLS, is_hot).filter(
        "known != 0 OR free != 0"
    )
