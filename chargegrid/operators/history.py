"""Queries over the full status report history, the largest input. A single faulty point can skew it heavily."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    greatest,
    last,
    lit,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)

from chargegrid.config import AVAILABLE, COLLECTION_HOURS, OCCUPIED, PROVIDERS
from chargegrid.functions.clock import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    to_utc,
    timestamp_literal,
    period_index,
    period_start,
    utc_date,
)
from chargegrid.functions.numeric import percent, total
from chargegrid.functions.status import availability_pct, common_status, status_rank
from chargegrid.operators.scaling import lookup_join, materialize, apply_with_skew_split
from chargegrid.operators.status import get_latest_reports, normalize_reports
from chargegrid.operators.timeline import with_next_value


def _get_slice_delay_hours(hour: int) -> int:
    """Return the hours from the end of a time slice to its run: two, except runs up to 02:00 share the 23:00 slice."""
    return 2 if hour > 2 else hour + 1


def filter_reports_for_run(
    reports: DataFrame, as_of: datetime, minutes: int
) -> DataFrame:
    """Filter reports to the time slice of the collection run started at ``as_of``. Literal bounds allow scan pruning."""
    run_hour = to_utc(as_of).replace(minute=0, second=0, microsecond=0)
    slice_end = run_hour - timedelta(hours=_get_slice_delay_hours(run_hour.hour))
    return reports.filter(
        col("snapshot_at").between(
            timestamp_literal(slice_end - timedelta(minutes=minutes)),
            timestamp_literal(slice_end),
        )
    )


def assign_reports_to_hourly_runs(reports: DataFrame) -> DataFrame:
    """Apply :func:`filter_reports_for_run` for every hourly ``as_of`` at once, returning one row per report and run."""
    # For each hour of the day at which a slice can end, list the delays of the runs that read that slice.
    delays = [
        [
            _get_slice_delay_hours(run_hour)
            for run_hour in range(24)
            if (run_hour - _get_slice_delay_hours(run_hour)) % 24 == end_hour
        ]
        for end_hour in range(24)
    ]
    delays_by_hour = (
        "array("
        + ", ".join(
            f"array({', '.join(map(str, hour_delays))})" for hour_delays in delays
        )
        + ")"
    )
    slice_micros = coalesce(
        *(
            when(
                col("feed") == provider.feed, provider.slice_minutes * MICROS_PER_MINUTE
            )
            for provider in PROVIDERS
        )
    )
    return (
        reports.withColumn(
            "wait", expr(f"pmod(-unix_micros(snapshot_at), {MICROS_PER_HOUR})")
        )
        .filter(col("wait") <= slice_micros)
        .withColumn(
            "end_hour", expr(f"(unix_micros(snapshot_at) + wait) DIV {MICROS_PER_HOUR}")
        )
        .withColumn(
            "delay", expr(f"explode({delays_by_hour}[int(pmod(end_hour, 24))])")
        )
        .withColumn(
            "as_of", period_start(col("end_hour") + col("delay"), MICROS_PER_HOUR)
        )
        .select("as_of", "feed", "point_key", "status", "snapshot_at")
    )


def compute_availability_history(
    points: DataFrame, reports: DataFrame, hours: Sequence[int] = COLLECTION_HOURS
) -> DataFrame:
    """Compute each district's availability from the combined reports, as of the runs at ``hours`` on every polled day.

    Reports are deduplicated to one per point and run, converted to deltas of the district counts, and summed
    cumulatively. This avoids replicating each report for every later run.
    """
    offsets = sorted({hour * MICROS_PER_HOUR for hour in hours})
    point_districts = points.filter(col("district").isNotNull()).selectExpr(
        "point_id AS point_key", "district"
    )

    midnight = period_index("polled_at", MICROS_PER_DAY) * MICROS_PER_DAY
    since_midnight = unix_micros("polled_at") - midnight
    next_run_offset = coalesce(
        *(when(since_midnight <= offset, offset) for offset in offsets),
        lit(MICROS_PER_DAY + offsets[0]),
    )
    deltas = _compute_deltas_by_run(
        get_latest_reports(
            reports.withColumn("run", midnight + next_run_offset), per=["run"]
        ),
        point_districts,
    )

    # The collected list stays small: it has one element per calendar day.
    polled_days = (
        reports.select(midnight.alias("midnight"))
        .distinct()
        .agg(collect_list("midnight"))
    )
    schedule = (
        point_districts.groupBy("district")
        .agg(count("*").alias("points"))
        .withColumn("days", polled_days.scalar())
        .withColumn("midnight", explode("days"))
        .withColumn("offset", explode(lit(offsets)))
        .selectExpr("district", "points", "midnight + offset AS run")
    )
    cumulative_window = Window.partitionBy("district").orderBy("run")
    running_counts = [
        zeroifnull(F.sum(name).over(cumulative_window)).alias(name)
        for name in ("reporting", "available", "occupied")
    ]
    return (
        schedule.unionByName(deltas, allowMissingColumns=True)
        .select(
            timestamp_micros("run").alias("run_at"),
            "district",
            "points",
            *running_counts,
        )
        .filter(col("points").isNotNull())
        .withColumn("availability_pct", availability_pct())
    )


def _compute_deltas_by_run(
    latest_reports: DataFrame, point_districts: DataFrame
) -> DataFrame:
    """Compute the change in each district's counts per run, given one report per point and run."""
    preceding_window = (
        Window.partitionBy("point_key")
        .orderBy("run")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    report = struct("snapshot_at", "status")
    transitions = latest_reports.withColumn(
        "before", F.max(report).over(preceding_window)
    ).withColumn("after", greatest("before", report))

    def sum_status_delta(status: str) -> Column:
        after, before = (
            col(f"{name}.status").eqNullSafe(status).cast("int")
            for name in ("after", "before")
        )
        return F.sum(after - before)

    return (
        transitions.join(point_districts, "point_key")
        .groupBy("district", "run")
        .agg(
            count_if(col("before").isNull()).alias("reporting"),
            sum_status_delta(AVAILABLE).alias("available"),
            sum_status_delta(OCCUPIED).alias("occupied"),
        )
    )


def select_valid_statuses(reports: DataFrame) -> DataFrame:
    """Select ``point_key, at, status`` from reports where all three are non-null. ``at`` is in epoch microseconds."""
    return reports.filter(
        "point_key IS NOT NULL AND snapshot_at IS NOT NULL AND status IS NOT NULL"
    ).selectExpr("point_key", "unix_micros(snapshot_at) AS at", "status")


def find_status_transitions(reports: DataFrame, members: DataFrame) -> DataFrame:
    """Find consecutive reports (``at, rank`` and ``next_at, next_rank``) that differ in rank, joined to ``members``.

    Ranks come from ``status_rank``. A point's first transition has a null ``rank`` and its last a null ``next_rank``.
    """

    def compute_transitions(df: DataFrame, is_hot: bool) -> DataFrame:
        transitions = with_next_value(df, ["point_key"], "rank", is_hot).filter(
            "next_rank IS DISTINCT FROM rank"
        )
        return lookup_join(
            materialize(transitions).rows if is_hot else transitions,
            members,
            ["point_key"],
            "inner",
            may_be_hot=is_hot,
        )

    ranked = select_valid_statuses(reports).select(
        "point_key", "at", status_rank().alias("rank")
    )
    # A sentinel row with a null rank and the minimum timestamp makes a point's first report a regular transition.
    sentinels = members.selectExpr(
        "point_key", f"{-(2**63)}L AS at", "int(NULL) AS rank"
    )
    return apply_with_skew_split(
        ranked.unionByName(sentinels),
        ["point_key"],
        compute_transitions,
        raw_keys=reports,
    )


def compute_status_durations(reports: DataFrame) -> DataFrame:
    """Compute each point's report count, status change count and seconds spent available, occupied or in other states.

    A status applies until the point's next report. For reports with the same timestamp, the greatest status is used.
    """
    is_available = col("status") == AVAILABLE
    is_occupied = col("status") == OCCUPIED
    duration = expr("next_at - at")
    state_conditions = {
        "available": is_available,
        "occupied": is_occupied,
        "other": ~(is_available | is_occupied),
    }
    duration_aggs = [
        (total(when(condition, duration)) / MICROS_PER_SECOND).alias(f"{name}_s")
        for name, condition in state_conditions.items()
    ]
    intervals_by_point = with_next_value(
        select_valid_statuses(reports), ["point_key"], "status"
    ).groupBy("point_key")
    return intervals_by_point.agg(
        count("*").alias("reports"),
        expr("count_if(next_status != status) AS changes"),
        *duration_aggs,
    )


def replay_runs(points: DataFrame, reports: DataFrame, runs: DataFrame) -> DataFrame:
    """Replay each ``run_at`` against its time slice of the reports, returning one row per run and point key.

    Each row has the key's number of ``reports``, whether it is ``listed`` in ``points``, and its status ``before`` and
    ``after`` the run. ``runs`` grows only with the date range, so it is safe to broadcast.
    """
    run_reports = normalize_reports(
        assign_reports_to_hourly_runs(reports)
    ).withColumnRenamed("as_of", "run_at")
    latest_statuses = (
        run_reports.join(broadcast(runs), "run_at", "left_semi")
        .groupBy("run_at", "point_key")
        .agg(
            count("*").alias("reports"),
            F.max(struct("snapshot_at", "status"))["status"].alias("status"),
        )
    )
    listed_points = points.select(
        expr("point_id AS point_key"),
        common_status().alias("stored"),
        expr("true AS listed"),
    )
    preceding_window = (
        Window.partitionBy("point_key")
        .orderBy("run_at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        latest_statuses.join(listed_points, "point_key", "left")
        .withColumn(
            "before",
            coalesce(last("status", ignorenulls=True).over(preceding_window), "stored"),
        )
        .select(
            "run_at",
            "point_key",
            "reports",
            "listed",
            "before",
            coalesce("status", "before").alias("after"),
        )
    )


def summarise_replay(
    points: DataFrame, replayed: DataFrame, runs: DataFrame
) -> DataFrame:
    """Summarise :func:`replay_runs` per run: reports, matched and changed points, and points available afterwards."""
    after, before = (
        col(name).eqNullSafe(AVAILABLE).cast("int") for name in ("after", "before")
    )
    run_metrics = replayed.groupBy("run_at").agg(
        F.sum("reports").alias("reports"),
        count("listed").alias("matched"),
        expr("count_if(listed IS NULL AND point_key IS NOT NULL) AS unlisted"),
        expr("count_if(listed AND after IS DISTINCT FROM before) AS changed"),
        F.sum(when(col("listed"), after - before)).alias("available"),
    )
    initial_available = points.select(count_if(common_status() == AVAILABLE)).scalar()
    cumulative_delta = F.sum("available").over(Window.orderBy("run_at"))
    return (
        runs.join(run_metrics, "run_at", "left")
        .fillna(0)
        .withColumn("available", initial_available + cumulative_delta)
    )


def get_scheduled_runs(
    reports: DataFrame, hours: Sequence[int] = COLLECTION_HOURS
) -> DataFrame:
    """Return the ``run_at`` of each scheduled collection run, for every UTC day on which the feeds were polled."""
    polled_days = (
        reports.select(period_index("polled_at", MICROS_PER_DAY).alias("day"))
        .filter("day IS NOT NULL")
        .distinct()
    )
    schedule = polled_days.withColumn("hour", explode(lit(sorted(set(hours)))))
    return schedule.select(
        period_start(expr("24 * day + hour"), MICROS_PER_HOUR).alias("run_at")
    )


def compute_district_utilisation(
    points: DataFrame, durations: DataFrame, pressure: DataFrame
) -> DataFrame:
    """Compute the percentage of operational time each district's reporting points were occupied, with its pressure.

    Utilisation is weighted by time rather than report count, so points that report frequently are not overweighted.
    """
    point_districts = points.filter(col("district").isNotNull()).selectExpr(
        "point_id AS point_key", "district"
    )
    duration_aggs = [
        (F.sum(f"{name}_s") / (MICROS_PER_HOUR // MICROS_PER_SECOND)).alias(
            f"{name}_hours"
        )
        for name in ("available", "occupied")
    ]
    return (
        durations.join(point_districts, "point_key")
        .groupBy("district")
        .agg(count("*").alias("reporting_points"), *duration_aggs)
        .withColumn(
            "utilisation_pct",
            percent("occupied_hours", expr("available_hours + occupied_hours"), 1),
        )
        .join(broadcast(pressure.select("district", "pressure")), "district", "left")
    )


def estimate_reporting_points(reports: DataFrame, precision: int = 14) -> DataFrame:
    """Count reports and estimate daily and cumulative distinct points, per feed and UTC day.

    Each day is aggregated into a theta sketch of ``2 ** precision`` hashes (about 0.8% standard error by default). The
    cumulative estimate is a union of sketches, which avoids a second pass. The sketch depends only on the set of ids.
    """
    daily_sketches = (
        reports.filter("point_key IS NOT NULL AND snapshot_at IS NOT NULL")
        .select(
            "feed",
            utc_date("snapshot_at").alias("report_date"),
            xxhash64("point_key").alias("fingerprint"),
        )
        .groupBy("feed", "report_date")
        .agg(
            count("*").alias("reports"),
            theta_sketch_agg("fingerprint", precision).alias("seen"),
        )
    )
    cumulative_sketch = theta_union_agg("seen", precision).over(
        Window.partitionBy("feed").orderBy("report_date")
    )
    return daily_sketches.select(
        "feed",
        "report_date",
        "reports",
        theta_sketch_estimate("seen").alias("points_that_day"),
        theta_sketch_estimate(cumulative_sketch).alias("points_to_date"),
    )
