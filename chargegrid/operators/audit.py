"""Data quality checks on the feeds: rows dropped at ingestion, source conflicts and the impact of a refresh."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    least,
    lit,
    nullif,
    rint,
    sha2,
    struct,
    to_json,
    unix_micros,
    when,
    zeroifnull,
)

from chargegrid.config import ENERGY_PAGE_SIZE, UNKNOWN, Provider, Territory
from chargegrid.functions.clock import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    utc_date,
)
from chargegrid.functions.districts import (
    district_from_address,
    district_from_loose_code,
)
from chargegrid.functions.numeric import safe_divide, total
from chargegrid.functions.sphere import (
    is_valid_coordinate,
    squared_chord_to_metres,
    squared_chord_between,
)
from chargegrid.operators.demand import get_latest_stock
from chargegrid.operators.inventory import merge_sources, normalize_status
from chargegrid.operators.scaling import lookup_join
from chargegrid.operators.status import as_reports


def reconcile_row_counts(
    registries: Mapping[str, DataFrame],
    inventory: DataFrame,
    territory: Territory = Territory(),
) -> DataFrame:
    """Count each source's raw registry rows by outcome: no district, duplicate, overridden or kept in the inventory."""

    def count_raw_rows(source: str, registry: DataFrame) -> DataFrame:
        has_district = district_from_address("adresse_station", territory).isNotNull()
        id_counts = registry.groupBy(
            "id_pdc_itinerance", has_district.alias("is_placed")
        ).agg(count("*").alias("rows"))
        return id_counts.agg(
            lit(source).alias("source"),
            total("rows").alias("raw_rows"),
            total(expr("IF(is_placed, 0, rows)")).alias("no_district"),
            total(expr("IF(is_placed, rows - 1, 0)")).alias("duplicates"),
            count_if("is_placed").alias("placed_ids"),
        )

    # One row per source, so this is small enough to broadcast.
    inventory_counts = inventory.groupBy("source").agg(
        count("*").alias("kept"),
        count_if(col("status") == UNKNOWN).alias("unknown_status"),
        expr("count_if(latitude IS NULL OR longitude IS NULL) AS no_coordinates"),
    )
    raw_counts = reduce(
        DataFrame.union,
        (count_raw_rows(source, registry) for source, registry in registries.items()),
    )
    reconciled = raw_counts.join(broadcast(inventory_counts), "source", "left").fillna(
        0
    )
    return reconciled.selectExpr(
        "source",
        "raw_rows",
        "no_district",
        "duplicates",
        "placed_ids - kept AS overridden",
        "kept",
        "unknown_status",
        "no_coordinates",
    )


def check_address_code_agreement(
    registry: DataFrame, territory: Territory = Territory()
) -> DataFrame:
    """Compare the districts derived from each national row's address and from its commune code."""
    verdict_sql = """CASE
        WHEN address_district = code_district THEN 'agree'
        WHEN address_district != code_district THEN 'differ'
        WHEN address_district IS NOT NULL THEN 'address_only'
        WHEN code_district IS NOT NULL THEN 'code_only'
        ELSE 'neither' END"""
    return registry.select(
        col("id_pdc_itinerance").alias("point_id"),
        district_from_address("adresse_station", territory).alias("address_district"),
        district_from_loose_code("code_insee_commune", territory).alias(
            "code_district"
        ),
    ).withColumn("verdict", expr(verdict_sql))


def find_source_conflicts(
    municipal: DataFrame, national: DataFrame, raw_ids: DataFrame | None = None
) -> DataFrame:
    """Compare the discarded national rows with the retained municipal row for each point in both harmonised sources.

    Nulls and unknown statuses do not count as conflicts. ``raw_ids`` holds the national ``point_id`` values before
    any parsing.
    """
    compared_cols = ["district", "power_kw", "status", "latitude", "longitude"]

    def select_compared_cols(points: DataFrame) -> DataFrame:
        cleaned = points.filter(col("point_id").isNotNull()).withColumn(
            "status", nullif("status", lit(UNKNOWN))
        )
        return cleaned.select("point_id", *compared_cols)

    retained = select_compared_cols(merge_sources(municipal)).withColumnsRenamed(
        {name: f"kept_{name}" for name in compared_cols}
    )
    squared_chord = when(
        is_valid_coordinate() & is_valid_coordinate("kept_latitude", "kept_longitude"),
        squared_chord_between(
            "latitude", "longitude", "kept_latitude", "kept_longitude"
        ),
    )
    return (
        lookup_join(
            select_compared_cols(normalize_status(national)),
            retained,
            ["point_id"],
            "inner",
            raw_keys=raw_ids,
        )
        .groupBy("point_id")
        .agg(
            count("*").alias("national_rows"),
            expr("count_if(district != kept_district) > 0 AS district_differs"),
            expr("count_if(power_kw != kept_power_kw) > 0 AS power_differs"),
            expr("count_if(status != kept_status) > 0 AS status_differs"),
            rint(squared_chord_to_metres(F.max(squared_chord))).alias("max_offset_m"),
        )
    )


def compare_inventories(
    before: DataFrame, after: DataFrame, fleet: DataFrame
) -> DataFrame:
    """Count added, removed and moved points per district, with the pressure (EVs per point) before and after."""

    def select_districts(points: DataFrame, alias: str) -> DataFrame:
        return points.filter(col("point_id").isNotNull()).select(
            "point_id", struct("district").alias(alias)
        )

    # Unpivot so that each point is counted once for its old district and once for its new one.
    unpivoted = (
        select_districts(before, "old")
        .join(select_districts(after, "new"), "point_id", "full")
        .selectExpr(
            "stack(2, false, old.district, new, true, new.district, old) AS (is_after, district, other)"
        )
        .filter(col("district").isNotNull())
        .withColumn(
            "moved",
            expr("other IS NOT NULL AND other.district IS DISTINCT FROM district"),
        )
    )
    changes = unpivoted.groupBy("district").agg(
        expr("count_if(NOT is_after) AS points_before"),
        expr("count_if(is_after) AS points_after"),
        expr("count_if(is_after AND other IS NULL) AS added"),
        expr("count_if(NOT is_after AND other IS NULL) AS removed"),
        expr("count_if(is_after AND moved) AS moved_in"),
        expr("count_if(NOT is_after AND moved) AS moved_out"),
    )
    return (
        changes.join(
            broadcast(get_latest_stock(fleet).select("district", "evs")),
            "district",
            "left",
        )
        .withColumn("pressure_before", safe_divide("evs", "points_before", 1))
        .withColumn("pressure_after", safe_divide("evs", "points_after", 1))
        .drop("evs")
    )


def compute_feed_coverage(
    registry: DataFrame,
    status_feed: DataFrame,
    provider: Provider,
    stale_hours: int = 24,
) -> DataFrame:
    """Classify a provider's ids as ``unlisted``, ``silent``, ``stale`` or ``live`` from its registry and reports.

    An id is stale if it has not reported in the ``stale_hours`` before the feed's last poll.
    """
    reports = as_reports(status_feed, provider)
    registry_keys = registry.select(
        col(provider.registry_key).alias("point_key"), lit(True).alias("listed")
    )
    key_stats = (
        registry_keys.unionByName(
            reports.select("point_key", "snapshot_at"), allowMissingColumns=True
        )
        .filter(col("point_key").isNotNull())
        .groupBy("point_key")
        .agg(
            count("listed").alias("registry_rows"),
            count_if(col("listed").isNull()).alias("reports"),
            F.max("snapshot_at").alias("last_report_at"),
        )
    )
    freshness_cutoff = reports.select(
        unix_micros(F.max("polled_at")) - stale_hours * MICROS_PER_HOUR
    ).scalar()
    verdict = (
        when(col("registry_rows") == 0, "unlisted")
        .when(col("reports") == 0, "silent")
        .when(unix_micros("last_report_at") >= freshness_cutoff, "live")
        .otherwise("stale")
    )
    return key_stats.select(
        lit(provider.feed).alias("feed"), *key_stats.columns, verdict.alias("verdict")
    )


def compute_feed_latency(reports: DataFrame, late_after_minutes: int = 15) -> DataFrame:
    """Count reports per feed and UTC poll date, bucketed by the delay between event time and poll time.

    The buckets are ``untimed`` (missing timestamp), ``ahead`` (negative delay), ``prompt`` and ``late``.
    ``over_a_day`` also counts the reports delayed by more than a day.
    """
    delay = unix_micros("polled_at") - unix_micros("snapshot_at")
    late_threshold = late_after_minutes * MICROS_PER_MINUTE
    return reports.groupBy("feed", utc_date("polled_at").alias("poll_date")).agg(
        count("*").alias("reports"),
        count_if(delay.isNull()).alias("untimed"),
        count_if(delay < 0).alias("ahead"),
        count_if(delay.between(0, late_threshold)).alias("prompt"),
        count_if(delay > late_threshold).alias("late"),
        count_if(delay > MICROS_PER_DAY).alias("over_a_day"),
        (F.max(delay) / MICROS_PER_SECOND).alias("max_delay_s"),
    )


def check_page_completeness(pages: DataFrame) -> DataFrame:
    """Check, per department and year, that the fetched pages contain the expected number of records.

    Pages carry no request id, so those that report the same ``total`` are checked as a group. The group's request
    count is inferred as the maximum number of distinct payloads for any page number; an empty page is a failed fetch
    or the end of pagination. The most severe verdict for each department and year is reported:

    - ``short``: records or a page number are missing.
    - ``surplus``: there are more records than expected.
    - ``unclear``: the counts match, but pages from several requests are indistinguishable; or no total is known.
    - ``complete``.

    Records in duplicate pages are counted separately, as they would be double-counted in the energy table.
    """
    request_keys = ["code_departement", "annee", "total"]
    sum_aggs = [
        F.sum(name).alias(name) for name in ("pages", "records", "repeated_records")
    ]
    distinct_pages = pages.groupBy(
        *request_keys, "page_no", sha2(to_json("results"), 256)
    ).agg(
        count("*").alias("copies"),
        zeroifnull(F.max(array_size("results"))).alias("records"),
    )
    by_page = (
        distinct_pages.withColumns(
            {"pages": lit(1), "repeated_records": expr("(copies - 1) * records")}
        )
        .groupBy(*request_keys, "page_no")
        .agg(*sum_aggs, expr("count_if(records > 0) AS contents"))
    )
    by_total = by_page.groupBy(request_keys).agg(
        *sum_aggs,
        expr("greatest(max(contents), 1) AS requests"),
        expr("sum(contents) AS filled_pages"),
        expr("max(IF(contents > 0, page_no, NULL)) AS last_page"),
    )
    severity_sql = """CASE
        WHEN total IS NULL THEN IF(records > 0, 1, NULL)
        WHEN records < requests * total OR filled_pages < requests * last_page THEN 3
        WHEN records > requests * total THEN 2
        ELSE int(requests > 1 AND last_page > 1) END"""
    verdict = get(
        lit(["complete", "unclear", "surplus", "short"]),
        expr(f"coalesce(max({severity_sql}), 1)"),
    )
    return by_total.groupBy(
        col("code_departement").alias("department"), col("annee").alias("year")
    ).agg(
        sum_aggs[0],
        total(expr("requests * total")).alias("announced"),
        *sum_aggs[1:],
        verdict.alias("verdict"),
    )


def check_request_completeness(
    pages: DataFrame, page_size: int = ENERGY_PAGE_SIZE
) -> DataFrame:
    """Check that each ``request_id`` returned its expected record count, and find the page to resume from if not.

    The expected count, ``announced``, is the largest total reported for the request. Records are deduplicated and
    attributed to the first page that contains them, so a page that only repeats an earlier one counts as missing, like
    a lost, failed or truncated page. The verdict is ``short``, ``surplus``, ``complete``, or ``unclear`` if no total
    is known. An ``unclear`` request resumes at its first page.
    """
    requests = pages.groupBy("request_id").agg(
        count("*").alias("fetches"),
        expr("count_if(results IS NULL) AS failed_fetches"),
        F.max("total").alias("announced"),
        expr("coalesce(min(total) < max(total), false) AS total_changed"),
    )
    records = pages.select(
        "request_id", "page_no", explode("results").alias("record")
    ).filter("record IS NOT NULL")
    distinct_records = records.groupBy("request_id", "record").agg(
        expr("min(page_no) page_no"), expr("count(*) seen")
    )
    by_page = distinct_records.groupBy("request_id", "page_no").agg(
        count("*").alias("records"), F.sum("seen").alias("seen")
    )

    expected_records = least(
        lit(page_size),
        zeroifnull("announced") - (col("page_no").cast("bigint") - 1) * page_size,
    )
    running_complete_pages = count_if("is_whole").over(
        Window.partitionBy("request_id").orderBy("page_no")
    )
    request_stats = (
        requests.join(by_page, "request_id", "left")
        .withColumn(
            "is_whole",
            (col("page_no") > 0) & expected_records.between(1, col("records")),
        )
        .withColumn(
            "is_unbroken", col("is_whole") & (running_complete_pages == col("page_no"))
        )
        .groupBy(requests.columns)
        .agg(
            total("records").alias("records"),
            total(expr("seen - records")).alias("repeated_records"),
            expr(
                f"ceil(greatest(announced, 0) / {page_size}) - count_if(is_whole) AS lacking_pages"
            ),
            expr("count_if(is_unbroken) + 1 AS resume_at_page"),
        )
    )
    verdict_sql = """CASE WHEN announced IS NULL THEN 'unclear' WHEN records < announced THEN 'short'
        WHEN records > announced THEN 'surplus' ELSE 'complete' END"""
    resume_page = expr("IF(verdict IN ('unclear', 'short'), resume_at_page, NULL)")
    return request_stats.withColumn("verdict", expr(verdict_sql)).withColumn(
        "resume_at_page", resume_page
    )
