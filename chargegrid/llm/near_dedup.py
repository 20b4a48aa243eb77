"""Near-duplicate detection using MinHash LSH banding, sequential Bayesian pruning and exact verification.

Documents with identical shingle sets are deduplicated, and each set is hashed to one bucket per band of its signature.
The texts of sets that share a bucket are fetched once and shuffled in compressed form. They are compared in *blocks*
that are independent of the band, so a pair that shares forty buckets costs no more than a pair that shares one:

1. Sets are grouped by ``home``, the minimum set number across their buckets. Each group is split into blocks, and edges
   are found within each block. This resolves typical clusters and reduces a large one to one component per block.
2. Two representatives of each such component are compared in the same way, which merges large clusters in linear time.
3. Pairs that share a bucket but are still in different components are found by signature. Sets that provably cannot
   match are pruned first, and a text is sent to another block only if it has a remaining candidate there.

Candidate pairs exist only inside a task (see ``tiles``) and are never materialized as rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from chargegrid.llm import tiles
from chargegrid.llm.blocks import with_compressed_text
from chargegrid.llm.bloom import bloom_prefilter, bloom_anti_join
from chargegrid.llm.components import find_connected_components
from chargegrid.llm.frames import in_small_batches, sanitise_text, with_kernel_columns
from chargegrid.llm.minhash import MinHashConfig
from chargegrid.operators.scaling import (
    Materialized,
    find_hot_keys,
    lookup_join,
    materialize,
    with_prefix_sum,
)

# Approximate upper limits on the number of documents and shingles per block.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 1024, 2**19
# Buckets with more sets than this are treated as large (``is_crowd``).
CROWD = 128


def find_near_duplicates(
    docs: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for each input row of ``doc_id, text``.

    ASCII letters are lower-cased, a text with fewer words than a shingle forms a single shingle, and long texts are not
    truncated. The similarity threshold is inclusive. ``component_id`` is the minimum id in the connected component, and
    that document is kept. A null or blank text has no shingles and no edges. A row with a null id has no edges either,
    and is kept with a null component. Rows that share an id form one node and all get that node's component. Other
    columns are ignored, and empty input gives an empty result.
    """
    sketches, roots = _cluster_documents(docs, settings)
    labelled = lookup_join(
        sketches, roots.rows.toDF("doc_id", "root"), ["doc_id"], "left", roots.size
    )
    return labelled.selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(root, doc_id) AS component_id",
        "root IS NULL AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` keeps, with all columns. Few of those rows are shuffled."""
    _, roots = _cluster_documents(docs, settings)
    return bloom_anti_join(
        docs, col("doc_id").cast("long"), roots._replace(rows=roots.rows.select("node"))
    )


@in_small_batches
def _cluster_documents(
    docs: DataFrame, settings: MinHashConfig
) -> tuple[DataFrame, Materialized]:
    """Return each row's sketch, and ``node, root`` for each document that is not the minimum id of its component."""
    # The text hash distinguishes rows that share an id.
    texts = docs.select(
        col("doc_id").cast("long"), sanitise_text().alias("text")
    ).withColumn("version", xxhash64("text"))
    sketch_fields = {
        "n_shingles": "bigint",
        "fingerprint": "binary",
        "signature": "binary",
    }
    sketches = materialize(
        with_kernel_columns(
            texts, col("text"), lambda: settings.sketch, **sketch_fields
        ).drop("text")
    ).rows

    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    first_doc = F.min(struct("doc_id", "version", "n_shingles", "signature")).alias(
        "first"
    )
    shingle_sets = valid_sketches.groupBy("fingerprint").agg(
        first_doc, count("*").alias("copies")
    )
    numbered_sets = shingle_sets.selectExpr(
        "fingerprint", "copies", "first.*", "monotonically_increasing_id() AS set_no"
    )
    distinct_sets = materialize(numbered_sets, copied=expr("count_if(copies > 1)"))
    duplicate_roots = distinct_sets.rows.filter("copies > 1").selectExpr(
        "fingerprint", "doc_id AS root"
    )
    duplicate_edges = lookup_join(
        valid_sketches,
        duplicate_roots,
        ["fingerprint"],
        "inner",
        distinct_sets.facts["copied"],
    )

    members = _find_shared_buckets(distinct_sets.rows, settings)
    min_anchors = members.rows.groupBy("set_no").agg(F.min("anchor").alias("home"))
    candidate_sets = materialize(
        min_anchors.join(distinct_sets.rows.drop("fingerprint", "copies"), "set_no")
    )
    link_finder = _LinkFinder(
        settings, members.rows, candidate_sets.rows, _fetch_texts(texts, candidate_sets)
    )

    blocked_sets = materialize(
        _assign_blocks(
            candidate_sets.rows.selectExpr(
                "set_no", "n_shingles", "home", "doc_id AS node"
            )
        )
    ).rows
    roots = find_connected_components(
        link_finder.within_blocks(blocked_sets).union(
            duplicate_edges.select("doc_id", "root")
        )
    )
    while (
        members.facts["crowded"]
        and (
            representatives := link_finder.envoys(
                _with_component_roots(blocked_sets, roots)
            )
        ).size
    ):
        root_updates = find_connected_components(
            link_finder.within_blocks(_assign_blocks(representatives.rows))
        )
        roots = _merge_roots(roots, root_updates)
        # Another pass is only worth its cost while each pass halves the number of components.
        if 4 * root_updates.size < representatives.size:
            break
    return sketches, _merge_roots(
        roots,
        find_connected_components(
            link_finder.across_blocks(_with_component_roots(blocked_sets, roots))
        ),
    )


def _find_shared_buckets(sketches: DataFrame, settings: MinHashConfig) -> Materialized:
    """Return ``bucket, set_no, anchor, is_crowd`` for multi-member buckets. ``anchor`` is the minimum ``set_no``."""
    band_hash = f"xxhash64(substring(signature, band * {settings.band_rows} + 1, {settings.band_rows}))"
    members = sketches.withColumn(
        "band", explode(sequence(lit(0), lit(settings.bands - 1)))
    ).selectExpr(
        # The band is encoded in the key, so a hash collision never mixes two bands.
        f"pmod({band_hash}, {2**62 // settings.bands}) * {settings.bands} + band AS bucket",
        "set_no",
    )
    bucket_aggs = {"size": count("*"), "anchor": F.min("set_no")}
    # Regular buckets are shuffled once for a window. The few hot ones are aggregated, so their members are not shuffled.
    hot_keys = find_hot_keys(members, ["bucket"])
    regular_members = (
        members if hot_keys is None else members.join(hot_keys, "bucket", "left_anti")
    )
    with_stats = regular_members.withColumns(
        {
            name: agg.over(Window.partitionBy("bucket"))
            for name, agg in bucket_aggs.items()
        }
    )
    if hot_keys is not None:
        hot_members = members.join(hot_keys, "bucket", "left_semi")
        hot_stats = hot_members.groupBy("bucket").agg(
            *(agg.alias(name) for name, agg in bucket_aggs.items())
        )
        with_stats = with_stats.unionByName(
            hot_members.join(broadcast(hot_stats), "bucket")
        )
    shared_members = with_stats.filter("size > 1").withColumn(
        "is_crowd", col("size") > CROWD
    )
    return materialize(shared_members.drop("size"), crowded=count_if("is_crowd"))


def _fetch_texts(texts: DataFrame, sets: Materialized) -> DataFrame:
    """Return ``set_no`` and the compressed ``text`` for each of the given sets."""
    prefiltered = bloom_prefilter(
        texts, col("doc_id"), sets._replace(rows=sets.rows.select("doc_id"))
    )
    joined = with_compressed_text(prefiltered).join(
        sets.rows.hint("merge"), ["doc_id", "version"]
    )
    return materialize(
        joined.dropDuplicates(["doc_id", "version"]).select("set_no", "text")
    ).rows


def _set_weight() -> Column:
    """Return how much of a block's shingle budget a set uses."""
    return greatest("n_shingles", lit(BLOCK_SHINGLES // BLOCK_DOCUMENTS))


def _assign_blocks(sets: DataFrame) -> DataFrame:
    """Split each ``home`` group into blocks. Sets of one ``node`` are adjacent, so outliers occupy few blocks."""
    with_offsets = with_prefix_sum(sets, ["home"], ["node", "set_no"], _set_weight())
    return with_offsets.withColumn(
        "block", expr(f"xxhash64(home, before DIV {BLOCK_SHINGLES})")
    ).drop("before")


def _with_component_roots(sets: DataFrame, roots: Materialized) -> DataFrame:
    """Replace each set's ``node`` with the root of its component."""
    joined = lookup_join(sets, roots.rows, ["node"], "left", roots.size)
    return joined.withColumn("node", coalesce("root", "node")).drop("root")


def _merge_roots(roots: Materialized, root_updates: Materialized) -> Materialized:
    """Update the ``node, root`` mapping after some roots have been merged into components with smaller roots."""
    if not root_updates.size:
        return roots
    joined = lookup_join(
        roots.rows,
        root_updates.rows.toDF("root", "lesser"),
        ["root"],
        "left",
        root_updates.size,
    )
    return materialize(
        joined.selectExpr("node", "coalesce(lesser, root) AS root").union(
            root_updates.rows
        )
    )


@dataclass(frozen=True)
class _LinkFinder:
    """Finds edges between the ``node`` values of sets that share a bucket, verified on the full shingle sets."""

    settings: MinHashConfig
    members: DataFrame
    sketches: DataFrame
    texts: DataFrame

    def within_blocks(self, sets: DataFrame) -> DataFrame:
        """Return edges that connect all similar pairs within each block."""
        self_tiles = sets.selectExpr(
            "set_no", "n_shingles", "node", "block AS tile", f"{tiles.ALONE} AS side"
        )
        with_signatures = self._signed(self_tiles)
        return self._verified(
            self._by_tile(
                with_signatures, tiles.with_candidates, with_signatures.schema
            )
        )

    def envoys(self, sets: DataFrame) -> Materialized:
        """Select two representative sets per component and assign them a new ``home``.

        A component qualifies if it has multiple sets in a large bucket where another component also has multiple sets.
        """
        by_bucket_node = (
            self.members.filter("is_crowd")
            .join(sets, "set_no")
            .groupBy("bucket", "anchor", "node")
        )
        set_ranges = by_bucket_node.agg(
            F.min("set_no").alias("first"), F.max("set_no").alias("last")
        ).filter("first < last")
        split_buckets = set_ranges.groupBy("bucket").count().filter("count > 1")
        by_node = set_ranges.join(split_buckets, "bucket", "left_semi").groupBy("node")
        endpoints = by_node.agg(
            F.min("anchor").alias("home"),
            array(F.min("first"), F.max("last")).alias("ends"),
        )
        representatives = endpoints.select(
            "node", "home", explode("ends").alias("set_no")
        )
        return materialize(
            representatives.join(self.sketches.select("set_no", "n_shingles"), "set_no")
        )

    def across_blocks(self, sets: DataFrame) -> DataFrame:
        """Return edges that connect all similar pairs that share a bucket but differ in both ``node`` and ``block``."""
        sets = materialize(
            _assign_blocks(sets.withColumnRenamed("block", "old_block"))
        ).rows
        members = self.members.join(sets, "set_no")
        is_unresolved = expr(
            "min(node) < max(node) AND min(old_block) < max(old_block) AS is_open"
        )
        buckets = members.groupBy("bucket").agg(
            is_unresolved, F.min("n_shingles").alias("smallest")
        )
        buckets = materialize(buckets.filter("is_open").drop("is_open"))
        if not buckets.size:
            return sets.select("node", col("node").alias("root")).limit(0)

        unresolved_members = materialize(
            lookup_join(members, buckets.rows, ["bucket"], "inner", buckets.size)
        ).rows
        with_signatures = self._signed(
            _build_bucket_tiles(self._prefix_filtered(unresolved_members))
        )
        candidate_blocks = (
            self._by_tile(with_signatures, tiles.meetings, "set_no bigint, met bigint")
            .distinct()
            .join(sets, "set_no")
        )
        return self._verified(
            self._signed(
                candidate_blocks.select(
                    "set_no", "n_shingles", "node", *_tile_columns("block", "met")
                )
            )
        )

    def _prefix_filtered(self, members: DataFrame) -> DataFrame:
        """Return members that can still match in their bucket, with their ``common`` shingle count and ``camp`` group.

        A set in a large bucket cannot share shingles that occur in no other set of any large bucket. If those fill its
        indexing prefix (Xiao et al., 2008), it is not similar to any such set of equal or greater size. No two of these
        sets can match, so they form one group that needs no internal comparisons, like the sets of one component. This
        keeps the cost linear for pages generated from one template.
        """
        large_bucket_sets = members.filter("is_crowd").select("set_no").distinct()
        texts = self.texts.join(large_bucket_sets, "set_no")
        occurrences = texts.mapInArrow(
            partial(tiles.sightings, self.settings), "shingle bigint, set_no bigint"
        )
        unique_shingles = (
            occurrences.groupBy("shingle")
            .agg(expr("IF(count(*) = 1, min(set_no), NULL) AS set_no"))
            .dropna()
        )
        unique_by_set = unique_shingles.unionByName(
            large_bucket_sets, allowMissingColumns=True
        ).groupBy("set_no")
        size = col("n_shingles")
        common = col("common")
        filtered = (
            members.join(
                unique_by_set.agg(count("shingle").alias("private")), "set_no", "left"
            )
            .withColumn("common", size - col("private"))
            .filter(
                ~col("is_crowd")
                | self.settings.is_similar(common, size, col("smallest"))
            )
            .withColumn(
                "camp",
                when(
                    common.isNull() | self.settings.is_similar(common, size, size),
                    col("node"),
                ),
            )
        )
        return materialize(
            filtered.drop("anchor", "is_crowd", "home", "smallest", "private")
        ).rows

    def _signed(self, rows: DataFrame) -> DataFrame:
        return rows.join(self.sketches.select("set_no", "signature"), "set_no")

    def _verified(self, rows: DataFrame) -> DataFrame:
        return self._by_tile(
            rows.join(self.texts, "set_no"),
            tiles.spanning_links,
            "node bigint, root bigint",
        )

    def _by_tile(
        self, rows: DataFrame, step: tiles.Step, schema: StructType | str
    ) -> DataFrame:
        sorted_rows = rows.repartition("tile").sortWithinPartitions(
            "tile", "side", "set_no"
        )
        return sorted_rows.mapInArrow(partial(step, self.settings), schema)


def _tile_columns(own: str, met: str, *scope: str) -> list[Column]:
    """Return the ``tile`` key for a pair of blocks, which may be the same block, and the ``side`` of the first one."""
    side = when(col(own) < col(met), tiles.FIRST).when(
        col(own) > col(met), tiles.SECOND
    )
    tile = xxhash64(*scope, least(own, met), greatest(own, met))
    return [tile.alias("tile"), side.otherwise(tiles.ALONE).alias("side")]


def _build_bucket_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that pair each member outside its bucket's largest ``camp`` group with every other bucket member.

    Those members get the bucket's first partitions. The largest group gets the rest, which need no mutual comparison.
    """
    group_weights = members.groupBy("bucket", "camp").agg(
        F.sum(_set_weight()).alias("weight")
    )
    layouts = group_weights.groupBy("bucket").agg(
        F.max(struct("weight", "camp"))["camp"].alias("main_camp"),
        ceil((F.sum("weight") - F.max("weight")) / BLOCK_SHINGLES).alias("stray_parts"),
        ceil(F.max("weight") / BLOCK_SHINGLES).alias("main_parts"),
    )
    multi_group_layouts = materialize(layouts.filter("stray_parts > 0"))
    is_main = "camp <=> main_camp"
    set_hash = "xxhash64(set_no)"
    own_partition = f"IF({is_main}, stray_parts + pmod({set_hash}, main_parts), pmod({set_hash}, stray_parts)) AS own"
    paired_partition = (
        f"explode(sequence(0L, stray_parts + IF({is_main}, 0, main_parts) - 1)) AS met"
    )
    replicated = lookup_join(
        members, multi_group_layouts.rows, ["bucket"], "inner", multi_group_layouts.size
    ).selectExpr("*", own_partition, paired_partition)
    return replicated.select(
        *members.drop("camp").columns, *_tile_columns("own", "met", "bucket")
    )
