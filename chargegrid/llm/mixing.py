"""Mixing sources to target weights by systematic sampling (Madow, 1949), in built-in functions only.

A source's documents are laid end to end on a line, each as long as the copies expected of it. The line is shifted by
one random offset, and a document is taken once for every whole number that it covers. So each document is taken its
expected number of times, rounded down or up. As they lie in order of size, the words taken of a source differ from its
target by less than its longest document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    expr,
    get,
    least,
    lit,
    pmod,
    regexp_count,
    rint,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from chargegrid.functions.numeric import total
from chargegrid.llm.bloom import bloom_prefilter
from chargegrid.operators.scaling import (
    Materialized,
    lookup_join,
    with_row_number,
    materialize,
    with_prefix_sum,
)

# Lengths on the line are whole multiples of one over this, so their sums are exact in any order of adding.
_FIXED_POINT_SCALE = 10**12


@dataclass(frozen=True)
class MixConfig:
    """The mix holds ``volume`` times the corpus's words, and goes through no source more than ``most_epochs`` times."""

    volume: float = 1.0
    most_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self) -> None:
        if not (self.volume >= 0 and 0 <= self.most_epochs <= 10**6):
            raise ValueError(f"not a valid recipe: {self}")


def mix_sources(
    docs: DataFrame, weights: DataFrame, recipe: MixConfig = MixConfig()
) -> DataFrame:
    """The mix of :func:`plan_mix`: a row of ``docs`` for each copy, with its ``draw``, numbered from 0 in its source.

    Of rows equal in id, source and text, one stands for all, and a crowd of them is drawn by many tasks. Hardly any
    text is shuffled unless it is taken. Other columns pass through unless they are named ``draw``.
    """
    plan = (
        _build_mix_plan(docs, weights, recipe)
        .filter("copies > 0")
        .select("key", "first_draw", "copies")
    )
    taken = materialize(plan.repartition("first_draw"))
    wanted = bloom_prefilter(
        docs, _row_key(), taken._replace(rows=taken.rows.select("key"))
    )
    originals = wanted.select(
        _row_key().alias("key"), struct("*").alias("row")
    ).dropDuplicates(["key"])
    paired = lookup_join(taken.rows, originals.hint("merge"), ["key"], "inner")
    drawn = paired.selectExpr(
        "row", "explode(sequence(first_draw, first_draw + copies - 1))"
    )
    return drawn.select(col("row").withField("draw", col("col")).alias("row")).select(
        "row.*"
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, recipe: MixConfig = MixConfig()
) -> DataFrame:
    """For each row of ``doc_id, source, text``: its ``size``, its ``source_size`` and ``target``, and its ``copies``.

    Sizes and targets are in words. ``weights`` has ``source, weight``; repeated sources add up, and a source without a
    positive weight is left out of the mix. What a source cannot supply within ``most_epochs`` is shared among the
    others by weight, and is lacking if none can. A null source is a source of its own. A null or blank text has no
    words and no copies; a very long one is counted and taken whole. Documents of equal size are ordered by a seeded
    hash, so reruns agree. Repeated rows and null ids count like any others, other columns are ignored, and an empty
    table gives an empty plan.
    """
    plan = _build_mix_plan(docs, weights, recipe)
    return plan.select(
        "key.doc_id",
        "key.source",
        "size",
        "source_size",
        "target",
        "copies",
        "first_draw",
    )


def assign_weights_round_robin(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """``source, weight`` with the weights of ``cycle`` dealt over and over to the sources in order, null last."""
    sources = materialize(docs.select("source").distinct())
    ranked = with_row_number(
        sources.rows, [asc_nulls_last("source")], "rank", sources.size
    )
    return ranked.select(
        "source",
        get(lit(list(cycle)), (col("rank") % len(cycle)).cast("int")).alias("weight"),
    )


def _row_key() -> Column:
    return struct("doc_id", "source", xxhash64("text").alias("version"))


def _null_safe_source_key() -> Column:
    """The source as a join key that is equal to itself even if null."""
    return struct("source").alias("origin")


def _build_mix_plan(
    docs: DataFrame, weights: DataFrame, recipe: MixConfig
) -> DataFrame:
    words = coalesce(regexp_count("text", lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "long"
    )
    measured = materialize(
        docs.select(
            _row_key().alias("key"), _null_safe_source_key(), words.alias("size")
        )
    ).rows
    targets = _compute_source_targets(measured, weights, recipe)

    epochs = when(col("size") > 0, col("target") / col("source_size")).otherwise(0)
    expected = rint(epochs * _FIXED_POINT_SCALE).cast("decimal(20, 0)")
    aimed = lookup_join(
        measured, targets.rows, ["origin"], "inner", targets.size
    ).withColumn("expected", expected)
    in_line = with_prefix_sum(
        aimed, ["origin"], ["size", xxhash64("key", lit(recipe.seed))], col("expected")
    )
    offset = pmod(xxhash64("origin", lit(recipe.seed)), lit(_FIXED_POINT_SCALE))
    return (
        in_line.withColumn("start", col("before") + offset)
        .withColumn("first_draw", expr(f"start DIV {_FIXED_POINT_SCALE}"))
        .withColumn(
            "copies", expr(f"(start + expected) DIV {_FIXED_POINT_SCALE} - first_draw")
        )
    )


def _compute_source_targets(
    measured: DataFrame, weights: DataFrame, recipe: MixConfig
) -> Materialized:
    """``origin, source_size, target``. The words given per unit of weight rise until no further source is full."""
    exact = col("weight").try_cast("decimal(28, 15)")
    given = (
        weights.filter(exact > 0)
        .groupBy(_null_safe_source_key())
        .agg(F.sum(exact).alias("weight"))
    )
    sizes = measured.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        sizes.join(given, "origin", "left"), words=total("source_size")
    )
    weight = zeroifnull("weight").cast("double")
    ceiling = col("source_size") * float(recipe.most_epochs)

    level, known_full = 0.0, None
    while True:
        is_full = level * weight >= ceiling
        full, full_words, open_weight = sources.rows.agg(
            count_if(is_full),
            total(when(is_full, col("source_size"))),
            F.sum(when(~is_full, col("weight"))),
        ).first()
        if full == known_full or not open_weight:
            break
        left = recipe.volume * sources.facts["words"] - recipe.most_epochs * full_words
        level = max(level, left / float(open_weight))
        known_full = full
    target = least(level * weight, ceiling).alias("target")
    return sources._replace(rows=sources.rows.select("origin", "source_size", target))
