"""Group spelling variants (words at edit distance 1) by traversing a trie stored as an edge table.

Each node is identified by its prefix. A search state ``word, position, node, edits`` means that the word's first
``position`` letters match the node's prefix after that many edits. The frontier of states is joined with one level of
edges at a time. Two words are neighbours if a state consumes one of them, with exactly one edit, and ends on the
other's node.

The trie is path-compressed, so the number of levels depends on the number of branch points rather than on word length.
Two words diverge at a branch point, which is where the edit is applied. Fan-out is high near the root, so the trie
stores every word both forwards and reversed, and edits are tried only in the second half (Mihov and Schulz, 2004). The
number of rows a state produces is bounded by its node's edge count.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    log2,
    lower,
    regexp_extract_all,
    sequence,
    translate,
    when,
    zeroifnull,
)

from chargegrid.operators.scaling import Materialized, lookup_join, materialize

# The letters of ASCII and of the Latin-1 supplement.
LETTERS = "A-Za-zÀ-ÿ"


def extract_words(
    docs: DataFrame, min_length: int = 1, letters: str = LETTERS
) -> DataFrame:
    """Return ``doc_id, word`` for each maximal run of at least ``min_length`` letters, with A to Z lowercased.

    Null or empty texts produce no rows, duplicate rows produce duplicate words, and other columns are ignored.
    """
    tokens = regexp_extract_all("text", lit(f"[{letters}]{{{min_length},}}+"), 0)
    lowercased = translate("word", string.ascii_uppercase, string.ascii_lowercase)
    # translate() is slow, so skip it for words that are already lowercase, as most are.
    word = when(lower("word") == col("word"), col("word")).otherwise(lowercased)
    return docs.select("doc_id", explode(tokens).alias("word")).withColumn("word", word)


def count_words(
    occurrences: DataFrame, min_length: int = 1, min_count: int = 1
) -> DataFrame:
    """Return ``word, n`` for each distinct ``word`` that meets the minimum length and count."""
    counts = (
        occurrences.filter(F.length("word") >= min_length)
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    return counts.filter(col("n") >= min_count)


def group_variants(vocabulary: DataFrame, dominance: float = 5) -> DataFrame:
    """Map each ``word, n`` to its preferred spelling, returning ``word, form, root, n, n_near, form_n``.

    Words are neighbours if they differ by exactly one inserted, deleted or substituted code point; ``n_near`` counts
    them. A word's ``form`` is its most frequent neighbour (ties go to the first in code-point order) if that neighbour
    is at least ``dominance`` times as frequent, and null otherwise. ``form_n`` is the form's count, and ``root`` is the
    end of the chain of forms.

    Counts of duplicate words are summed. Null or empty words and rows without a positive count are dropped, and long
    words are not truncated. Other columns are ignored, and empty input gives an empty result.
    """
    if dominance <= 1:
        raise ValueError("a form must be more frequent than its variants")
    word_counts = (
        vocabulary.filter("word != '' AND n > 0")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    words = materialize(word_counts).rows
    neighbours = (
        find_one_edit_pairs(words)
        .join(words.toDF("near", "near_n"), "near")
        .groupBy("word")
    )
    best_neighbours = neighbours.agg(
        count("*").alias("n_near"), expr("min(struct(-near_n AS rarity, near)) AS best")
    )
    is_dominant = -col("best.rarity") >= dominance * col("n")
    word_forms = words.join(best_neighbours, "word", "left").select(
        "word",
        when(is_dominant, col("best.near")).alias("form"),
        "n",
        zeroifnull("n_near").alias("n_near"),
        when(is_dominant, -col("best.rarity")).alias("form_n"),
    )
    word_forms = materialize(word_forms).rows
    with_roots = word_forms.join(_resolve_root_forms(word_forms), "word", "left")
    return with_roots.select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def find_one_edit_pairs(words: DataFrame) -> DataFrame:
    """Return ``word, near`` for all pairs of distinct, non-empty words at edit distance 1, in both directions."""
    directed_words = words.selectExpr(
        "explode(array('>' || word, '<' || reverse(word))) AS word"
    )
    frontier = directed_words.selectExpr(
        "word", "1 AS position", "left(word, 1) AS node", "0 AS edits"
    )
    matches = [frontier.select("word", "node").limit(0)]
    while (
        edges := materialize(
            _expand_frontier(frontier), bytes=expr("sum(octet_length(node || label))")
        )
    ).size:
        states = materialize(_advance(frontier, edges)).rows
        # A state with no edits so far can still match by deleting its last letter.
        matches.append(
            states.filter("is_word AND edits + length(word) - position = 1").select(
                "word", "node"
            )
        )
        frontier = states.filter("position < length(word)").drop("is_word")

    def restore_word_expr(column: str) -> str:
        return f"IF(left({column}, 1) = '>', substr({column}, 2), reverse(substr({column}, 2))) AS {column}"

    pairs = (
        reduce(DataFrame.union, matches)
        .selectExpr(restore_word_expr("word"), restore_word_expr("node"))
        .distinct()
    )
    return pairs.selectExpr(
        "inline(array(struct(word, node AS near), struct(node AS word, word AS near)))"
    )


def _expand_frontier(frontier: DataFrame) -> DataFrame:
    """Build the next level of trie edges: ``node, letter, label`` and the range of word lengths below each edge."""
    suffixes = frontier.filter("edits = 0").selectExpr(
        "node", "substr(word, position + 1) AS rest", "length(word) AS length"
    )
    edges = suffixes.groupBy("node", expr("left(rest, 1) AS letter")).agg(
        F.min("rest").alias("first"),
        F.max("rest").alias("last"),
        F.min("length").alias("shortest"),
        F.max("length").alias("longest"),
    )
    return edges.withColumn(
        "label", _longest_common_prefix(col("first"), col("last"))
    ).drop("first", "last")


def _longest_common_prefix(left: Column, right: Column) -> Column:
    """Find the longest common prefix of two string columns by binary search."""
    exponents = sequence(ceil(log2(F.length(left))).cast("int"), lit(0), lit(-1))

    def extend_prefix(length: Column, exponent: Column) -> Column:
        new_length = length + F.pow(2, exponent).cast("int")
        return when(
            F.left(left, new_length) == F.left(right, new_length), new_length
        ).otherwise(length)

    return when(right.startswith(left), left).otherwise(
        F.left(left, aggregate(exponents, lit(0), extend_prefix))
    )


def _advance(frontier: DataFrame, edges: Materialized) -> DataFrame:
    """Advance the search states by one trie level.

    A state that may apply its edit joins with all edges of its node; any other joins only with the edge for its next
    letter. Only deletions and substitutions by a greater letter are tried, since the inverse edits find the same pairs.
    """
    join_key_expr = "IF(edits = 0 AND 2 * position >= length(word), '', own) AS wanted"
    keyed_states = frontier.selectExpr(
        "*", "substr(word, position + 1, 1) AS own", join_key_expr
    )
    keyed_edges = edges.rows.withColumn("wanted", expr("explode(array('', letter))"))
    # The broadcast threshold is in rows of two numbers, so convert the edges and their strings to that unit.
    equivalent_row_count = 2 * (5 * edges.size + edges.facts["bytes"] // 16)
    transitions_expr = """stack(3,
        0, length(label), substr(word, position + 1, length(label)) = label,
        1, length(label), letter > own AND substr(word, position + 2, length(label) - 1) = substr(label, 2),
        1, length(label) + 1, letter != own AND substr(word, position + 2, length(label)) = label
    ) AS (cost, letters_used, fits)"""
    return (
        lookup_join(
            keyed_states, keyed_edges, ["node", "wanted"], "inner", equivalent_row_count
        )
        .selectExpr(
            "word",
            "position",
            "edits",
            "concat(node, label) AS node",
            "shortest",
            "longest",
            transitions_expr,
        )
        .withColumns(
            {"position": expr("position + letters_used"), "edits": expr("edits + cost")}
        )
        .filter(
            "fits AND length(node) + length(word) - position BETWEEN shortest AND longest"
        )
        .selectExpr(
            "word", "position", "node", "edits", "length(node) = shortest AS is_word"
        )
    )


def _resolve_root_forms(word_forms: DataFrame) -> DataFrame:
    """Return ``word, root`` for words that have a form, by pointer jumping: each pass doubles the distance covered."""
    pointers = materialize(
        word_forms.filter("form IS NOT NULL").selectExpr("word", "form AS root"),
        moved=count("*"),
    )
    while pointers.facts["moved"]:
        links = pointers.rows.select("word", "root")
        joined = lookup_join(
            links, links.toDF("root", "beyond"), ["root"], "left", pointers.size
        )
        pointers = materialize(
            joined.withColumn("root", coalesce("beyond", "root")), moved=count("beyond")
        )
    return pointers.rows.select("word", "root")
