"""Test the conversation trie against a brute-force enumeration of prefixes. All chat turns are synthetic."""

import hashlib
from collections import defaultdict
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from chargegrid.llm import lone_tails, prefix_trie, queries
from chargegrid.llm.lone_tails import split_unique_suffixes
from chargegrid.llm.prefix_trie import build_prefix_trie, with_ending_digests
from chargegrid.llm.ternary_tree import ROOT, TernaryTree
from tests.helpers import sort_rows, collect_dicts, collect_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns


def reference_prefix_trie(conversations):
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    for node in filter(None, ids_by_prefix):
        children[node[:-1]].add(node)

    def get_subtree(node):
        return [
            node,
            *(
                descendant
                for child in children[node]
                for descendant in get_subtree(child)
            ),
        ]

    def build_node_row(node, conv_ids):
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(node)
        )
        num_leaves = sum(not children[descendant] for descendant in get_subtree(node))
        saved_chars = sum(
            (len(ids_by_prefix[descendant]) - 1) * len(descendant[-1][1])
            for descendant in get_subtree(node)
            if descendant
        )
        parent_id = ids_by_prefix[node[:-1]][0] if node else None
        digest = hashlib.sha256(terminal_ids.encode()).hexdigest()
        return (
            conv_ids[0],
            len(node),
            parent_id,
            len(conv_ids),
            len(children[node]),
            num_leaves,
            saved_chars,
            digest,
        )

    return sort_rows(
        build_node_row(node, conv_ids) for node, conv_ids in ids_by_prefix.items()
    )


def make_turns_df(spark, rows):
    return spark.createDataFrame(
        list(rows), "conv_id long, turn long, role string, text string"
    )


def make_trie(spark, conversations):
    rows = [
        (conv_id, turn_index, *turn)
        for conv_id, turns in conversations.items()
        for turn_index, turn in enumerate(turns)
    ]
    Random(0).shuffle(rows)
    turns_df = with_conflicting_columns(
        make_turns_df(spark, rows), "depth", "shard", "content", "length", "before"
    )
    return build_prefix_trie(
        turns_df, spark.createDataFrame(zip(conversations), "conv_id long")
    )


@pytest.mark.parametrize("shard_turns", [2, 23])
def test_nodes_are_independent_of_shard_size(spark, monkeypatch, shard_turns, any_size):
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard_turns)
    rng = Random(1)
    sample_turns = [
        ("user", "hi"),
        ("assistant", "hi"),
        ("use", "rhi"),
        ("user", "é🙂"),
        ("", ""),
    ]
    chats = [
        rng.choices(sample_turns, weights=[9, 3, 1, 1, 1], k=rng.randrange(6))
        for _ in range(2 * shard_turns + 20)
    ]
    chats += [sample_turns[:2]] * 12 + [
        [("user", "long " * 100_000 + suffix)] for suffix in "aab"
    ]
    conversations = dict(zip(rng.sample(range(-20, 2000), len(chats)), chats))
    assert collect_sorted_tuples(
        with_ending_digests(make_trie(spark, conversations))
    ) == reference_prefix_trie(conversations)


def test_many_identical_conversations_are_distributed_across_shards(spark):
    conversations = {
        conv_id: [("user", "same" if conv_id % 2 else str(conv_id))]
        for conv_id in range(800)
    }
    trie = make_trie(spark, conversations)
    id_chunks = [
        terminal_ids
        for (terminal_ids,) in collect_sorted_tuples(
            trie.endings.filter("conv_id = 1"), "ended"
        )
    ]
    assert [conv_id for chunk in id_chunks for conv_id in chunk] == list(
        range(1, 800, 2)
    ) and max(map(len, id_chunks)) <= 100
    assert collect_sorted_tuples(with_ending_digests(trie)) == reference_prefix_trie(
        conversations
    )


def test_handles_conversations_deeper_than_recursion_limit(spark):
    turns = [("user", "ab")] * 5000
    nodes_df = make_trie(spark, {1: turns, 2: [*turns[:4000], ("user", "other")]}).nodes
    assert nodes_df.count() == 5002
    assert collect_sorted_tuples(nodes_df.filter("depth IN (0, 4000)")) == [
        (1, 0, None, 2, 1, 2, 8000),
        (1, 4000, 1, 2, 2, 2, 2),
    ]


@pytest.mark.parametrize("stretch", [1, 3])
def test_nodes_are_independent_of_suffix_split_points(
    spark, monkeypatch, stretch, any_size
):
    monkeypatch.setattr(lone_tails, "STRETCH_TURNS", stretch)
    rng = Random(stretch)
    sample_turns = [("user", "x" * length) for length in range(6)]
    shared_prefix = rng.choices(sample_turns, k=12)
    chats = [
        shared_prefix[:depth] + rng.choices(sample_turns, k=suffix_length)
        for depth in range(13)
        for suffix_length in (0, rng.randrange(12))
    ]
    chats += [
        shared_prefix,
        [("user", "again")] * 40,
        *([("user", "own")] * count for count in (stretch, stretch + 2)),
    ]
    conversations = dict(zip(rng.sample(range(1000), len(chats)), chats))
    assert collect_sorted_tuples(
        with_ending_digests(make_trie(spark, conversations))
    ) == reference_prefix_trie(conversations)


@pytest.mark.parametrize("turn", ["id", "0L"])
def test_skewed_conversation_is_split_into_short_prefix_and_suffix(spark, turn):
    turns_df = spark.range(150_000, numPartitions=12).selectExpr(
        "IF(id % 3 = 0, -1, id DIV 9) AS conv_id", f"{turn} turn"
    )
    prefixes_df, suffixes = split_unique_suffixes(
        turns_df.withColumn("content", col("turn"))
    )
    assert prefixes_df.filter("conv_id = -1").count() == lone_tails.STRETCH_TURNS + 1
    assert prefixes_df.filter("conv_id >= 0").count() == 100_000
    assert collect_sorted_tuples(suffixes.chains, "depth") == list(
        zip(range(lone_tails.STRETCH_TURNS + 2, 50_001))
    )


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (1, 0, "a", "x"),
        (1, None, None, None),
        (2, 5, "", ""),
        (2, 9, "a", "x"),
        (2, 9, "a", "x"),
    ]
    rows += [
        (None, 0, "a", "x"),
        *((10 + i, 0, "odd", text) for i, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    expected = {1: [("", ""), ("a", "x")], 2: [("", ""), ("a", "x"), ("a", "x")]}
    expected |= {
        10 + i: [("odd", text or "")] for i, text in enumerate(EDGE_CASE_TEXTS)
    }
    rows += [(3, 1, "a", "p"), (3, 1, "a", "q"), (4, 7, "a", "q"), (4, 7, "a", "p")]
    expected |= dict.fromkeys((3, 4), [("a", "p"), ("a", "q")])
    assert collect_sorted_tuples(
        with_ending_digests(build_prefix_trie(make_turns_df(spark, rows)))
    ) == reference_prefix_trie(expected)


def test_empty_input_returns_no_nodes(spark):
    assert (
        collect_dicts(with_ending_digests(build_prefix_trie(make_turns_df(spark, []))))
        == []
    )


def test_median_insertion_balances_child_nodes():
    tree = TernaryTree([[symbol] for symbol in range(1023)])

    def get_height(node):
        return (
            0
            if node == ROOT
            else 1 + max(get_height(tree.lesser[node]), get_height(tree.greater[node]))
        )

    assert get_height(tree.deeper[ROOT]) == 10


def test_shared_prefixes_match_reference_on_sample_data(spark, medium_data):
    conversations = defaultdict(list)
    for row in (
        pq.read_table(f"{medium_data}/conversations.parquet")
        .sort_by("turn")
        .to_pylist()
    ):
        conversations[row["conv_id"]].append((row["role"], row["text"]))
    assert collect_sorted_tuples(
        queries.find_shared_prefixes(spark, medium_data)
    ) == reference_prefix_trie(conversations)
