"""A multi-hop shuffle that evaluates a boolean query over billions of hashed items, sent as packed batches, not rows.

In an all-to-all shuffle from corpus blocks to hash shards, the batch count grows quadratically with the corpus and each
batch shrinks to a few items. Instead, items are routed by one hash digit at a time, over two or more *hops*. Each node
has a bounded fan-out, merges its incoming items and forwards only the unresolved ones. Results return along the same
route as one bit per item: each node rereads its inbox, which Spark serves from the existing shuffle files.

Items are the columns of a uint64 array whose first row is the routing hash.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

from chargegrid.llm.arrays import lengths_to_offsets, concat_ranges, unpack_binary
from chargegrid.llm.frames import apply_per_cogroup, apply_per_group

# Maximum destinations per node in one hop. Two hops support 262,144 nodes, and three support 134 million.
FAN_OUT = 512
# Target number of nodes per task, and the cap on tasks per stage.
_NODES_PER_TASK, _MOST_TASKS = 4, 2**15

# ``note`` is opaque metadata that is returned to the sender with the reply.
MESSAGE_SCHEMA = "node int, sender int, payload binary, note binary"


class MergeResult(NamedTuple):
    """The result of merging a node's incoming items."""

    passed: np.ndarray  # indices of the items to forward
    proxies: (
        np.ndarray
    )  # per item, the index into ``passed`` of the representative whose result it inherits
    settled: np.ndarray  # per item, whether its result is already known to be true


class RelayQuery(NamedTuple):
    """Callbacks that merge items (received in block order) at intermediate nodes and evaluate them at the final node."""

    merge: Callable[[np.ndarray], MergeResult]
    decide: Callable[[np.ndarray], np.ndarray]


def squeeze(items: np.ndarray) -> bytes:
    """Compress items with XOR delta encoding, byte-plane splitting and zstd. Bits that rarely change compress well."""
    deltas = items.copy()
    deltas[:, 1:] ^= items[:, :-1]
    planes = (
        deltas.view(np.uint8)
        .reshape(len(items), -1, 8)
        .transpose(0, 2, 1)
        .reshape(8 * len(items), -1)
    )
    compressor = zstandard.ZstdCompressor(level=1).compressobj(planes.size)
    blocks = [
        compressor.compress(plane.tobytes())
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([bytes([len(items)]), *blocks, compressor.flush()])


def decompress_payload(payload: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(payload[1:]), np.uint8).reshape(
        payload[0], 8, -1
    )
    deltas = np.ascontiguousarray(planes.transpose(0, 2, 1)).view(np.uint64)[..., 0]
    return np.bitwise_xor.accumulate(deltas, axis=1)


@dataclass(frozen=True)
class RelayNetwork:
    """A routing network with mixed-radix node ids. Routes start at a block id and each hop swaps in one hash digit."""

    radices: tuple[int, ...]
    tasks: int

    @classmethod
    def of_at_least(cls, n_nodes: int, tasks: int) -> RelayNetwork:
        n_hops = next(
            count for count in itertools.count(2) if FAN_OUT**count >= n_nodes
        )
        radix = next(size for size in itertools.count(1) if size**n_hops >= n_nodes)
        radices = (radix,) * (n_hops - 1) + (
            math.ceil(n_nodes / radix ** (n_hops - 1)),
        )
        n_nodes = math.prod(radices)
        return cls(
            radices,
            min(n_nodes, max(tasks, min(n_nodes // _NODES_PER_TASK, _MOST_TASKS))),
        )

    @property
    def nodes(self) -> int:
        return math.prod(self.radices)

    def by_node(self, rows: DataFrame) -> GroupedData:
        return rows.repartitionById(self.tasks, "node").groupBy("node")

    def ask(self, messages: DataFrame, question: RelayQuery) -> GroupedData:
        """Evaluate the query on messages built with :meth:`send` and return the replies grouped by source block."""
        inboxes = [self.by_node(messages)]
        for hop in range(1, len(self.radices)):
            inboxes.append(
                self.by_node(
                    apply_per_group(
                        inboxes[-1],
                        partial(self._pass_on, question, hop),
                        MESSAGE_SCHEMA,
                    )
                )
            )
        replies = self.by_node(
            apply_per_group(
                inboxes[-1], partial(_evaluate_query, question), MESSAGE_SCHEMA
            )
        )
        for hop in reversed(range(1, len(self.radices))):
            route_replies = partial(self._pass_back, question, hop)
            replies = self.by_node(
                apply_per_cogroup(
                    inboxes[hop - 1], replies, route_replies, MESSAGE_SCHEMA
                )
            )
        return replies

    def digits(self, items: np.ndarray, hop: int = 0) -> np.ndarray:
        """Return each item's routing digit, which selects its destination in the given hop."""
        hash_prefix = (items[0] >> 32) * np.uint64(
            math.prod(self.radices[: hop + 1])
        ) >> 32
        return (hash_prefix.astype(np.uint32) % self.radices[hop]).astype(np.uint16)

    def send(
        self, node: int, items: np.ndarray, hop: int = 0, note: bytes | None = None
    ) -> pa.Table:
        """Batch a node's items into one message per destination. ``note`` is attached to the first message only."""
        digits = self.digits(items, hop)
        stride = math.prod(self.radices[:hop])
        counts = np.bincount(digits)
        dest_digits = np.flatnonzero(counts)
        batches = np.split(
            items.take(np.argsort(digits, kind="stable"), axis=1),
            np.cumsum(counts[dest_digits]),
            axis=1,
        )[:-1]
        return pa.table(
            {
                "node": (
                    node + (dest_digits - node // stride % self.radices[hop]) * stride
                ).astype(np.int32),
                "sender": np.full(len(dest_digits), node, np.int32),
                "payload": pa.array(map(squeeze, batches), pa.binary()),
                "note": pa.array(
                    [None if i else note for i in range(len(dest_digits))], pa.binary()
                ),
            }
        )

    def _pass_on(self, question: RelayQuery, hop: int, inbox: pa.Table) -> pa.Table:
        inbox, items, _ = _opened(inbox)
        return self.send(
            inbox["node"][0].as_py(),
            items.take(question.merge(items).passed, axis=1),
            hop,
        )

    def _pass_back(
        self, question: RelayQuery, hop: int, inbox: pa.Table, replies: pa.Table
    ) -> pa.Table:
        inbox, items, offsets = _opened(inbox)
        merged = question.merge(items)
        forwarded_results = read_answers(
            replies, self.digits(items[:1, merged.passed], hop)
        )
        return _build_replies(
            inbox, merged.settled | forwarded_results[merged.proxies], offsets
        )


def read_answers(replies: pa.Table, digits: np.ndarray) -> np.ndarray:
    """Decode replies into one boolean per sent item, using the routing digits to restore the original item order."""
    counts = np.bincount(digits)
    packed, offsets = unpack_binary(replies.sort_by("sender")["payload"])
    results = np.empty(len(digits), bool)
    results[np.argsort(digits, kind="stable")] = np.unpackbits(packed)[
        concat_ranges(8 * offsets[:-1], counts[counts > 0])
    ]
    return results


def _evaluate_query(question: RelayQuery, inbox: pa.Table) -> pa.Table:
    inbox, items, offsets = _opened(inbox)
    return _build_replies(inbox, question.decide(items), offsets)


def _opened(inbox: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Return the messages sorted by sender, their decompressed and concatenated items, and per-message offsets."""
    inbox = inbox.sort_by("sender")
    batches = [decompress_payload(payload) for payload in inbox["payload"].to_pylist()]
    return (
        inbox,
        np.concatenate(batches, axis=1),
        lengths_to_offsets([batch.shape[1] for batch in batches]),
    )


def _build_replies(
    inbox: pa.Table, results: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    bitmaps = [
        np.packbits(chunk).tobytes() for chunk in np.split(results, offsets[1:-1])
    ]
    return pa.table(
        {
            "node": inbox["sender"],
            "sender": inbox["node"],
            "payload": bitmaps,
            "note": inbox["note"],
        }
    )
