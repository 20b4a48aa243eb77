"""MinHash signatures, and the sequential Bayesian test that prunes candidates (Satuluri and Parthasarathy, 2012)."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from chargegrid.llm.arrays import run_start_mask
from chargegrid.llm.words import (
    generate_hash_multipliers,
    compute_ngram_hashes,
    split_words,
)

# Signatures are compared this many bands at a time.
_BANDS_PER_BATCH = 6
# This many shingles are hashed at a time, so that the products stay in the processor's cache.
_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class MinHashConfig:
    """Texts are linked if the Jaccard similarity of their ``shingle_words``-word shingles reaches ``percent``.

    A pair exactly at that threshold is overlooked with at most ``miss_probability``, and a more similar pair far less
    often. Half of it is spent on banding, which fixes the number of bands, and half on pruning.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_probability: float = 1e-6
    band_rows: int = 6

    def __post_init__(self) -> None:
        in_range = 0 < self.percent < 100 and 0 < self.miss_probability < 1
        if not in_range or min(self.shingle_words, self.band_rows) < 1:
            raise ValueError(f"not valid settings: {self}")

    @property
    def bands(self) -> int:
        return math.ceil(
            math.log(self.miss_probability / 2)
            / math.log1p(-((self.percent / 100) ** self.band_rows))
        )

    def sketch(self, texts: pa.Array) -> list[pa.Array]:
        """For each text: the size of its shingle set, a 128-bit fingerprint of the set, and its signature.

        A signature keeps one byte of each minimum, so it has false matches but no false mismatches. An empty set has
        neither fingerprint nor signature.
        """
        # Multiplying by an odd number permutes the odd 32-bit numbers.
        permutations = generate_hash_multipliers(
            self.bands * self.band_rows, "permutation"
        ).astype(np.uint32)[:, None]
        sizes, fingerprints, signatures = [], [], []
        for shingles in self.shingle_hashes(texts):
            keys = (shingles >> 32).astype(np.uint32) | 1
            parts = range(0, len(keys), _SHINGLE_BATCH_SIZE)
            minima = [
                (permutations * keys[at : at + _SHINGLE_BATCH_SIZE]).min(axis=1)
                for at in parts
            ]
            sizes.append(len(shingles))
            fingerprints.append(xxhash.xxh3_128_digest(shingles) if minima else None)
            signatures.append(
                _hash_to_byte(np.min(minima, axis=0)).tobytes() if minima else None
            )
        return [
            pa.array(sizes, pa.int64()),
            pa.array(fingerprints, pa.binary()),
            pa.array(signatures, pa.binary()),
        ]

    def shingle_hashes(self, texts: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
        """Each text's set as sorted 64-bit hashes, which are the same in every task."""
        words = split_words(pc.ascii_lower(texts))
        hashes = words.hashes()[0]
        weights = generate_hash_multipliers(self.shingle_words, "shingle")
        for first, last in pairwise(words.bounds.tolist()):
            shingles = np.sort(
                compute_ngram_hashes(hashes[first:last], weights[: last - first])
            )
            yield shingles[run_start_mask(shingles)]

    def shingle_sets(self, texts: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
        """Each text's set, as numbers that are equal exactly where the shingles are. No hash is trusted here."""
        words = split_words(pc.ascii_lower(texts))
        numbers, counts = words.numbers() + 1, np.diff(words.bounds)
        text_ends = np.repeat(words.bounds[1:], counts)
        shingles = numbers
        for step in range(1, self.shingle_words):
            at = np.arange(len(numbers)) + step
            # Past a text's end the word is 0, which tells a short text's only shingle from every full one.
            extended = shingles.astype(np.int64) << 32 | np.where(
                at < text_ends, numbers.take(at, mode="clip"), 0
            )
            shingles = pa.array(extended).dictionary_encode().indices.to_numpy()
        counts = np.maximum(counts - self.shingle_words + 1, np.minimum(counts, 1))
        in_order = (
            np.sort(shingles[first : first + count])
            for first, count in zip(words.bounds, counts)
        )
        return [found[run_start_mask(found)] for found in in_order]

    def is_similar(
        self, shared: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        """Whether sets of these sizes are linked if they have so many shingles in common. Columns work as well."""
        return 100 * shared >= self.percent * (size + other_size - shared)

    @cached_property
    def batches(self) -> list[tuple[slice, int]]:
        """Each batch of bands, and the matches that a pair needs by its end to stay a candidate.

        After m matches in n hashes, a uniform prior gives the similarity the posterior Beta(m + 1, n - m + 1), whose
        mass above t is P(Binomial(n + 1, t) <= m). A pair is pruned when that falls below a limit. A pair at the
        threshold is then pruned in one batch with a probability of at most limit / (1 - t).
        """
        threshold = self.percent / 100
        firsts = range(0, self.bands, _BANDS_PER_BATCH)
        limit = self.miss_probability / 2 * (1 - threshold) / len(firsts)

        def needed(hashes: int) -> int:
            return sum(
                posterior < limit
                for posterior in accumulate(_binomial_pmf(hashes + 1, threshold))
            )

        return [
            (slice(first, last), needed(last * self.band_rows))
            for first, last in pairwise([*firsts, self.bands])
        ]


class CandidateFilter:
    """Decides from signatures which pairs of a set of bucket members are worth an exact comparison."""

    def __init__(
        self,
        settings: MinHashConfig,
        signatures: np.ndarray,
        sizes: np.ndarray,
        bands: np.ndarray,
    ):
        self._settings = settings
        self._sizes = sizes
        self._bands = bands
        self._signatures = signatures.reshape(
            len(sizes), settings.bands, settings.band_rows
        )

    def survivors(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The pairs of row numbers that may be similar. A pair that shares an earlier band is left to that bucket."""
        sizes = self._sizes[left]
        other_sizes = self._sizes[right]
        alive = self._settings.is_similar(
            np.minimum(sizes, other_sizes), sizes, other_sizes
        )
        matches = np.zeros(len(left), np.int64)
        for bands, needed in self._settings.batches:
            left = left[alive]
            right = right[alive]
            matches = matches[alive]
            equal = self._signatures[left, bands] == self._signatures[right, bands]
            by_band = np.einsum("pbr->pb", equal.view(np.uint8))
            is_earlier = np.arange(bands.start, bands.stop) < self._bands[left, None]
            matches += by_band.sum(axis=1, dtype=np.int64)
            alive = (matches >= needed) & ~(
                is_earlier & (by_band == self._settings.band_rows)
            ).any(axis=1)
        return left[alive], right[alive]


def _hash_to_byte(minima: np.ndarray) -> np.ndarray:
    """A byte that depends on all the bits of each value, by Fibonacci hashing."""
    return (minima * np.uint32(0x9E3779B1) >> 24).astype(np.uint8)


def _binomial_pmf(trials: int, chance: float) -> Iterator[float]:
    for hits in range(trials + 1):
        ways = (
            math.lgamma(trials + 1)
            - math.lgamma(hits + 1)
            - math.lgamma(trials - hits + 1)
        )
        yield math.exp(
            ways + hits * math.log(chance) + (trials - hits) * math.log1p(-chance)
        )
