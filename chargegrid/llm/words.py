"""Vectorised word tokenization and n-gram hashing. Words are delimited by space and U+0009 to U+000D."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from chargegrid.llm.arrays import lengths_to_offsets, pack_binary, unpack_binary


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts, stored in flat arrays."""

    starts: np.ndarray  # byte offset of each word in the concatenated texts
    bounds: (
        np.ndarray
    )  # text i spans word indices bounds[i] to bounds[i + 1], exclusive
    spellings: pa.Array

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the words as integer ids. The ids are only comparable within this batch."""
        return self.spellings.dictionary_encode().indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return two independent 64-bit hashes per word, as an array of shape ``(2, num_words)``."""
        encoded = self.spellings.dictionary_encode()
        digests = b"".join(
            map(
                xxhash.xxh3_128_digest,
                encoded.dictionary.to_numpy(zero_copy_only=False),
            )
        )
        return (
            np.frombuffer(digests, "<u8")
            .reshape(-1, 2)
            .T.take(encoded.indices.to_numpy(), axis=1)
        )


def is_whitespace(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


def split_words(texts: pa.Array | pa.ChunkedArray) -> TokenizedTexts:
    data, text_offsets = unpack_binary(texts)
    in_word = ~is_whitespace(data)
    # is_continuation[i] is true if bytes i - 1 and i belong to the same word.
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = in_word[1:] & in_word[:-1]
    is_continuation[text_offsets] = False
    starts = np.flatnonzero(in_word & ~is_continuation[:-1])
    ends = np.flatnonzero(in_word & ~is_continuation[1:]) + 1
    return TokenizedTexts(
        starts,
        np.searchsorted(starts, text_offsets),
        pack_binary(data[in_word], lengths_to_offsets(ends - starts)),
    )


def generate_hash_multipliers(count: int, seed: str) -> np.ndarray:
    """Generate pseudo-random odd 64-bit multipliers that are deterministic across machines."""
    return np.array(
        [xxhash.xxh3_64_intdigest(f"{seed} {i}".encode()) | 1 for i in range(count)],
        np.uint64,
    )


def compute_ngram_hashes(
    word_hashes: np.ndarray, multipliers: np.ndarray
) -> np.ndarray:
    """Hash each n-gram of ``len(multipliers)`` words as the weighted sum of its word hashes modulo 2**64."""
    if not 0 < len(multipliers) <= len(word_hashes):
        return np.empty(0, np.uint64)
    return np.correlate(word_hashes, multipliers)
