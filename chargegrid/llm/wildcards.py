"""Match many glob patterns at once with the bit-parallel Shift-And algorithm (Baeza-Yates and Gonnet, 1992).

Each pattern has a start bit plus one bit per character it must consume, and all patterns are packed into 64-bit
words. Consuming one character then updates every pattern at once::

    state = (state << 1) & advance[character] | state & stay[character]

A star sets ``stay`` on the preceding bit. No character advances into a start bit, so patterns remain independent.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np

from chargegrid.llm.arrays import lengths_to_offsets

# Maximum state size per batch of texts, in 64-bit words, chosen to fit in the CPU cache.
_STATE_WORDS = 2**15
_TOKEN = re.compile(r"\\.|\*\*|.", re.DOTALL)
_STARS, _ANY_ONE = ("*", "**"), "?"


def escape(text: str) -> str:
    """Escape glob metacharacters so that the resulting pattern matches ``text`` literally."""
    return re.sub(r"[*?\\]", r"\\\g<0>", text)


class GlobSet:
    """A set of glob patterns, each matched against the entire text.

    ``?`` matches any character except ``/``, ``*`` matches any sequence of such characters, ``**`` matches any
    sequence including ``/``, and a backslash escapes the next character.
    """

    def __init__(self, patterns: Sequence[str]):
        tokenized_patterns = [_TOKEN.findall(pattern) for pattern in patterns]
        # Each character used in a pattern has its own mask row; the last row covers all other characters.
        self._alphabet = np.array(
            sorted({ord("/"), *map(ord, "".join(patterns))}), np.uint32
        )
        char_to_row = {
            chr(code_point): row for row, code_point in enumerate(self._alphabet)
        }
        non_slash_rows = np.arange(len(char_to_row) + 1) != char_to_row["/"]
        wildcard_rows = {
            "**": slice(None),
            "*": non_slash_rows,
            _ANY_ONE: non_slash_rows,
        }

        bit_lengths = [
            1 + sum(token not in _STARS for token in tokens)
            for tokens in tokenized_patterns
        ]
        self._first_bits = lengths_to_offsets(np.array(bit_lengths, np.int64))
        num_words = self._first_bits[-1] // 64 + 1
        self._advance, self._stay = np.zeros(
            (2, len(non_slash_rows), num_words), np.uint64
        )
        self._start, self._accept = np.zeros((2, num_words), np.uint64)
        for bit, tokens in zip(self._first_bits.tolist(), tokenized_patterns):
            self._start[bit // 64] |= _bit_mask(bit)
            for token in tokens:
                bit += token not in _STARS
                masks = self._stay if token in _STARS else self._advance
                masks[
                    wildcard_rows.get(token, char_to_row[token[-1]]), bit // 64
                ] |= _bit_mask(bit)
            self._accept[bit // 64] |= _bit_mask(bit)
        # A pattern that has reached a trailing ** matches regardless of the remaining input.
        self._undecided = ~(self._accept & self._stay[char_to_row["/"]])

    def first_match(self, texts: Sequence[str]) -> np.ndarray:
        """Return the index of the first matching pattern for each text, or -1 if none matches."""
        matches = np.full(len(texts), -1)
        batch_size = max(1, _STATE_WORDS // len(self._start))
        for start in range(0, len(texts), batch_size):
            accepted = self._simulate(texts[start : start + batch_size]) & self._accept
            bits = np.unpackbits(
                accepted.astype("<u8").view(np.uint8), axis=1, bitorder="little"
            )
            pattern_indices = (
                np.searchsorted(self._first_bits, bits.argmax(axis=1), side="right") - 1
            )
            matches[start : start + batch_size] = np.where(
                bits.any(axis=1), pattern_indices, -1
            )
        return matches

    def _simulate(self, texts: Sequence[str]) -> np.ndarray:
        """Return each text's final state. Texts advance in lockstep until they end or every pattern is decided."""
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        mask_rows = np.where(
            np.isin(code_points, self._alphabet),
            np.searchsorted(self._alphabet, code_points),
            len(self._alphabet),
        )
        offsets = lengths_to_offsets(np.fromiter(map(len, texts), np.int64))
        final_states = np.tile(self._start, (len(texts), 1))
        active = np.arange(len(texts))
        positions = offsets[:-1]
        state = final_states
        while True:
            still_active = (positions < offsets[active + 1]) & (
                state & self._undecided
            ).any(axis=1)
            if not still_active.all():
                final_states[active[~still_active]] = state[~still_active]
                active = active[still_active]
                positions = positions[still_active]
                state = state[still_active]
            if not len(active):
                return final_states
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> 63
            state = (
                shifted & self._advance[mask_rows[positions]]
                | state & self._stay[mask_rows[positions]]
            )
            positions = positions + 1


def _bit_mask(bit: int) -> np.uint64:
    return np.uint64(1 << bit % 64)
