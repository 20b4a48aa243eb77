"""Byte-level BPE encoding and decoding with the ``tokenizers`` library, over Arrow batches and without a shuffle."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer

from chargegrid.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    byte_lengths,
    pack_binary,
    concat_ranges,
    slice_by_size,
    unpack_binary,
)
from chargegrid.llm.frames import Kernel, sanitise_text, with_kernel_columns
from chargegrid.llm.vocabulary import load_definition, bytes_to_token, build_token_table
from chargegrid.llm.words import generate_hash_multipliers

TOKEN_ID_DTYPE = np.dtype("<u4")

# An encoder clears its fragment cache once the cache reaches about this many bytes.
_REMEMBERED_BYTES, _SLOT_BITS = 40_000_000, 22
# The library allocates on the order of a hundred bytes per token in a call, so limit each call to about this much text.
_BYTES_PER_CALL = 2**12

# A word of Latin, Greek or Cyrillic letters, which the pre-tokenizer never splits, and a byte unused in UTF-8.
_ONE_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΣ-ώЀ-џ]+$"
_SEPARATOR = b"\xff"

_LETTER, _SIGN, _SPACE, _BREAK, _OTHER = range(5)


def encode(
    docs: DataFrame,
    vocabulary_path: str,
    column: str = "text",
    offsets: bool = True,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each text with the vocabulary file, adding token ``ids`` and their ``starts`` and ``ends`` in code points.

    When a character's bytes are split across tokens, each of those tokens spans the whole character. Special token
    strings are treated as ordinary text. Null or empty text yields empty arrays, and long text is never truncated.
    Rows are encoded independently, so duplicates are preserved and empty input gives empty output. Other columns pass
    through unless their names collide with an output column.

    ``round_trip`` also adds the ``decoded_bytes`` of :func:`decode`, without a second Python worker for each task.
    """
    definition = load_definition(vocabulary_path)

    def make_kernel() -> Kernel:
        encoder = BpeEncoder(definition)

        def kernel(texts: pa.Array) -> list[pa.Array]:
            ids, id_offsets = encoder.encode(texts)
            flat_arrays = [
                ids,
                *(encoder.offsets(texts, ids, id_offsets) if offsets else ()),
            ]
            list_arrays = [
                to_list_array(values.astype(np.int32), id_offsets)
                for values in flat_arrays
            ]
            return (
                [*list_arrays, _token_ids_to_bytes(list_arrays[0], encoder.tokens)]
                if round_trip
                else list_arrays
            )

        return kernel

    output_fields = dict.fromkeys(
        ("ids", "starts", "ends") if offsets else ("ids",), "array<int>"
    )
    if round_trip:
        output_fields["decoded_bytes"] = "binary"
    return with_kernel_columns(
        docs, sanitise_text(column), make_kernel, **output_fields
    )


def decode(rows: DataFrame, vocabulary_path: str, column: str = "ids") -> DataFrame:
    """Decode each token id array, adding the exact ``decoded_bytes`` and their UTF-8 string as ``decoded_text``.

    Bytes are concatenated before UTF-8 decoding, which restores characters split across tokens. If an array starts or
    ends mid-character, the text contains U+FFFD but the bytes still concatenate correctly with the adjacent array's.
    A null array is treated as empty; a null or unknown id decodes as U+FFFD. Other columns pass through as in
    :func:`encode`.
    """
    tokens = pa.array(build_token_table(load_definition(vocabulary_path)), pa.binary())

    def kernel(id_lists: pa.Array) -> list[pa.Array]:
        return [_token_ids_to_bytes(id_lists, tokens)]

    decoded = with_kernel_columns(
        rows, col(column), lambda: kernel, decoded_bytes="binary"
    )
    return decoded.withColumn(
        "decoded_text", make_valid_utf8(col("decoded_bytes").cast("string"))
    )


def _token_ids_to_bytes(id_lists: pa.Array, tokens: pa.Array) -> pa.Array:
    """Return the concatenated token bytes for each list of ids."""
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    token_bytes = tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= len(tokens))))
    data, token_offsets = unpack_binary(
        token_bytes.fill_null("\N{REPLACEMENT CHARACTER}".encode())
    )
    return pack_binary(
        data,
        token_offsets[
            lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ],
    )


class BpeEncoder:
    """Per-worker BPE tokenizer with a fragment cache.

    Texts are split into fragments at positions that no pre-token spans, and each distinct fragment is encoded once.
    Most words recur, so this is several times faster than encoding whole texts and produces the same ids.
    """

    def __init__(self, definition: str):
        # Spark already runs one task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._merger = Tokenizer(self._tokenizer.model)
        self.tokens = pa.array(build_token_table(definition), pa.binary())
        self._token_sizes = byte_lengths(self.tokens)
        self._has_separator = (
            np.count_nonzero(unpack_binary(self.tokens)[0] == _SEPARATOR[0]) == 1
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offsets into that array."""
        data, text_offsets = unpack_binary(texts)
        split_points = _find_safe_split_points(data, text_offsets)
        fragments = pack_binary(data, split_points).dictionary_encode()
        ids, fragment_offsets = unpack_binary(
            self._ids_of(fragments.dictionary).take(fragments.indices), TOKEN_ID_DTYPE
        )
        return ids, fragment_offsets[np.searchsorted(split_points, text_offsets)]

    def offsets(
        self, texts: pa.Array, ids: np.ndarray, id_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start (inclusive) and end (exclusive) within its text, in code points."""
        data, text_offsets = unpack_binary(texts)
        cumulative_chars = lengths_to_offsets(data & 0xC0 != 0x80)
        token_offsets = lengths_to_offsets(self._token_sizes[ids])
        text_starts = np.repeat(
            cumulative_chars[text_offsets[:-1]], np.diff(id_offsets)
        )
        starts = cumulative_chars[token_offsets[:-1] + 1] - 1
        ends = cumulative_chars[token_offsets[1:]]
        return starts - text_starts, ends - text_starts

    def _ids_of(self, unique_fragments: pa.Array) -> pa.Array:
        """Return each fragment's packed ids via the cache. Hash slots can collide, so hits are confirmed by comparing bytes."""
        if self._fragments.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        slots = _hash_to_slots(unique_fragments)
        entries = self._entries[slots]
        is_miss = np.array(
            pc.not_equal(self._fragments.take(entries), unique_fragments), bool
        )
        misses = unique_fragments.filter(is_miss)
        entries[is_miss] = len(self._fragments) + np.arange(len(misses))
        self._ids = pa.concat_arrays([self._ids, self._encode_anew(misses)])
        self._fragments = pa.concat_arrays([self._fragments, misses])
        self._entries[slots] = entries
        return self._ids.take(entries)

    def _forget(self) -> None:
        self._fragments = self._ids = pa.array([b""])
        self._entries = np.zeros(2**_SLOT_BITS, np.int32)

    def _encode_anew(self, fragments: pa.Array) -> pa.Array:
        """Encode uncached fragments. Most are single words, which can skip pre-tokenization and whole-token lookup."""
        is_word = pc.match_substring_regex(fragments.cast(pa.string()), _ONE_WORD)
        is_fast_path = pc.and_(
            pc.and_not(is_word, pc.is_in(fragments, self.tokens)), self._has_separator
        )
        fast_path = fragments.filter(is_fast_path)
        slow_path = fragments.filter(pc.invert(is_fast_path))
        ids = np.concatenate(
            [
                np.empty(0, TOKEN_ID_DTYPE),
                *self._merge_words(fast_path),
                *self._split_and_merge(slow_path),
            ]
        )
        byte_offsets = lengths_to_offsets(
            byte_lengths(pa.concat_arrays([fast_path, slow_path]))
        )
        encoded = pack_binary(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_sizes[ids]), byte_offsets),
        )
        return encoded.take(pc.sort_indices(pc.sort_indices(pc.invert(is_fast_path))))

    def _merge_words(self, words: pa.Array) -> Iterator[np.ndarray]:
        """Encode many words per BPE model call by joining them with a separator byte that never merges."""
        texts = words.to_numpy(zero_copy_only=False)
        for chunk in slice_by_size(byte_lengths(words), _BYTES_PER_CALL):
            (encoding,) = self._merger.encode_batch_fast(
                [bytes_to_token(_SEPARATOR.join(texts[chunk]))]
            )
            ids = np.array(encoding.ids, TOKEN_ID_DTYPE)
            yield ids[ids != self._merger.token_to_id(bytes_to_token(_SEPARATOR))]

    def _split_and_merge(self, fragments: pa.Array) -> Iterator[np.ndarray]:
        texts = fragments.cast(pa.string()).to_numpy(zero_copy_only=False)
        for chunk in slice_by_size(byte_lengths(fragments), _BYTES_PER_CALL):
            batch = [texts[chunk].tolist()]
            (encoding,) = self._tokenizer.encode_batch_fast(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            yield np.array(encoding.ids, TOKEN_ID_DTYPE)


def _hash_to_slots(fragments: pa.Array) -> np.ndarray:
    data, offsets = unpack_binary(fragments)
    positions = concat_ranges(np.zeros(len(fragments), int), np.diff(offsets))
    weighted = data * generate_hash_multipliers(64, "fragment")[positions % 64]
    return (np.add.reduceat(weighted, offsets[:-1]) >> 64 - _SLOT_BITS).astype(int)


def _classify_byte(byte: int) -> int:
    if 0x21 <= byte <= 0x7E:
        return _LETTER if chr(byte).isalpha() else _SIGN
    return _SPACE if byte == 0x20 else _BREAK if 0x09 <= byte <= 0x0D else _OTHER


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))


def _find_safe_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte positions at which text can be split without changing how either side is pre-tokenized.

    These are: where ASCII whitespace follows a visible ASCII character; before the last whitespace byte preceding a
    visible character, and also after it unless it is a space, which belongs to the next pre-token; and where a symbol
    or digit follows a letter.
    """
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    is_visible = byte_classes <= _SIGN
    is_whitespace = (byte_classes == _SPACE) | (byte_classes == _BREAK)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[text_offsets] = True
    is_split[:-2] |= is_whitespace[:-1] & is_visible[1:] & ~is_split[1:-1]
    is_split[1:-1] |= is_visible[:-1] & is_whitespace[1:]
    is_split[1:-1] |= (byte_classes[:-1] == _BREAK) & is_visible[1:]
    is_split[1:-1] |= (byte_classes[:-1] == _LETTER) & (byte_classes[1:] == _SIGN)
    return np.flatnonzero(is_split)
