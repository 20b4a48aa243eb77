"""Load a byte-level BPE vocabulary as a tokenizer definition for the ``tokenizers`` library."""

from __future__ import annotations

import base64
import json
import os
from functools import cache
from pathlib import Path

from tokenizers import Tokenizer, decoders, models, pre_tokenizers


def _build_byte_to_unicode_map() -> dict[int, int]:
    """Map printable Latin-1 bytes to themselves and all other bytes to code points from U+0100 onwards."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {byte: byte for byte in printable} | {
        byte: 0x100 + i for i, byte in enumerate(non_printable)
    }


_BYTE_TO_UNICODE = _build_byte_to_unicode_map()
_UNICODE_TO_BYTE = {character: byte for byte, character in _BYTE_TO_UNICODE.items()}


def bytes_to_token(token: bytes) -> str:
    """Convert a token's raw bytes to its string form in the vocabulary."""
    return token.decode("latin-1").translate(_BYTE_TO_UNICODE)


def token_to_bytes(token: str) -> bytes:
    return token.translate(_UNICODE_TO_BYTE).encode("latin-1")


def get_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of the named file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


@cache
def load_definition(path: str) -> str:
    """Load a tokenizer's JSON definition from a ``.json`` file or ``.tiktoken`` rank file on the driver.

    The tokenizer must split text with the standard byte-level pattern and leave it otherwise unchanged, so that
    encoding and decoding round-trip.
    """
    if path.endswith(".tiktoken"):
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return _build_tokenizer_from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in entries}
        ).to_str()
    tokenizer = Tokenizer.from_file(path)
    pre_tokenizer = tokenizer.pre_tokenizer
    is_plain = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    if (
        not is_plain
        or tokenizer.normalizer
        or not isinstance(tokenizer.model, models.BPE)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    if not all(
        token.special for token in tokenizer.get_added_tokens_decoder().values()
    ):
        raise ValueError(f"{path} has added tokens that bypass the split pattern")
    if any(
        tokenizer.token_to_id(character) is None
        for character in bytes_to_token(bytes(range(256)))
    ):
        raise ValueError(f"{path} lacks a token for some byte")
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer.to_str()


def build_token_table(definition: str) -> list[bytes | None]:
    """Return each token's bytes, indexed by token id, with ``None`` for unused ids."""
    parsed = json.loads(definition)
    tokens = {
        token_id: token_to_bytes(token)
        for token, token_id in parsed["model"]["vocab"].items()
    }
    tokens |= {
        added["id"]: added["content"].encode() for added in parsed["added_tokens"]
    }
    return [tokens.get(token_id) for token_id in range(max(tokens) + 1)]


def _build_tokenizer_from_ranks(ranks: dict[bytes, int]) -> Tokenizer:
    by_rank = sorted(filter(None, ranks), key=ranks.get)
    merges = [
        (bytes_to_token(parts[0]), bytes_to_token(parts[1]))
        for token in by_rank
        if len(parts := _find_final_merge(token, ranks)) == 2
    ]
    # With rank files, a piece already in the vocabulary is emitted as one token, even if no merge sequence produces it.
    tokenizer = Tokenizer(
        models.BPE(
            {bytes_to_token(token): ranks[token] for token in by_rank},
            merges,
            ignore_merges=True,
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.decoder = decoders.ByteLevel()
    return tokenizer


def _find_final_merge(token: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Merge a token's bytes in rank order until two parts remain or no merge applies.

    The merge order within a token does not depend on its context, so these two parts are the only pair that forms it.
    """
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        candidates = (
            (ranks.get(parts[i] + parts[i + 1]), i) for i in range(len(parts) - 1)
        )
        _, i = min(
            (candidate for candidate in candidates if candidate[0] is not None),
            default=(None, None),
        )
        if i is None:
            break
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts
