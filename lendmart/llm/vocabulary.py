"""Read vocabulary files for byte-level tokenizers.

Each file is read once on the driver and broadcast. Its size does not depend on the corpus.
"""

from __future__ import annotations

import base64
import json
import os
from dataclasses import dataclass
from pathlib import Path

# Pre-tokenization pattern that byte-level tokenizers use to split text into words before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Maps a pair of adjacent token ids to (merge rank, merged token id).
Merges = dict[tuple[int, int], tuple[int, int]]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path to ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a ``.tiktoken`` file. A token's rank is also its id."""
    entries = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def ranks_to_merges(ranks: dict[bytes, int]) -> Merges:
    """Derive the merge pairs that rank files omit: two tokens merge if their concatenation is a token."""
    return {
        (ranks[token[:i]], ranks[token[i:]]): (rank, rank)
        for token, rank in ranks.items()
        for i in range(1, len(token))
        if token[:i] in ranks and token[i:] in ranks
    }


def is_plain_byte_level(config: dict) -> bool:
    """Return whether a ``tokenizer.json`` only splits on special tokens, pre-tokenizes and applies byte-level BPE."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip")
    return (
        not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(map(model.get, unsupported_model_options))
        and not any(
            any(map(token.get, unsupported_token_options))
            for token in config["added_tokens"]
        )
    )


@dataclass(frozen=True)
class MergeList:
    """Byte token ids, merge rules and special tokens parsed from a byte-level ``tokenizer.json``."""

    byte_tokens: list[int]
    merges: Merges
    special: list[str]

    @classmethod
    def read(cls, path: str | Path) -> MergeList:
        config = json.loads(Path(path).read_bytes())
        if not is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocab = config["model"]["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        )
        return cls(
            [vocab[char] for char in _byte_alphabet()],
            {
                (vocab[left], vocab[right]): (rank, vocab[left + right])
                for rank, (left, right) in enumerate(pairs)
            },
            [token["content"] for token in config["added_tokens"]],
        )


def _byte_alphabet() -> list[str]:
    """Return the byte-to-Unicode table: visible Latin-1 maps to itself, other bytes to U+0100 onward."""
    fallback_chars = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(fallback_chars)
        for char in map(chr, range(256))
    ]
