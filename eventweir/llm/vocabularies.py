"""Load vocabularies from published byte-level BPE tokenizer files.

Files are read on the driver, and the vocabulary is broadcast to the executors.
"""

from __future__ import annotations

import base64
import json
import os
import re
from dataclasses import dataclass, field
from functools import cache, cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tokenizers

from eventweir.llm.seams import MergeBoundaries

# The pre-tokenization regex used by byte-level tokenizers. Merges never cross pre-token boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
NO_MERGE = np.iinfo(np.int32).max

_UNICODE_NONCHARACTER = "\uffff"


def resolve_tokenizer_path(filename: str, tokenizer_dir: str = "") -> Path:
    """Return the path to `filename` in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


@cache
def _newer_unicode_pattern() -> re.Pattern:
    """Build a pattern for characters known to `regex` but unassigned in the tokenizer libraries' older Unicode version."""
    all_chars = (
        np.r_[:0xD800, 0xE000:0x110000].astype("<u4").tobytes().decode("utf-32-le")
    )
    strip_assigned = tokenizers.normalizers.Replace(tokenizers.Regex(r"\P{Cn}+"), "")
    newer_chars = (
        strip_assigned.normalize_str(regex.sub(r"\p{Cn}+", "", all_chars))
        + _UNICODE_NONCHARACTER
    )
    code_points = np.frombuffer(newer_chars.encode("utf-32-le"), "<u4")
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) != 1) + 1)
    char_ranges = "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs)
    # The leading single-range check is a fast path that skips Latin, Greek and Cyrillic text.
    return re.compile(f"[^\\0-{chr(code_points.min() - 1)}](?<=[{char_ranges}])")


@dataclass(frozen=True)
class BytePairVocabulary:
    """A BPE vocabulary. `tokens` maps ids to bytes, and `merges` has rows of (left, right, merged id, rank).

    The split `pattern` treats characters matching `unassigned` as neither letters nor digits, so
    pre-tokenization matches the tokenizer libraries exactly.
    """

    tokens: dict[int, bytes]
    merges: np.ndarray
    pattern: str = SPLIT_PATTERN
    special_strings: tuple[str, ...] = ()
    unassigned: re.Pattern = field(default_factory=_newer_unicode_pattern)

    @classmethod
    def from_ranks(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> BytePairVocabulary:
        """Load a `.tiktoken` file. Any two tokens whose concatenation is also a token merge at that token's rank."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        ids = {base64.b64decode(token): int(rank) for token, rank in lines}
        merges = [
            (ids[token[:split]], ids[token[split:]], rank, rank)
            for token, rank in ids.items()
            for split in range(1, len(token))
            if token[:split] in ids and token[split:] in ids
        ]
        return cls(
            {rank: token for token, rank in ids.items()},
            np.array(merges, np.int32).reshape(-1, 4),
            pattern,
        )

    @classmethod
    def from_json(cls, path: str | Path) -> BytePairVocabulary:
        """Load a plain byte-level BPE `tokenizer.json`. Raise `ValueError` for any other kind of tokenizer."""
        config = json.loads(Path(path).read_text("utf-8"))
        _require_plain_byte_level(config, path)
        ids = config["model"]["vocab"]
        char_to_byte = _unicode_to_bytes()
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        )
        merges = [
            (ids[left], ids[right], ids[left + right], rank)
            for rank, (left, right) in enumerate(pairs)
        ]
        special_tokens = tuple(token["content"] for token in config["added_tokens"])
        tokens = {
            id_: bytes(map(char_to_byte.get, token))
            for token, id_ in ids.items()
            if token not in special_tokens
        }
        return cls(
            tokens,
            np.array(merges, np.int32).reshape(-1, 4),
            special_strings=special_tokens,
        )

    @cached_property
    def byte_ids(self) -> np.ndarray:
        """The token id of each single byte, indexed by byte value."""
        ids = {token: id_ for id_, token in self.tokens.items() if len(token) == 1}
        return np.array([ids[bytes([byte])] for byte in range(256)], np.int32)

    @cached_property
    def seams(self) -> MergeBoundaries:
        return MergeBoundaries(self.tokens.values())

    def look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the row index in `merges` for each pair of token ids, or -1 if there is none."""
        return self._pairs.get_indexer(_pair_keys(left, right))

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank for each pair of token ids, or `NO_MERGE` if the pair has no merge rule."""
        return self._ranks[self.look_up(left, right)]

    def pre_tokens(self, text: str) -> pa.Array:
        """Pre-tokenize `text`, returning each match of the split pattern as UTF-8 bytes."""
        if text.isascii() or not self.unassigned.search(text):
            return pa.array(self._splitter.findall(text), pa.binary())
        matches = self._splitter.finditer(
            self.unassigned.sub(_UNICODE_NONCHARACTER, text)
        )
        return pa.array(
            [text[match.start() : match.end()] for match in matches], pa.binary()
        )

    def between_special_strings(self, text: str) -> list[str]:
        """Split `text` on special tokens, returning the segments before, between and after them."""
        return self._special_finder.split(text) if self.special_strings else [text]

    @cached_property
    def _pairs(self) -> pd.Index:
        return pd.Index(_pair_keys(self.merges[:, 0], self.merges[:, 1]))

    @cached_property
    def _ranks(self) -> np.ndarray:
        return np.append(self.merges[:, 3], np.int32(NO_MERGE))

    @cached_property
    def _splitter(self) -> regex.Pattern:
        return regex.compile(self.pattern)

    @cached_property
    def _special_finder(self) -> regex.Pattern:
        return regex.compile(
            "|".join(
                map(regex.escape, sorted(self.special_strings, key=len, reverse=True))
            )
        )


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _unicode_to_bytes() -> dict[str, int]:
    """Map JSON vocabulary characters to bytes. Printable Latin-1 bytes encode as themselves, the rest from U+0100 up."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }


def _require_plain_byte_level(config: dict, path: str | Path) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level = (
        model["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
    )
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if not is_byte_level or any(unsupported_options):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
