"""Batch tokenization using a ``tokenizers`` definition file."""

from __future__ import annotations

import json
import os
import re
import struct
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from tickloom.llm.batches import split_distinct_chunks

ID_BYTES = 4

# The byte-level BPE pre-tokenization pattern, and the bytes its vocabularies store unescaped.
_PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Possible lead bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
# Short Latin, Greek or Cyrillic words. These letters are stable across all Unicode versions in use.
_PLAIN_WORD = re.compile(r"[\0-\u052f]{1,100}")
_MAX_CACHED_WORDS = 250_000
_MAX_CACHED_WORD_LENGTH = 32


def get_tokenizer_path(name: str) -> str:
    """Return the path of a tokenizer file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_ids(ids: list[int]) -> bytes:
    """Pack token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class TextEncoder:
    """Caching encoder whose output matches ``tokenizers`` with ``add_special_tokens=False``.

    Plain byte-level BPE never merges across word boundaries, so texts are split into words and only
    distinct words are encoded. Plain words go through ``tiktoken``, which is several times faster with
    the same merge ranks. For any other tokenizer type, texts are encoded without splitting.
    """

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        added_tokens = [token["content"] for token in config["added_tokens"]]
        self.definition = definition
        self.tokenizer: Tokenizer | None = None
        self.merger = (
            _build_bpe_encoding(config) if _is_plain_byte_bpe(config) else None
        )
        self.added = re.compile("|".join(map(re.escape, added_tokens)) or "(?!)")
        self.begins_word = np.full(256, self.merger is not None)
        self.begins_word[
            [*_WHITESPACE_LEAD_BYTES, *(token.encode()[0] for token in added_tokens)]
        ] = False
        self.remembered: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the :func:`packed_ids` of each text. ``texts`` must not contain nulls."""
        chunks, chunk_indices, offsets = split_distinct_chunks(texts, self._word_starts)
        ids = pa.array(
            [
                self.remembered.get(chunk) or self._encode_chunk(chunk)
                for chunk in chunks
            ],
            pa.large_binary(),
        )
        ids_per_text = pa.LargeListArray.from_arrays(offsets, ids.take(chunk_indices))
        return pc.binary_join(
            ids_per_text, pa.scalar(b"", pa.large_binary())
        ).to_pylist()

    def _word_starts(self, content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the spaces that precede a word within the same text."""
        is_word_start = np.zeros(len(content), bool)
        is_word_start[:-1] = (content[:-1] == ord(" ")) & self.begins_word[content[1:]]
        is_word_start[offsets[offsets > 0] - 1] = False
        return is_word_start

    def _encode_chunk(self, chunk: str) -> bytes:
        if (
            self.merger
            and _PLAIN_WORD.fullmatch(chunk)
            and not self.added.search(chunk)
        ):
            ids = packed_ids(self.merger.encode_ordinary(chunk))
        else:
            if self.tokenizer is None:
                self.tokenizer = Tokenizer.from_str(self.definition)
                self.tokenizer.no_truncation()
                self.tokenizer.no_padding()
            ids = packed_ids(self.tokenizer.encode(chunk, add_special_tokens=False).ids)
        if (
            len(self.remembered) < _MAX_CACHED_WORDS
            and len(chunk) <= _MAX_CACHED_WORD_LENGTH
        ):
            self.remembered[chunk] = ids
        return ids


def _is_plain_byte_bpe(config: dict) -> bool:
    """Return whether the tokenizer is byte-level BPE with default pre-tokenization and ids in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        model.get("type") != "BPE"
        or config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
    ):
        return False
    if pre_tokenizer["add_prefix_space"] or not pre_tokenizer.get("use_regex", True):
        return False
    if any(
        map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        )
    ):
        return False
    added_tokens = config["added_tokens"]
    if any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or " " in token["content"]
        for token in added_tokens
    ):
        return False
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    regular_tokens = model["vocab"].keys() - {
        token["content"] for token in added_tokens
    }
    return len(regular_tokens) == 256 + len(merged_ids) and all(
        prev_id < next_id for prev_id, next_id in pairwise(merged_ids)
    )


def _build_bpe_encoding(config: dict) -> tiktoken.Encoding:
    escaped_bytes = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    unescape_table = dict(enumerate(escaped_bytes, 256))
    added_tokens = {token["content"] for token in config["added_tokens"]}
    ranks = {
        token.translate(unescape_table).encode("latin-1"): rank
        for token, rank in config["model"]["vocab"].items()
        if token not in added_tokens
    }
    return tiktoken.Encoding(
        "words", pat_str=_PRE_TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
