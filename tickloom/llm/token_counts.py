"""Count tokens under a unigram model by running the Viterbi algorithm over a prefix trie.

The best segmentation of a prefix doesn't depend on what follows it. Each task therefore inserts the
distinct pre-tokens from a batch of texts into a trie and computes one forward score per node,
however many pre-tokens share that prefix. A pre-token's terminal node stores its token count.
No shuffle is needed, and token sequences are never materialized.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, octet_length, when

from tickloom.llm.batches import split_distinct_chunks, segment_sums, slice_text_batches
from tickloom.llm.corpus import select_id_and_text
from tickloom.llm.token_ids import get_tokenizer_path

# SentencePiece's space marker, and its penalty for unknown characters relative to the lowest-scoring piece.
SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0

# The number of Unicode code points, plus one for the root.
_ALPHABET_SIZE = 0x110001
# Each trie level has a fixed overhead, however few pre-tokens reach it.
_MAX_TRIE_DEPTH = 512
_UTF8_LIMITS = (
    0x80,
    0x800,
    0x10000,
)  # The first code points that need two, three and four bytes.


@dataclass(frozen=True)
class UnigramModel:
    """A vocabulary of pieces and their log probabilities. Spaces are allowed only at the start of a piece.

    An unknown character counts as one token per UTF-8 byte with ``byte_fallback``, otherwise as a single token.
    """

    scores: Mapping[str, float]
    byte_fallback: bool = True

    def __post_init__(self) -> None:
        if any(" " in piece.lstrip(" ") for piece in self.scores):
            raise ValueError(
                "Pieces that span several words can't be counted word by word."
            )

    @classmethod
    def from_sentencepiece(cls, path: str | None = None) -> UnigramModel:
        """The pieces of a SentencePiece model, by default ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``.

        A unigram model brings its own scores. A BPE model has only ranks, from which probabilities are
        taken by Zipf's law; the counts then come close to those of its merges without being the same.
        The model's normalization rules are not applied.
        """
        model = sentencepiece.SentencePieceProcessor(
            model_file=path or get_tokenizer_path("piece_bpe_32k.model")
        )
        ids = list(range(model.get_piece_size()))
        is_byte = model.is_byte(ids)
        special_flags = map(
            any,
            zip(
                is_byte,
                model.is_control(ids),
                model.is_unknown(ids),
                model.is_unused(ids),
            ),
        )
        regular_ids = [
            piece_id
            for piece_id, is_special in zip(ids, special_flags)
            if not is_special
        ]
        scores = model.get_score(regular_ids)
        if all(score.is_integer() for score in scores):
            harmonic = sum(1 / rank for rank in range(1, len(scores) + 1))
            scores = [-math.log(rank * harmonic) for rank in range(1, len(scores) + 1)]
        pieces = (
            piece.replace(SPACE_MARK, " ") for piece in model.id_to_piece(regular_ids)
        )
        return cls(dict(zip(pieces, scores)), any(is_byte))


class ReversePieceTrie:
    """A trie of reversed pieces that finds all pieces ending at a given position in one backward scan."""

    def __init__(self, model: UnigramModel) -> None:
        self.byte_fallback = model.byte_fallback
        self.unknown_score = min(model.scores.values(), default=0.0) - UNKNOWN_PENALTY
        suffixes = [
            "",
            *{piece[start:] for piece in model.scores for start in range(len(piece))},
        ]
        suffix_ids = {suffix: index for index, suffix in enumerate(suffixes)}
        self.scores = np.array(
            [model.scores.get(suffix, -math.inf) for suffix in suffixes]
        )
        self._longest = max(map(len, suffixes))
        self._by_text = dict(zip(suffixes, self.scores.tolist()))
        self._steps = pd.Index(
            [
                suffix_ids[suffix[1:]] * _ALPHABET_SIZE + ord(suffix[0])
                for suffix in suffixes[1:]
            ],
            "int64",
        )

    def extended(self, suffix_ids: np.ndarray, characters: np.ndarray) -> np.ndarray:
        """Prepend one character to each suffix and return the new ids, or 0 where no piece has that suffix."""
        return self._steps.get_indexer(suffix_ids * _ALPHABET_SIZE + characters) + 1

    def count_alone(self, pre_token: str) -> int:
        """Count the tokens in one pre-token's best segmentation, using the trie's recurrence in a plain loop."""
        recent_states = deque([(0.0, 0)], maxlen=self._longest + 1)
        for end, character in enumerate(pre_token, start=1):
            forward_score, count = recent_states[0]
            best = forward_score + self.unknown_score, count + (
                len(character.encode()) if self.byte_fallback else 1
            )
            for length, (forward_score, count) in enumerate(recent_states, start=1):
                if (score := self._by_text.get(pre_token[end - length : end])) is None:
                    break
                if forward_score + score >= best[0]:
                    best = forward_score + score, count + 1
            recent_states.appendleft(best)
        return recent_states[0][1]


def count_tokens_per_pre_token(
    pre_tokens: list[str], piece_trie: ReversePieceTrie
) -> np.ndarray:
    """Count the tokens in each pre-token. Very long ones gain little from prefix sharing, so they bypass the trie."""
    long_pre_tokens = {
        index: text
        for index, text in enumerate(pre_tokens)
        if len(text) > _MAX_TRIE_DEPTH
    }
    if long_pre_tokens:
        pre_tokens = [
            " " if index in long_pre_tokens else text
            for index, text in enumerate(pre_tokens)
        ]
    counts = PrefixTrie(pre_tokens).terminal_counts(piece_trie)
    counts[list(long_pre_tokens)] = [
        piece_trie.count_alone(text) for text in long_pre_tokens.values()
    ]
    return counts


class PrefixTrie:
    """An array-backed character trie of pre-tokens. Node 0 is the root, and nodes are numbered in level order."""

    def __init__(self, pre_tokens: list[str]) -> None:
        code_points = np.frombuffer("".join(pre_tokens).encode("utf-32-le"), "<u4")
        ends = np.cumsum([len(pre_token) for pre_token in pre_tokens], dtype=np.int64)
        active = np.arange(len(ends))
        positions = np.append(0, ends)[:-1]
        self.terminals = np.zeros(len(ends), np.int64)
        self.level_starts = [1]
        edges = [np.array([_ALPHABET_SIZE - 1])]
        while len(active):
            children, new_edges = pd.factorize(
                self.terminals[active] * _ALPHABET_SIZE + code_points[positions]
            )
            self.terminals[active] = self.level_starts[-1] + children
            self.level_starts.append(self.level_starts[-1] + len(new_edges))
            edges.append(new_edges)
            has_next = positions + 1 < ends[active]
            active = active[has_next]
            positions = positions[has_next] + 1
        self.parents, self.characters = np.divmod(np.concatenate(edges), _ALPHABET_SIZE)

    def terminal_counts(self, piece_trie: ReversePieceTrie) -> np.ndarray:
        """Count the tokens in each pre-token's best segmentation. Ties are broken by the longest last piece."""
        nodes, start_nodes, piece_scores, token_counts = self._last_pieces(piece_trie)
        forward_scores = np.append(0.0, np.full(len(self.parents) - 1, -math.inf))
        counts = np.zeros(len(self.parents), np.int64)
        for start, end in pairwise(np.searchsorted(nodes, self.level_starts).tolist()):
            candidate_scores = (
                forward_scores[start_nodes[start:end]] + piece_scores[start:end]
            )
            np.maximum.at(forward_scores, nodes[start:end], candidate_scores)
            best = start + np.flatnonzero(
                candidate_scores == forward_scores[nodes[start:end]]
            )
            counts[nodes[best]] = counts[start_nodes[best]] + token_counts[best]
        return counts[self.terminals]

    def _last_pieces(self, piece_trie: ReversePieceTrie) -> list[np.ndarray]:
        """Return each node's candidate last pieces, shortest first, as node, start node, score and token count."""
        nodes = start_nodes = np.arange(1, len(self.parents), dtype=np.int32)
        utf8_bytes = (
            np.searchsorted(_UTF8_LIMITS, self.characters[nodes], side="right").astype(
                np.int8
            )
            + 1
        )
        unknown_token_counts = (
            utf8_bytes if piece_trie.byte_fallback else np.ones_like(utf8_bytes)
        )
        candidates = [
            (
                nodes,
                self.parents[nodes],
                np.full(len(nodes), piece_trie.unknown_score),
                unknown_token_counts,
            )
        ]
        suffix_ids = np.zeros(len(nodes), np.int64)
        while len(nodes):
            suffix_ids = piece_trie.extended(suffix_ids, self.characters[start_nodes])
            active = np.flatnonzero(suffix_ids)
            nodes = nodes[active]
            start_nodes = self.parents[start_nodes[active]]
            suffix_ids = suffix_ids[active]
            matches = np.flatnonzero(piece_trie.scores[suffix_ids] > -math.inf)
            candidates.append(
                (
                    nodes[matches],
                    start_nodes[matches],
                    piece_trie.scores[suffix_ids[matches]],
                    np.ones(len(matches), np.int8),
                )
            )
        columns = [np.concatenate(column) for column in zip(*candidates)]
        order = np.argsort(columns[0], kind="stable")
        return [column[order] for column in columns]


def count_tokens(
    docs: DataFrame,
    model: UnigramModel | None = None,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_pre_tokens`` and ``n_bytes`` for each row's full text.

    As in SentencePiece, a space is prepended to the text, and a pre-token is a run of spaces plus the
    characters up to the next space. Null or empty text has zero counts. Every row gets a result, including
    duplicates and rows with a null id. Other columns are ignored, and empty input gives an empty result.
    """
    model = model or UnigramModel.from_sentencepiece()
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (dict(model.scores), model.byte_fallback)
    )

    def count_partition_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        piece_trie = None
        for batch in slice_text_batches(batches):
            piece_trie = piece_trie or ReversePieceTrie(
                UnigramModel(*broadcast_model.value)
            )
            texts = pc.replace_substring(batch["text"], SPACE_MARK, " ")
            pre_tokens, pre_token_ids, bounds = split_distinct_chunks(
                texts, _space_run_starts
            )
            token_counts = count_tokens_per_pre_token(pre_tokens, piece_trie)
            yield pa.record_batch(
                [
                    batch["doc_id"],
                    segment_sums(token_counts[pre_token_ids], bounds),
                    np.diff(bounds),
                    batch["n_bytes"],
                ],
                names=["doc_id", "n_tokens", "n_pre_tokens", "n_bytes"],
            )

    prefixed = select_id_and_text(docs, id_col, text_col).select(
        "doc_id",
        when(col("text") == "", "").otherwise(concat(lit(" "), "text")).alias("text"),
        octet_length("text").cast("long").alias("n_bytes"),
    )
    return prefixed.mapInArrow(
        count_partition_tokens,
        "doc_id long, n_tokens long, n_pre_tokens long, n_bytes long",
    )


def _space_run_starts(content: np.ndarray, _bounds: np.ndarray) -> np.ndarray:
    starts = content == ord(" ")
    starts[1:] &= content[:-1] != ord(" ")
    return starts
