"""Hard negative mining for contrastive training: find rows with another label that score close to a positive.

Vectors are quantized to integers and scored exactly (:mod:`tickloom.llm.residues`), so ties and score window
boundaries are deterministic across machines. The search is exhaustive and runs in two passes: the first finds
each anchor's positives, and the second finds the top negatives in a window derived from each positive's score.

Anchors and candidates are hash-partitioned into blocks by id, so frequent labels or vectors cannot cause skew.
Each task processes one *tile*, a pair of anchor and candidate blocks: it holds the anchors in memory, streams
the candidates, and emits only the top k per window. Nothing is broadcast or collected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tickloom.functions.columns import exactly
from tickloom.llm.batches import find_group_starts
from tickloom.llm.corpus import deduplicate_by_id
from tickloom.llm.residues import (
    MAX_INNER_PRODUCT,
    ResidueMatrix,
    inner_products,
    inner_product_bound,
)
from tickloom.llm.vectors import to_valid_matrix, infer_dimension
from tickloom.operators.frames import union_all
from tickloom.operators.ranking import top_per_key
from tickloom.sources.scratch import materialize

_RESULT_COLUMNS = ("anchor_id", "positive_id", "positive_score", "vec_id", "score")
_ANCHOR_BATCH_SIZE = 64
_INDEX_BITS = 11
_CANDIDATE_BATCH_SIZE = 1 << _INDEX_BITS
_NO_SCORE = -(2**63) + 1


@dataclass(frozen=True)
class MiningConfig:
    """Configuration for hard negative mining.

    Each component ``x`` is quantized to ``floor(scale * x)``. Each anchor gets its top ``positives``, and each
    positive gets the top ``negatives`` scoring from ``min_percent`` to ``max_percent`` of its score. The
    upper bound excludes likely false negatives: rows so similar that they are probably mislabeled.

    A tile holds about ``tile_candidates`` candidates and ``tile_anchor_values`` anchor vector components.
    Larger tiles shuffle less but need more memory; tile size does not affect the result.
    """

    positives: int = 5
    negatives: int = 10
    min_percent: int = 30
    max_percent: int = 90
    scale: float = 256.0
    tile_candidates: int = 262_144
    tile_anchor_values: int = 2_097_152

    def __post_init__(self) -> None:
        if (
            min(
                self.positives,
                self.negatives,
                self.tile_candidates,
                self.tile_anchor_values,
            )
            < 1
        ):
            raise ValueError(
                "The numbers of positives and negatives, and the sizes of a tile, must be positive."
            )
        if not -200 <= self.min_percent <= self.max_percent <= 200:
            raise ValueError(
                "The score window must run upwards, between -200 and 200 percent."
            )


class _Tiling(NamedTuple):
    width: int
    anchor_blocks: int
    candidate_blocks: int


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    config: MiningConfig = MiningConfig(),
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Mine (anchor, positive, negative) triplets by scoring each row matching ``is_anchor`` against all rows.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (1-based), ``negative_id``, ``positive_score`` and
    ``negative_score``. Ranking is by descending score, with ties going to the smaller id. Anchors with no
    other row of their label, and positives with an empty score window, produce no rows.

    A row is skipped if its id or label is null, or if its vector is null, empty, not of the most common dimension,
    contains a null or non-finite value, or has a norm so large that scores could overflow. Duplicate ids
    keep their greatest vector. Other columns are ignored, and empty input produces an empty result.
    """
    rows = deduplicate_by_id(vectors, id_col, vector_col).select(
        exactly(id_col).cast("long").alias("vec_id"),
        exactly(label_col).alias("label"),
        exactly(vector_col).alias("vector"),
        is_anchor.alias("is_anchor"),
    )
    rows = rows.dropna(subset=["vec_id", "label"])
    tiling = _plan_tiling(rows, config)
    anchors = materialize(rows.filter("is_anchor").drop("is_anchor"))
    candidates = rows.drop("is_anchor")

    full_window = _make_score_window(lit(0), lit(0), lit(_NO_SCORE), lit(-_NO_SCORE))
    pos_queries = anchors.withColumn("windows", array(full_window))
    positives = _search_top_k(
        pos_queries, candidates, tiling, config.scale, config.positives, same_label=True
    )

    score = col("score")
    min_score = -_floor_percent(-score, config.min_percent)
    max_score = _floor_percent(score, config.max_percent)
    windows = positives.groupBy(col("anchor_id").alias("vec_id")).agg(
        collect_list(
            _make_score_window(col("vec_id"), score, min_score, max_score)
        ).alias("windows")
    )
    neg_queries = anchors.join(windows, "vec_id")
    return _search_top_k(
        neg_queries,
        candidates,
        tiling,
        config.scale,
        config.negatives,
        same_label=False,
    ).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _make_score_window(
    positive_id: Column, positive_score: Column, min_score: Column, max_score: Column
) -> Column:
    return array(positive_id, positive_score, min_score, max_score).cast("array<long>")


def _floor_percent(score: Column, percent: int) -> Column:
    """Compute ``floor(score * percent / 100)`` in decimal arithmetic to avoid intermediate rounding or overflow."""
    return floor(score.cast("decimal(19, 0)") * percent / 100).cast("long")


def _plan_tiling(df: DataFrame, config: MiningConfig) -> _Tiling:
    """Derive block counts from the configured tile sizes. Small inputs get smaller blocks so every core has a tile."""
    dim, n_candidates, n_anchors = infer_dimension(
        df, col("vector"), count_if("is_anchor")
    ) or (0, 0, 0)
    anchor_values = n_anchors * max(dim, config.positives * config.negatives)
    anchor_blocks = anchor_values // config.tile_anchor_values + 1
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    min_candidate_blocks = min(
        parallelism // anchor_blocks, n_candidates // _CANDIDATE_BATCH_SIZE
    )
    return _Tiling(
        dim,
        anchor_blocks,
        max(n_candidates // config.tile_candidates + 1, min_candidate_blocks),
    )


def _search_top_k(
    anchors: DataFrame,
    candidates: DataFrame,
    tiling: _Tiling,
    scale: float,
    count: int,
    same_label: bool,
) -> DataFrame:
    """Return the top ``count`` candidates in each of an anchor's score ``windows``, with their ranks.

    Candidates must have the anchor's label if ``same_label`` is true, and a different label otherwise.
    """

    def assign_tiles(
        df: DataFrame, block_col: str, n_blocks: int, replica_col: str, n_replicas: int
    ) -> DataFrame:
        df = df.withColumn(block_col, pmod(xxhash64("vec_id"), lit(n_blocks)))
        return df.withColumn(
            replica_col, explode(sequence(lit(0), lit(n_replicas - 1)))
        )

    def search_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tile_batches in groupby(
            _split_by_tile_and_role(batches), key=lambda batch: batch["tile"][0].as_py()
        ):
            collectors: list[_TopKCandidates] = []
            for batch in tile_batches:
                if batch["is_candidate"][0].as_py():
                    for block in _iter_blocks(
                        batch, _CANDIDATE_BATCH_SIZE, tiling.width, scale
                    ):
                        for collector in collectors:
                            collector.offer(block, same_label)
                else:
                    blocks = _iter_blocks(
                        batch, _ANCHOR_BATCH_SIZE, tiling.width, scale
                    )
                    collectors += [_TopKCandidates(block, count) for block in blocks]
            if collectors:
                yield pa.concat_batches([collector.found() for collector in collectors])

    row_axis = ("row", tiling.anchor_blocks)
    column_axis = ("column", tiling.candidate_blocks)
    tiled = union_all(
        assign_tiles(anchors, *row_axis, *column_axis),
        assign_tiles(candidates, *column_axis, *row_axis),
    )
    tile_id = (col("row") * tiling.candidate_blocks + col("column")).cast("int")
    tile_top_k = (
        tiled.select(
            tile_id.alias("tile"),
            col("windows").isNull().alias("is_candidate"),
            *anchors.columns,
        )
        .repartitionById(tiling.anchor_blocks * tiling.candidate_blocks, "tile")
        .sortWithinPartitions("tile", "is_candidate", "label")
        .mapInArrow(search_tiles, ", ".join(f"{name} long" for name in _RESULT_COLUMNS))
    )
    return top_per_key(
        tile_top_k,
        ["anchor_id", "positive_id"],
        [desc("score"), "vec_id"],
        count,
        "rank",
    )


def _split_by_tile_and_role(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each slice holds only anchors or only candidates from a single tile."""
    for batch in batches:
        starts = find_group_starts(
            pa.Table.from_batches([batch]), ["tile", "is_candidate"]
        )
        yield from (
            batch.slice(start, stop - start)
            for start, stop in pairwise([*starts, len(batch)])
        )


class _VectorBlock(NamedTuple):
    """Rows sorted by descending id, with quantized vectors and dictionary-encoded labels."""

    rows: pa.RecordBatch
    ids: np.ndarray
    labels: pa.DictionaryArray
    vectors: ResidueMatrix


def _iter_blocks(
    batch: pa.RecordBatch, block_size: int, dim: int, scale: float
) -> Iterator[_VectorBlock]:
    for start in range(0, len(batch), block_size):
        rows = batch.slice(start, block_size).sort_by([("vec_id", "descending")])
        valid_idx, matrix = to_valid_matrix(rows["vector"], dim)
        with np.errstate(over="ignore"):
            matrix = np.floor(matrix * scale)
            in_range = np.vecdot(matrix, matrix) < MAX_INNER_PRODUCT
        if in_range.any():
            rows = rows.drop_columns("vector").take(valid_idx[in_range])
            vectors = ResidueMatrix(matrix[in_range].astype(np.int64))
            yield _VectorBlock(
                rows,
                rows["vec_id"].to_numpy(),
                rows["label"].dictionary_encode(),
                vectors,
            )


class _TopKCandidates:
    """Running top-k candidates for each score window in a block of anchors."""

    def __init__(self, anchors: _VectorBlock, count: int) -> None:
        windows = anchors.rows["windows"]
        self.anchors = anchors
        self.owners = pc.list_parent_indices(windows).to_numpy()
        fields = windows.flatten().flatten().to_numpy().reshape(len(self.owners), -1).T
        self.positive_ids, self.positive_scores, self.lowest, self.highest = fields
        self.scores = np.full((len(self.owners), count), _NO_SCORE)
        self.ids = np.zeros_like(self.scores)

    def offer(self, candidates: _VectorBlock, same_label: bool) -> None:
        """Score a block of candidates and merge them into each window's top k."""
        labels = (
            pc.index_in(self.anchors.rows["label"], candidates.labels.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        if same_label and labels.max() < 0:
            return
        is_excluded = (
            labels[:, None] == candidates.labels.indices.to_numpy()
        ) != same_label
        if same_label:
            is_excluded |= self.anchors.ids[:, None] == candidates.ids
        bound = inner_product_bound(self.anchors.vectors, candidates.vectors)
        scores = inner_products(self.anchors.vectors, candidates.vectors)
        scores[is_excluded] = -bound
        scores, order = _stable_sort_rows(scores, bound)

        # Scores are ascending, so a window's top candidates come just before the insertion point of its upper bound.
        top_idx = (
            _searchsorted_rows(scores, self.owners, self.highest)[:, None]
            - 1
            - np.arange(self.scores.shape[1])
        )
        indices = self.owners[:, None], top_idx.clip(min=0)
        in_window = (
            (top_idx >= 0)
            & (scores[indices] >= self.lowest[:, None])
            & (scores[indices] > -bound)
        )
        self._merge(
            np.where(in_window, scores[indices], _NO_SCORE),
            candidates.ids[order[indices]],
        )

    def found(self) -> pa.RecordBatch:
        """Return the current top k as one row per (window, candidate) pair."""
        window, rank = np.nonzero(self.scores != _NO_SCORE)
        metadata = (
            self.anchors.ids[self.owners[window]],
            self.positive_ids[window],
            self.positive_scores[window],
        )
        return pa.record_batch(
            [*metadata, self.ids[window, rank], self.scores[window, rank]],
            names=_RESULT_COLUMNS,
        )

    def _merge(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores = np.hstack([self.scores, scores])
        ids = np.hstack([self.ids, ids])
        top_idx = np.lexsort((ids, -scores))[:, : self.scores.shape[1]]
        self.scores, self.ids = np.take_along_axis(
            scores, top_idx, axis=1
        ), np.take_along_axis(ids, top_idx, axis=1)


def _stable_sort_rows(scores: np.ndarray, bound: int) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort each row in ascending order and return the sorted scores with their original indices."""
    if bound >> (63 - _INDEX_BITS):
        order = np.argsort(scores, axis=1, kind="stable")
        return np.take_along_axis(scores, order, axis=1), order
    # Packing each index into the low bits of the sort key is several times faster than argsort.
    keys = scores << _INDEX_BITS | np.arange(scores.shape[1])
    keys.sort(axis=1)
    return keys >> _INDEX_BITS, keys & (_CANDIDATE_BATCH_SIZE - 1)


def _searchsorted_rows(
    sorted_matrix: np.ndarray, row_idx: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Count the values at or below each selected row's limit, using a vectorized binary search."""
    counts = np.zeros(len(row_idx), np.int64)
    length = sorted_matrix.shape[1]
    for bit in reversed(range(length.bit_length())):
        next_counts = np.minimum(counts + (1 << bit), length)
        counts = np.where(
            sorted_matrix[row_idx, next_counts - 1] <= limits, next_counts, counts
        )
    return counts
