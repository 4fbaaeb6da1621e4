"""Near-duplicate detection for embeddings using a pivot-permutation index.

A vector's signature is the ordered list of its nearest reference points (pivots), so similar vectors
have similar signatures. Each distinct vector is added to the posting lists of its first few pivots.
Vectors in the same list become a candidate pair if they share enough pivots, and a candidate pair
becomes a link if its exact cosine similarity reaches the threshold.

A pair is evaluated only in the posting list of its lowest shared pivots, so links are counted locally
and never shuffled. Long lists are split into tiles that are distributed across tasks. Each tile emits
only per-vector link counts and a minimal set of edges that preserves connectivity.

Postings carry an int8-quantized vector instead of the full-precision one. The angular quantization
error is bounded, so prefiltering prunes most candidates with no false negatives. Only the surviving
postings are joined to their full-precision vectors and repartitioned by tile for verification.

A pivot's *ball* holds the vectors within half the threshold angle of it. By the triangle inequality they
are all linked, so they are counted rather than compared, and large near-duplicate clusters take linear time.

Many models produce anisotropic embeddings, where even unrelated vectors are close together. Mean-centering
separates them, but also moves linked vectors further apart. In that case the index uses more pivots and
lengthens the signatures until it reaches the target recall on synthetic pairs built from the sample.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import combinations, pairwise
from math import acos, asin, cos, isqrt, pi, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tickloom.functions.columns import exactly
from tickloom.llm.batches import find_group_starts, rebatch_by_group
from tickloom.llm.components import connected_components, build_star_edges
from tickloom.llm.corpus import deduplicate_by_id
from tickloom.operators.bloom import apply_bloom_filter
from tickloom.operators.frames import union_all
from tickloom.operators.skew import LookupTable, salted_join
from tickloom.sources.scratch import materialize

_POSTING_LIST_KEYS = ["space", "pivots"]
_TILE_KEYS = [*_POSTING_LIST_KEYS, "row_block", "column_block"]
_SIGNATURE_SCHEMA = "node long, copies long, space long, vector array<byte>, signature array<int>, ball int"
_VECTOR_BATCH_SIZE = 256
_POSTING_BATCH_SIZE = 10_000
_QUANTIZATION_SCALE = 127
_NO_BALL = -1
_DENSE_PIVOT_LIMIT = 512
_CROWDED_VECTORS_PER_PIVOT = 16
_PROBE_PAIRS = 500
_TARGET_RECALL = 0.98


@dataclass(frozen=True)
class PivotIndex:
    """Configuration for the pivot-permutation index.

    A vector's signature is its ``signature`` nearest pivots, and it is indexed under the first ``listed``.
    Two vectors are candidates if they share ``shared_listed`` indexed pivots and ``shared_signature`` pivots
    overall. Pivots are fitted on the distinct vectors with the lowest hashes. For n distinct vectors the sample
    size is 4 * sqrt(n), or n / 16 if they are tightly clustered, capped by ``max_pivots`` and
    ``max_pivot_bytes``. Tie-breaking between equidistant pivots depends only on the vector and the pivots.
    ``tile_rows`` is the approximate maximum number of vectors per tile side; it does not affect the result.
    """

    signature: int = 16
    listed: int = 8
    shared_listed: int = 2
    shared_signature: int = 4
    max_pivots: int = 16_384
    max_pivot_bytes: int = 64 * 1024 * 1024
    tile_rows: int = 512

    def __post_init__(self) -> None:
        if not (
            1
            <= self.shared_listed
            <= self.listed
            <= self.signature
            >= self.shared_signature
        ):
            raise ValueError(
                "Vectors can't share more pivots than they are listed under or described by."
            )


def find_embedding_duplicates(
    vectors: DataFrame,
    threshold: float = 0.93,
    index: PivotIndex = PivotIndex(),
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = "label",
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (the smallest connected id) and ``kept`` for each vector.

    Vectors with the same label and dimension are linked if the index pairs them and their double-precision
    cosine similarity is at least ``threshold``. Exact duplicates are always linked. If ``label_col`` is None,
    labels are ignored. A vector has no links if its label is null or if it is null, empty, all zeros or contains
    a null or non-finite value. Rows with a null id are dropped, and duplicate ids keep their greatest
    vector. Other columns are ignored, and empty input produces an empty result.
    """
    rows = deduplicate_by_id(vectors, id_col, vector_col).select(
        exactly(id_col).cast("long").alias("vec_id"),
        exactly(vector_col).alias("vector"),
        (exactly(label_col) if label_col else lit(0)).alias("label"),
    )
    is_finite = forall(
        "vector", lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    is_valid = (
        col("label").isNotNull()
        & is_finite
        & exists("vector", lambda value: value != 0)
    )
    digest = struct(
        xxhash64("label", "vector").alias("high"),
        xxhash64("vector", "label").alias("low"),
    )
    distinct_df = materialize(
        rows.filter(is_valid)
        .groupBy("label", "vector")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
        .withColumns({"digest": digest, "space": xxhash64("label", F.size("vector"))})
    )

    matches = materialize(
        _search_neighbors(
            distinct_df.select("node", "copies", "space", "vector"), threshold, index
        )
    )
    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(
        matches.filter("root != node").select("node", "root")
    )
    results = distinct_df.join(link_counts, "node", "left").join(
        components, "node", "left"
    )
    results = results.selectExpr(
        "digest",
        "copies - 1 + coalesce(links, 0) AS links",
        "coalesce(root, node) AS root",
    )
    # Give each invalid vector a unique join key to avoid skew.
    fallback_key = struct(col("vec_id").alias("high"), col("vec_id").alias("low"))
    members = rows.select(
        "vec_id", when(is_valid, digest).otherwise(fallback_key).alias("digest")
    )
    return salted_join(
        members, results, ["digest"], spread_by=["vec_id"], how="left"
    ).selectExpr(
        "vec_id",
        "coalesce(links, 0L) AS n_links",
        "coalesce(root, vec_id) AS component_id",
        "coalesce(root, vec_id) = vec_id AS kept",
    )


def _search_neighbors(
    distinct_df: DataFrame, threshold: float, index: PivotIndex
) -> DataFrame:
    """Return each linked ``node``, its ``links`` count and smallest reachable node (``root``), per tile or ball."""
    count, dim = distinct_df.agg(
        F.count("*"), coalesce(F.max(F.size("vector")), lit(1))
    ).first()
    pivots, index = _fit_index(distinct_df, count, dim, threshold, index)
    n_pivots = len(pivots.points)
    n_listed = min(index.listed, n_pivots)
    # Candidates share two indexed pivots, so posting lists that would be long can be keyed by pivot pair instead.
    use_pairs = (
        count * PivotIndex.listed**2 > n_pivots * index.tile_rows * n_listed
        and n_pivots > n_listed**2 / 2
    )
    depth = min(2 if use_pairs else 1, index.shared_listed, n_listed)

    keys = (
        f"shiftleft(bigint(own[{idx[0]}]), 32) | own[{idx[-1]}]"
        for idx in combinations(range(n_listed), depth)
    )
    signatures_df = materialize(
        _with_signatures(distinct_df, pivots, index.signature, threshold)
    )
    postings = signatures_df.selectExpr(
        "*", f"sort_array(slice(signature, 1, {n_listed})) AS own"
    )
    postings = postings.selectExpr(
        "*", f"explode(array({', '.join(keys)})) AS pivots"
    ).drop("own")

    def prefilter(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_group(batches, _TILE_KEYS, _POSTING_BATCH_SIZE):
            keep_mask = np.zeros(len(table), bool)
            for tile in _candidate_tiles(table, index, depth):
                keep_mask[_prefilter_candidates(*tile, threshold)] = True
            yield from table.drop_columns("vector").filter(keep_mask).to_batches()

    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_group(batches, _TILE_KEYS, _POSTING_BATCH_SIZE):
            tiles = _candidate_tiles(table, index, depth)
            if matches := [
                links
                for tile in tiles
                for links in _verify_candidates(*tile, threshold)
            ]:
                yield pa.record_batch(
                    list(np.concatenate(matches, axis=1)),
                    names=["node", "links", "root"],
                )

    quantized = _by_tile(_tiled(postings, index.tile_rows))
    filtered = materialize(
        quantized.mapInArrow(prefilter, quantized.drop("vector").schema)
    )
    exact = _by_tile(
        filtered.join(
            apply_bloom_filter(distinct_df.select("node", "vector"), "node", filtered),
            "node",
        )
    )
    return union_all(
        exact.mapInArrow(verify, "node long, links long, root long"),
        _link_within_balls(signatures_df),
    )


def _by_tile(postings: DataFrame) -> DataFrame:
    return postings.repartition(*_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS, "block")


def _link_within_balls(signatures_df: DataFrame) -> DataFrame:
    members = signatures_df.filter(col("ball") != _NO_BALL).select(
        "space", "ball", "node", "copies"
    )
    ball_stats = members.groupBy("space", "ball").agg(
        F.sum("copies").alias("vectors"), F.min("node").alias("root")
    )
    joined = salted_join(members, ball_stats, ["space", "ball"], spread_by=["node"])
    return joined.selectExpr("node", "vectors - copies AS links", "root")


def _to_unit_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Convert vectors to a matrix of L2-normalized rows, zero-padded to ``dim`` columns."""
    matrix = np.zeros((len(vectors), dim))
    matrix[np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return _l2_normalize(matrix)


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, scaling by its maximum absolute value first to avoid overflow and underflow."""
    max_abs = np.abs(matrix).max(axis=1, keepdims=True)
    matrix = matrix / np.where(max_abs > 0, max_abs, 1)
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)


class _Pivots:
    """Unit-length reference ``points``, ranked by cosine similarity after subtracting ``centre``."""

    def __init__(self, points: np.ndarray, centre: np.ndarray | None = None) -> None:
        self.points = points
        self.centre = np.zeros(points.shape[1]) if centre is None else centre
        self.directions = points if centre is None else _l2_normalize(points - centre)

    def signatures(self, vectors: np.ndarray, length: int) -> np.ndarray:
        """Return the indices of each unit vector's ``length`` nearest pivots, nearest first."""
        distances = (self.centre - vectors) @ self.directions.T
        nearest = np.argpartition(distances, min(length, len(self.points)) - 1, axis=1)[
            :, :length
        ]
        order = np.argsort(np.take_along_axis(distances, nearest, axis=1), axis=1)
        return np.take_along_axis(nearest, order, axis=1).astype(np.int32)


def _fit_index(
    distinct_df: DataFrame, count: int, dim: int, threshold: float, index: PivotIndex
) -> tuple[_Pivots, PivotIndex]:
    """Sample pivots and return them with a suitable index configuration.

    Pivots within twice the threshold angle of an earlier one are dropped, since linked vectors would rank them
    inconsistently. If too few remain, the vectors are tightly clustered, and a wider, centered index is tried.
    """

    def sample_vectors(size: int) -> np.ndarray:
        size = max(min(size, index.max_pivots, index.max_pivot_bytes // (8 * dim)), 1)
        vectors = (
            distinct_df.orderBy(xxhash64("node"))
            .limit(size)
            .select("vector")
            .toArrow()["vector"]
        )
        return (
            _to_unit_matrix(vectors.combine_chunks(), dim)
            if len(vectors)
            else np.ones((1, dim))
        )

    points = sample_vectors(4 * isqrt(count))
    max_cosines = _max_cosine_to_previous(points)
    pruned_pivots = _Pivots(points[max_cosines < 2 * threshold**2 - 1])
    if 2 * len(pruned_pivots.points) >= (max_cosines < threshold).sum():
        return pruned_pivots, index
    points = sample_vectors(count // _CROWDED_VECTORS_PER_PIVOT + _PROBE_PAIRS)
    points = points[_max_cosine_to_previous(points) < threshold]
    probes, points = np.split(points, [min(_PROBE_PAIRS, len(points) // 2)])
    centered_pivots = _Pivots(points, points.mean(axis=0))
    tuned_index = _tune_index_for_recall(index, centered_pivots, probes, threshold)
    return (centered_pivots, tuned_index) if tuned_index else (pruned_pivots, index)


def _max_cosine_to_previous(points: np.ndarray) -> np.ndarray:
    """Return each point's maximum cosine similarity to any earlier point."""
    indices, max_cosines = np.arange(len(points)), []
    for batch in np.split(indices, indices[_VECTOR_BATCH_SIZE::_VECTOR_BATCH_SIZE]):
        max_cosines.append(
            (points[batch] @ points.T).max(
                axis=1, where=indices < batch[:, None], initial=-np.inf
            )
        )
    return np.concatenate(max_cosines)


def _tune_index_for_recall(
    index: PivotIndex, pivots: _Pivots, probes: np.ndarray, threshold: float
) -> PivotIndex | None:
    """Return the smallest configuration that reaches the target recall on synthetic pairs at the threshold.

    Each probe is paired with a copy rotated about the centroid towards another vector. Returns None if the
    posting lists would hold as many pairs as a brute-force search; comparing tile by tile is then cheaper.
    """
    radius = np.linalg.norm(probes - pivots.centre, axis=1, keepdims=True)
    radial = _l2_normalize(probes - pivots.centre)
    targets = np.roll(radial, 1, axis=0)
    tangent = _l2_normalize(targets - radial * np.vecdot(targets, radial)[:, None])
    cosine = np.maximum(1 - (1 - threshold) / np.maximum(radius**2, 1e-12), -1)
    neighbors = pivots.centre + radius * (
        cosine * radial + np.sqrt(1 - cosine**2) * tangent
    )

    prefix_lengths = range(index.listed, isqrt(len(pivots.points)) + 1)
    configs = [
        replace(index, listed=n, signature=n * index.signature // index.listed)
        for n in prefix_lengths
    ]
    max_len = configs[-1].signature if configs else 1
    matches = (
        pivots.signatures(probes, max_len)[:, :, None]
        == pivots.signatures(neighbors, max_len)[:, None, :]
    )

    def estimate_recall(config: PivotIndex) -> float:
        n_listed, n_signature = (
            matches[:, :n, :n].sum(axis=(1, 2))
            for n in (config.listed, config.signature)
        )
        return np.mean(
            (n_listed >= config.shared_listed)
            & (n_signature >= config.shared_signature)
        )

    return next(
        (config for config in configs if estimate_recall(config) >= _TARGET_RECALL),
        None,
    )


def _with_signatures(
    distinct_df: DataFrame, pivots: _Pivots, length: int, threshold: float
) -> DataFrame:
    """Quantize each vector and add its ``signature`` and ``ball`` (the nearest pivot, if within the ball radius)."""
    ball_cosine = sqrt((1 + threshold) / 2) + 1e-9
    pivots_bc = distinct_df.sparkSession.sparkContext.broadcast(
        (pivots.points, pivots.centre)
    )
    dim = len(pivots.centre)

    def add_signatures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points, centre = pivots_bc.value
        local_pivots = _Pivots(points, centre if centre.any() else None)
        for batch in batches:
            for start in range(0, len(batch), _VECTOR_BATCH_SIZE):
                chunk = batch.slice(start, _VECTOR_BATCH_SIZE)
                vectors = _to_unit_matrix(chunk["vector"], dim)
                signatures = local_pivots.signatures(vectors, length)
                nearest = signatures[:, 0]
                balls = np.where(
                    np.vecdot(vectors, points[nearest]) >= ball_cosine,
                    nearest,
                    _NO_BALL,
                )
                chunk = chunk.drop_columns("vector").append_column(
                    "vector", _quantize_vectors(chunk["vector"], vectors)
                )
                chunk = chunk.append_column(
                    "signature", pa.array(list(signatures), pa.list_(pa.int32()))
                )
                yield chunk.append_column("ball", pa.array(balls, pa.int32()))

    return distinct_df.mapInArrow(add_signatures, _SIGNATURE_SCHEMA)


def _quantize_vectors(vectors: pa.Array, padded: np.ndarray) -> pa.Array:
    """Quantize the ``padded`` rows to int8 and trim them to the original lengths of ``vectors``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    quantized = np.rint(
        padded / np.abs(padded).max(axis=1, keepdims=True) * _QUANTIZATION_SCALE
    ).astype(np.int8)
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, quantized[np.arange(padded.shape[1]) < lengths[:, None]]
    )


def _tiled(postings: DataFrame, tile_rows: int) -> DataFrame:
    """Hash-partition each posting list into blocks and replicate each posting to every tile of its ``block``.

    Members of a long list's largest ball get dedicated blocks, which need not be compared with each other.
    """
    counts = postings.groupBy(*_POSTING_LIST_KEYS, "ball").count()
    ball_size = when(col("ball") != _NO_BALL, struct("count", "ball"))
    lengths = counts.groupBy(*_POSTING_LIST_KEYS).agg(
        F.sum("count").alias("length"), F.max(ball_size).alias("largest")
    )
    long_lists = lengths.filter(col("length") > tile_rows).select(
        *_POSTING_LIST_KEYS,
        col("largest.ball").alias("largest_ball"),
        ceil(col("largest.count") / tile_rows).alias("ball_blocks"),
        ceil((col("length") - zeroifnull("largest.count")) / tile_rows).alias(
            "mixed_blocks"
        ),
    )
    n_mixed = coalesce("mixed_blocks", lit(1))
    n_ball = zeroifnull("ball_blocks")
    in_ball = col("ball") == col("largest_ball")
    salt = F.hash("node")
    return (
        LookupTable(materialize(long_lists), _POSTING_LIST_KEYS)
        .attach(postings, spread_by=["node"], how="left")
        .filter(n_mixed > 0)
        .withColumn(
            "block",
            when(in_ball, n_mixed + pmod(salt, n_ball)).otherwise(pmod(salt, n_mixed)),
        )
        .withColumn(
            "other",
            explode(
                sequence(lit(0), when(in_ball, n_mixed).otherwise(n_mixed + n_ball) - 1)
            ),
        )
        .withColumns(
            {
                "row_block": least("block", "other"),
                "column_block": greatest("block", "other"),
            }
        )
        .select(*postings.columns, "block", "row_block", "column_block")
    )


class _PostingBlock(NamedTuple):
    """The postings on one side of a tile. ``start`` is their row offset in the source table."""

    start: int
    nodes: np.ndarray
    copies: np.ndarray
    balls: np.ndarray
    signatures: np.ndarray
    vectors: np.ndarray


def _candidate_tiles(
    table: pa.Table, index: PivotIndex, depth: int
) -> Iterator[tuple[_PostingBlock, _PostingBlock, np.ndarray]]:
    """Yield the row block, column block and candidate-pair mask of each tile that has candidates."""
    nodes, copies, balls, keys, block, row_block, column_block = (
        table[name].to_numpy()
        for name in (
            "node",
            "copies",
            "ball",
            "pivots",
            "block",
            "row_block",
            "column_block",
        )
    )
    signatures = pc.list_flatten(table["signature"]).to_numpy().reshape(len(table), -1)
    values = pc.list_flatten(table["vector"]).to_numpy()
    offsets = np.append(0, np.cumsum(pc.list_value_length(table["vector"]).to_numpy()))

    def slice_block(start: int, stop: int) -> _PostingBlock:
        vectors = values[offsets[start] : offsets[stop]].reshape(stop - start, -1)
        return _PostingBlock(
            start,
            nodes[start:stop],
            copies[start:stop],
            balls[start:stop],
            signatures[start:stop],
            vectors,
        )

    for start, stop in pairwise([*find_group_starts(table, _TILE_KEYS), len(table)]):
        split = start + np.searchsorted(block[start:stop], column_block[start])
        if row_block[start] == column_block[start] and stop - start > 1:
            rows = columns = slice_block(start, stop)
        elif start < split < stop:
            rows = slice_block(start, split)
            columns = slice_block(split, stop)
        else:
            continue
        candidates = _candidates(
            rows.signatures, columns.signatures, keys[start] & 0xFFFFFFFF, index, depth
        )
        candidates &= (rows.balls[:, None] != columns.balls) | (
            columns.balls == _NO_BALL
        )
        if rows is columns:
            candidates = np.triu(candidates, 1)
        if candidates.any():
            yield rows, columns, candidates


def _candidates(
    rows: np.ndarray,
    columns: np.ndarray,
    last_pivot: int,
    index: PivotIndex,
    depth: int,
) -> np.ndarray:
    """Return a mask of the signature pairs that share enough pivots and belong to this posting list.

    A pair belongs to the list keyed by its lowest shared indexed pivots.
    """
    common = np.intersect1d(rows, columns)

    def find_occurrences(signatures: np.ndarray) -> np.ndarray:
        """Return the vector index, index into ``common`` and signature rank of each common pivot occurrence."""
        pivot_idx = np.searchsorted(common, signatures).clip(max=len(common) - 1)
        vector_idx, rank = np.nonzero(common[pivot_idx] == signatures)
        return np.stack([vector_idx, pivot_idx[vector_idx, rank], rank])

    def count_shared(prefix_length: int, n_pivots: int = len(common)) -> np.ndarray:
        sides = (
            side[:2, (side[1] < n_pivots) & (side[2] < prefix_length)]
            for side in (left, right)
        )
        return _count_shared_pivots(*sides, (len(rows), len(columns)), n_pivots)

    left = find_occurrences(rows)
    right = find_occurrences(columns)
    length = rows.shape[1]
    return (
        (
            count_shared(
                index.listed, np.searchsorted(common, last_pivot, side="right")
            )
            == depth
        )
        & (count_shared(index.listed) >= min(index.shared_listed, length))
        & (count_shared(index.signature) >= min(index.shared_signature, length))
    )


def _count_shared_pivots(
    left: np.ndarray, right: np.ndarray, shape: tuple[int, int], n_pivots: int
) -> np.ndarray:
    """Count the pivots shared by each pair of vectors, given each side's (vector, pivot) entries.

    With few pivots this is a dense matrix product. With many, the entries are sparse and an inverted index is cheaper.
    """
    (row, row_pivot), (column, column_pivot) = left, right
    if n_pivots <= _DENSE_PIVOT_LIMIT:
        row_incidence, column_incidence = (
            np.zeros((size, n_pivots), np.float32) for size in shape
        )
        row_incidence[row, row_pivot] = column_incidence[column, column_pivot] = 1
        return row_incidence @ column_incidence.T
    lengths = np.bincount(column_pivot, minlength=n_pivots)
    fanout = lengths[row_pivot]
    positions = np.arange(fanout.sum()) + np.repeat(
        np.cumsum(lengths)[row_pivot] - np.cumsum(fanout), fanout
    )
    pairs = (
        np.repeat(row * shape[1], fanout) + column[np.argsort(column_pivot)][positions]
    )
    return np.bincount(pairs, minlength=shape[0] * shape[1]).reshape(shape)


def _prefilter_candidates(
    rows: _PostingBlock,
    columns: _PostingBlock,
    candidates: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Return the table indices of postings in pairs that may reach the threshold, allowing for quantization error."""
    active = np.flatnonzero(candidates.any(axis=1)), np.flatnonzero(
        candidates.any(axis=0)
    )
    max_angle = acos(np.clip(threshold, -1, 1))
    directions = []
    for block, indices in zip((rows, columns), active):
        quantized = block.vectors[indices].astype(float)
        norms = np.sqrt(np.vecdot(quantized, quantized))
        # Rounding error is at most 0.5 per component, which bounds the sine of the angular quantization error.
        sine_bound = sqrt(quantized.shape[1]) / 2 / norms.min()
        max_angle += asin(sine_bound) if sine_bound < 1 else pi
        directions.append(quantized / norms[:, None])
    is_near = candidates[np.ix_(*active)] & (
        directions[0] @ directions[1].T >= cos(min(max_angle, pi)) - 1e-9
    )
    return np.append(
        rows.start + active[0][is_near.any(axis=1)],
        columns.start + active[1][is_near.any(axis=0)],
    )


def _verify_candidates(
    rows: _PostingBlock,
    columns: _PostingBlock,
    candidates: np.ndarray,
    threshold: float,
) -> Iterator[np.ndarray]:
    """Verify candidates by exact cosine similarity and yield any linked nodes with their link counts and roots."""
    active_rows = np.flatnonzero(candidates.any(axis=1))
    active_columns = np.flatnonzero(candidates.any(axis=0))
    left = _l2_normalize(rows.vectors[active_rows].astype(float))
    right = _l2_normalize(columns.vectors[active_columns].astype(float))
    row, column = np.nonzero(
        candidates[np.ix_(active_rows, active_columns)] & (left @ right.T >= threshold)
    )
    if len(row):
        row = active_rows[row]
        column = active_columns[column]
        nodes, node_idx = np.unique(
            np.append(rows.nodes[row], columns.nodes[column]), return_inverse=True
        )
        link_counts = np.bincount(
            node_idx, np.append(columns.copies[column], rows.copies[row])
        ).astype(np.int64)
        member_idx, root_idx = build_star_edges(*np.split(node_idx, 2))
        roots = nodes.copy()
        roots[member_idx] = nodes[root_idx]
        yield np.stack([nodes, link_counts, roots])
