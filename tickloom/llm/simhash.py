"""Near-duplicate detection with SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints within the Hamming radius share a bit-flipped variant that is within half the radius
of both. Each distinct fingerprint therefore emits all such variants, equal variants are shuffled
to the same partition, and colliding fingerprints are verified.

Variants are encoded compactly to reduce shuffle size. The shuffle key is a variant's low-order bits,
its *cell*, and one record represents all of a fingerprint's variants in that cell; the receiving task
expands them. At radius 3, a fingerprint's 2,081 variants take 56 records with 10-bit cells and 326 with
the 25-bit cells used for ten billion documents. Cells skewed by near duplicates are split on more bits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, islice, pairwise, repeat
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_count, coalesce, col, explode, expr, lit

from tickloom.llm.batches import find_group_starts, slice_text_batches, rebatch_by_group
from tickloom.llm.components import EDGE_SCHEMA, connected_components, build_star_edges
from tickloom.llm.corpus import select_id_and_text, deduplicate_by_id, exclude_ids
from tickloom.operators.frames import union_all
from tickloom.operators.skew import LookupTable, salted_join
from tickloom.sources.scratch import materialize

BITS = 64
HASH_SEED = 42
_SHINGLES_PER_BATCH = 65_535
_FINGERPRINTS_PER_TASK = 100_000
_MIN_CELL_BITS = 10
_SPLIT_BITS = 8


def compute_simhashes(
    docs: DataFrame,
    shingle_words: int = 3,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and the 64-bit SimHash ``fingerprint`` (a long) of each row's full text.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set in
    more than half of the shingles' XXH64 hashes, including duplicates, so a tie gives 0. A text with
    fewer than ``shingle_words`` words is a single shingle; null, empty or blank text has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            texts = batch["text"].cast(pa.large_binary()).to_pylist()
            fingerprints = pa.array(
                [_fingerprint(text, shingle_words) for text in texts], pa.int64()
            )
            yield pa.record_batch(
                [batch["doc_id"], fingerprints], names=["doc_id", "fingerprint"]
            )

    return select_id_and_text(docs, id_col, text_col).mapInArrow(
        fingerprint_batches, "doc_id long, fingerprint long"
    )


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in the row's connected component.

    All pairs within Hamming distance ``radius`` are connected, with no false negatives. Null and empty
    texts have fingerprint 0 and are clustered like any other; long texts are not truncated. Rows with
    a null id are dropped, and ids are deduplicated by keeping the greatest text. Other columns are
    ignored, and empty input gives an empty result.
    """
    docs = deduplicate_by_id(docs, id_col, text_col)
    return cluster_fingerprints(
        compute_simhashes(docs, shingle_words, id_col=id_col, text_col=text_col), radius
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`cluster_by_simhash` cluster, preserving all columns."""
    docs = deduplicate_by_id(docs, id_col, text_col)
    clusters = cluster_fingerprints(
        compute_simhashes(docs, shingle_words, id_col=id_col, text_col=text_col), radius
    )
    return exclude_ids(docs, id_col, clusters.filter("doc_id != component_id"))


def cluster_fingerprints(
    fingerprints: DataFrame, radius: int = 3, max_cell_variants: int = 2_000_000
) -> DataFrame:
    """Add ``component_id`` to rows consisting of a unique ``doc_id`` and its ``fingerprint``.

    Fingerprints are deduplicated before the search. ``max_cell_variants`` limits how many variants a
    task expands at once; it doesn't affect the result.
    """
    if not 0 <= radius <= 6:
        raise ValueError("Ball hashing is practical for a radius of 0 to 6 bits.")
    fingerprints = materialize(fingerprints.select("doc_id", "fingerprint"))
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )

    def generate_partition_edges(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _generate_edges(batches, radius)

    cells = _partition_variants(nodes, (radius + 1) // 2, max_cell_variants)
    # A total order makes a retried task emit the same edges; downstream tasks may have already read some of them.
    sorted_cells = cells.repartition("depth", "cell").sortWithinPartitions(
        "depth", "cell", "fingerprint"
    )
    edges = sorted_cells.mapInArrow(generate_partition_edges, EDGE_SCHEMA)
    labelled = nodes.join(connected_components(edges), "node", "left")
    labels = labelled.select(
        "fingerprint", coalesce("root", "node").alias("component_id")
    )
    members = salted_join(fingerprints, labels, ["fingerprint"], spread_by=["doc_id"])
    return members.select("doc_id", "fingerprint", "component_id")


def flip_masks(bits: range, max_flips: int) -> list[int]:
    """Return all signed 64-bit masks that flip at most ``max_flips`` of the given bits."""
    values = [-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in bits]
    return [
        sum(subset)
        for flips in range(max_flips + 1)
        for subset in combinations(values, flips)
    ]


def long_array(values: Iterable[int]) -> Column:
    """Build an array literal of longs, parsed as a single SQL expression regardless of length."""
    return expr(f"array({', '.join(f'{value}L' for value in values)})")


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED)),
        np.uint64,
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def _partition_variants(
    nodes: DataFrame, max_flips: int, max_cell_variants: int
) -> DataFrame:
    """Return one record per fingerprint and variant cell, with the remaining flips for higher bits in ``left``."""
    num_nodes = nodes.count()
    target_cells = (
        4 * num_nodes * _hamming_ball_size(BITS, max_flips) // max_cell_variants
    )
    if num_nodes > _FINGERPRINTS_PER_TASK:
        # Spark sizes tasks by their input, but these tasks output hundreds of times more than they read.
        nodes = nodes.repartition(
            num_nodes // _FINGERPRINTS_PER_TASK + 1, "fingerprint"
        )
    depth = min(max(target_cells.bit_length(), _MIN_CELL_BITS), BITS)
    initial_records = nodes.withColumns(
        {"cell": lit(0).cast("long"), "left": lit(max_flips)}
    )
    records = _split_by_bits(initial_records, range(depth), max_flips)
    unskewed_dfs = []
    while depth < BITS:
        num_variants = long_array(
            _hamming_ball_size(BITS - depth, flips) for flips in range(max_flips + 1)
        )[col("left")]
        cell_sizes = records.groupBy("cell").agg(F.sum(num_variants).alias("variants"))
        skewed_cells = materialize(
            cell_sizes.filter(col("variants") > max_cell_variants).select("cell")
        )
        if skewed_cells.count() == 0:
            break
        lookup = LookupTable(skewed_cells, ["cell"])
        unskewed_dfs.append(lookup.attach(records, ["fingerprint"], "left_anti"))
        split_bits = range(depth, min(depth + _SPLIT_BITS, BITS))
        records = _split_by_bits(
            materialize(lookup.attach(records, ["fingerprint"], "left_semi")),
            split_bits,
            max_flips,
        )
        depth = split_bits.stop
    return union_all(*unskewed_dfs, records)


def _hamming_ball_size(num_bits: int, max_flips: int) -> int:
    return sum(comb(num_bits, flips) for flips in range(max_flips + 1))


def _split_by_bits(records: DataFrame, bits: range, max_flips: int) -> DataFrame:
    """Explode each record by its variants' values in ``bits``, adding those bits to the cell key."""
    masks = array(
        *(long_array(flip_masks(bits, flips)) for flips in range(max_flips + 1))
    )
    cell_bits = (
        col("fingerprint").bitwiseXOR(col("flips")).bitwiseAND(sum(flip_masks(bits, 1)))
    )
    return records.withColumn("flips", explode(masks[col("left")])).select(
        "node",
        "fingerprint",
        lit(bits.stop).alias("depth"),
        col("cell").bitwiseOR(cell_bits).alias("cell"),
        (col("left") - bit_count("flips")).alias("left"),
    )


def _generate_edges(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    masks: dict[int, list[np.ndarray]] = {}
    flip_counts = range((radius + 1) // 2 + 1)
    for table in rebatch_by_group(batches, ["depth", "cell"], 100_000):
        nodes, fingerprints, depths, cells, remaining_flips = (
            table[name].to_numpy()
            for name in ("node", "fingerprint", "depth", "cell", "left")
        )
        edges = []
        for start, stop in pairwise(
            [*find_group_starts(table, ["depth", "cell"]), len(table)]
        ):
            if stop - start == 1:
                continue
            depth = int(depths[start])
            if depth not in masks:
                masks[depth] = [
                    np.array(flip_masks(range(depth, BITS), flips), np.int64)
                    for flips in flip_counts
                ]
            centers = (
                fingerprints[start:stop] & np.int64(-1 << depth if depth < BITS else 0)
                | cells[start]
            )
            src, dst = _find_colliding_pairs(
                fingerprints[start:stop],
                centers,
                remaining_flips[start:stop],
                masks[depth],
                radius,
            )
            if len(src):
                edges.append(build_star_edges(nodes[start + src], nodes[start + dst]))
        if edges:
            yield pa.record_batch(
                list(build_star_edges(*np.concatenate(edges, axis=1))),
                names=["node", "root"],
            )


def _find_colliding_pairs(
    fingerprints: np.ndarray,
    centers: np.ndarray,
    remaining_flips: np.ndarray,
    masks: list[np.ndarray],
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the variants of one cell and return the verified pairs of record indices that share a variant.

    Fingerprints sharing a variant are paired only with the one nearest to it. Any two whose shortest
    path passes through the variant are also within the radius of the nearest, so no component is split.
    """
    rows_by_flips = [
        np.flatnonzero(remaining_flips == flips) for flips in range(len(masks))
    ]
    variants = np.concatenate(
        [
            (centers[rows, None] ^ flips).ravel()
            for rows, flips in zip(rows_by_flips, masks)
        ]
    )
    sorted_variants = np.sort(variants)
    shared_variants = sorted_variants[1:][sorted_variants[1:] == sorted_variants[:-1]]
    if not len(shared_variants):
        return shared_variants, shared_variants
    is_shared = pc.is_in(variants, pa.array(shared_variants)).to_numpy(
        zero_copy_only=False
    )
    source_rows = np.concatenate(
        [np.repeat(rows, len(flips)) for rows, flips in zip(rows_by_flips, masks)]
    )[is_shared]
    variants = variants[is_shared]
    order = np.lexsort(
        (
            np.bitwise_count((variants ^ fingerprints[source_rows]).view(np.uint64)),
            variants,
        )
    )
    variants = variants[order]
    source_rows = source_rows[order]
    nearest = source_rows[np.searchsorted(variants, variants)]
    is_match = (source_rows != nearest) & (
        np.bitwise_count(
            (fingerprints[source_rows] ^ fingerprints[nearest]).view(np.uint64)
        )
        <= radius
    )
    return source_rows[is_match], nearest[is_match]
