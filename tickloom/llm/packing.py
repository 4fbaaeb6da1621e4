"""Pack tokenized documents into training sequences using minimum bin slack.

Documents are first split into chunks only where they exceed the sequence capacity. The planner works solely
on the histogram of chunk lengths, which has at most ``capacity`` entries. It finds the multiset of remaining
lengths that best fills a sequence, applies that pattern as often as the counts allow, and repeats. Each
chunk's placement is then derived from its rank among chunks of the same length.

Some lengths pack poorly: 600-token chunks leave 424 tokens unused in every 1024-token sequence. In that case
the least-filled sequences are removed, and their chunks are split to fill the largest gaps in the others.

    sequences = assemble_sequences(pack_chunks(tokenize_and_chunk(docs)))
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    crc32,
    expr,
    lit,
    pmod,
    repeat,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.llm.batches import slice_text_batches
from tickloom.llm.corpus import select_id_and_text
from tickloom.llm.simhash import long_array
from tickloom.llm.token_ids import ID_BYTES, TextEncoder, packed_ids, get_tokenizer_path
from tickloom.operators.bloom import apply_bloom_filter
from tickloom.operators.frames import create_local_df
from tickloom.sources.scratch import materialize

MAX_PADDING = 0.005

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_PLACEMENT_COLUMNS = ("sequence_id", "offset")
_MAX_STRIPES = 65_536
_MIN_STRIPE_ROWS = 256


class _GapRange(NamedTuple):
    """A slot of ``gap`` tokens at ``first_offset`` in each of ``gaps`` sequences, starting at ``first_sequence``."""

    first_sequence: int
    gaps: int
    first_offset: int
    gap: int


class _PieceRange(NamedTuple):
    """The chunks of a given length with ranks in ``[first_rank, end_rank)``."""

    length: int
    first_rank: int
    end_rank: int


# Maps a chunk range contiguously onto a gap range. ``lead`` is the first chunk's offset into the concatenated gaps.
_ASSIGNMENT_FIELDS = (*_PieceRange._fields, *_GapRange._fields, "lead")


def tokenize_and_chunk(
    docs: DataFrame,
    capacity: int = 1024,
    tokenizer_path: str | None = None,
    end_id: int = 0,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text in full, append ``end_id`` and split the result into chunks of up to ``capacity`` tokens.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (little-endian unsigned 32-bit).
    ``tokenizer_path`` is a ``tokenizers`` file on the driver and defaults to ``byte_bpe_50k.json`` in
    ``TOKENIZER_DIR``. Null or empty text yields only ``end_id``. Every row is processed, including
    duplicates and rows with a null id. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    with open(
        tokenizer_path or get_tokenizer_path("byte_bpe_50k.json"), encoding="utf-8"
    ) as file:
        tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(file.read())
    schema = to_arrow_schema(StructType.fromDDL(_PIECE_SCHEMA))

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in slice_text_batches(batches):
            encoder = encoder or TextEncoder(tokenizer_broadcast.value)
            chunks = []
            for doc_id, text_ids in zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
            ):
                ids = text_ids + packed_ids([end_id])
                n_tokens = len(ids) // ID_BYTES
                for start in range(0, n_tokens, capacity):
                    chunk = ids[start * ID_BYTES : (start + capacity) * ID_BYTES]
                    chunks.append(
                        (doc_id, start, len(chunk) // ID_BYTES, n_tokens, chunk)
                    )
            yield pa.record_batch(list(zip(*chunks)), schema=schema)

    return select_id_and_text(docs, id_col, text_col).mapInArrow(
        tokenize_batches, _PIECE_SCHEMA
    )


def pack_chunks(
    chunks: DataFrame, capacity: int = 1024, max_padding: float = MAX_PADDING
) -> DataFrame:
    """Assign each chunk a zero-based ``sequence_id`` and an ``offset`` (contiguous from 0 within the sequence).

    ``chunks`` must have ``doc_id``, ``start`` and a ``length`` from 1 to ``capacity``; any other length raises
    ``ValueError``. Chunks and their ``ids`` are split further only as needed to reduce the padding ratio to
    ``max_padding``; a value of 1 disables splitting. Other columns pass through, but existing ``sequence_id`` and
    ``offset`` columns are overwritten. Chunks of equal length are assigned by id and start, so the result is
    independent of partitioning. Empty input returns no rows.
    """
    segments, _ = _assign_placements(chunks, capacity, max_padding)
    chunk = (
        col("piece").withField("start", col("start")).withField("length", col("length"))
    )
    if "ids" in chunks.columns:
        chunk = chunk.withField("ids", _slice_token_ids("piece.ids"))
    return segments.withColumn("piece", chunk).select("piece.*", *_PLACEMENT_COLUMNS)


def pack_with_checksums(
    docs: DataFrame, capacity: int = 1024, max_padding: float = MAX_PADDING
) -> DataFrame:
    """Tokenize and pack documents (``doc_id``, ``text``), returning chunks with ``ids_crc32`` instead of token ids.

    Token ids are not stored or shuffled, except for documents with split chunks, which are tokenized again.
    """
    docs = select_id_and_text(docs, "doc_id", "text")
    join_key = struct(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    ).alias("piece")
    segments, has_splits = _assign_placements(
        tokenize_and_chunk(docs, capacity).select(join_key).select("piece.*"),
        capacity,
        max_padding,
    )
    checksum = col("piece.ids_crc32")
    if has_splits:
        segments = materialize(segments)
        split_docs = apply_bloom_filter(
            docs,
            "doc_id",
            segments.where("length < piece.length").select("piece.doc_id"),
        )
        token_ids = (
            tokenize_and_chunk(split_docs, capacity)
            .select(join_key, "ids")
            .dropDuplicates(["piece"])
        )
        segments = segments.join(token_ids.hint("merge"), "piece", "left")
        checksum = coalesce(crc32(_slice_token_ids("ids")), checksum)
    return segments.select(
        "piece.doc_id",
        "start",
        "length",
        checksum.alias("ids_crc32"),
        "piece.doc_tokens",
        *_PLACEMENT_COLUMNS,
    )


def assemble_sequences(
    packed: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Build one row per sequence with ``sequence_id``, ``n_tokens``, ``ids`` and ``pieces`` (ordered chunk metadata).

    ``ids`` is padded to ``capacity`` unless the token count is a power of two, which suits a shorter-length batch.
    """
    sorted_chunks = sort_array(
        collect_list(struct("offset", "length", "doc_id", "start", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks.alias("parts")
    )
    pad_length = (
        when(bit_count("n_tokens") == 1, 0)
        .otherwise(capacity - col("n_tokens"))
        .cast("int")
    )
    padding = unhex(repeat(lit(packed_ids([pad_id]).hex()), pad_length))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        concat(
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)), padding
        ).alias("ids"),
        transform("parts", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
    )


def plan_sequences(
    counts: Mapping[int, int], capacity: int
) -> list[tuple[Counter, int]]:
    """Return ``(pattern, repeats)`` pairs that cover all chunks in the length histogram ``counts``.

    A pattern gives the number of chunks of each length in one sequence.
    """
    remaining = {
        length: counts[length]
        for length in sorted(counts, reverse=True)
        if counts[length]
    }
    patterns = []
    while remaining:
        pattern = find_best_fit_pattern(remaining, capacity)
        repeats = min(remaining[length] // count for length, count in pattern.items())
        patterns.append((pattern, repeats))
        for length, count in pattern.items():
            remaining[length] -= repeats * count
            if not remaining[length]:
                del remaining[length]
    return patterns


def find_best_fit_pattern(remaining: Mapping[int, int], capacity: int) -> Counter:
    """Return the minimum-slack pattern that includes the longest chunk. ``remaining`` must be sorted longest first.

    Solves subset sum with a bitset: bit ``n`` of ``reachable_sums`` is set if some of the chunks tried so far
    add up to ``n``. Chunks of the same length are tried in groups of doubling size (binary splitting). The
    search stops at the first exact fit, which saves short chunks for later sequences.
    """
    max_length = next(iter(remaining))
    free_capacity = capacity - max_length
    capacity_mask = (2 << free_capacity) - 1
    reachable_sums, history = 1, []
    for length, count in remaining.items():
        if reachable_sums >> free_capacity:
            break
        if length > free_capacity:
            continue
        n_available = min(count - (length == max_length), free_capacity // length)
        group_size = 1
        while n_available:
            group_size = min(group_size, n_available)
            history.append((length, group_size, reachable_sums))
            reachable_sums |= reachable_sums << length * group_size & capacity_mask
            n_available = n_available - group_size
            group_size = 2 * group_size

    pattern = Counter([max_length])
    target = reachable_sums.bit_length() - 1
    for length, group_size, previous_sums in reversed(history):
        if not previous_sums >> target & 1:
            pattern[length] += group_size
            target -= length * group_size
    return pattern


def _assign_placements(
    chunks: DataFrame, capacity: int, max_padding: float
) -> tuple[DataFrame, bool]:
    """Assign chunks to sequences, returning one row per chunk segment and whether any chunk was split.

    Each row holds the source chunk (``piece``) and the segment's ``start``, ``length``, ``sequence_id`` and ``offset``.
    """
    if not 0 <= max_padding <= 1:
        raise ValueError("The padding is a share from 0 to 1.")
    chunks = materialize(chunks.drop(*_PLACEMENT_COLUMNS))
    length = when(col("length").between(1, capacity), col("length"))
    counts = dict(chunks.groupBy(length).count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces don't have a length from 1 to {capacity}."
        )

    patterns = plan_sequences(counts, capacity)
    n_tokens = sum(length * count for length, count in counts.items())
    max_sequences = max(
        -(-n_tokens // capacity), int(n_tokens / max(capacity * (1 - max_padding), 1))
    )
    # The plan has only a few rows per distinct length, regardless of the number of chunks.
    plan = (
        dict(zip(_ASSIGNMENT_FIELDS, row))
        for row in _generate_placements(patterns, capacity, max_sequences)
    )
    placements = create_local_df(
        chunks.sparkSession,
        plan,
        StructType.fromDDL(", ".join(f"{name} long" for name in _ASSIGNMENT_FIELDS)),
    )
    segments = (
        _rank_within_length(chunks, counts, capacity)
        .join(broadcast(placements), "length")
        .withColumn("begin", expr("lead + (rank - first_rank) * length"))
        .where(
            "rank >= first_rank AND rank < end_rank AND begin + length > 0 AND begin < gaps * gap"
        )
        .withColumn("last", expr("least((begin + length - 1) DIV gap, gaps - 1)"))
        .withColumn("n", expr("explode(sequence(greatest(begin, 0) DIV gap, last))"))
        .withColumn("part_begin", expr("greatest(begin, n * gap)"))
        .selectExpr(
            "piece",
            "piece.start + part_begin - begin AS start",
            "least(begin + length, (n + 1) * gap) - part_begin AS length",
            "first_sequence + n AS sequence_id",
            "first_offset + part_begin - n * gap AS offset",
        )
    )
    return segments, sum(repeats for _, repeats in patterns) > max_sequences


def _slice_token_ids(ids_col: str) -> Column:
    return expr(
        f"substring({ids_col}, int(start - piece.start) * {ID_BYTES} + 1, int(length) * {ID_BYTES})"
    )


def _generate_placements(
    patterns: list[tuple[Counter, int]], capacity: int, max_sequences: int
) -> Iterator[tuple[int, ...]]:
    """Yield placements for the ``max_sequences`` fullest sequences, then place the overflow chunks in their gaps."""
    assigned_counts: Counter = Counter()
    sequence_id, free_gaps = 0, []
    for pattern, repeats in sorted(
        patterns, key=lambda entry: -sum(entry[0].elements())
    ):
        repeats, offset = min(repeats, max_sequences - sequence_id), 0
        if not repeats:
            break
        for length, count in sorted(pattern.items(), reverse=True):
            chunk_range = _PieceRange(
                length,
                assigned_counts[length],
                assigned_counts[length] + repeats * count,
            )
            yield *chunk_range, *_GapRange(
                sequence_id, repeats, offset, count * length
            ), 0
            assigned_counts[length], offset = (
                chunk_range.end_rank,
                offset + count * length,
            )
        free_gaps.append(_GapRange(sequence_id, repeats, offset, capacity - offset))
        sequence_id += repeats

    totals: Counter = Counter()
    for pattern, repeats in patterns:
        totals.update({length: repeats * count for length, count in pattern.items()})
    yield from _fill_gaps(
        (
            _PieceRange(length, assigned_counts[length], total)
            for length, total in sorted(totals.items())
        ),
        free_gaps,
    )


def _fill_gaps(
    overflow_ranges: Iterable[_PieceRange], free_gaps: list[_GapRange]
) -> Iterator[tuple[int, ...]]:
    """Place overflow chunks contiguously into ``free_gaps``, consuming the list from the end."""
    gap_offset = 0
    for chunk_range in overflow_ranges:
        n_remaining = chunk_range.length * (
            chunk_range.end_rank - chunk_range.first_rank
        )
        start_offset = gap_offset
        while n_remaining:
            yield *chunk_range, *free_gaps[-1], start_offset
            gap_capacity = free_gaps[-1].gaps * free_gaps[-1].gap
            n_placed = min(n_remaining, gap_capacity - gap_offset)
            n_remaining = n_remaining - n_placed
            gap_offset = gap_offset + n_placed
            if gap_offset == gap_capacity:
                free_gaps.pop()
                gap_offset = 0
                start_offset = start_offset - gap_capacity


def _rank_within_length(
    chunks: DataFrame, counts: Mapping[int, int], capacity: int
) -> DataFrame:
    """Return each chunk as a ``piece`` struct with its ``length`` and zero-based ``rank`` among chunks of that length.

    Frequent lengths are salted into stripes to avoid skew. There are at most ``_MAX_STRIPES`` stripes plus one
    per length, which bounds the size of the broadcast table of stripe offsets.
    """
    stripe_rows = max(-(-sum(counts.values()) // _MAX_STRIPES), _MIN_STRIPE_ROWS)
    stripe_counts = long_array(
        counts.get(length, 0) // stripe_rows + 1 for length in range(capacity + 1)
    )
    stripe = pmod(xxhash64("doc_id", "start"), stripe_counts[col("length").cast("int")])
    salted = chunks.select("length", stripe.alias("stripe"), struct("*").alias("piece"))
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("stripe")
    ) - col("count")
    stripe_offsets = (
        salted.groupBy("length", "stripe")
        .count()
        .select("length", "stripe", rank_offset.alias("before"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "stripe").orderBy("piece.doc_id", "piece.start")
    )
    ranked = salted.withColumn("place", row_number).join(
        broadcast(stripe_offsets), ["length", "stripe"]
    )
    return ranked.selectExpr("piece", "length", "before + place - 1 AS rank")
