"""Helpers for the Arrow batches that tasks receive: bounded slices, whole groups and repeated words."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1536 * 1024


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``SLICE_BYTES`` of text, which bounds a task's working memory."""
    for batch in batches:
        ends = np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), dtype=np.int64
        )
        cuts = np.flatnonzero(np.diff(ends // SLICE_BYTES, prepend=-1))
        for start, stop in pairwise([*cuts, len(batch)]):
            yield batch.slice(start, stop - start)
        # Workers are reused, and would otherwise carry what one operator freed into the next one's tasks.
        pa.default_memory_pool().release_unused()


def find_group_starts(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """The rows at which a new value of ``keys`` begins."""
    changed = np.arange(len(table)) == 0
    for key in keys:
        values = table[key].to_numpy()
        changed[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(changed)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], rows: int
) -> Iterator[pa.Table]:
    """Batches that are sorted by ``keys`` as tables of about ``rows`` rows, none of which cuts a group in two."""
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        held.append(batch)
        count += len(batch)
        if count >= rows:
            table = pa.Table.from_batches(held)
            if last := int(find_group_starts(table, keys)[-1]):
                yield table.slice(0, last)
                held = table.slice(last).to_batches()
                count = count - last
    if count:
        yield pa.Table.from_batches(held)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of ``values`` between each two neighbouring ``bounds``."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[bounds])


def split_distinct_chunks(
    texts: pa.Array, begins_chunk: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Cut non-null texts before the UTF-8 bytes that ``begins_chunk`` marks, without copying them.

    ``begins_chunk`` gets the bytes of all texts, back to back, and the bounds of each text among them.
    Returns the distinct chunks, the number among those of every chunk in turn, and the bounds of
    each text in that sequence.
    """
    texts = texts.cast(pa.large_string())
    _, offsets, content = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    content = np.frombuffer(content, np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    marks = np.append(begins_chunk(content, offsets), True)
    marks[offsets] = True
    cuts = np.flatnonzero(marks)
    chunks = pa.LargeStringArray.from_buffers(
        len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(content)
    )
    encoded = chunks.dictionary_encode()
    # Strings leave Arrow many times faster by way of NumPy than one by one.
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
    return distinct, encoded.indices.to_numpy(), np.searchsorted(cuts, offsets)
