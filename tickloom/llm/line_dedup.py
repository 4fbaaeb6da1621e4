"""Line-level deduplication across documents, using only built-in Spark functions.

Lines are reduced to 128-bit hashes, which are range-partitioned and sorted by hash, document and
position. A single pass over each sorted run counts its distinct documents and flags its first occurrence.
The result is a compressed keep bitmap per document, so finding duplicates never shuffles the text.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, whitespace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_repeat,
    bit_get,
    broadcast,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    dense_rank,
    expr,
    flatten,
    get,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode,
    row_number,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from tickloom.functions.columns import exactly, let, with_pushdown_barrier
from tickloom.llm.corpus import select_id_and_text, deduplicate_by_id
from tickloom.operators.skew import LookupTable
from tickloom.sources.scratch import materialize

_LINE_HASH_KEYS = ["hash_high", "hash_low"]
_MAX_HOT_LINES = 100_000


@dataclass(frozen=True)
class LineDedupConfig:
    """Settings that determine which lines are dropped.

    A line's dedup key is the line with ASCII whitespace trimmed and A to Z lowercased. A line is dropped
    if its key has at least ``min_chars`` code points and occurs in at least ``min_documents`` documents.
    With ``keep_first``, the first occurrence by document id and position is retained.
    ``run_rows`` affects only the query plan: a line with more occurrences is salted across several sorted runs.
    """

    min_documents: int = 10
    min_chars: int = 1
    keep_first: bool = False
    run_rows: int = 1000


def compute_keep_bitmaps(
    docs: DataFrame,
    config: LineDedupConfig = LineDedupConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_dropped`` and ``keep_bitmap`` for each document with at least one dropped line.

    Line ``i`` is kept if bit ``i % 64`` of word ``i // 64`` is set. The bitmap is a sparse, sorted array of
    ``(word, bits)`` entries that omits words whose lines are all kept.

    Lines are split on ``\\n``; null or empty text is one empty line, and long texts are not truncated. Repeats
    within a document count once toward a line's document frequency. Rows with a null id are dropped, and
    duplicate ids keep the row with the greatest text. Other columns are ignored, and empty input returns no rows.
    """
    return _build_bitmaps(
        select_id_and_text(deduplicate_by_id(docs, id_col, text_col), id_col, text_col),
        config,
    )


def dedup_lines(
    docs: DataFrame,
    config: LineDedupConfig = LineDedupConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove duplicate lines from each document using the bitmaps described in :func:`compute_keep_bitmaps`.

    Returns ``doc_id``, ``n_lines``, ``n_dropped``, ``text`` and ``original`` (the full input row).
    ``text`` holds the remaining lines joined by ``\\n``. It is empty if all lines were dropped, and unchanged,
    even if null, if none were. The bitmaps are broadcast when small enough; otherwise the join shuffles the text.
    """
    docs = deduplicate_by_id(docs, id_col, text_col)
    bitmaps = materialize(
        _build_bitmaps(select_id_and_text(docs, id_col, text_col), config)
    )
    originals = docs.select(
        exactly(id_col).cast("long").alias("doc_id"), struct("*").alias("original")
    )
    text = col("original")[text_col]
    deduplicated_text = array_join(
        apply_keep_bitmap(_lines(text), col("keep_bitmap")), "\n"
    )
    return (
        LookupTable(bitmaps, ["doc_id"])
        .attach(originals, spread_by=["doc_id"], how="left")
        .select(
            "doc_id",
            size(_lines(text)).cast("long").alias("n_lines"),
            zeroifnull("n_dropped").alias("n_dropped"),
            when(col("keep_bitmap").isNull(), text)
            .otherwise(deduplicated_text)
            .alias("text"),
            "original",
        )
    )


def drop_repeated_lines(
    docs: DataFrame,
    config: LineDedupConfig = LineDedupConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    length_col: str | None = None,
) -> DataFrame:
    """Replace each document's text with the output of :func:`dedup_lines`, preserving all input columns.

    If the column ``length_col`` exists, it is updated to the new character count wherever the text changed.
    """
    columns = {name: col("original")[name] for name in docs.columns} | {
        text_col: col("text")
    }
    if length_col in columns:
        length = F.length("text").cast(docs.schema[length_col].dataType)
        columns[length_col] = when(col("n_dropped") > 0, length).otherwise(
            columns[length_col]
        )
    deduplicated = dedup_lines(docs, config, id_col=id_col, text_col=text_col)
    return deduplicated.select(*(value.alias(name) for name, value in columns.items()))


def apply_keep_bitmap(lines: Column, bitmap: Column) -> Column:
    """Filter an array of lines by a keep bitmap, in time linear in the number of lines."""

    def expand_entry(entry: Column, index: Column) -> Column:
        n_omitted = (
            entry["word"] - coalesce(get(bitmap, index - 1)["word"], lit(-1)) - 1
        )
        return array_append(
            array_repeat(lit(-1).cast("long"), n_omitted), entry["bits"]
        )

    def should_keep(words: Column, index: Column) -> Column:
        return coalesce(
            bit_get(get(words, shiftright(index, 6)), index % 64) == 1, lit(True)
        )

    dense_bitmap = flatten(transform(bitmap, expand_entry))
    return let(
        dense_bitmap,
        lambda words: F.filter(lines, lambda _, index: should_keep(words, index)),
    )


def _lines(text: Column) -> Column:
    return split(coalesce(text, lit("")), "\n", -1)


def _build_bitmaps(docs: DataFrame, config: LineDedupConfig) -> DataFrame:
    dropped_lines = _find_lines_to_drop(
        materialize(_extract_line_occurrences(docs, config)), config
    )
    bitmap_words = dropped_lines.groupBy(
        "doc_id", shiftright("position", 6).alias("word")
    ).agg(
        count("*").alias("n_dropped"),
        expr("~bit_or(shiftleft(1L, position % 64))").alias("bits"),
    )
    return bitmap_words.groupBy("doc_id").agg(
        F.sum("n_dropped").alias("n_dropped"),
        sort_array(collect_list(struct("word", "bits"))).alias("keep_bitmap"),
    )


def _extract_line_occurrences(docs: DataFrame, config: LineDedupConfig) -> DataFrame:
    lines = docs.select(
        "doc_id", posexplode(_lines(col("text"))).alias("position", "raw")
    )
    lines = lines.withColumn(
        "line", with_pushdown_barrier(btrim("raw", lit(whitespace)))
    )
    # For ASCII-only lines, lower() is equivalent to translate() and much faster.
    is_ascii = F.length("line") == octet_length("line")
    key = when(is_ascii, lower("line")).otherwise(
        translate("line", ascii_uppercase, ascii_lowercase)
    )
    keyed_lines = lines.filter(F.length("line") >= config.min_chars).withColumn(
        "key", key
    )
    return keyed_lines.selectExpr(
        "xxhash64(key) AS hash_high",
        "xxhash64(1, key) AS hash_low",
        "doc_id",
        "position",
    )


def _find_hot_lines(occurrences: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Return the lines too frequent for one run, with their number of ``runs``, document count and first occurrence.

    Each accounts for over 1 / ``_MAX_HOT_LINES`` of all occurrences, which bounds the size of the broadcast.
    """
    run_rows = max(config.run_rows, occurrences.count() // _MAX_HOT_LINES)
    hot_counts = (
        occurrences.groupBy(*_LINE_HASH_KEYS).count().filter(col("count") > run_rows)
    )
    run_counts = hot_counts.select(
        *_LINE_HASH_KEYS, ceil(col("count") / run_rows).alias("runs")
    )
    by_document = occurrences.join(broadcast(run_counts), _LINE_HASH_KEYS).groupBy(
        *_LINE_HASH_KEYS, "runs", "doc_id"
    )
    return materialize(
        by_document.agg(F.min("position").alias("position"))
        .groupBy(*_LINE_HASH_KEYS, "runs")
        .agg(
            count("*").alias("hot_documents"),
            F.min(struct("doc_id", "position")).alias("hot_first"),
        )
    )


def _find_lines_to_drop(occurrences: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Return the ``doc_id`` and ``position`` of every line to drop."""
    salted = occurrences.join(
        broadcast(_find_hot_lines(occurrences, config)), _LINE_HASH_KEYS, "left"
    )
    salted = salted.withColumn(
        "run", zeroifnull(pmod(xxhash64("doc_id", "position"), "runs"))
    )
    ordered = salted.repartitionByRange(*_LINE_HASH_KEYS, "run").sortWithinPartitions(
        *_LINE_HASH_KEYS, "run", "doc_id", "position"
    )
    doc_window = Window.partitionBy(*_LINE_HASH_KEYS, "run").orderBy("doc_id")
    run_window = doc_window.orderBy("doc_id", "position")
    ranked = ordered.withColumns(
        {
            "place": row_number().over(run_window),
            "document": dense_rank().over(doc_window),
        }
    )
    unbounded_window = run_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_documents = coalesce("hot_documents", F.max("document").over(unbounded_window))
    is_first = coalesce(
        col("hot_first") == struct("doc_id", "position"), col("place") == 1
    )
    should_drop = (n_documents >= config.min_documents) & ~(
        is_first & lit(config.keep_first)
    )
    return (
        ranked.select("doc_id", "position", should_drop.alias("goes"))
        .filter("goes")
        .drop("goes")
    )
