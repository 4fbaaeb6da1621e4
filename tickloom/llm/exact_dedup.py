"""Exact deduplication by 128-bit content hash with byte-for-byte verification, using only built-in functions.

Documents are grouped using only their hashes and ids. Those that share a hash are then re-read to check
for collisions, and map-side deduplication limits each task to one copy of each text. A text with
millions of duplicates therefore shuffles no more data than one that appears once per task.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    lit,
    md5,
    replace,
    struct,
    unhex,
    zeroifnull,
)

from tickloom.llm.corpus import select_id_and_text, deduplicate_by_id, exclude_ids
from tickloom.operators.bloom import apply_bloom_filter
from tickloom.operators.skew import LookupTable, salted_join
from tickloom.sources.scratch import materialize

TextTransform = Callable[[Column], Column]

_ASCII_WHITESPACE = " \t\n\v\f\r"


def without_spaces(text: Column) -> Column:
    """Remove ASCII whitespace so that texts differing only in spacing count as duplicates."""
    return reduce(lambda acc, char: replace(acc, lit(char)), _ASCII_WHITESPACE, text)


@dataclass(frozen=True)
class ExactDedupConfig:
    """Configuration for matching duplicates and choosing which one to keep.

    Texts are duplicates if ``normalize`` maps them to the same bytes. The one with the highest ``merit``, an integer
    score computed from the original text, is kept; ties go to the smallest id. ``content_hash`` only
    selects which texts are compared, so a weak hash slows the job but never changes the result.
    """

    normalize: TextTransform = lambda text: text
    merit: TextTransform = lambda text: lit(0)
    content_hash: TextTransform = lambda content: unhex(md5(content))


def find_exact_duplicates(
    docs: DataFrame,
    config: ExactDedupConfig = ExactDedupConfig(),
    extra_cols: Mapping[str, TextTransform] | None = None,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``keep_id`` (the id retained for its group), ``group_size`` and ``kept`` for each document.

    ``extra_cols`` adds columns derived from the normalized text, such as the normalized text itself.
    Texts are compared in full, and null text is treated as empty. Rows with a null id are dropped, and duplicate
    ids keep their greatest text. Other columns are ignored, and empty input produces an empty result.
    """
    return _flag_duplicates(
        select_id_and_text(deduplicate_by_id(docs, id_col, text_col), id_col, text_col),
        config,
        extra_cols or {},
    )


def drop_exact_duplicates(
    docs: DataFrame,
    config: ExactDedupConfig = ExactDedupConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows kept by :func:`find_exact_duplicates`, preserving all columns and the original text."""
    docs = deduplicate_by_id(docs, id_col, text_col)
    return exclude_ids(
        docs,
        id_col,
        _flag_duplicates(select_id_and_text(docs, id_col, text_col), config, {}).filter(
            "NOT kept"
        ),
    )


def _flag_duplicates(
    texts: DataFrame, config: ExactDedupConfig, extra_cols: Mapping[str, TextTransform]
) -> DataFrame:
    content = col("content").cast("string")
    derived_cols = {
        f"described_{i}": transform(content)
        for i, transform in enumerate(extra_cols.values())
    }
    hashed = materialize(
        _normalize_and_hash(texts, config).withColumns(derived_cols).drop("content")
    )
    dup_groups = LookupTable(
        materialize(
            _aggregate_duplicate_groups(hashed, ["hash"]).filter("group_size > 1")
        ),
        ["hash"],
    )
    grouped = materialize(
        dup_groups.attach(hashed, spread_by=["doc_id"], how="left").drop(
            "hash", "merit"
        )
    )

    candidates = _normalize_and_hash(
        apply_bloom_filter(texts, "doc_id", grouped.filter("group_size > 1")), config
    )
    content_counts = (
        candidates.select("hash", "content").distinct().groupBy("hash").count()
    )
    collisions = materialize(content_counts.filter("count > 1").select("hash"))
    if not collisions.isEmpty():
        colliding = LookupTable(collisions, ["hash"]).attach(
            candidates, spread_by=["doc_id"], how="left_semi"
        )
        grouped = _resolve_hash_collisions(grouped, materialize(colliding))

    keep_id = coalesce("keep_id", "doc_id")
    return grouped.select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (keep_id == col("doc_id")).alias("kept"),
        *(
            col(temp_name).alias(name)
            for temp_name, name in zip(derived_cols, extra_cols)
        ),
    )


def _normalize_and_hash(texts: DataFrame, config: ExactDedupConfig) -> DataFrame:
    text = col("text")
    score = zeroifnull(config.merit(text).cast("long"))
    normalized = texts.select(
        "doc_id",
        score.alias("merit"),
        config.normalize(text).cast("binary").alias("content"),
    )
    return normalized.withColumn("hash", config.content_hash(col("content")))


def _aggregate_duplicate_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    best_doc = F.min(struct(bitwise_not("merit"), "doc_id"))
    return df.groupBy(*keys).agg(
        best_doc["doc_id"].alias("keep_id"), count("*").alias("group_size")
    )


def _resolve_hash_collisions(grouped: DataFrame, colliding: DataFrame) -> DataFrame:
    """Regroup documents affected by a hash collision by their actual content."""
    keys = ["hash", "content"]
    content_groups = salted_join(
        colliding,
        _aggregate_duplicate_groups(colliding, keys),
        keys,
        spread_by=["doc_id"],
    )
    content_groups = content_groups.selectExpr(
        "doc_id", "keep_id AS true_id", "group_size AS true_size"
    )
    corrected = {
        "keep_id": coalesce("true_id", "keep_id"),
        "group_size": coalesce("true_size", "group_size"),
    }
    return grouped.join(content_groups, "doc_id", "left").withColumns(corrected)
