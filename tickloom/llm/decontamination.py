"""Detect benchmark contamination in documents using only built-in Spark functions.

1. Prefilter: the word shingle at each document position is tested against a Bloom filter of item shingles.
2. Candidate generation: a document is paired with an item if it contains one of the item's anchors. These
   are its rarest shingles, chosen so that the rest cannot reach the similarity threshold (prefix filtering).
   There are no false negatives, and a template shared by many items doesn't pair a document with all of them.
3. Verification: each pair is scored exactly, by the weighted item shingles found anywhere in the document.

The documents are scanned once, regardless of benchmark size. Shingles are generated and filtered within
that scan, and only those that pass the Bloom filter are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    log1p,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tickloom.llm.corpus import select_id_and_text, deduplicate_by_id, exclude_ids
from tickloom.operators.bloom import apply_bloom_filter
from tickloom.operators.frames import create_empty_df
from tickloom.operators.skew import LookupTable, salted_join
from tickloom.sources.scratch import materialize

# Documents have far more shingles than items do, so oversize the Bloom filter to shuffle fewer false positives.
_FILTER_CAPACITY_FACTOR = 2
_POSITION_SENTINEL = 2**62
_MATCH_SCHEMA = "doc_id long, item_id long, similarity double, first_word int"


@dataclass(frozen=True)
class MatchConfig:
    """Similarity threshold and search settings for benchmark matching.

    ``similarity`` is the minimum fraction of an item's shingle weight that a document must contain.
    Each shingle of ``shingle_words`` words is weighted by its count in the item times its inverse
    frequency across items (TF-IDF), so templates shared by many items contribute little.
    ``index_rows`` caps the Bloom filter's capacity in shingles, at three bytes each. Exceeding it
    raises the false positive rate but does not change the results.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    index_rows: int = 10_000_000

    def __post_init__(self) -> None:
        if not 0 < self.similarity <= 1 or min(self.shingle_words, self.index_rows) < 1:
            raise ValueError(
                "The similarity must lie in (0, 1], and shingle_words and index_rows must be positive."
            )


def find_benchmark_matches(
    docs: DataFrame,
    items: DataFrame,
    config: MatchConfig = MatchConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``similarity`` and ``first_word`` for each item found in a document.

    ``items`` must have ``item_id`` and ``text`` columns. Words are lowercased runs of letters and
    digits, so matching ignores case, punctuation and spacing. Every document containing at least
    ``config.similarity`` of an item's shingle weight is found, even if the copy is truncated, edited
    or interrupted. ``first_word`` is the zero-based start of the shortest passage that reaches the
    document's similarity, with ties broken by earliest position.

    An item shorter than a shingle is treated as one shingle. Null and empty texts on either side
    never match, and long texts are not truncated. Items with identical words are deduplicated,
    keeping the smallest ID. Documents with a null ID are dropped, and duplicate IDs keep the greatest
    text. Other columns are ignored. If either input is empty, the result is empty.
    """
    return _find_matches(
        select_id_and_text(deduplicate_by_id(docs, id_col, text_col), id_col, text_col),
        items,
        config,
    )


def flag_contaminated(
    docs: DataFrame,
    items: DataFrame,
    config: MatchConfig = MatchConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``contaminated``, ``n_items`` and the best match (or nulls) for each document.

    See :func:`find_benchmark_matches` for the matching rules.
    """
    docs = select_id_and_text(
        deduplicate_by_id(docs, id_col, text_col), id_col, text_col
    )
    ranked_match = struct(
        (-col("similarity")).alias("rank"), "item_id", "similarity", "first_word"
    )
    match_summary = (
        _find_matches(docs, items, config)
        .groupBy("doc_id")
        .agg(count("*").alias("n"), F.min(ranked_match).alias("best"))
    )
    return docs.join(match_summary, "doc_id", "left").select(
        "doc_id",
        col("n").isNotNull().alias("contaminated"),
        zeroifnull("n").alias("n_items"),
        "best.item_id",
        "best.similarity",
        "best.first_word",
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    config: MatchConfig = MatchConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the documents matched by :func:`find_benchmark_matches`, keeping all columns."""
    docs = deduplicate_by_id(docs, id_col, text_col)
    matches = _find_matches(select_id_and_text(docs, id_col, text_col), items, config)
    return exclude_ids(docs, id_col, matches.select("doc_id").distinct())


def _find_matches(docs: DataFrame, items: DataFrame, config: MatchConfig) -> DataFrame:
    items = materialize(_deduplicate_items(items))
    width = least(lit(config.shingle_words), "length")
    width_stats = (
        items.groupBy(width).agg(count("*"), F.sum(col("length") - width + 1)).collect()
    )
    if not width_stats:
        return create_empty_df(docs.sparkSession, StructType.fromDDL(_MATCH_SCHEMA))
    widths, item_counts, shingle_counts = zip(*width_stats)

    weights = _compute_shingle_weights(items, sum(item_counts), config)
    hits = _find_shingle_hits(
        docs,
        weights,
        widths,
        min(_FILTER_CAPACITY_FACTOR * sum(shingle_counts), config.index_rows),
    )
    doc_shingles = materialize(
        hits.groupBy("doc_id", "shingle").agg(
            sort_array(collect_list("place")).alias("places")
        )
    )
    return _locate_matches(
        _verify_candidates(
            _candidates(doc_shingles, weights, config), doc_shingles, weights, config
        )
    )


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)


def _build_shingles(words: Column, config: MatchConfig) -> Column:
    width = least(lit(config.shingle_words), "length")
    starts = sequence(lit(1), greatest(size(words) - width + 1, lit(1)))
    return transform(
        starts, lambda start: array_join(F.slice(words, start, width), " ")
    )


def _deduplicate_items(items: DataFrame) -> DataFrame:
    return (
        items.groupBy(_tokenize(col("text")).alias("words"))
        .agg(F.min(col("item_id").cast("long")).alias("item_id"))
        .filter(size("words") > 0)
        .withColumns({"item": xxhash64("words"), "length": size("words")})
    )


def _find_shingle_hits(
    docs: DataFrame, item_shingles: DataFrame, widths: Sequence[int], capacity: int
) -> DataFrame:
    """Return every occurrence of an item ``shingle`` in a document, with its word position in ``place``.

    The result may include Bloom filter false positives, which later joins discard.
    """
    ngram = F.slice("words", col("place") + 1, col("width"))
    positions = (
        docs.select("doc_id", _tokenize(col("text")).alias("words"))
        .withColumn("width", explode(lit(sorted(widths))))
        .filter(size("words") >= col("width"))
        .withColumn("place", explode(sequence(lit(0), size("words") - col("width"))))
        .withColumn("key", xxhash64(ngram))
    )
    keys = item_shingles.select(xxhash64(split("shingle", " ")).alias("key"))
    hits = apply_bloom_filter(positions, "key", keys, capacity)
    return hits.select("doc_id", array_join(ngram, " ").alias("shingle"), "place")


def _compute_shingle_weights(
    items: DataFrame, item_count: int, config: MatchConfig
) -> DataFrame:
    """Compute each item's shingle weights, using integers so that sums don't depend on row order."""
    counts = items.select(
        "item",
        "item_id",
        explode(_build_shingles(col("words"), config)).alias("shingle"),
    )
    counts = counts.groupBy("item", "item_id", "shingle").count()
    idf = counts.groupBy("shingle").agg(
        F.round(1000 * log1p(item_count / count("*"))).alias("rarity")
    )
    weights = salted_join(counts, idf, ["shingle"], spread_by=["item"])
    total_expr = "sum(count * bigint(rarity)) OVER (PARTITION BY item) AS total"
    return materialize(
        weights.selectExpr(
            "item",
            "item_id",
            "shingle",
            "count",
            "bigint(rarity) AS rarity",
            total_expr,
        )
    )


def _candidates(
    doc_shingles: DataFrame, weights: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return the (``doc_id``, ``item``) pairs where the document contains one of the item's anchor shingles."""
    rarity_window = Window.partitionBy("item").orderBy("rarity", "shingle")
    cumulative_share = F.sum(col("count") * col("rarity")).over(rarity_window) / col(
        "total"
    )
    anchors = weights.withColumn("share", cumulative_share).filter(
        col("share") >= config.similarity
    )
    anchor_lookup = LookupTable(
        anchors.groupBy("shingle").agg(collect_list("item").alias("items")), ["shingle"]
    )
    pairs = anchor_lookup.attach(doc_shingles, spread_by=["doc_id"]).select(
        "doc_id", explode("items").alias("item")
    )
    return pairs.distinct()


def _verify_candidates(
    pairs: DataFrame, doc_shingles: DataFrame, weights: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return the shared shingles of the pairs that meet the ``similarity`` threshold.

    ``used`` is the number of occurrences in ``places`` that count toward the score.
    """
    shingles = collect_list(struct("shingle", "count", "rarity")).alias("shingles")
    return (
        LookupTable(weights.groupBy("item", "item_id", "total").agg(shingles), ["item"])
        .attach(pairs, spread_by=["doc_id"])
        .select("doc_id", "item", "item_id", "total", inline("shingles"))
        .join(doc_shingles.hint("merge"), ["doc_id", "shingle"])
        .withColumn("used", least(size("places"), "count").cast("int"))
        .withColumn(
            "similarity",
            expr("sum(used * rarity) OVER (PARTITION BY doc_id, item) / total"),
        )
        .filter(col("similarity") >= config.similarity)
    )


def _locate_matches(shared_shingles: DataFrame) -> DataFrame:
    """Return one row per pair, with the ``first_word`` of the shortest passage containing each shingle ``used`` times.

    A passage that starts after occurrence ``i`` of a shingle must extend to occurrence ``i + used``.
    """
    pair_window = Window.partitionBy("doc_id", "item")
    preceding_window = pair_window.orderBy("place").rowsBetween(
        Window.unboundedPreceding, -1
    )
    successor = coalesce(
        get("places", col("number") + col("used")), lit(_POSITION_SENTINEL)
    )
    match_cols = ["doc_id", "item", "item_id", "similarity"]
    return (
        shared_shingles.withColumn(
            "least_end", F.max(get("places", col("used") - 1)).over(pair_window)
        )
        .select("*", posexplode("places").alias("number", "place"))
        .select(*match_cols, "least_end", "place", successor.alias("successor"))
        .withColumn(
            "span",
            greatest("least_end", F.max("successor").over(preceding_window))
            - col("place"),
        )
        .groupBy(*match_cols)
        .agg(F.min(struct("span", "place"))["place"].alias("first_word"))
        .drop("item")
    )
