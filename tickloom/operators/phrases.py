"""Phrase matching against a lookup table, at a cost independent of the number of phrases."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    arrays_zip,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    posexplode,
    size,
    sort_array,
    split,
    stack,
    struct,
    transform,
    when,
    zip_with,
)

from tickloom.functions.columns import let
from tickloom.operators.skew import LookupTable


def find_phrases(
    texts_df: DataFrame, phrases_df: DataFrame, id_cols: Sequence[str]
) -> DataFrame:
    """Find all case-insensitive matches of each ``phrase`` in each text's ``words`` array, including overlaps.

    Phrases must be unique and consist of one or more lowercase, space-separated words. N-grams of every
    phrase length are joined to ``phrases_df``. Each match has the other columns of its text and phrase,
    its 0-based position (``place``), its ``length`` in words, and its original text (``written``).
    """
    lengths = [
        length
        for (length,) in phrases_df.select(size(split("phrase", " ")))
        .distinct()
        .collect()
    ] or [1]
    other_cols = [name for name in texts_df.columns if name != "words"]
    shifted_words = (
        F.slice("words", i + 1, size("words")).alias(f"word_{i}")
        for i in range(max(lengths))
    )
    exploded_df = texts_df.select(
        *other_cols, posexplode(arrays_zip(*shifted_words)).alias("place", "run")
    )

    def build_ngram(length: int) -> Column:
        words = [col(f"run.word_{i}") for i in range(length)]
        return when(words[-1].isNotNull(), concat_ws(" ", *words))

    stack_args = (
        arg for length in lengths for arg in (lit(length), build_ngram(length))
    )
    ngrams_df = exploded_df.select(
        *other_cols,
        "place",
        stack(lit(len(lengths)), *stack_args).alias("length", "written"),
    )
    ngrams_df = ngrams_df.filter(col("written").isNotNull()).withColumn(
        "phrase", lower("written")
    )
    return LookupTable(phrases_df, ["phrase"]).attach(
        ngrams_df, spread_by=[*id_cols, "place"]
    )


def leftmost_longest(matches: Column) -> Column:
    """Select non-overlapping matches from one text's array of structs with ``place`` and ``length`` fields.

    Scans left to right, keeping the longest match at each position and skipping any that overlap it.
    """

    def with_sort_key(match: Column) -> Column:
        return struct(
            match["place"].alias("place"),
            (-match["length"]).alias("shortness"),
            match.alias("one"),
        )

    def build_state(next_start: Column, keep_flags: Column) -> Column:
        return struct(next_start.alias("free_from"), keep_flags.alias("verdicts"))

    def update_state(acc: Column, match: Column) -> Column:
        # Accumulate the flags in a string, which is much faster to copy than an array.
        no_overlap = match["place"] >= acc["free_from"]
        next_start = when(no_overlap, match["place"] + match["length"]).otherwise(
            acc["free_from"]
        )
        return build_state(
            next_start, concat(acc["verdicts"], when(no_overlap, "y").otherwise("n"))
        )

    def drop_overlaps(sorted_matches: Column) -> Column:
        keep_flags = split(
            aggregate(sorted_matches, build_state(lit(0), lit("")), update_state)[
                "verdicts"
            ],
            "",
        )
        return array_compact(
            zip_with(
                sorted_matches, keep_flags, lambda match, flag: when(flag == "y", match)
            )
        )

    return let(sort_array(transform(matches, with_sort_key))["one"], drop_overlaps)
