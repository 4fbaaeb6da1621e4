"""Tag news with assets using an ordered table of regex rules: ``rule_id``, ``crypto`` and ``pattern``.

Evaluating thousands of patterns against every text would be a cross join. Instead, each branch of a pattern is
indexed by a required *fragment* that few other patterns share: a whole literal, or a 12-character n-gram of a longer
one. Each text looks up its own fragments and evaluates only the patterns indexed under them, so adding unrelated
rules does not grow its candidate set. A pattern without a literal, like ``[0-9]+``, is evaluated against
every text.

Patterns use Java regex syntax. They are matched anywhere in the lowercased text, ignoring ASCII case, and
word characters are Unicode letters, digits and the underscore.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.errors import SparkRuntimeException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    array_size,
    array_union,
    asc_nulls_first,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    flatten,
    forall,
    least,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_like,
    sequence,
    struct,
    zeroifnull,
)

from tickloom.functions import regex_literals
from tickloom.functions.columns import with_pushdown_barrier
from tickloom.functions.text import GENERAL_TAG
from tickloom.operators.bloom import apply_bloom_filter
from tickloom.operators.ranking import first_per_key
from tickloom.operators.skew import LookupTable
from tickloom.sources.scratch import materialize

# This is the only helper module used in tasks. Pickle it by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(regex_literals)

_NGRAM_LENGTH = 12
# Among fragments shared by at most this many branches, prefer the longest, since it is more selective.
_FEW_BRANCHES = 4
# Tokenize into words and split long ones into overlapping chunks, because substring cost is linear in the offset.
_CHUNK_STRIDE = 64
_CHUNK_PATTERN = rf"(?=([^\p{{Punct}}\s]{{1,{_CHUNK_STRIDE + _NGRAM_LENGTH - 1}}}))[^\p{{Punct}}\s]{{1,{_CHUNK_STRIDE}}}"
_REGEX_FLAGS = "(?iU-u)"


class PatternIndex:
    """Reusable inverted index of regex rules, validated and built once. Raises ValueError for an invalid rule."""

    def __init__(self, rules: DataFrame) -> None:
        rules = rules.select(col("rule_id").cast("long"), "crypto", "pattern")
        _validate_rules(rules)
        fragment_index = materialize(
            _filed(materialize(_extract_branch_literals(rules)))
        )
        self._counts_by_length = dict(
            fragment_index.groupBy(F.length("fragment")).count().collect()
        )
        self._filed = LookupTable(fragment_index, ["fragment"])

    def match(
        self, items: DataFrame, text: Column, identity: Sequence[str]
    ) -> DataFrame:
        """Match ``text`` against the rules and add the results to items uniquely keyed by ``identity``.

        ``rule_id`` and ``crypto`` come from the first rule that matches anywhere, and ``mention`` is its leftmost
        match. If none matches, ``crypto`` is ``ALL``. ``assets_matched`` counts distinct assets across matching rules.
        """
        texts, text = items.withColumn("_text", lower(text)), col("_text")
        candidates = self._candidates(texts, identity)
        candidate_rules = array_distinct(
            F.filter("_filed", lambda entry: _contains_all(text, entry["literals"]))[
                "rule"
            ]
        )
        matching_rules = F.filter(
            candidate_rules, lambda rule: regexp_like(text, rule["pattern"])
        )
        first_rule = array_min("_rules")
        match_cols = {
            "rule_id": first_rule["rule_id"],
            "crypto": coalesce(first_rule["crypto"], lit(GENERAL_TAG)),
            "mention": call_function(
                "regexp_extract", text, first_rule["pattern"], lit(0)
            ),
            "assets_matched": zeroifnull(
                array_size(array_distinct("_rules.crypto"))
            ).cast("long"),
        }
        matched = texts.join(candidates, list(identity), "left").withColumn(
            "_rules", with_pushdown_barrier(matching_rules)
        )
        return matched.withColumns(match_cols).drop("_text", "_filed", "_rules")

    def tag(self, items: DataFrame, identity: Sequence[str]) -> DataFrame:
        """Tag cleaned feed items by matching the rules against their title and summary."""
        return self.match(items, concat("title", lit(" "), "summary"), identity)

    def _candidates(self, texts: DataFrame, identity: Sequence[str]) -> DataFrame:
        """Collect the candidate index entries into ``_filed`` for each text that contains an indexed fragment."""
        chunks = array_union(
            regexp_extract_all("_text", lit(_CHUNK_PATTERN), 1), lit([""])
        )
        chunk_length = F.length("_piece")
        fragments = (
            texts.select(*identity, explode(chunks).alias("_piece"))
            .withColumn("_length", explode(lit(sorted(self._counts_by_length) or [0])))
            .filter(col("_length").between(least(chunk_length, lit(1)), chunk_length))
        )
        fragments = _explode_ngrams(fragments, "_piece", col("_length")).select(
            *identity, "fragment"
        )
        if not self._filed.small:
            # Very few of a text's fragments are in the index, so pre-filter to avoid shuffling the rest.
            fragments = apply_bloom_filter(
                fragments,
                "fragment",
                self._filed.table,
                sum(self._counts_by_length.values()),
            )
        index_hits = self._filed.attach(fragments, spread_by=identity)
        return index_hits.groupBy(*identity).agg(
            flatten(collect_set("_filed")).alias("_filed")
        )


def _filed(branches: DataFrame) -> DataFrame:
    """Index each branch by its rarest ``fragment``, returning one row per fragment with its branches in ``_filed``."""
    literals = branches.withColumn("literal", explode("literals"))
    fragments = _explode_ngrams(
        literals, "literal", least(F.length("literal"), lit(_NGRAM_LENGTH))
    )
    common_fragments = (
        fragments.groupBy("fragment").count().filter(col("count") > _FEW_BRANCHES)
    )
    order = [asc_nulls_first("count"), F.length("fragment").desc(), "fragment"]
    rarest_fragments = first_per_key(
        fragments.join(common_fragments, "fragment", "left"), branches.columns, order
    )
    entry = struct("literals", struct("rule_id", "crypto", "pattern").alias("rule"))
    return rarest_fragments.groupBy("fragment").agg(collect_list(entry).alias("_filed"))


def _explode_ngrams(df: DataFrame, text_col: str, length: Column) -> DataFrame:
    """Explode text into overlapping n-grams, one ``fragment`` per row. Texts need at least ``length`` characters."""
    with_offsets = df.withColumn(
        "_start", explode(sequence(lit(1), F.length(text_col) - length + 1))
    )
    return with_offsets.withColumn(
        "fragment", col(text_col).substr(col("_start"), length)
    ).drop("_start")


def _contains_all(text: Column, literals: Column) -> Column:
    return forall(literals, lambda literal: text.contains(literal))


def _validate_rules(rules: DataFrame) -> None:
    is_valid_regex = regexp_count(lit(""), col("pattern")) >= 0
    is_complete = (
        col("rule_id").isNotNull() & col("crypto").isNotNull() & is_valid_regex
    )
    try:
        incomplete_count = rules.filter(~is_complete.eqNullSafe(True)).count()
    except SparkRuntimeException as error:
        if error.getCondition() != "INVALID_PARAMETER_VALUE.PATTERN":
            raise
        pattern = error.getMessageParameters()["value"]
        raise ValueError(
            f"The tag pattern {pattern} is not a valid regular expression."
        ) from None
    if incomplete_count:
        raise ValueError(
            f"{incomplete_count} tag patterns lack their rule_id, crypto or pattern."
        )


def _extract_branch_literals(rules: DataFrame) -> DataFrame:
    """Return one row per regex branch, with its required ``literals`` and the pattern rewritten for execution."""
    flags = _REGEX_FLAGS
    extract_literals = regex_literals.required_together
    expand_boundaries = regex_literals.with_plain_boundaries

    def parse_patterns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            patterns, string_type = batch["pattern"].to_pylist(), batch["pattern"].type
            rewritten_patterns = pa.array(
                [flags + expand_boundaries(pattern) for pattern in patterns],
                string_type,
            )
            branches = pa.array(
                [extract_literals(pattern) for pattern in patterns],
                pa.list_(pa.list_(string_type)),
            )
            yield batch.set_column(2, "pattern", rewritten_patterns).append_column(
                "branches", branches
            )

    parsed = rules.mapInArrow(
        parse_patterns,
        "rule_id long, crypto string, pattern string, branches array<array<string>>",
    )
    return parsed.select(
        "rule_id", "crypto", "pattern", explode("branches").alias("literals")
    )
