"""Lexicon-based sentiment scoring, implemented by joining tokenized text to the lexicon table.

All three scorers take items with a ``text`` column, uniquely keyed by the ``identity`` columns. They
return one row per item: the key columns, a ``sentiment`` from -1 to 1, and diagnostic counts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    explode,
    least,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    signum,
    size,
    split,
    sqrt,
    struct,
    upper,
    when,
    zeroifnull,
)

from tickloom.operators.frames import union_all
from tickloom.operators.phrases import find_phrases, leftmost_longest
from tickloom.operators.skew import LookupTable
from tickloom.plans.news import sentiment_rules as rules
from tickloom.sources.tables import load, load_or_empty, load_texts

Scorer = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]

_TERMS_TYPE = (
    "array<struct<place: double, length: int, valence: double, value: double>>"
)


def entry_text() -> Column:
    """Concatenate the title and summary of a raw or cleaned entry as two sentences."""
    return concat_ws(". ", "title", "summary").alias("text")


def lexicon_scores(
    items: DataFrame, lexicon: DataFrame, identity: Sequence[str]
) -> DataFrame:
    """Score items by the normalized sum of their word valences; ``hits`` counts words with a non-zero valence."""
    hits = count_if(col("valence") != 0).alias("hits")
    return (
        _match_lexicon_words(items, lexicon, identity)
        .groupBy(*identity)
        .agg(hits, _normalize_score(F.sum("valence")))
    )


def modifier_scores(
    items: DataFrame, lexicon: DataFrame, identity: Sequence[str]
) -> DataFrame:
    """Score items by word valence, adjusted for boosters, dampeners and negations.

    A booster or dampener applies to the next word, and a negation to the next three. ``negated`` counts negated words.
    """
    word_window = Window.partitionBy(*identity).orderBy("place")
    boosted_valence = col("valence") + signum("valence") * _boost_at_distance(
        1, word_window
    )
    words = _match_lexicon_words(items, lexicon, identity).withColumns(
        {"pushed": boosted_valence, "is_negated": _is_negated(word_window)}
    )
    word_score = col("pushed") * when(
        col("is_negated"), rules.NEGATION_FACTOR
    ).otherwise(1.0)
    return words.groupBy(*identity).agg(
        _normalize_score(F.sum(word_score)), count_if("is_negated").alias("negated")
    )


def rule_scores(
    items: DataFrame, lexicon: DataFrame, identity: Sequence[str]
) -> DataFrame:
    """Score items using modifiers, idioms, emoji, capitalization, contrast words and exclamation marks.

    ``lexicon`` also includes the phrases, with their ``kind`` as the modifier. An idiom replaces its component words,
    with overlaps resolved by leftmost-longest match. An all-caps word or idiom gets extra weight unless the whole text
    is uppercase. Modifiers apply even inside idioms, but not to emoji. Terms after the first contrast word
    outweigh those before it, and exclamation marks increase the magnitude of the total. ``hits`` counts the terms
    with a non-zero valence.
    """
    text, position = col("text"), col("place")
    exclamation_count = least(regexp_count(text, lit("!")), lit(rules.MAX_EXCLAMATIONS))
    features = union_all(
        _match_lexicon_terms(items, lexicon, identity),
        _match_emoji(items, lexicon, identity),
        items.select(*identity, exclamation_count.alias("exclamations")),
    )
    word_window = Window.partitionBy(*identity).orderBy("place")
    boosted_valence = col("valence") + signum("valence") * (
        col("stress") + _boost_at_distance(1, word_window)
    )
    scored_features = features.withColumn(
        "value",
        boosted_valence
        * when(_is_negated(word_window), rules.NEGATION_FACTOR).otherwise(1.0),
    )
    # Offset by half a position to place each emoji between its neighboring words.
    emoji_term = struct(
        (position - 0.5).alias("place"),
        "length",
        col("emoji").alias("valence"),
        col("emoji"),
    )
    item_features = scored_features.groupBy(*identity).agg(
        collect_list(
            when(col("length") > 0, struct(position, "length", "valence", "value"))
        ).alias("worded"),
        collect_list(when(col("emoji").isNotNull(), emoji_term)).alias("emoji"),
        F.min(when(col("is_contrast"), position)).alias("turn"),
        F.max("exclamations").alias("exclamations"),
    )

    def add_term(total: Column, term: Column) -> Column:
        weight = when(term["place"] < col("turn"), rules.BEFORE_CONTRAST_WEIGHT)
        return total + term["value"] * weight.when(
            term["place"] > col("turn"), rules.AFTER_CONTRAST_WEIGHT
        ).otherwise(1.0)

    def apply_exclamation_boost(total: Column) -> Column:
        sign = when(F.abs(total) > rules.NEUTRAL_TOLERANCE, signum(total)).otherwise(
            0.0
        )
        return total + sign * col("exclamations") * rules.EXCLAMATION_INCREMENT

    all_terms = concat(
        leftmost_longest(col("worded")).cast(_TERMS_TYPE),
        col("emoji").cast(_TERMS_TYPE),
    )
    item_terms = item_features.withColumn(
        "terms", F.filter(all_terms, lambda term: term["valence"] != 0)
    )
    item_totals = item_terms.withColumn(
        "total", aggregate("terms", lit(0.0), add_term, apply_exclamation_boost)
    )
    return item_totals.select(
        *identity,
        size("terms").cast("long").alias("hits"),
        _normalize_score(col("total")),
    )


def get_scorer(name: str) -> Scorer:
    """Return the scoring function for a job's ``scorer`` option."""
    scorers = {
        "lexicon": lexicon_scores,
        "modifiers": modifier_scores,
        "rules": rule_scores,
    }
    if name not in scorers:
        raise ValueError(f"The scorer must be one of {', '.join(scorers)}, not {name}.")
    return scorers[name]


def load_lexicon(spark: SparkSession, data_dir: str, scorer: str) -> DataFrame:
    """Load the lexicon, adding idioms, emoji and contrast words from ``sentiment_phrases`` for the ``rules`` scorer."""
    lexicon = load(spark, data_dir, "sentiment_lexicon")
    if scorer != "rules":
        return lexicon
    phrases = load_or_empty(spark, data_dir, "sentiment_phrases")
    return lexicon.unionByName(
        phrases.withColumnsRenamed({"phrase": "word", "kind": "modifier"})
    )


def _match_lexicon_words(
    items: DataFrame, lexicon: DataFrame, identity: Sequence[str]
) -> DataFrame:
    """Tokenize lowercased text into runs of a-z and return lexicon matches, with the token position in ``place``."""
    tokens = regexp_extract_all(lower("text"), lit("[a-z]+"), 0)
    return _filter_known_words(
        items.select(*identity, posexplode_outer(tokens).alias("place", "word")),
        lexicon,
        identity,
    )


def _match_lexicon_terms(
    items: DataFrame, lexicon: DataFrame, identity: Sequence[str]
) -> DataFrame:
    """Find every occurrence of a lexicon word, contrast word or idiom, with its all-caps increment in ``stress``."""
    term_type = coalesce("modifier", lit(""))
    is_word = ~term_type.isin("idiom", "emoji", "contrast") & ~col("word").contains(" ")
    valences = (
        F.max(when(condition, col("valence")))
        for condition in (term_type == "idiom", is_word)
    )
    phrases = (
        lexicon.filter(is_word | term_type.isin("idiom", "contrast"))
        .groupBy(col("word").alias("phrase"))
        .agg(
            coalesce(*valences).alias("valence"),
            F.max(when(is_word, term_type)).alias("modifier"),
            bool_or(term_type == "contrast").alias("is_contrast"),
        )
    )
    tokens = regexp_extract_all("text", lit("[A-Za-z]+"), 0)
    texts = items.select(
        *identity,
        tokens.alias("words"),
        col("text").rlike("[a-z]").alias("has_small_letters"),
    )
    has_caps_emphasis = col("has_small_letters") & (col("written") == upper("written"))
    matches = find_phrases(texts, phrases, identity).withColumn(
        "stress", has_caps_emphasis.cast("int") * rules.ALL_CAPS_INCREMENT
    )
    return matches.select(
        *identity, "place", "length", "valence", "stress", "modifier", "is_contrast"
    )


def _match_emoji(
    items: DataFrame, lexicon: DataFrame, identity: Sequence[str]
) -> DataFrame:
    """Find every lexicon emoji in the texts, with its valence in ``emoji`` and the next word's position in ``place``."""
    emoji_lexicon = lexicon.filter(col("modifier") == "emoji").select(
        "word", col("valence").alias("emoji")
    )
    non_ascii_items = items.filter(octet_length("text") > length("text"))
    separators = non_ascii_items.select(
        *identity, posexplode(split("text", "[A-Za-z]+")).alias("place", "gap")
    )
    characters = explode(regexp_extract_all("gap", lit(r"\P{ASCII}"), 0)).alias("word")
    return (
        LookupTable(emoji_lexicon, ["word"])
        .attach(separators.select(*identity, "place", characters), identity)
        .drop("word")
    )


def _filter_known_words(
    words: DataFrame, vocabulary: DataFrame, identity: Sequence[str]
) -> DataFrame:
    """Join words to the vocabulary and drop unknown ones, always keeping a text's first word so no item is lost."""
    joined = LookupTable(vocabulary, ["word"]).attach(
        words, spread_by=[*identity, "place"], how="left"
    )
    return joined.filter(col("valence").isNotNull() | (zeroifnull("place") == 0))


def _boost_at_distance(distance: int, word_window: WindowSpec) -> Column:
    """Return the change in valence magnitude from a booster or dampener ``distance`` words earlier."""
    modifier = col("modifier")
    boost = when(modifier == "boost", rules.BOOST_INCREMENT).when(
        modifier == "damp", -rules.BOOST_INCREMENT
    )
    return coalesce(
        F.max(boost).over(word_window.rangeBetween(-distance, -distance)), lit(0.0)
    )


def _is_negated(word_window: WindowSpec) -> Column:
    lookback_window = word_window.rangeBetween(-rules.NEGATION_WINDOW, -1)
    return (col("valence") != 0) & bool_or(col("modifier") == "negate").over(
        lookback_window
    )


def _normalize_score(total: Column) -> Column:
    total = coalesce(total, lit(0.0))
    return F.round(total / sqrt(total * total + rules.NORMALIZATION_ALPHA), 4).alias(
        "sentiment"
    )


def _score_entries(spark: SparkSession, data_dir: str, scorer: str) -> DataFrame:
    entries = load_texts(spark, data_dir, "feed_entries").select(
        "entry_id", entry_text()
    )
    return get_scorer(scorer)(
        entries, load_lexicon(spark, data_dir, scorer), ["entry_id"]
    )


def news_lexicon_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the sentiment of every feed entry using only the lexicon."""
    return _score_entries(spark, data_dir, "lexicon")


def news_modifier_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the sentiment of every feed entry, adjusting for negations, boosters and dampeners."""
    return _score_entries(spark, data_dir, "modifiers")


def news_full_rule_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every feed entry with all rules, including capitalization, exclamations, contrasts, idioms and emoji."""
    return _score_entries(spark, data_dir, "rules")
