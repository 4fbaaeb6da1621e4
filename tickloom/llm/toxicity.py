"""Toxicity classification with multiple-instance learning: a document is toxic if any of its sentences is.

The sentence score is ``p = sigmoid(bias + sum of feature weights)``, and the document score is the noisy-or
``1 - prod(1 - p)``. Labels exist only at the document level, so training infers which sentences are
toxic, and the trained model can locate them. Features are lowercased words and their prefixes, which
approximate stems in any language. No word list is used.

The noisy-or is leaky: sentences below the evidence threshold contribute a single term, their maximum
score. Otherwise their small scores would accumulate and any sufficiently long document would be toxic.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64, zeroifnull

from tickloom.functions.columns import exactly
from tickloom.llm.batches import slice_text_batches
from tickloom.llm.corpus import select_id_and_text
from tickloom.operators.ranking import last_per_key
from tickloom.sources.scratch import materialize

log = logging.getLogger(__name__)

# Sentence delimiters, and the lengths of the word prefixes used as stems.
_SENTENCE_END = "[.!?\n。！？]"
_STEM_LENGTHS = range(3, 9)
_SCORES_SCHEMA = "doc_id long, score double, n_sentences long, offending array<struct<start: long, length: long, score: double>>"
_MIN_BIAS = -14.0
# Minimum score for a sentence to contribute its own term to the noisy-or.
_MIN_EVIDENCE = 0.1
# Log-likelihood ratio threshold. A feature independent of the labels exceeds it about 0.1% of the time.
_MIN_SIGNIFICANCE = 5.0


@dataclass(frozen=True)
class Training:
    """Training hyperparameters and sample limits.

    The sample consists of the labelled documents with the lowest id hashes, up to ``max_examples`` rows
    and ``max_bytes`` of untruncated text. Spark counts its features and keeps the ``max_features`` most
    associated with toxic documents. ``penalty`` is the L2 coefficient, applied to half the sum of squared
    weights. ``sentence_weight`` weights each sentence as a separate example with its document's label,
    relative to a document weight of 1. ``steps`` is the number of gradient steps.
    """

    max_examples: int = 20_000
    max_bytes: int = 64 * 1024 * 1024
    max_features: int = 10_000
    penalty: float = 0.03
    sentence_weight: float = 0.01
    steps: int = 300


@dataclass(frozen=True)
class ToxicityModel:
    """Feature weights and bias of the sentence classifier. Stem features end in ``*``."""

    weights: dict[str, float]
    bias: float


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: Training = Training(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train a sentence classifier from document labels (0 or 1) on a sample bounded by ``config``.

    Labels that are null, lack an id or match no document are ignored. Duplicate ids and texts are
    deduplicated and treated as toxic if any of their labels is. Texts with no sentences are not fitted.
    If either class is missing from the sample, the model has no features and scores all texts near 0.
    """
    labels = labels.select(
        exactly(id_col).cast("long"), exactly(label_col).cast("boolean")
    ).toDF("doc_id", "toxic")
    sample, num_examples, num_toxic = _sample_training_texts(
        select_id_and_text(docs, id_col, text_col), labels.dropna(), config
    )
    if not 0 < num_toxic < num_examples:
        return ToxicityModel({}, _MIN_BIAS)
    features = _select_toxic_features(
        sample, num_toxic / num_examples, config.max_features
    )

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            sentences = _Sentences(batch["text"])
            sentence_indices, feature_indices = sentences.occurrences(features)
            offsets = np.searchsorted(sentence_indices, sentences.bounds).astype(
                np.int32
            )
            positions_in_doc = (
                sentence_indices - sentences.bounds[sentences.owner[sentence_indices]]
            )
            list_arrays = [
                pa.ListArray.from_arrays(offsets, values.astype(np.int32))
                for values in (positions_in_doc, feature_indices)
            ]
            yield pa.record_batch(
                [batch["key"], batch["toxic"], np.diff(sentences.bounds), *list_arrays],
                names=["key", "toxic", "sentences", "places", "features"],
            )

    bags = sample.mapInArrow(
        encode_batches,
        "key long, toxic boolean, sentences long, places array<int>, features array<int>",
    )
    weights, bias = _fit_noisy_or(
        bags.where("sentences > 0").toArrow().sort_by("key"), len(features), config
    )
    return ToxicityModel(
        {name: float(weight) for name, weight in zip(features, weights) if weight > 0},
        bias,
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    sentence_threshold: float = 0.5,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Score each row's full text, returning ``doc_id``, ``score``, ``n_sentences`` and ``offending``.

    ``offending`` lists the sentences scoring at least ``sentence_threshold``, each with its zero-based
    ``start`` and ``length`` in code points. Scores depend only on the text, and length alone doesn't raise them.
    Null or blank text has no sentences and scores 0. There is one output row per input row, including duplicates
    and rows with a null id. Other columns are ignored, and empty input returns an empty DataFrame.
    """

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            sentences = _Sentences(batch["text"])
            sentence_scores, doc_scores = sentences.scores(model)
            toxic_indices = np.flatnonzero(sentence_scores >= sentence_threshold)
            spans = pa.StructArray.from_arrays(
                [
                    sentences.start[toxic_indices],
                    sentences.length[toxic_indices],
                    sentence_scores[toxic_indices],
                ],
                names=["start", "length", "score"],
            )
            offending = pa.ListArray.from_arrays(
                np.searchsorted(toxic_indices, sentences.bounds).astype(np.int32), spans
            )
            yield pa.record_batch(
                [batch["doc_id"], doc_scores, np.diff(sentences.bounds), offending],
                names=["doc_id", "score", "n_sentences", "offending"],
            )

    return select_id_and_text(docs, id_col, text_col).mapInArrow(
        score_batches, _SCORES_SCHEMA
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.7,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Keep rows that :func:`score_toxicity` scores below ``threshold``, with all columns. Requires no shuffle."""
    # Use positional column names in the tasks, since Arrow batches don't support every name that Spark does.
    renamed_df = docs.toDF(*(f"column_{index}" for index in range(len(docs.columns))))
    renamed_text_col = renamed_df.columns[docs.columns.index(text_col)]

    def filter_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, renamed_text_col):
            _, doc_scores = _Sentences(batch[renamed_text_col].fill_null("")).scores(
                model
            )
            yield batch.filter(doc_scores < threshold)

    return renamed_df.mapInArrow(filter_batches, renamed_df.schema).toDF(*docs.columns)


class _Sentences:
    """Tokenized non-blank sentences of a batch, each with its document index (``owner``), ``start`` and ``length``."""

    def __init__(self, texts: pa.Array) -> None:
        segments = pc.split_pattern_regex(texts, _SENTENCE_END)
        raw = segments.flatten()
        doc_indices = pc.list_parent_indices(segments).to_numpy()
        trimmed = pc.utf8_trim_whitespace(raw)
        ends = np.cumsum(_char_lengths(raw) + 1) - 1
        doc_starts = (ends - _char_lengths(raw))[segments.offsets.to_numpy()[:-1]]
        start = (
            ends
            - _char_lengths(pc.utf8_ltrim_whitespace(raw))
            - doc_starts[doc_indices]
        )
        length = _char_lengths(trimmed)
        self.owner = doc_indices[length > 0]
        self.start = start[length > 0]
        self.length = length[length > 0]
        self.bounds = np.searchsorted(self.owner, np.arange(len(texts) + 1))

        tokens = pc.utf8_split_whitespace(trimmed.filter(length > 0))
        encoded = tokens.flatten().dictionary_encode()
        self._sentence_of_token = pc.list_parent_indices(tokens).to_numpy()
        self._tokens = encoded.indices.to_numpy()
        self._features = _extract_token_features(encoded.dictionary)

    def occurrences(self, features: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (sentence index, feature index) pairs for ``features`` as two arrays."""
        feature_indices = pc.index_in(
            self._features["feature"], pa.array(features, pa.string())
        )
        token_features = (
            pa.table({"token": self._features["token"], "feature": feature_indices})
            .drop_null()
            .to_pandas()
        )
        has_feature = np.isin(self._tokens, token_features["token"])
        sentence_tokens = pd.DataFrame(
            {
                "sentence": self._sentence_of_token[has_feature],
                "token": self._tokens[has_feature],
            }
        )
        pairs = (
            sentence_tokens.merge(token_features)[["sentence", "feature"]]
            .drop_duplicates()
            .sort_values(["sentence", "feature"])
        )
        return pairs["sentence"].to_numpy(), pairs["feature"].to_numpy()

    def document_counts(self, is_toxic: np.ndarray) -> pa.RecordBatch:
        """Return each feature's document frequency, overall (``texts``) and in toxic documents (``toxic``)."""
        encoded = self._features["feature"].combine_chunks().dictionary_encode()
        token_features = pd.DataFrame(
            {
                "token": self._features["token"].to_numpy(),
                "feature": encoded.indices.to_numpy(),
            }
        )
        doc_tokens = pd.DataFrame(
            {"text": self.owner[self._sentence_of_token], "token": self._tokens}
        ).drop_duplicates()
        doc_indices, feature_indices = (
            doc_tokens.merge(token_features)[["text", "feature"]]
            .drop_duplicates()
            .to_numpy()
            .T
        )
        counts = [
            np.bincount(indices, minlength=len(encoded.dictionary))
            for indices in (feature_indices, feature_indices[is_toxic[doc_indices]])
        ]
        return pa.record_batch(
            [encoded.dictionary, *counts], names=["feature", "texts", "toxic"]
        )

    def scores(self, model: ToxicityModel) -> tuple[np.ndarray, np.ndarray]:
        """Return the toxicity probabilities per sentence and per document."""
        sentence_indices, feature_indices = self.occurrences(list(model.weights))
        weights = np.array(list(model.weights.values()), float)
        hazards = np.logaddexp(
            0,
            model.bias
            + np.bincount(sentence_indices, weights[feature_indices], len(self.owner)),
        )
        probabilities = _hazard_to_probability(hazards)
        leak_hazards = np.zeros(len(self.bounds) - 1)
        is_low_score = probabilities < _MIN_EVIDENCE
        np.maximum.at(leak_hazards, self.owner[is_low_score], hazards[is_low_score])
        return probabilities, _hazard_to_probability(
            leak_hazards
            + np.bincount(
                self.owner[~is_low_score], hazards[~is_low_score], len(leak_hazards)
            )
        )


def _char_lengths(texts: pa.Array) -> np.ndarray:
    return pc.utf8_length(texts).to_numpy().astype(np.int64)


def _hazard_to_probability(hazard: np.ndarray) -> np.ndarray:
    """Convert a hazard ``-log(1 - p)`` to its probability. Hazards are additive under the noisy-or."""
    return -np.expm1(-hazard.astype(float))


def _extract_token_features(tokens: pa.Array) -> pa.Table:
    """Return a (``token``, ``feature``) row for every word and stem in each distinct whitespace-delimited token."""
    word_lists = pc.split_pattern_regex(
        pc.utf8_lower(tokens).cast(pa.string()), r"[^\pL\pM\pN]+"
    )
    words = word_lists.flatten()
    token_indices = pc.list_parent_indices(word_lists).to_numpy()
    word_lengths = _char_lengths(words)
    tables = [
        pa.table(
            {
                "token": token_indices[word_lengths > 0],
                "feature": words.filter(word_lengths > 0),
            }
        )
    ]
    for stem_length in _STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(
                words.filter(word_lengths > stem_length), 0, stem_length
            ),
            "*",
            "",
        )
        tables.append(
            pa.table(
                {"token": token_indices[word_lengths > stem_length], "feature": stems}
            )
        )
    return pa.concat_tables(tables)


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, config: Training
) -> tuple[DataFrame, int, int]:
    """Return the deduplicated training sample, its row count and its toxic row count."""
    hashed_labels = (
        labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .withColumn("draw", xxhash64("doc_id"))
    )
    labelled_docs = docs.join(
        broadcast(hashed_labels.orderBy("draw").limit(config.max_examples)), "doc_id"
    )
    sample = materialize(
        last_per_key(
            labelled_docs.withColumn("key", xxhash64("text")),
            ["key"],
            ["toxic", "draw"],
        )
    )
    sizes = sample.select(
        "draw", "key", "toxic", octet_length("text").cast("long").alias("size")
    )
    sizes = (
        sizes.orderBy("draw", "key").limit(config.max_examples).toArrow().to_pandas()
    )
    sizes = sizes[sizes["size"] <= config.max_bytes]
    selected = sizes[sizes["size"].cumsum() <= config.max_bytes]
    cutoff_hash, cutoff_key = max(
        zip(selected["draw"], selected["key"]), default=(0, 0)
    )
    predicate = f"(draw, key) <= ({cutoff_hash}L, {cutoff_key}L) AND octet_length(text) <= {config.max_bytes}"
    num_partitions = min(
        int(selected["size"].sum()) // (512 * 1024) + 1,
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        sample.where(predicate).repartition(num_partitions),
        len(selected),
        int(selected["toxic"].sum()),
    )


def _select_toxic_features(
    sample: DataFrame, toxic_rate: float, max_features: int
) -> list[str]:
    """Select the features most overrepresented in toxic documents, ranked by log-likelihood ratio."""

    def count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            yield _Sentences(batch["text"]).document_counts(
                batch["toxic"].to_numpy(zero_copy_only=False)
            )

    counts = sample.select("text", "toxic").mapInArrow(
        count_features, "feature string, texts long, toxic long"
    )
    counts = counts.groupBy("feature").agg(
        F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")
    )
    doc_count = col("texts")
    toxic_count = col("toxic")
    clean_count = doc_count - toxic_count
    log_likelihood_ratio = toxic_count * F.log(toxic_count / doc_count / toxic_rate)
    log_likelihood_ratio += zeroifnull(
        clean_count * F.log(clean_count / doc_count / (1 - toxic_rate))
    )
    meets_min_odds_ratio = (
        toxic_count * (1 - toxic_rate) >= 3 * clean_count * toxic_rate
    )
    candidates = counts.where(
        meets_min_odds_ratio & (log_likelihood_ratio >= _MIN_SIGNIFICANCE)
    )
    features = (
        candidates.orderBy(log_likelihood_ratio.desc(), "feature")
        .limit(max_features + 1)
        .toArrow()["feature"]
        .to_pylist()
    )
    if len(features) > max_features:
        log.warning(
            "More than max_features = %d features lean towards toxic texts; the weakest are left out.",
            max_features,
        )
    return features[:max_features]


def _fit_noisy_or(
    bags: pa.Table, num_features: int, config: Training
) -> tuple[np.ndarray, float]:
    """Maximize the noisy-or likelihood with Adam, constraining weights to be non-negative.

    Featureless sentences all have the same score, so only their count is needed. Insults tend to co-occur,
    so a few of them can explain every toxic example, leaving the likelihood insensitive to the rest.
    A small sentence-level loss against the document label lets the model learn those insults too.
    """
    is_toxic = bags["toxic"].to_numpy()
    sentence_counts = bags["sentences"].to_numpy()
    bag_indices = pc.list_parent_indices(bags["features"].combine_chunks()).to_numpy()
    positions_in_doc, feature_indices = (
        pc.list_flatten(bags[name]).to_numpy() for name in ("places", "features")
    )
    _, first_indices, sentence_indices = np.unique(
        (np.cumsum(sentence_counts) - sentence_counts)[bag_indices] + positions_in_doc,
        True,
        True,
    )
    sentence_to_bag = bag_indices[first_indices]
    featureless_counts = sentence_counts - np.bincount(
        sentence_to_bag, minlength=len(bags)
    )

    params = np.append(
        np.zeros(num_features),
        np.log((is_toxic.sum() + 1) / (sentence_counts.sum() + 2)),
    )
    lower_bounds = np.append(np.zeros(num_features), _MIN_BIAS)
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, config.steps + 1):
        weights, bias = params[:-1], params[-1:]
        hazards = np.logaddexp(
            0,
            bias
            + np.bincount(
                sentence_indices, weights[feature_indices], len(sentence_to_bag)
            ),
        )
        bag_hazards = np.bincount(
            sentence_to_bag, hazards, len(bags)
        ) + featureless_counts * np.logaddexp(0, bias)
        bag_grad = np.where(is_toxic, 1 - 1 / _hazard_to_probability(bag_hazards), 1.0)
        probabilities = _hazard_to_probability(hazards)
        logit_grad = bag_grad[
            sentence_to_bag
        ] * probabilities + config.sentence_weight * (
            probabilities - is_toxic[sentence_to_bag]
        )
        weight_grad = (
            np.bincount(feature_indices, logit_grad[sentence_indices], num_features)
            + config.penalty * weights
        )
        gradient = np.append(
            weight_grad,
            logit_grad.sum()
            + bag_grad
            @ featureless_counts
            * _hazard_to_probability(np.logaddexp(0, bias)),
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        learning_rate = 0.5 * (1 - (step - 1) / config.steps) / np.sqrt(1 - 0.9**step)
        params = np.maximum(
            params - learning_rate * first_moment / (np.sqrt(second_moment) + 1e-9),
            lower_bounds,
        )
    return params[:-1], float(params[-1])
