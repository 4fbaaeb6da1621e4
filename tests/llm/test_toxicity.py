"""Tests for the toxicity classifier, using held-out accuracy and a corpus with known toxic sentences."""

import math
import random
import re
import zlib

import pytest

from tests.llm.support import collect_by_id, make_corpus, generate_text, table
from tests.support import read_rows, records
from tickloom.llm.queries import build_toxicity_model, toxicity_report
from tickloom.llm.toxicity import (
    ToxicityModel,
    Training,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)

LABELS_SCHEMA = "doc_id long, toxic int"
# Insults made up for these tests.
INSULTS = ["vexwit", "Vexwits", "quorzhead", "JUXY"]
TOXIC_WORDS = ["vexwit", "quorzhead", "juxy", "zwoxling", "blixq", "fuzzwax"]
MODEL = ToxicityModel({"juxy": 8.0, "vexw*": 5.0}, -5.0)


@pytest.fixture(scope="module")
def insulting() -> list[tuple[str, str | None]]:
    """Return (text, toxic sentence or None) pairs, where every fourth text contains one toxic sentence."""
    rng, examples = random.Random(1), []
    for doc_id in range(600):
        sentences = [
            generate_text(rng, rng.randint(3, 12)) for _ in range(rng.randint(1, 25))
        ]
        toxic_index = rng.randrange(len(sentences))
        if doc_id % 4 == 0:
            sentences[
                toxic_index
            ] += f" ({rng.choice(INSULTS)}), {generate_text(rng, 2)}"
        text = "".join(
            sentence + rng.choice([". ", "!\n", "?! "]) for sentence in sentences
        )
        examples.append((text, sentences[toxic_index] if doc_id % 4 == 0 else None))
    return examples


def test_held_out_recall_and_false_positive_rate(spark, sample_dir):
    report = collect_by_id(toxicity_report(spark, sample_dir))
    assert len(report) == len(read_rows(sample_dir, "documents"))
    for doc_id, row in report.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
    labels = [
        label
        for label in read_rows(sample_dir, "labels")
        if report[label["doc_id"]]["held_out"]
    ]
    toxic_preds, clean_preds = (
        [
            report[label["doc_id"]]["predicted"]
            for label in labels
            if label["toxic"] == y
        ]
        for y in (1, 0)
    )
    assert sum(toxic_preds) >= 0.7 * len(toxic_preds) and sum(
        clean_preds
    ) <= 0.02 * len(clean_preds)


def test_learns_toxic_sentences_from_document_labels(spark, insulting):
    docs = make_corpus(spark, ((n, text) for n, (text, _) in enumerate(insulting)))
    labels = [
        (n, int(toxic_sentence is not None))
        for n, (_, toxic_sentence) in enumerate(insulting[:400])
    ]
    model = train_toxicity(
        docs,
        table(
            spark,
            LABELS_SCHEMA,
            [*labels, *labels[:9], (0, 0), (None, 1), (1, None), (9999, 1)],
        ),
    )
    scored = collect_by_id(score_toxicity(docs, model))
    for doc_id, (text, toxic_sentence) in enumerate(insulting):
        flagged_sentences = [
            text[span["start"] :][: span["length"]]
            for span in scored[doc_id]["offending"]
        ]
        assert flagged_sentences == ([toxic_sentence] if toxic_sentence else [])
        assert (scored[doc_id]["score"] >= 0.7) == bool(toxic_sentence)


def test_learns_toxic_words_that_always_cooccur_with_others(spark):
    rng, texts = random.Random(2), []
    for doc_id in range(800):
        sentences = [generate_text(rng, 6) for _ in range(8)]
        if doc_id % 4 == 0:
            sentences += [
                f"{generate_text(rng, 3)} {insult}"
                for insult in rng.sample(TOXIC_WORDS, 3)
            ]
        texts.append(". ".join(sentences))
    labels = table(
        spark,
        LABELS_SCHEMA,
        ((doc_id, int(doc_id % 4 == 0)) for doc_id in range(len(texts))),
    )
    model = train_toxicity(make_corpus(spark, enumerate(texts)), labels)
    scored_words = records(
        score_toxicity(make_corpus(spark, enumerate(TOXIC_WORDS)), model), "doc_id"
    )
    assert [(row["score"] >= 0.7, len(row["offending"])) for row in scored_words] == [
        (True, 1)
    ] * len(TOXIC_WORDS)


def test_model_is_independent_of_held_out_labels_and_partitioning(spark, insulting):
    docs = make_corpus(spark, ((n, text) for n, (text, _) in enumerate(insulting)))
    labels = [
        (n, int(toxic_sentence is not None))
        for n, (_, toxic_sentence) in enumerate(insulting)
    ]
    flipped = [
        (n, label ^ (zlib.crc32(str(n).encode()) % 3 == 1)) for n, label in labels
    ]
    model = build_toxicity_model(docs, table(spark, LABELS_SCHEMA, labels))
    assert model.weights and model == build_toxicity_model(
        docs.repartition(5), table(spark, LABELS_SCHEMA, flipped)
    )


@pytest.mark.parametrize("training", [Training(max_examples=1), Training(max_bytes=1)])
def test_training_sample_respects_size_limits(spark, insulting, training):
    docs = make_corpus(spark, ((n, text) for n, (text, _) in enumerate(insulting)))
    labels = table(
        spark,
        LABELS_SCHEMA,
        (
            (n, int(toxic_sentence is not None))
            for n, (_, toxic_sentence) in enumerate(insulting)
        ),
    )
    assert train_toxicity(docs, labels, training).weights == {}


def test_document_score_is_noisy_or_over_full_text(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " ... "),
        (4, "Vexwit vexwit. A vexwad"),
        (4, "Vexwit vexwit. A vexwad"),
    ]
    docs = make_corpus(spark, [*rows, (5, "é " * 500_000 + "juxy"), (None, "fine")])
    scored = records(score_toxicity(docs, MODEL), "doc_id")
    expected_probs = [1 / (1 + math.exp(-logit)) for logit in (3, -5)]
    assert [row["score"] for row in scored] == pytest.approx(
        [0, 0, 0, 0.75, 0.75, *expected_probs]
    )
    assert [row["n_sentences"] for row in scored] == [0, 0, 0, 2, 2, 1, 1]
    clean_docs = drop_toxic(docs, MODEL)
    assert (clean_docs.columns, set(collect_by_id(clean_docs))) == (
        docs.columns,
        {1, 2, 3, None},
    )


def test_scores_match_reference(spark, insulting):
    model = ToxicityModel(
        {"juxy": 6.0, "vexw*": 3.5, "vexwits": 1.0, "ba": 2.0, "de": 1.0}, -5.0
    )

    def reference_score(text: str) -> float:
        probs = []
        for sentence in filter(str.strip, re.split("[.!?\n]", text)):
            words = re.findall(r"\w+", sentence.lower())
            features = {
                *words,
                *(
                    f"{word[:length]}*"
                    for word in words
                    for length in range(3, 9)
                    if len(word) > length
                ),
            }
            probs.append(
                1
                / (
                    1
                    + math.exp(
                        -model.bias
                        - sum(model.weights.get(feature, 0) for feature in features)
                    )
                )
            )
        leak_prob = max((prob for prob in probs if prob < 0.1), default=0)
        return 1 - (1 - leak_prob) * math.prod(
            1 - prob for prob in probs if prob >= 0.1
        )

    texts = [text for text, _ in insulting]
    scored = records(
        score_toxicity(make_corpus(spark, enumerate(texts)), model), "doc_id"
    )
    assert [row["score"] for row in scored] == pytest.approx(
        list(map(reference_score, texts))
    )


def test_length_alone_does_not_make_text_toxic(spark):
    filler = "The table is here. " * 50_000
    docs = make_corpus(spark, [(1, filler * 2), (2, f"{filler}Juxy! {filler}")])
    clean_row, toxic_row = records(score_toxicity(docs, MODEL), "doc_id")
    assert clean_row["score"] < 0.01 and toxic_row["score"] > 0.9
    assert [span["start"] for span in toxic_row["offending"]] == [len(filler)]


def test_empty_tables_and_uninformative_labels(spark):
    docs = make_corpus(spark, [(1, None), (2, "."), (3, "one"), (4, "two")])
    labels = [(1, 1), (2, 0), (3, 1), (4, 0)]
    for train_labels in ([], labels[:2], labels):
        model = train_toxicity(docs, table(spark, LABELS_SCHEMA, train_labels))
        assert model.weights == {} and drop_toxic(docs, model).count() == 4
    assert (
        score_toxicity(
            docs.limit(0),
            train_toxicity(docs.limit(0), table(spark, LABELS_SCHEMA, labels)),
        ).count()
        == 0
    )
