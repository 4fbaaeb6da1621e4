"""Tests for token counts against a reference Viterbi search over whole texts."""

import random

import pytest
import sentencepiece

from tests.llm.support import collect_by_id, make_corpus, generate_text
from tests.support import read_rows, records
from tickloom.llm.queries import document_token_counts
from tickloom.llm.token_counts import (
    SPACE_MARK,
    UNKNOWN_PENALTY,
    ReversePieceTrie,
    PrefixTrie,
    UnigramModel,
    count_tokens,
)
from tickloom.llm.token_ids import get_tokenizer_path

SMALL_VOCAB = {
    " ": -2.0,
    "  ": -3.0,
    "a": -2.0,
    "b": -2.0,
    "ab": -4.0,
    " a": -3.5,
    "bab": -5.0,
    "abba": -9.0,
    "éa": -1.0,
}


def viterbi_count(text: str | None, model: UnigramModel) -> int:
    text = " " + text.replace(SPACE_MARK, " ") if text else ""
    unknown_score = min(model.scores.values()) - UNKNOWN_PENALTY
    best = [(0.0, 0)]
    for end in range(1, len(text) + 1):
        candidates = [
            (best[start][0] + model.scores[text[start:end]], best[start][1] + 1)
            for start in range(max(end - 16, 0), end)
            if text[start:end] in model.scores
        ]
        fallback_count = len(text[end - 1].encode()) if model.byte_fallback else 1
        best.append(
            max(
                [
                    *candidates,
                    (best[-1][0] + unknown_score, best[-1][1] + fallback_count),
                ],
                key=lambda x: x[0],
            )
        )
    return best[-1][1]


def test_sample_token_counts_match_reference(spark, sample_dir):
    model = UnigramModel.from_sentencepiece()
    docs = read_rows(sample_dir, "documents")
    actual = collect_by_id(document_token_counts(spark, sample_dir))
    assert {doc_id: row["n_bytes"] for doc_id, row in actual.items()} == {
        doc["doc_id"]: len(doc["text"].encode()) for doc in docs
    }
    assert all(
        actual[doc["doc_id"]]["n_tokens"] == viterbi_count(doc["text"], model)
        for doc in docs
    )
    bpe_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=get_tokenizer_path("piece_bpe_32k.model")
    )
    bpe_token_count = sum(map(len, bpe_tokenizer.encode([doc["text"] for doc in docs])))
    assert sum(row["n_tokens"] for row in actual.values()) == pytest.approx(
        bpe_token_count, rel=0.06
    )


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_ties_and_unknown_characters(spark, byte_fallback):
    rng = random.Random(1)
    model = UnigramModel(SMALL_VOCAB, byte_fallback)
    texts = [
        "".join(rng.choices(f"aaabbb  é😀\n{SPACE_MARK}", k=rng.randrange(25)))
        for _ in range(400)
    ]
    texts += [
        "".join(rng.choices("aaabbbé😀", k=rng.randrange(400, 700))) for _ in range(40)
    ]
    actual = collect_by_id(count_tokens(make_corpus(spark, enumerate(texts)), model))
    assert [actual[n]["n_tokens"] for n in range(len(texts))] == [
        viterbi_count(text, model) for text in texts
    ]


def test_shared_prefix_is_scored_once():
    trie = PrefixTrie([" abab", " abba", " ab", " abab"])
    assert trie.terminal_counts(
        ReversePieceTrie(UnigramModel(SMALL_VOCAB))
    ).tolist() == [2, 4, 2, 2]
    assert len(trie.parents) == 1 + len(" abab") + len("ba")


def test_edge_case_rows(spark):
    model = UnigramModel.from_sentencepiece()
    long_text = generate_text(random.Random(1), 20_000) + "x" * 100_000
    rows = [
        (1, None),
        (2, ""),
        (3, "the  end "),
        (3, "the  end "),
        (4, long_text),
        (None, "the"),
    ]
    assert [
        tuple(row.values())
        for row in records(count_tokens(make_corpus(spark, rows), model), "doc_id")
    ] == [
        (1, 0, 0, 0),
        (2, 0, 0, 0),
        (3, 4, 3, 9),
        (3, 4, 3, 9),
        (4, viterbi_count(long_text, model), 20_000, len(long_text.encode())),
        (None, 1, 1, 3),
    ]
    assert count_tokens(make_corpus(spark, []), model).count() == 0


def test_rejects_pieces_spanning_multiple_words():
    with pytest.raises(ValueError, match="span several words"):
        UnigramModel({"of the": -1.0})
