"""Subword pieces: exact round trips, and the same best score however a text is cut."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pytest

from martkit.llm import pieces

TEXTS = ["", " ", "Hello world", "  two  spaces \n\t and ▁ a mark", "naïve 世界 ßtraße 🐐", "abc" * 40, "x" * 100, "a\n\n\nb   "]


@pytest.fixture(scope="module")
def data() -> bytes:
    return Path(pieces.default_model()).read_bytes()


@pytest.fixture(scope="module")
def words(data) -> pieces.Vocabulary:
    return pieces.Vocabulary(data)


def score(words, ids):
    spelled = {i: words.scores[p] for p, i in words.ids.items()}
    return sum(spelled.get(i, words.byte_score) for i in ids)


def test_round_trip(words):
    for text in TEXTS:
        assert words.decode(words.encode(pieces.marked(text))).decode() == text


def test_own_segmentation_scores_as_the_library(words):
    for text in ["Hello world, this is a text about goats.", "Der Ziegenbock frißt Gras", "a  b", "onstreandha thth theer"]:
        text = pieces.marked(text)
        own = words.path(text, 0, words.best(text, 0, len(text), 0)[1], len(text))
        assert score(words, words.encode(text)) == pytest.approx(score(words, own), rel=1e-5)


@pytest.mark.parametrize("size", [1, 3, 7, 20, 50, 1000])
def test_chunks_give_the_best_path(words, size):
    for text in [*TEXTS, "the goats and the sheep of the northern hills " * 5]:
        text = pieces.marked(text)
        starts = range(0, len(text), size)
        if not text:
            continue
        ends = [min(s + size, len(text)) for s in starts]
        states = pieces.boundary_states([pieces.transfer_matrix(words, text, s, e) for s, e in zip(starts, ends)])
        ids = np.concatenate([pieces.chunk_ids(words, text, s, e, a, b)
                              for s, e, a, b in zip(starts, ends, states, states[1:])]).tolist()
        assert words.decode(ids) == words.decode(words.encode(text))
        assert score(words, ids) == pytest.approx(score(words, words.encode(text)))


def test_documents(spark, monkeypatch):
    monkeypatch.setattr(pieces, "CHUNK", 40)
    rows = [(i, t) for i, t in enumerate([*TEXTS, None, "long text without an end " * 30, "あいうえお" * 30])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumnRenamed("other", "ids")
    found = pieces.encode_and_check(docs, pieces.default_model()).collect()
    assert sorted(r.doc_id for r in found) == [i for i, _ in rows]
    assert all(r.restored for r in found)
    assert pieces.encode_and_check(docs.limit(0), pieces.default_model()).count() == 0
