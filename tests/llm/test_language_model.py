"""Word counts of the language model: what tasks exchange, and how texts are cut into blocks."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cartwheel.llm import hmm


@pytest.mark.parametrize("partitions", [1, 7, 40])
def test_word_sums_for_any_number_of_partitions(spark, monkeypatch, partitions):
    """Each block lists a word once, so the rows exchanged never outnumber the words, however many tasks share the work."""
    rng = random.Random(partitions)
    texts = [" ".join(rng.choice(("tea", "the", "of", f"w{rng.randrange(50)}")) for _ in range(rng.randint(0, 60))) for _ in range(80)]
    rows = [(i, i % 3 > 0, x) for i, x in enumerate(texts)]
    listed, stored = [], hmm.stored

    def counted(df):
        out = stored(df)
        if "at" in out.columns:
            listed.append(out.count())
        return out

    monkeypatch.setattr(hmm, "stored", counted)
    found, classes = hmm.word_sums(spark.createDataFrame(rows, "row_key long, learn boolean, text string").repartition(partitions))
    counts = Counter(w for _, learn, x in rows if learn for w in x.split())
    sums = {r["row_key"]: r for r in found.collect()}
    for i, _, x in rows:
        words = x.split()
        if words:
            assert (sums[i]["words"], sums[i]["known"]) == (len(words), sum(counts[w] > 0 for w in words))
            assert sums[i]["logs"] == pytest.approx(sum(math.log10(counts[w] + 1) for w in words))
    per_class = classes.collect()
    assert (sum(r["n"] for r in per_class), sum(r["v"] for r in per_class)) == (sum(counts.values()), len(counts))
    assert listed[0] <= sum(len(x.split()) for x in texts)
    assert partitions > 1 or listed[0] == len({w for x in texts for w in x.split()})


def test_stretches_give_the_counts_of_whole_texts(monkeypatch):
    """The state is carried from stretch to stretch: their length makes no difference."""
    rng = np.random.default_rng(4)
    lengths = [1, 255, 256, 257, 512, 700, 3000, 2]
    classes, texts = rng.integers(0, 50, sum(lengths)).astype(np.uint16), np.concatenate([[0], np.cumsum(lengths)])
    model = hmm.Markov.from_counts(rng.random(hmm.COUNTS) * 9)
    monkeypatch.setattr(hmm, "STRETCH", 256)
    found = hmm.expected_counts(model, classes, texts)
    monkeypatch.setattr(hmm, "STRETCH", 10_000)
    assert found == pytest.approx(hmm.expected_counts(model, classes, texts), rel=1e-3, abs=1e-3)


def test_a_long_text_is_one_sequence():
    """It has one first state, and a move between any two of its words."""
    text = " ".join(f"word{i % 97}" for i in range(5000))
    (classes, bounds), = hmm._class_sequences(pa.array([text]))
    expected = hmm.expected_counts(hmm.Markov.start(), classes, bounds)
    assert expected[: hmm.STATES].sum() == pytest.approx(1, rel=1e-3)
    assert expected[hmm.STATES : hmm.STATES + hmm.STATES**2].sum() == pytest.approx(5000, rel=1e-3)


def test_every_round_learns_from_all_texts(spark):
    """The model is that of Baum-Welch over whole texts from the fixed start, whatever tasks share them."""
    rng = random.Random(3)
    texts = [" ".join(f"{rng.choice('abcd')}{rng.randrange(30)}" for _ in range(rng.choice((3, 40, 900)))) for _ in range(30)]
    found = hmm.train(spark.createDataFrame([(x,) for x in texts], "text string").repartition(5))
    (classes, bounds), = hmm._class_sequences(pa.array(texts))
    model = hmm.Markov.start()
    for _ in range(hmm.ROUNDS):
        model = hmm.Markov.from_counts(hmm.expected_counts(model, classes, bounds))
    for name in ("first", "moves", "classes"):
        assert getattr(found, name) == pytest.approx(getattr(model, name), rel=1e-2, abs=1e-4)
