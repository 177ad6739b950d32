"""MinHash groups against plain Python sets, on small made-up texts with odd rows."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np

from cartwheel.llm import minhash


def _text(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("aeiourstln") for _ in range(rng.randint(2, 8))) for _ in range(words))


def _grams(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))) if words else frozenset()


def _wanted(rows: list[tuple]) -> Counter:
    sets, group = [_grams(r[1]) for r in rows], list(range(len(rows)))
    for i in range(len(rows)):
        for k in range(i):
            if sets[i] and sets[k] and 100 * len(sets[i] & sets[k]) >= 80 * len(sets[i] | sets[k]):
                group = [group[k] if g == group[i] else g for g in group]
    least = defaultdict(lambda: None)
    for g, r in zip(group, rows):
        if r[0] is not None:
            least[g] = r[0] if least[g] is None else min(least[g], r[0])
    return Counter((r[0], len(s), least[g], r[0] == least[g]) for r, s, g in zip(rows, sets, group))


def test_groups_equal_brute_force(spark):
    rng = random.Random(14)
    texts = [_text(rng, n) for n in (2, 3, 4, 60, 200, 9000)]
    for base in texts[3:5]:
        # Chains of changes: ends of a chain are linked only through its middle.
        for _ in range(8):
            words = base.split()
            for _ in range(6):
                for _ in range(rng.randint(1, 3)):
                    words[rng.randrange(len(words))] = "changed"
                texts.append(" ".join(words))
    texts += [texts[3], texts[3].upper(), "", None, " \n\t", "Größe  ß é"]
    rows = [(i, x, 1) for i, x in enumerate(texts)]
    rows += [rows[3], (None, texts[3], None), (None, _text(rng, 30), 2), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component long").repartition(3)
    found = minhash.near_duplicates(docs)
    assert found.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert Counter(map(tuple, found.collect())) == _wanted(rows)


def test_no_rows(spark):
    assert minhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_closest_pairs_join_groups_and_nothing_is_left_out(spark):
    """A band that holds two groups and a single set: one pair joins the groups, and every pair stays possible."""
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 100, dtype=np.uint64)
    sets = [np.unique(np.concatenate([base[3:], rng.integers(0, 2**63, 3, dtype=np.uint64)])) for _ in range(5)]
    least = [minhash.minima(s, np.array([0, len(s)])) for s in sets]
    sketches = [np.concatenate([minhash.packed(x)[0], minhash._parity(s)]).tobytes() for x, s in zip(least, sets)]
    known = spark.createDataFrame([(i, len(s), bytearray(b)) for i, (s, b) in enumerate(zip(sets, sketches))], "name long, n long, sketch binary")
    members = spark.createDataFrame([(9, i, 5) for i in range(5)], "band long, name long, held long")
    groups = spark.createDataFrame([(0, 0), (1, 0), (2, 2), (3, 2)], "node long, component long")
    joined = {tuple(r) for r in minhash._bridges(members, known, groups, closest=True).collect()}
    assert {frozenset(x // 2 for x in pair) for pair in joined} == {frozenset({0, 1}), frozenset({0, 2}), frozenset({1, 2})} and len(joined) == 3
    every = {tuple(r) for r in minhash._bridges(members, known, groups, closest=False).collect()}
    assert every == {(a, b) for a in range(5) for b in range(a + 1, 5) if a // 2 != b // 2}


def test_estimate_follows_similarity():
    rng = np.random.default_rng(8)
    for shared in (0, 300, 800, 950):
        a = rng.integers(0, 2**63, 1000, dtype=np.uint64)
        b = np.concatenate([a[:shared], rng.integers(0, 2**63, 1000 - shared, dtype=np.uint64)])
        least = minhash.minima(np.concatenate([a, b]), np.array([0, 1000, 2000]))
        bits = minhash.packed(least)
        estimate = minhash.estimated_similarity(bits[0], bits[1])
        assert abs(estimate - shared / (2000 - shared)) < 0.16
