"""Spelling variants against a comparison of all words with all others."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter
from itertools import combinations

import pytest

from cartwheel.llm import spelling


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _wanted(counts: dict[str, int]) -> Counter:
    known = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [x for x in known if _one_edit(w, x)] for w in known}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-known[x], x), default=None)
        form[w] = best if best is not None and known[best] >= 2 * known[w] else None
    out = []
    for w, n in known.items():
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, n, len(near[w]), known.get(form[w])))
    return Counter(out)


def test_variants_equal_brute_force(spark):
    """Made-up words of few letters, so that pairs repeat within words and many words are near each other."""
    rng = random.Random(9)
    words = {"".join(rng.choice("abÀé") for _ in range(rng.randint(4, 8))) for _ in range(700)}
    words |= {"aaaaa", "aaaaaa", "aaaaaaa", "ababab", "bababa", "x" * 300, "x" * 301}
    counts = {w: rng.choice([1, 3, 3, 4, 7, 20, 50, 400]) for w in sorted(words)}
    rows = spark.createDataFrame([*counts.items(), (None, 9)], "word string, n long").repartition(3)
    found = spelling.spelling_variants(rows)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert Counter(map(tuple, found.collect())) == _wanted(counts)


def test_words_are_counted_over_whole_texts(spark):
    long = " ".join(f"word{'abcdefghij'[i % 10]}" for i in range(30_000))
    texts = [(1, "Größe größe GRÖSSE été, l'été x×y"), (2, None), (None, "alpha Beta"), (3, ""), (4, long), (4, long), (5, "日本 Ωmega naïve")]
    rows = [(i, x, "n") for i, x in texts] + [(i, "letters and others", "n") for i in range(100, 400)]
    wanted: Counter = Counter()
    for i, body, _ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", body or ""):
            run = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
            h = zlib.crc32(f"{'' if i is None else i}:{run}".encode())
            wanted[run if h % 97 else run[: h % len(run)] + run[h % len(run) + 1 :]] += 1
    docs = spark.createDataFrame(rows, "doc_id long, text string, n string").repartition(4)
    assert {r["word"]: r["n"] for r in spelling.count_words(docs).collect()} == wanted


def test_pivots_are_the_cheapest_that_do_not_overlap():
    rng = random.Random(2)
    for _ in range(300):
        places = sorted(rng.sample(range(9), rng.randint(3, 7)))
        costs = [rng.randint(1, 9) for _ in places]
        chosen = spelling.choose_pivots(places, costs)
        apart = [c for c in combinations(range(len(places)), 2) if places[c[1]] - places[c[0]] >= 2]
        assert tuple(chosen) in apart and sum(costs[i] for i in chosen) == min(costs[a] + costs[b] for a, b in apart)


def test_no_words(spark):
    docs = spark.createDataFrame([(1, None)], "doc_id long, text string")
    assert spelling.spelling_variants(spelling.count_words(docs)).collect() == []
    with pytest.raises(ValueError):
        spelling.spelling_variants(spelling.count_words(docs), min_letters=3)
