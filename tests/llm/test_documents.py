"""Document operators against plain Python versions, on small made-up texts with odd rows."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwheel.llm import chunk_dedup, decontaminate, hmm, ngram_join, packing, quality, tokens


def _text(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("aeiourstln") for _ in range(rng.randint(2, 8))) for _ in range(words))


def _grams(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up texts: near copies, exact copies, a repeated row, short, empty, null and very long ones."""
    rng = random.Random(4)
    texts = [_text(rng, n) for n in (3, 5, 60, 200, 200, 9000)]
    for base in (texts[2], texts[3]):
        for _ in range(12):
            words = base.split()
            for _ in range(rng.randint(1, 4)):
                words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    texts += [texts[3], texts[3].upper(), "", None, " \n\t", "Größe  ß\u00a0é"]
    found = [(i, x, "made up") for i, x in enumerate(texts)]
    return [*found, found[3], (None, texts[2], None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, row_key string").repartition(3)


def test_near_duplicate_groups(docs, rows):
    sets, group = [_grams(r[1]) for r in rows], list(range(len(rows)))
    for i in range(len(rows)):
        for k in range(i):
            if sets[i] and sets[k] and 100 * len(sets[i] & sets[k]) >= 80 * len(sets[i] | sets[k]):
                group = [group[k] if g == group[i] else g for g in group]
    least = defaultdict(lambda: 10**9)
    for g, r in zip(group, rows):
        least[g] = min(least[g], 10**9 if r[0] is None else r[0])
    wanted = Counter((r[0], len(s), least[g]) for r, s, g in zip(rows, sets, group))
    found = ngram_join.near_duplicate_groups(docs).collect()
    assert Counter((r["doc_id"], r["n_shingles"], r["component_id"]) for r in found) == wanted
    kept = ngram_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len(set(group))


def test_unrelated_texts_stay_whatever_their_ids(spark):
    rng = random.Random(7)
    texts = [_text(rng, 40) for _ in range(9)]
    rows = [(None, x) for x in texts[:5]] + [(7, x) for x in texts[5:8]] + [(8, texts[8]), (None, texts[8]), (9, texts[0]), (None, texts[1]), (None, ""), (7, None)]
    kept = ngram_join.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    wanted = [(9, texts[0]), *((None, x) for x in texts[1:5]), *((7, x) for x in texts[5:8]), (8, texts[8]), (None, ""), (7, None)]
    assert Counter(map(tuple, kept)) == Counter(wanted)


def test_parity_bits_never_rule_out_similar_sets():
    rng = np.random.default_rng(6)
    for size, changed in ((40, 2), (900, 90), (1020, 20), (3000, 300), (3000, 900)):
        a = rng.integers(0, 2**63, size, dtype=np.uint64)
        b = np.concatenate([a[changed:], rng.integers(0, 2**63, changed + 9, dtype=np.uint64)])
        shared, bits = size - changed, [ngram_join._parity(x) for x in (a, b)]
        single = ngram_join._pair_possible(len(a), bits[0], len(b), bits[1])
        assert single == bool(ngram_join._possible(len(a), np.frombuffer(bits[0], np.uint64), len(b), np.frombuffer(bits[1], np.uint64)))
        assert single or shared < ngram_join.needed_overlap(len(a), len(b))


def test_benchmark_items_are_found(spark, docs, rows):
    items = [(1, rows[3][1][:200]), (2, " ".join(rows[5][1].split()[4000:4030])), (3, _text(random.Random(9), 30)), (4, None), (5, "")]
    table = spark.createDataFrame(items, "item_id long, text string")
    wanted = Counter(
        (r[0], i) for r in rows for i, x in items if _grams(x) and len(_grams(x) & _grams(r[1])) >= 0.8 * len(_grams(x))
    )
    assert Counter((r["doc_id"], r["item_id"]) for r in decontaminate.find_items(docs, table).collect()) == wanted
    leaking = sum(any((r[0], i) in wanted for i, _ in items) for r in rows)
    assert decontaminate.without_items(docs, table).count() == len(rows) - leaking


def test_repeated_passages_are_cut_once(spark):
    rng = random.Random(8)
    passage = _text(rng, 60)
    texts = [(i, f"{_text(rng, 30 + i)} {passage} {_text(rng, 40)}", i) for i in range(20)]
    texts += [(20, _text(rng, 300), 0), (21, None, 0), (22, "", 0), (23, "b" * 5000, 0)]
    found = {r["doc_id"]: r for r in chunk_dedup.remove_repeats(spark.createDataFrame(texts, "doc_id long, text string, at int")).collect()}
    assert len(found) == len(texts)
    for i, text, _ in texts:
        if 0 < i < 20:
            assert found[i]["removed_bytes"] > 0.4 * len(passage)
            assert text.startswith(found[i]["text"][:100]) and text.endswith(found[i]["text"][-100:])
        else:
            assert found[i]["text"] == text and found[i]["removed_bytes"] == 0


def test_repeated_passages_without_blanks_are_cut(spark):
    """Made-up unspaced writing and encoded data, shared at the beginning, in the middle and around one line break."""
    rng = random.Random(12)

    def unspaced(n: int) -> str:
        return "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(n))

    code = "".join(rng.choice("abcdefghijklmnopqrstuvwxyz0123456789+/") for _ in range(600))
    shared = [unspaced(200), unspaced(200), f"{unspaced(100)}\n{unspaced(100)}", code]
    texts = []
    for doc in (0, 10):
        texts += [(doc, shared[0] + unspaced(150)), (doc + 1, unspaced(150) + shared[1] + unspaced(150))]
        texts += [(doc + 2, unspaced(150) + shared[2] + unspaced(150)), (doc + 3, code + unspaced(150))]
    found = {r["doc_id"]: r for r in chunk_dedup.remove_repeats(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    for i, text in texts:
        left, removed = found[i]["text"], found[i]["removed_bytes"]
        assert removed == len(text.encode()) - len(left.encode())
        if i < 10:
            assert left == text
        else:
            assert 0.6 * len(shared[i - 10].encode()) < removed <= len(shared[i - 10].encode())
            assert left.endswith(text[-150:]) and (i in (10, 13) or left.startswith(text[:150]))


def test_packing_holds_every_token(spark, docs, rows):
    ranks = tokens.read_ranks()
    placed = packing.pack_documents(docs, ranks)
    unique = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    sequences = packing.packed_sequences(unique, ranks, packing.pack_documents(unique, ranks)).collect()
    encode, wanted = tokens.encoder(ranks).ids, Counter()
    for r in {r[0]: r for r in rows if r[0] is not None}.values():
        wanted.update(np.frombuffer(encode(r[1] or ""), "<u4").tolist() + [packing.END_ID])
    found = Counter()
    for r in sequences:
        assert len(r["ids"]) <= 4 * packing.SEQUENCE_TOKENS
        found.update(np.frombuffer(bytes(r["ids"]), "<u4").tolist())
    assert found == wanted
    filled = placed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end")).collect()
    assert all(r["n"] == r["end"] <= packing.SEQUENCE_TOKENS for r in filled)
    # No two pieces of more than half a sequence fit together.
    long = placed.where(F.col("length") > packing.SEQUENCE_TOKENS // 2).count()
    assert len(filled) <= max(long, -(-sum(r["n"] for r in filled) // packing.SEQUENCE_TOKENS)) + 1


def test_local_search_never_needs_more_sequences():
    lengths = np.random.default_rng(2).integers(300, 1024, 600)
    first = packing.Bins(lengths, 1024)
    first.best_fit()
    number, _ = packing.pack_lengths(lengths)
    assert number.max() + 1 <= len(first.free)
    assert np.bincount(number, lengths).max() <= 1024


def test_exchange_tries_every_pair_of_a_crowded_sequence():
    bins = packing.Bins(np.array([7] * 8 + [3, 3, 4, 94]), 100)
    bins.bin_of, bins.free, bins.pool = np.array([0] * 10 + [1, 1]), np.array([38, 2]), np.arange(12)
    # Only the two shortest pieces together can take the place of the piece of four.
    assert bins._exchange(0)
    assert bins.free.tolist() == [40, 0]


def test_token_ids_equal_the_tokenizers_library(rows):
    import os

    from tokenizers import Tokenizer

    exact = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encode = tokens.encoder(tokens.read_ranks()).ids
    for text in [*(r[1] for r in rows if r[1]), " a  b ", "it's <|endoftext|> 12 x", "a\n<|endoftext|>b  <|endoftext|><|endoftext|>", "<|endoftext|", "a\n b \n", "x \u3000y"]:
        assert np.frombuffer(encode(text), "<u4").tolist() == exact.encode(text, add_special_tokens=False).ids


def test_language_model_counts_and_likelihood(docs, rows):
    words = [(r[1] or "").encode().lower().split() + [None] for r in rows]
    learn = [r[0] is None or r[0] % 3 > 0 for r in rows]
    counts = Counter(w for x, own in zip(words, learn) if own for w in x)
    total = sum(counts.values())
    wanted = Counter(
        (r[0], len(x), sum(counts[w] > 0 for w in x), round(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in x), 3))
        for r, x in zip(rows, words)
    )
    found = hmm.score_texts(docs.withColumn("learn", F.expr("doc_id is null or doc_id % 3 > 0"))).collect()
    assert Counter((r["doc_id"], r["n_tokens"], r["n_known"], round(r["base_score"], 3)) for r in found) == wanted
    assert all(r["train_tokens"] == total and r["score"] < 0 for r in found)


def test_forward_recursion_sums_over_all_paths():
    model = hmm.Markov.start()
    classes = np.array([5, 9, 0], np.uint16)
    paths = 0.0
    for a in range(hmm.STATES):
        for b in range(hmm.STATES):
            for c in range(hmm.STATES):
                emitted = model.classes[a, 5] * model.classes[b, 9] * model.classes[c, 0]
                paths += model.first[a] * model.moves[a, b] * model.moves[b, c] * emitted
    assert hmm.log_likelihoods(model, classes, np.array([0, 3]))[0] == pytest.approx(math.log10(paths))
    expected = hmm.expected_counts(model, classes, np.array([0, 3]))
    assert expected[: hmm.STATES].sum() == pytest.approx(1, rel=1e-4)
    assert expected[hmm.STATES : hmm.STATES + hmm.STATES**2].sum() == pytest.approx(2, rel=1e-4)


def test_quality_on_held_out_documents(spark):
    rng = random.Random(3)
    texts = [(i, _text(rng, 80) if i % 2 else " ".join([_text(rng, 1)] * 80), i % 2) for i in range(200)] + [(200, None, None), (201, "", None)]
    table = spark.createDataFrame(texts, "doc_id long, text string, quality int")
    model = quality.learn_quality(table.drop("quality"), table.drop("text"), F.col("doc_id") < 120)
    found = quality.score_quality(table, model).collect()
    assert len(found) == len(texts) and all(0 <= r["score"] <= 1 for r in found)
    held_out = [r for r in found if 120 <= r["doc_id"] < 200]
    assert sum(r["predicted"] == r["quality"] for r in held_out) >= 76
    assert quality.keep_good(table, model).columns == table.columns


def test_empty_tables(spark, docs):
    none = docs.where("false")
    assert ngram_join.near_duplicate_groups(none).count() == 0
    assert chunk_dedup.remove_repeats(none).count() == 0
    assert packing.pack_documents(none, tokens.read_ranks()).count() == 0
    assert hmm.score_texts(none.withColumn("learn", F.lit(True))).count() == 0
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.find_items(docs, items).count() == 0
