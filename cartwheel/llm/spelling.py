"""Groups of spelling variants: words that differ by one letter lead to the commoner form.

Words that differ by a single inserted, deleted or replaced letter are found by
pivotal grams. A word's letter pairs are put in a global order, rare ones
first, and its first three make its prefix. Among these, two that don't overlap
are its pivots, chosen by dynamic programming so that they are as rare as
possible. One edit can destroy only one pivot. So of two near words, the one
whose prefix ends earlier has a pivot in the other's prefix, at most one place
away. The edit also leaves the first or the last half of a word as it is. An
index from gram and half to words finds such pairs, and a distance computation
verifies them.

There are at most as many letter pairs as the square of the alphabet, so their
counts can be sent to every task.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.components import chain_ends
from cartwheel.llm.stages import stored

WORD = re.compile("[A-Za-zÀ-ÿ]+")
_LOWER = {code: code + 32 for code in range(65, 91)}
MIN_LETTERS, MIN_COUNT = 5, 3
#: One in so many words of a document loses a letter.
SLIP = 97
_HELD_WORDS = 200_000
_PREFIX = 3


def count_words(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(word, n): how often each run of letters occurs in all texts, with A-Z lower-cased.

    Some have a slip of the pen: a word loses a letter in the documents where the
    hash of the document's id and the word is divisible by 97. Null texts have no
    words; a null id counts as an empty one.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()

        def flush() -> pa.RecordBatch:
            columns = [pa.array(list(total), pa.string()), pa.array(list(total.values()), pa.int64())]
            total.clear()
            return pa.RecordBatch.from_arrays(columns, ["word", "n"])

        for batch in batches:
            for key, body in zip(batch["id"].to_pylist(), batch["text"]):
                start = zlib.crc32(f"{key or ''}:".encode())
                for word, n in Counter(WORD.findall(body.as_py() or "")).items():
                    if not word.islower():
                        word = word.translate(_LOWER)
                    h = zlib.crc32(word.encode(), start)
                    if h % SLIP == 0:
                        at = h % len(word)
                        word = word[:at] + word[at + 1 :]
                    total[word] += n
                if len(total) >= _HELD_WORDS:
                    yield flush()
        yield flush()

    rows = docs.select(F.col(doc_id).cast("string").alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def choose_pivots(places: list[int], costs: list[int], number: int = 2, width: int = 2) -> list[int]:
    """Indexes of ``number`` grams that don't overlap, with the least total cost; ``places`` ascend.

    best[k] holds, for the grams read so far, the cheapest choice of k of them.
    """
    best: list[list[tuple[int, list[int]] | None]] = [[(0, []), *[None] * number]]
    for i, (place, cost) in enumerate(zip(places, costs)):
        free = sum(p + width <= place for p in places[:i])
        row = list(best[-1])
        for k in range(1, number + 1):
            before = best[free][k - 1]
            if before and (row[k] is None or before[0] + cost < row[k][0]):
                row[k] = (before[0] + cost, [*before[1], i])
        best.append(row)
    return best[-1][number][1]


def _grams(words: DataFrame) -> DataFrame:
    """(word, length, gram, place, pivot, last): the prefix of each word, and the rank of the prefix's last gram."""
    counts = words.select(F.explode(_letter_pairs("word")).alias("gram")).groupBy("gram").count()
    common = {r["gram"]: (r["count"], r["gram"]) for r in counts.collect()}
    rank = {gram: i for i, gram in enumerate(sorted(common, key=common.get))}

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for word in batch["word"].to_pylist():
                pairs = [word[i : i + 2] for i in range(len(word) - 1)]
                last = sorted(rank[g] for g in pairs)[_PREFIX - 1]
                # A gram that occurs again has the same rank, so all its places belong to the prefix.
                places = [i for i, g in enumerate(pairs) if rank[g] <= last]
                pivots = {places[i] for i in choose_pivots(places, [common[pairs[i]][0] for i in places])}
                rows += [(word, len(word), pairs[i], i, i in pivots, last) for i in places]
            names = ["word", "length", "gram", "place", "pivot", "last"]
            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema)

    schema = pa.schema({"word": pa.string(), "length": pa.int32(), "gram": pa.string(), "place": pa.int32(), "pivot": pa.bool_(), "last": pa.int32()})
    return stored(words.select("word").mapInArrow(prefixes, "word string, length int, gram string, place int, pivot boolean, last int"))


def _letter_pairs(word: str) -> Column:
    return F.transform(F.sequence(F.lit(1), F.length(word) - 1), lambda i: F.substring(F.col(word), i, F.lit(2)))


def near_words(words: DataFrame) -> DataFrame:
    """(word, near): all pairs of different ``words``, of four letters or more, one edit apart; both ways round."""
    grams = _grams(words)
    # A pair is met under the length of its shorter word, which is this word's own or one less.
    halves = F.explode(F.array(*(
        F.struct(shorter.alias("shorter"), F.xxhash64("gram", shorter, F.lit(name), half).alias("half"))
        for shorter in (F.col("length"), F.col("length") - 1)
        for name, half in (("first", F.left("word", F.floor(shorter / 2))), ("last", F.right("word", F.floor(shorter / 2))))
    )))
    held = grams.withColumn("h", halves).select("*", "h.*").drop("h")
    pivots = held.where("pivot").select("word", "half", "shorter", *(F.col(c).alias(f"own_{c}") for c in ("last", "length", "place")))
    index = held.select(F.col("word").alias("near"), "half", "last", "length", "place")
    met = pivots.join(index, "half").where(
        "own_last <= last AND shorter = least(own_length, length) AND abs(own_place - place) <= 1 AND word != near"
    )
    pairs = met.where(F.levenshtein("word", "near", 1) == 1)
    both = F.array(F.struct("word", "near"), F.struct(F.col("near").alias("word"), F.col("word").alias("near")))
    return pairs.select(F.inline(both)).distinct()


def spelling_variants(words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """Each frequent word of ``words`` (word, n) with the form it is a variant of.

    Words of fewer than ``min_letters`` letters (four at least) or ``min_count``
    occurrences take no part, nor do null words. A word's form is the commonest
    of the words one letter away, the first in code-point order among equals,
    if it is at least twice as common. Returns word, form (or null), root (where
    forms lead to; the word itself without a form), n, n_near (number of words one
    letter away) and form_n.
    """
    if min_letters < _PREFIX + 1:
        raise ValueError("shorter words have too few letter pairs")
    known = stored(words.where((F.length("word") >= min_letters) & (F.col("n") >= min_count)).select("word", "n"))
    near = near_words(known).join(known.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    best = best.select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.col1")).alias("near_n"))
    rows = known.join(best, "word", "left").withColumn("found", F.coalesce(F.col("near_n") >= 2 * F.col("n"), F.lit(False)))
    rows = stored(rows.select(
        "word", F.when(F.col("found"), F.col("near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("found"), F.col("near_n")).alias("form_n"),
    ))
    roots = chain_ends(rows.where("form IS NOT NULL").select(F.col("word").alias("node"), F.col("form").alias("next")))
    roots = roots.toDF("word", "root")
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
