"""Scoring texts by a hidden Markov language model.

Hidden states emit word classes (a word's class is a hash of its ending), and
a class emits its words by their counts in the training texts. So a text's
likelihood falls into two factors: that of its classes, which the scaled
forward recursion sums exactly over all paths of states, and that of each word
within its class, which needs the corpus's count of that word.

* Baum-Welch: every task computes the expected counts of states, moves and
  classes for its texts; the sums over all tasks give the next model. Every
  round reads all training texts, from the first one on.
* Word counts cover the whole vocabulary and are held by no single task. Texts
  are put into blocks of a bounded number of words. Each block lists its
  different words once, with their counts there. These are summed over all
  blocks, and every block gets back the sums of its own words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from cartwheel.llm.stages import SUMS, stored, sum_parts, summed
from cartwheel.llm.words import Texts, Words, hashed_words, mixed, text_slices

STATES = 8
#: Class 0 holds the end mark alone.
CLASSES = 4096
#: Later rounds raise the log10 probability of a held-out word by less than 0.001 each.
ROUNDS = 4
#: Long texts are learned from in stretches of so many words, read side by side.
STRETCH = 2048
_BUFFER_WORDS = 1_000_000
_BLOCKS = "block long, words binary, classes binary, learned binary, spans binary, rows binary, times binary, keys binary"
_WORDS = "block long, at int, word long, class int, n long"
_SUMS = "row_key long, words long, known double, logs double"


def word_classes(texts: Texts, words: Words) -> np.ndarray:
    """Class of each word, from its last three bytes."""
    code = np.zeros(len(words.starts), np.uint64)
    for back in (1, 2, 3):
        at = words.ends - back
        byte = np.where(at >= words.starts, texts.data[at], 0)
        byte = byte + 32 * ((byte >= 65) & (byte <= 90))
        code = code * np.uint64(256) + byte.astype(np.uint64)
    return (mixed(code + np.uint64(1)) % np.uint64(CLASSES - 1) + np.uint64(1)).astype(np.uint16)


@dataclass
class Markov:
    """First-state, move and class probabilities."""

    first: np.ndarray
    moves: np.ndarray
    classes: np.ndarray

    @staticmethod
    def start() -> Markov:
        rng = np.random.default_rng(17)
        moves = np.full((STATES, STATES), 0.1 / (STATES - 1)) + np.eye(STATES) * (0.9 - 0.1 / (STATES - 1))
        return Markov(np.full(STATES, 1 / STATES), moves, rng.dirichlet(np.full(CLASSES, 5.0), STATES))

    @staticmethod
    def from_counts(counts: np.ndarray) -> Markov:
        a, b = STATES, STATES + STATES**2
        first, moves, classes = counts[:a] + 0.1, counts[a:b].reshape(STATES, -1) + 0.1, counts[b:].reshape(STATES, -1) + 0.01
        return Markov(first / first.sum(), moves / moves.sum(axis=1, keepdims=True), classes / classes.sum(axis=1, keepdims=True))


COUNTS = STATES + STATES**2 + STATES * CLASSES


def _carried_states(model: Markov, classes: np.ndarray, bounds: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each stretch of a text: the forward state before it and the backward state behind it.

    Each stretch is first reduced to one matrix, all stretches at once; along a
    text, only these matrices are multiplied.
    """
    before, behind = np.zeros((len(number), STATES), np.float32), np.ones((len(number), STATES), np.float32)
    part_of_more = (number > 0) | np.append(number[1:] > 0, False)
    own = np.flatnonzero(part_of_more)
    own = own[np.argsort(bounds[own] - bounds[own + 1], kind="stable")]
    length, emit, moves = bounds[own + 1] - bounds[own], model.classes.T.astype(np.float32), model.moves.astype(np.float32)
    through = np.zeros((len(number), STATES, STATES), np.float32)
    now = np.where((number[own] > 0)[:, None, None], moves, np.eye(STATES, dtype=np.float32))
    for t in range(length[0] if len(own) else 0):
        n = int(np.searchsorted(-length, -t, "left"))
        now = (now[:n] @ moves if t else now) * emit[classes[bounds[own[:n]] + t]][:, None, :]
        now /= now.sum(axis=(1, 2), keepdims=True)
        through[own[:n]] = now
    levels = [np.flatnonzero(number == k) for k in range(1, number.max(initial=0) + 1)]
    for k, at in enumerate(levels):
        state = before[at - 1] if k else np.tile(model.first.astype(np.float32), (len(at), 1))
        before[at] = state = np.einsum("ni,nij->nj", state, through[at - 1])
        before[at] /= state.sum(axis=1, keepdims=True)
    for at in reversed(levels):
        state = np.einsum("nij,nj->ni", through[at], behind[at])
        behind[at - 1] = state / state.sum(axis=1, keepdims=True)
    return before, behind


def expected_counts(model: Markov, classes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Expected counts of first states, moves and classes; text i is classes[texts[i]:texts[i + 1]].

    Long texts are read in stretches side by side, each from the state that the one before it ends in.
    """
    count = -(-np.diff(texts) // STRETCH)
    number = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    bounds = np.append(np.repeat(texts[:-1], count) + number * STRETCH, texts[-1])
    before, behind = _carried_states(model, classes, bounds, number)
    length = np.diff(bounds)
    order = np.argsort(-length, kind="stable")
    start, length, before, behind, inner = bounds[:-1][order], length[order], before[order], behind[order], number[order] > 0
    emit, moves = model.classes.T.astype(np.float32), model.moves.astype(np.float32)
    alive = np.searchsorted(-length, -np.arange(length[0] if len(length) else 0), "left")
    forward = np.zeros((len(classes), STATES), np.float32)
    scale = np.zeros(len(classes), np.float32)
    now = np.where(inner[:, None], before @ moves, model.first.astype(np.float32))
    for t, n in enumerate(alive):
        at = start[:n] + t
        now = (now[:n] @ moves if t else now[:n]) * emit[classes[at]]
        scale[at] = total = now.sum(axis=1)
        now /= total[:, None]
        forward[at] = now
    pairs = np.zeros((STATES, STATES))
    after = np.zeros((0, STATES), np.float32)
    for t in range(len(alive) - 1, -1, -1):
        n = alive[t]
        at = start[:n] + t
        back = behind[:n] / (forward[at] * behind[:n]).sum(axis=1, keepdims=True)
        if len(after):
            pairs += forward[at[: len(after)]].T @ after
            back[: len(after)] = after @ moves.T
        after = back * emit[classes[at]] / scale[at][:, None]
        forward[at] *= back  # now the probability of each state given the whole text
    pairs += before[inner].T @ after[inner] if len(after) else 0
    first = forward[start[~inner]].sum(axis=0, dtype=float) if len(start) else np.zeros(STATES)
    by_class = [np.bincount(classes, forward[:, s], CLASSES) for s in range(STATES)]
    return np.concatenate([first, (pairs * model.moves).ravel(), *by_class])


def log_likelihoods(model: Markov, classes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """log10 probability of each sequence of classes, by the scaled forward recursion."""
    length = np.diff(bounds)
    order = np.argsort(-length, kind="stable")
    start = bounds[:-1][order]
    alive = np.searchsorted(-length[order], -np.arange(length.max(initial=0)), "left")
    emit, now, out = model.classes.T.copy(), np.tile(model.first, (len(start), 1)), np.zeros(len(start))
    for t, n in enumerate(alive):
        now = (now[:n] @ model.moves if t else now[:n]) * emit[classes[start[:n] + t]]
        total = now.sum(axis=1)
        now /= total[:, None]
        out[:n] += np.log10(total)
    result = np.zeros(len(start))
    result[order] = out
    return result


def _class_sequences(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Classes of all words and end marks of a bounded number of texts at a time, and where each text's begin."""
    held, lengths = [], []

    def flush() -> tuple[np.ndarray, np.ndarray]:
        return np.concatenate(held), np.concatenate([[0], np.cumsum(np.concatenate(lengths))])

    for texts in text_slices(column):
        words = hashed_words(texts)
        held.append(np.insert(word_classes(texts, words), words.bounds[1:], 0))
        lengths.append(np.diff(words.bounds) + 1)
        if sum(map(len, held)) >= _BUFFER_WORDS:
            yield flush()
            held, lengths = [], []
    if held:
        yield flush()


def train(texts: DataFrame) -> Markov:
    """Baum-Welch over all rows of ``texts``, a table with the column text."""

    def counted(model: Markov) -> np.ndarray:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(COUNTS)
            for batch in batches:
                for classes, bounds in _class_sequences(batch["text"]):
                    total += expected_counts(model, classes, bounds)
            yield pa.RecordBatch.from_pandas(sum_parts(total).astype({"slot": np.int64}), preserve_index=False)

        return summed(texts.mapInArrow(count, SUMS), COUNTS)

    model = Markov.start()
    for _ in range(ROUNDS):
        model = Markov.from_counts(counted(model))
    return model


def _narrow(numbers: np.ndarray) -> np.ndarray:
    """``numbers`` in the fewest bytes each that hold them all."""
    return numbers.astype(np.min_scalar_type(numbers.max(initial=0)))


def _widened(raw: bytes, count: int) -> np.ndarray:
    """The ``count`` numbers that ``_narrow`` made."""
    return np.frombuffer(raw, f"u{max(1, len(raw) // max(1, count))}")


def _word_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of texts: their different words with classes and learned counts, and which text holds each how often."""
    task = TaskContext.get().partitionId() << 32
    hashes, classes, rows, keys, learn = [], [], [], [], []

    def flush(number: int) -> pa.RecordBatch:
        words, index, inverse = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
        row_of_word, row_keys = np.concatenate(rows), np.concatenate(keys)
        learned = np.bincount(inverse, np.concatenate(learn)[row_of_word], len(words)).astype(np.int64)
        pairs, times = np.unique(inverse * len(row_keys) + row_of_word, return_counts=True)
        word_of, row_of = np.divmod(pairs, len(row_keys))
        spans = np.bincount(word_of, minlength=len(words))
        columns = [words, np.concatenate(classes)[index], learned, spans.astype(np.uint32), _narrow(row_of), _narrow(times), row_keys]
        arrays = [pa.array([task + number]), *(pa.array([x.tobytes()], pa.binary()) for x in columns)]
        return pa.RecordBatch.from_arrays(arrays, ["block", "words", "classes", "learned", "spans", "rows", "times", "keys"])

    blocks = seen = held = 0
    for batch in batches:
        batch_keys, batch_learn = batch["row_key"].to_numpy(), batch["learn"].to_numpy(zero_copy_only=False)
        for texts in text_slices(batch["text"]):
            words = hashed_words(texts)
            hashes.append(words.hashes)
            classes.append(word_classes(texts, words))
            rows.append(np.repeat(np.arange(seen, seen + len(texts)), np.diff(words.bounds)))
            keys.append(batch_keys[texts.rows()])
            learn.append(batch_learn[texts.rows()])
            seen, held = seen + len(texts), held + len(words.hashes)
            if held >= _BUFFER_WORDS:
                yield flush(blocks)
                blocks += 1
                hashes, classes, rows, keys, learn, seen, held = [], [], [], [], [], 0, 0
    if held:
        yield flush(blocks)


def _block_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each word of each block, with its place in the block's list."""
    for batch in batches:
        for block, *columns in zip(*(batch[c].to_pylist() for c in ("block", "words", "classes", "learned"))):
            words, classes, learned = (np.frombuffer(x, kind) for x, kind in zip(columns, (np.int64, np.uint16, np.int64)))
            at = np.arange(len(words), dtype=np.int32)
            columns = [np.full(len(words), block), at, words, classes.astype(np.int32), learned]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["block", "at", "word", "class", "n"])


def _block_sums(block: pa.Table, counts: pa.Table) -> pa.Table:
    """For each text of a block: its words, those that were learned, and the sum of log10(count + 1)."""
    found = []
    for spans, rows, times, keys in zip(*(block[c].to_pylist() for c in ("spans", "rows", "times", "keys"))):
        spans, keys = np.frombuffer(spans, np.uint32), np.frombuffer(keys, np.int64)
        rows, times = (_widened(x, int(spans.sum())) for x in (rows, times))
        known = np.zeros(len(spans))
        known[counts["at"].to_numpy()] = counts["n"].to_numpy()
        sums = [np.bincount(rows, times * np.repeat(x, spans), len(keys)) for x in (np.ones(len(spans)), known > 0, np.log10(known + 1))]
        found.append(pa.table([pa.array(keys), pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(sums[2])], ["row_key", "words", "known", "logs"]))
    return pa.concat_tables(found) if found else pa.schema([("row_key", pa.int64()), ("words", pa.int64()), ("known", pa.float64()), ("logs", pa.float64())]).empty_table()


def word_sums(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """For ``rows`` (row_key, learn, text): each text's sums over its words, and (class, n, v) of all learned words.

    A common word has one row in every block. Both sides of the join are
    stored before it, so that Spark splits such a word.
    """
    blocks = stored(rows.select("row_key", "learn", "text").mapInArrow(_word_blocks, _BLOCKS))
    words = stored(blocks.select("block", "words", "classes", "learned").mapInArrow(_block_words, _WORDS))
    counts = words.where("n > 0").groupBy("word").agg(F.max("class").alias("class"), F.sum("n").alias("n"))
    counts = stored(counts)
    back = words.select("block", "at", "word").join(counts.select("word", "n"), "word").select("block", "at", "n")
    texts = blocks.select("block", "spans", "rows", "times", "keys").groupBy("block").cogroup(back.groupBy("block")).applyInArrow(_block_sums, _SUMS)
    return texts, counts.groupBy("class").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v"))


def score_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", learn: str = "learn") -> DataFrame:
    """Score every row of ``docs`` by a model learned from the rows whose column ``learn`` is true.

    Returns the id, ``learn``, n_tokens (words and one end mark), n_known
    (tokens that the training texts hold), train_tokens, base_score (log10
    probability by single words with one added to each count) and score (that
    of the hidden Markov model). Null texts are empty and hold the end mark
    alone; repeated rows are all counted and all scored. Without any training
    row every word is unknown.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(doc_id).alias("id"),
        F.coalesce(F.col(learn), F.lit(False)).alias("learn"),
        body.alias("text"),
        F.xxhash64(F.col(doc_id), body, F.lit(2)).alias("row_key"),
    )
    texts, per_class = word_sums(rows)
    totals, distinct = np.zeros(CLASSES), np.zeros(CLASSES)
    for row in per_class.collect():  # at most one row for each class
        totals[row["class"]], distinct[row["class"]] = row["n"], row["v"]
    learned = rows.where("learn").select("text")
    ends = learned.count()
    totals[0], distinct[0] = ends, min(ends, 1)
    tokens, vocabulary = int(totals.sum()), int(distinct.sum())

    model = train(learned)
    in_class = Markov(model.first, model.moves, model.classes / (totals + distinct + 1))
    schema = StructType([StructField("id", docs.schema[doc_id].dataType), *StructType.fromDDL("learn boolean, row_key long, n_tokens long, log_classes double")])

    def forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, logs = [np.zeros(0, np.int64)], [np.zeros(0)]
            for classes, bounds in _class_sequences(batch["text"]):
                lengths.append(np.diff(bounds))
                logs.append(log_likelihoods(in_class, classes, bounds))
            columns = [batch["id"], batch["learn"], batch["row_key"], pa.array(np.concatenate(lengths)), pa.array(np.concatenate(logs))]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    # Texts that are equal in id and text share a key; each has the sums of all, so these are divided by their number.
    sums = stored(texts.groupBy("row_key").agg(*(F.sum(c).alias(c) for c in ("words", "known", "logs"))))
    share = F.coalesce(F.try_divide(F.col("n_tokens") - 1, F.col("words")), F.lit(0.0))
    logs = F.coalesce(F.col("logs") * share, F.lit(0.0)) + float(np.log10(ends + 1))
    return rows.mapInArrow(forward, schema).join(sums, "row_key", "left").select(
        F.col("id").alias(doc_id),
        F.col("learn").alias(learn),
        "n_tokens",
        (F.round(F.coalesce(F.col("known") * share, F.lit(0.0))) + min(ends, 1)).cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * float(np.log10(tokens + vocabulary + 1))).alias("base_score"),
        (logs + F.col("log_classes")).alias("score"),
    )
