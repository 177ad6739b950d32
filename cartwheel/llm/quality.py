"""Text quality by attention-based multiple-instance learning.

A document is a bag of passages with one label for all. Each passage is
encoded by a small network from signs of its make-up (letters, marks,
repetition, word lengths). A gated attention, learned from document labels
alone, says how much each passage counts, and the weighted mean of the encoded
passages gives the score. The network is trained on a bounded sample of
labelled documents and applied to all passages of all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from cartwheel.llm.words import Texts, hashed_words, text_slices

PASSAGE_WORDS = 64
#: Labelled documents to learn from, taken by a hash of their id.
SAMPLE_DOCUMENTS = 4096
KEPT_FROM = 0.3
_HIDDEN, _GATE, _STEPS = 16, 8, 250

_b = np.arange(256)
_UPPER = (_b >= 65) & (_b <= 90)
_LOWER = (_b >= 97) & (_b <= 122)
_DIGIT = (_b >= 48) & (_b <= 57)
_STOP = np.isin(_b, list(b".,;:?'\"-()"))
_MARK = (_b > 32) & (_b < 127) & ~(_UPPER | _LOWER | _DIGIT | _STOP)
_BYTE_KINDS = (_UPPER, _DIGIT, _STOP, _MARK, _b > 127, _b == 10)


def passage_signs(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Signs of each passage, and where each text's passages begin; a text without words has one of zeros."""
    words = hashed_words(texts)
    n = np.diff(words.bounds)
    count = np.maximum(1, -(-n // PASSAGE_WORDS))
    bounds = np.concatenate([[0], np.cumsum(count)])
    number = np.arange(bounds[-1]) - np.repeat(bounds[:-1], count)
    first = np.repeat(words.bounds[:-1], count) + number * PASSAGE_WORDS
    last = np.minimum(first + PASSAGE_WORDS, np.repeat(words.bounds[1:], count))
    held = np.maximum(1, last - first)

    def total(values: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(values) + 1)
        np.cumsum(values, out=sums[1:])
        return sums[b] - sums[a]

    columns = [np.log1p(last - first), (last > first).astype(float)]
    if len(words.hashes):
        data, starts, ends = texts.data, words.starts, words.ends
        some = last > first
        a = np.where(some, starts[np.minimum(first, len(starts) - 1)], 0)
        b = np.where(some, ends[np.maximum(last, 1) - 1], 0)
        length = np.maximum(1, b - a)
        columns += [total(kind[data], a, b) / length for kind in _BYTE_KINDS]
        columns.append(length / held / 10)
        columns.append(total(_UPPER[data[starts]], first, last) / held)
        columns.append(total(_MARK[data[ends - 1]], first, last) / held)
        columns.append(total((ends - starts) ** 2, first, last) / held / 100)
        for back in (1, 2, 3, 4):
            same = np.zeros(len(starts), bool)
            same[back:] = words.hashes[back:] == words.hashes[:-back]
            columns.append(total(same, first, last) / held)
    else:
        columns += [np.zeros(len(first))] * (len(_BYTE_KINDS) + 8)
    return np.column_stack(columns).astype(np.float32), bounds


SIGNS = 2 + len(_BYTE_KINDS) + 8


class AttentionModel:
    """Passage encoder, gated attention and document score, with gradients for training."""

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        shapes = {"W": (SIGNS, _HIDDEN), "b": (_HIDDEN,), "V": (_HIDDEN, _GATE), "U": (_HIDDEN, _GATE), "w": (_GATE,), "c": (_HIDDEN,), "d": (1,)}
        self.weights = {k: rng.normal(0, 0.3, s) if len(s) > 1 or k in "wc" else np.zeros(s) for k, s in shapes.items()}
        self.mean, self.spread = np.zeros(SIGNS, np.float32), np.ones(SIGNS, np.float32)

    def _forward(self, signs: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
        p, first = self.weights, bounds[:-1]
        count = np.diff(bounds)
        x = np.clip((signs - self.mean) / self.spread, -8, 8)
        h = np.tanh(x @ p["W"] + p["b"])
        tanh, gate = np.tanh(h @ p["V"]), 1 / (1 + np.exp(-h @ p["U"]))
        attention = (tanh * gate) @ p["w"]
        attention = np.exp(attention - np.repeat(np.maximum.reduceat(attention, first), count))
        attention /= np.repeat(np.add.reduceat(attention, first), count)
        whole = np.add.reduceat(h * attention[:, None], first, axis=0)
        score = 1 / (1 + np.exp(-(whole @ p["c"] + p["d"])))
        return {"x": x, "h": h, "tanh": tanh, "gate": gate, "attention": attention, "whole": whole, "score": score}

    def score(self, signs: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return self._forward(signs, bounds)["score"]

    def _gradients(self, signs: np.ndarray, bounds: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        p, f, count = self.weights, self._forward(signs, bounds), np.diff(bounds)
        wrong = (f["score"] - labels) / len(labels)
        from_whole = np.repeat(wrong, count)[:, None] * p["c"]
        a = f["attention"]
        pull = (f["h"] * from_whole).sum(axis=1)
        pull = a * (pull - np.repeat(np.add.reduceat(a * pull, bounds[:-1]), count))
        to_tanh = pull[:, None] * p["w"] * f["gate"] * (1 - f["tanh"] ** 2)
        to_gate = pull[:, None] * p["w"] * f["tanh"] * f["gate"] * (1 - f["gate"])
        to_h = a[:, None] * from_whole + to_tanh @ p["V"].T + to_gate @ p["U"].T
        to_x = to_h * (1 - f["h"] ** 2)
        return {
            "W": f["x"].T @ to_x, "b": to_x.sum(axis=0), "V": f["h"].T @ to_tanh, "U": f["h"].T @ to_gate,
            "w": (f["tanh"] * f["gate"]).T @ pull, "c": f["whole"].T @ wrong, "d": wrong.sum(keepdims=True),
        }

    def fit(self, signs: np.ndarray, bounds: np.ndarray, labels: np.ndarray, steps: int = _STEPS) -> AttentionModel:
        """Adam on the log loss of all given documents at once."""
        self.mean, self.spread = signs.mean(axis=0), signs.std(axis=0) + np.float32(1e-3)
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}
        labels = labels.astype(np.float32)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            for k, g in self._gradients(signs, bounds, labels).items():
                g = g + 1e-4 * self.weights[k]
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                rate = 0.03 / (1 + step / 200)
                self.weights[k] = self.weights[k] - rate * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
        return self


def learn_quality(docs: DataFrame, labels: DataFrame, usable: Column, sample: int = SAMPLE_DOCUMENTS) -> AttentionModel:
    """A model from at most ``sample`` labelled documents for whose ``doc_id`` ``usable`` holds.

    ``labels`` has doc_id and quality (1 good, 0 bad; null: no label).
    Without labelled documents every text gets a score of a half or so. Of rows
    that repeat a labelled id one is learned from, always the same.
    """
    known = labels.where(usable & F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
    known = known.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def signs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch["text"]):
                found, bounds = passage_signs(texts)
                bags = [found[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
                own = batch.slice(texts.first_row, len(texts))
                yield pa.RecordBatch.from_arrays([own["doc_id"], own["quality"], pa.array(bags, pa.binary())], schema.names)

    # The sample's ids are few, whatever the input, so they go to every task and no text is shuffled.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", F.col("quality").cast("int").alias("quality"), "text")
    schema = StructType([rows.schema["doc_id"], *StructType.fromDDL("quality int, bag binary")])
    found = rows.mapInArrow(signs, schema).groupBy("doc_id").agg(F.min("quality").alias("quality"), F.min("bag").alias("bag")).collect()
    found.sort(key=lambda r: r["doc_id"])
    model = AttentionModel()
    if not found:
        return model
    bags = [np.frombuffer(r["bag"], np.float32).reshape(-1, SIGNS) for r in found]
    bounds = np.concatenate([[0], np.cumsum([len(x) for x in bags])])
    return model.fit(np.concatenate(bags), bounds, np.array([r["quality"] for r in found], float))


def score_quality(docs: DataFrame, model: AttentionModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.3 on) instead of ``text``.

    A null or empty text is one empty passage and gets its score like any other.
    Columns of ``docs`` that are called like the added ones are replaced by them.
    """
    kept = [f for f in docs.schema.fields if f.name.lower() not in (text.lower(), "score", "predicted")]
    schema = StructType([*kept, StructField("score", DoubleType()), StructField("predicted", IntegerType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _scores(model, batch[text])
            columns = [*(batch[f.name] for f in kept), pa.array(found, pa.float64()), pa.array((found >= KEPT_FROM).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.mapInArrow(score, schema)


def keep_good(docs: DataFrame, model: AttentionModel, text: str = "text") -> DataFrame:
    """The documents whose score is 0.3 or more, with all their columns; repeated rows stay or go together."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(model, batch[text]) >= KEPT_FROM))

    return docs.mapInArrow(keep, docs.schema)


def _scores(model: AttentionModel, column: pa.Array) -> np.ndarray:
    return np.concatenate([np.zeros(0), *(model.score(*passage_signs(texts)) for texts in text_slices(column))])
