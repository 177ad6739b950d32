"""Finding benchmark items inside training documents by MinHash containment search.

Items are split into classes of about equal size, and a document is seen, for
each class, as overlapping windows of twice the class's largest item. Against
a window of its own scale an item has a fair Jaccard similarity even when the
whole document is a thousand times longer, so that one of 64 MinHash values
agrees. Every pair found this way is verified by counting the item's shingles
in the whole document.

A window can agree with an item only where it holds one of the shingles that
give the items' MinHash values. Tasks test for those first and hash windows
only around them, which finds the same pairs with a small part of the work.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from cartwheel.llm.stages import stored
from cartwheel.llm.words import Texts, hashed_words, shingles, text_slices

MIN_CONTAINMENT = 0.8
SIGNATURE = 64
#: Shingles of the items that are searched for in one pass; more items take more passes.
BLOCK_SHINGLES = 2_000_000

_rng = np.random.default_rng(97)
_FACTORS = (_rng.integers(1, 2**62, SIGNATURE, dtype=np.uint64) * np.uint64(2) + np.uint64(1))[:, None]
_LOW = np.uint64((1 << 20) - 1)


def _ranks(grams: np.ndarray) -> np.ndarray:
    """Each of the 64 hash functions' values of each shingle."""
    x = grams[None, :] * _FACTORS
    return (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)


class ItemIndex:
    """MinHash values of a bounded block of items, by size class."""

    def __init__(self, items: list[np.ndarray], least: float = MIN_CONTAINMENT):
        self.items, self.least = items, least
        self.classes: dict[int, dict[tuple[int, int], list[int]]] = defaultdict(lambda: defaultdict(list))
        marks: dict[int, list[np.ndarray]] = defaultdict(list)
        for number, grams in enumerate(items):
            ranks = _ranks(grams)
            best = ranks.argmin(axis=1)
            size = 1 << (len(grams) - 1).bit_length()
            for i, at in enumerate(best):
                self.classes[size][i, int(ranks[i, at])].append(number)
            marks[size].append(grams[best])
        self.marks = {size: np.unique(np.concatenate(found)) for size, found in marks.items()}
        self.all_marks = np.unique(np.concatenate(list(self.marks.values())))
        self.maybe = np.zeros(int(_LOW) + 1, bool)
        self.maybe[self.all_marks & _LOW] = True

    def find(self, texts: Texts) -> Iterator[tuple[int, int, int]]:
        """(text, item, shared shingles) for every item that a text contains."""
        grams, bounds = shingles(hashed_words(texts))
        hits = np.flatnonzero(self.maybe[grams & _LOW])
        hits = hits[np.isin(grams[hits], self.all_marks)]
        for owner in np.unique(np.searchsorted(bounds, hits, "right") - 1):
            own = grams[bounds[owner] : bounds[owner + 1]]
            first, end = np.searchsorted(hits, bounds[owner : owner + 2])
            candidates = sorted(self._candidates(own, hits[first:end] - bounds[owner]))
            if not candidates:
                continue
            whole = np.unique(own)
            for item in candidates:
                wanted = self.items[item]
                at = np.minimum(np.searchsorted(whole, wanted), len(whole) - 1)
                shared = int((whole[at] == wanted).sum())
                if shared >= self.least * len(wanted) - 1e-9:
                    yield int(owner), item, shared

    def _candidates(self, own: np.ndarray, near: np.ndarray) -> set[int]:
        found: set[int] = set()
        for size, marks in self.marks.items():
            at = near[np.isin(own[near], marks)]
            table = self.classes[size]
            for window in np.unique(np.concatenate([at // size, at // size - 1])):
                part = own[max(0, window * size) : (window + 2) * size]
                for i, rank in enumerate(_ranks(part).min(axis=1).tolist()):
                    found.update(table.get((i, rank), ()))
        return found


def _item_blocks(items: DataFrame, item_id: str, text: str) -> Iterator[list[tuple[object, np.ndarray]]]:
    """The items with their distinct shingles, in blocks of bounded size."""
    rows = items.select(F.col(item_id).alias("id"), F.col(text).alias("text")).distinct()
    schema = StructType([StructField("id", items.schema[item_id].dataType), *StructType.fromDDL("grams binary")])

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for texts in text_slices(batch["text"]):
                found, bounds = shingles(hashed_words(texts))
                out += [np.unique(found[a:b]).tobytes() for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(out, pa.binary())], ["id", "grams"])

    block: list[tuple[object, np.ndarray]] = []
    held = 0
    for row in rows.mapInArrow(grams, schema).where("length(grams) > 0").toLocalIterator():
        block.append((row["id"], np.frombuffer(row["grams"], np.uint64)))
        held += len(block[-1][1])
        if held >= BLOCK_SHINGLES:
            yield block
            block, held = [], 0
    if block:
        yield block


def find_items(
    docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text"
) -> DataFrame:
    """One row for each document and benchmark item of which it holds 80 % or more.

    Columns: the two ids, ``n_shingles`` (distinct five-word shingles of the
    item), ``shared`` and ``containment``. Null and empty texts contain nothing
    and are contained in nothing; a text of one to four words counts as one
    shingle. Repeated documents give a row each; repeated items count once.
    """
    spark = docs.sparkSession
    schema = StructType(
        [
            StructField(doc_id, docs.schema[doc_id].dataType),
            StructField(item_id, items.schema[item_id].dataType),
            StructField("n_shingles", LongType()),
            StructField("shared", LongType()),
            StructField("containment", DoubleType()),
        ]
    )
    narrow = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    found = None
    for block in _item_blocks(items, item_id, text):
        shared_block = spark.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch], held=shared_block) -> Iterator[pa.RecordBatch]:
            index = ItemIndex([grams for _, grams in held.value])
            for batch in batches:
                hits = [
                    (texts.first_row + row, item, shared)
                    for texts in text_slices(batch["text"])
                    for row, item, shared in index.find(texts)
                ]
                if hits:
                    rows, numbers, counts = (list(x) for x in zip(*hits))
                    sizes = [len(index.items[i]) for i in numbers]
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch["id"].take(pa.array(rows)),
                            pa.array([held.value[i][0] for i in numbers]),
                            pa.array(sizes, pa.int64()),
                            pa.array(counts, pa.int64()),
                            pa.array(np.array(counts) / np.array(sizes)),
                        ],
                        schema.names,
                    )

        part = stored(narrow.mapInArrow(search, schema))
        found = part if found is None else found.unionByName(part)
    return found if found is not None else spark.createDataFrame([], schema)


def without_items(docs: DataFrame, items: DataFrame, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """``docs`` without the documents that contain a benchmark item; all columns stay as they are."""
    for block in _item_blocks(items, item_id, text):
        shared_block = docs.sparkSession.sparkContext.broadcast([grams for _, grams in block])

        def keep(batches: Iterator[pa.RecordBatch], held=shared_block) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(held.value)
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                for texts in text_slices(batch[text]):
                    for row, _, _ in index.find(texts):
                        clean[texts.first_row + row] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs
