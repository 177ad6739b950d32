"""Removing passages that repeat across documents, by content-defined chunking.

A gear hash rolls over each text's bytes. The text is cut where that hash is
smaller than at all bytes near by, so that cuts depend on the content around
them alone and move along with it when something is inserted before. Chunks
are compared by digest over the whole corpus; the first place of each chunk
(smallest document id, then position) keeps it. A later run of known chunks is
cut from its text if it is long enough to be a passage rather than a phrase.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cartwheel.llm.stages import free_name, stored
from cartwheel.llm.words import text_slices

#: A cut has the smallest hash within so many bytes on either side; chunks have about twice the length.
REACH = 24
#: Shorter runs of repeated chunks stay. With the parts of chunks at its ends, a run of this length is about 30 words.
MIN_RUN_BYTES = 96
#: A longer stretch without white space is no word but unspaced writing, a link or encoded data.
WORD_BYTES = 48

_GEAR = np.random.default_rng(5).integers(0, 2**32, 256, dtype=np.uint32)
_SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The gear hash at each byte: it shifts by four bits a byte, so eight bytes have a say in it."""
    h = _GEAR[data]
    for back in (1, 2, 4):
        h[back:] = h[back:] + (h[:-back] << np.uint32(4 * back))
    return h


def cut_points(data: np.ndarray) -> np.ndarray:
    """Where the chunks of ``data`` begin, followed by its length; equal smallest hashes near by make no cut."""
    if len(data) <= 2 * REACH:
        return np.array([0, len(data)]) if len(data) else np.array([0])
    h = gear_hashes(data)
    # least[i]: smallest of the REACH hashes from i on, by windows of 8, 16 and then 24.
    least = h
    for step in (1, 2, 4, 8):
        least = np.minimum(least[:-step], least[step:])
    least = np.minimum(least[: -(REACH - 16)], least[REACH - 16 :])
    inner = h[REACH:-REACH]
    cuts = np.flatnonzero((inner < least[: len(inner)]) & (inner < least[REACH + 1 :])) + REACH
    return np.concatenate([[0], cuts, [len(data)]])


def _trimmed(data: np.ndarray, start: int, end: int) -> tuple[int, int]:
    """The run without the parts of words at its ends, or of characters where no white space is near."""
    if start > 0:
        blank = np.flatnonzero(_SPACES[data[start : min(end, start + WORD_BYTES)]])
        if len(blank):
            start += int(blank[0])
        else:
            while start < end and data[start] & 0xC0 == 0x80:
                start += 1
    if end < len(data):
        near = max(start, end - WORD_BYTES)
        blank = np.flatnonzero(_SPACES[data[near:end]])
        if len(blank):
            end = near + int(blank[-1])
        else:
            while start < end and data[end] & 0xC0 == 0x80:
                end -= 1
    return start, end


def repeated_runs(data: np.ndarray, repeated: np.ndarray) -> list[tuple[int, int]]:
    """Byte ranges to cut, given the numbers of the chunks that stand elsewhere first."""
    cuts = cut_points(data)
    flags = np.zeros(len(cuts) + 1, np.int8)
    flags[np.asarray(repeated, np.int64) + 1] = 1
    turns = np.diff(flags)
    runs = zip(cuts[np.flatnonzero(turns == 1)], cuts[np.flatnonzero(turns == -1)])
    found = []
    for start, end in runs:
        if end - start >= MIN_RUN_BYTES or end - start == len(data):
            start, end = _trimmed(data, int(start), int(end))
            if start < end:
                found.append((start, end))
    return found


def _row_key(doc_id: str, text: str) -> Column:
    """Names a document by id and text, so that repeated ids and null ids are told apart."""
    return F.xxhash64(F.col(doc_id), F.coalesce(F.col(text), F.lit("")), F.lit(1))


def repeated_chunks(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(row_key, repeated): for each document that has any, the numbers of its chunks that stand elsewhere first."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch["text"]):
                found = []
                for a, b in zip(texts.offsets, texts.offsets[1:]):
                    data = texts.data[a:b]
                    cuts, raw = cut_points(data).tolist(), data.tobytes()
                    found.append([xxhash.xxh3_64_intdigest(raw[s:e]) - 2**63 for s, e in zip(cuts, cuts[1:])])
                own = batch.slice(texts.first_row, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [own["id"], own["row_key"], pa.array(found, pa.list_(pa.int64()))], ["id", "row_key", "digests"]
                )

    schema = StructType(
        [StructField("id", docs.schema[doc_id].dataType), *StructType.fromDDL("row_key long, digests array<long>")]
    )
    rows = docs.select(F.col(doc_id).alias("id"), _row_key(doc_id, text).alias("row_key"), F.col(text).alias("text"))
    chunks = stored(rows.mapInArrow(digests, schema)).select("id", "row_key", F.posexplode("digests").alias("at", "digest"))
    place = F.struct("id", "row_key", "at")
    first = (
        chunks.groupBy("digest")
        .agg(F.min(place).alias("first"), F.max(place).alias("last"))
        .where(F.col("first") != F.col("last"))
        .select("digest", F.col("first.row_key").alias("first_key"), F.col("first.at").alias("first_at"))
    )
    return (
        chunks.join(first, "digest")
        .where((F.col("row_key") != F.col("first_key")) | (F.col("at") != F.col("first_at")))
        .groupBy("row_key")
        .agg(F.collect_set("at").alias("repeated"))
    )


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", removed_bytes: str = "removed_bytes") -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and their length in the column ``removed_bytes``.

    All rows stay, also those of which nothing is left; other columns stay as
    they are, but one that is called like the added column is replaced by it. A null text stays null. Rows that are equal in id and text count
    as one document and keep the same parts. Digests have 64 bits; a passage
    has several chunks, so a chance match cuts nothing but a single very long
    chunk, about once in 10**19 pairs.
    """
    docs = docs.select([c for c in docs.columns if c.lower() != removed_bytes.lower()])
    key, numbers = free_name(docs, "_row_key"), free_name(docs, "_repeated")
    found = repeated_chunks(docs, doc_id, text).withColumnsRenamed({"row_key": key, "repeated": numbers})
    marked = docs.withColumn(key, _row_key(doc_id, text)).join(found, key, "left")
    names, schema = docs.columns, StructType([*docs.schema.fields, StructField(removed_bytes, LongType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed = batch[text].to_pylist(), [0] * batch.num_rows
            repeated = batch[numbers]
            for row in np.flatnonzero(repeated.is_valid().to_numpy(zero_copy_only=False)):
                raw, kept, at = texts[row].encode(), [], 0
                for start, end in repeated_runs(np.frombuffer(raw, np.uint8), repeated[row].as_py()):
                    kept.append(raw[at:start])
                    removed[row] += end - start
                    at = end
                texts[row] = b"".join([*kept, raw[at:]]).decode()
            columns = [pa.array(texts, batch[text].type) if name == text else batch[name] for name in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(removed, pa.int64())], schema.names)

    return marked.mapInArrow(cut, schema)
