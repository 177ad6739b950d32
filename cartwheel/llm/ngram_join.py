"""Near duplicates by an exact join of word-shingle sets at a Jaccard similarity of 0.8.

Every set is written in one global order, rare shingles first. Two sets that
are similar enough share a shingle among the first fifth of each, so only such
sets meet. What meets is joined with a prefix tree: the sets are stored in a
trie, a query walks down it, sets with a common beginning share the overlap
counted so far, and a branch is left as soon as the shingles that remain can't
reach the overlap needed.

The result asks for groups, not for pairs, so pairs are not listed:

1. Of all sets that share a shingle in this way, each is joined with the
   most central of them only. In a large group of near copies that links nearly everything.
2. Where a shared shingle still connects sets of different groups, the sets
   outside its largest group are held against all others. Parity bits of the
   sets rule out most of these pairs before the trie sees them.

So every pair that could link two groups is looked at, and no link is lost.
Sets have 64-bit names made of their shingles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from cartwheel.llm.components import connected_components
from cartwheel.llm.stages import free_name, stored, sum_parts, summed
from cartwheel.llm.words import hashed_words, mixed, shingles, text_slices

_SKETCH_BITS = 18
_CHUNK, _STREAM = 256, 4096
#: So few sets are compared one by one, more in arrays.
_FEW = 16


def needed_overlap(a: int | np.ndarray, b: int | np.ndarray) -> int | np.ndarray:
    """Least number of shared shingles with which 100 * shared >= 80 * union holds for sets of these sizes."""
    return (4 * (a + b) + 8) // 9


def _sets(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(row, distinct shingles) of every text."""
    for texts in text_slices(column):
        grams, bounds = shingles(hashed_words(texts))
        for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
            own = np.sort(grams[a:b])
            yield texts.first_row + i, own[np.r_[True, own[1:] != own[:-1]]] if len(own) else own


def _name(grams: np.ndarray) -> int:
    """The set's name: a sum, so that order plays no part."""
    return int(mixed(grams + np.uint64(7)).sum(dtype=np.uint64).astype(np.int64))


def _parity(grams: np.ndarray) -> bytes:
    """For each of 1024 hash values, or as many as the set has shingles: is the number of its shingles odd?"""
    size = max(1024, 1 << max(0, len(grams) - 1).bit_length())
    odd = np.bincount((grams >> np.uint64(20)) % np.uint64(size), minlength=size) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def _ordered(grams: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """The set in the global order: by how common a shingle is, then by hash."""
    level = levels[grams >> np.uint64(64 - _SKETCH_BITS)].astype(np.uint64)
    return np.sort((grams >> np.uint64(4)) | (level << np.uint64(60)))


def _described(rows: DataFrame, id_field: StructField) -> tuple[DataFrame, np.ndarray]:
    """Name, size and parity bits of each text's set; and how common shingles are, in 16 levels by hash range."""
    fields = "row_key long, name long, n long, parity binary, slot long, part binary"
    schema = StructType([StructField("id", id_field.dataType), *StructType.fromDDL(fields)])
    id_type = to_arrow_type(id_field.dataType)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << _SKETCH_BITS)
        for batch in batches:
            names, sizes, parities, held = [], [], [], []
            for _, grams in _sets(batch["text"]):
                names.append(_name(grams) if len(grams) else None)
                sizes.append(len(grams))
                parities.append(_parity(grams))
                held.append(grams >> np.uint64(64 - _SKETCH_BITS))
                if len(held) == 1000:
                    counts += np.bincount(np.concatenate(held), minlength=len(counts))
                    held = []
            if held:
                counts += np.bincount(np.concatenate(held), minlength=len(counts))
            none = [pa.nulls(batch.num_rows, pa.int64()), pa.nulls(batch.num_rows, pa.binary())]
            columns = [pa.array(names, pa.int64()), pa.array(sizes, pa.int64()), pa.array(parities, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["row_key"], *columns, *none], schema.names)
        parts = sum_parts(counts)
        none = [pa.nulls(len(parts), kind) for kind in (id_type, pa.int64(), pa.int64(), pa.int64(), pa.binary())]
        yield pa.RecordBatch.from_arrays([*none, pa.array(parts["slot"], pa.int64()), pa.array(parts["part"], pa.binary())], schema.names)

    found = stored(rows.mapInArrow(describe, schema))
    counts = summed(found.where("slot is not null").select("slot", "part"), 1 << _SKETCH_BITS)
    levels = np.clip(np.log2(np.maximum(1, counts / max(1.0, counts.mean()))), 0, 15).astype(np.uint8)
    return found.where("slot is null").drop("slot", "part"), levels


def _meetings(rows: DataFrame, levels: np.ndarray) -> DataFrame:
    """(gram, name, at, held): sets that share an early shingle, its place in each, and how many sets hold it."""

    def early(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, found = [], []
            for _, grams in _sets(batch["text"]):
                if len(grams):
                    names.append(_name(grams))
                    found.append(_ordered(grams, levels)[: len(grams) - (4 * len(grams) + 4) // 5 + 1].view(np.int64))
            if names:
                lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, found)]).astype(np.int32), np.concatenate(found))
                yield pa.RecordBatch.from_arrays([pa.array(names), lists], ["name", "grams"])

    # Equal sets count once from here on. A shingle of very many sets is counted before the shuffle
    # and then met in a plain join, which Spark splits where one key holds much.
    sets = rows.select("text").mapInArrow(early, "name long, grams array<long>").groupBy("name").agg(F.first("grams").alias("grams"))
    every = stored(sets).select("name", F.posexplode("grams").alias("at", "gram"))
    shared = stored(every.groupBy("gram").agg(F.count(F.lit(1)).alias("held")).where("held > 1"))
    return stored(every.join(shared, "gram").select("gram", "name", "at", "held"))


class GramTrie:
    """Ordered sets in a trie whose nodes hold runs of shingles."""

    def __init__(self, sets: list[np.ndarray]):
        order = sorted(range(len(sets)), key=lambda i: sets[i][:4].tolist())
        order = [i for _, same in groupby(order, key=lambda i: sets[i][:4].tolist()) for i in sorted(same, key=lambda i: sets[i].tolist())]
        self.sets, self.order = sets, order
        self.shared = [self._common(sets[a], sets[b]) for a, b in zip(order, order[1:])]
        self.root = self._node(0, len(order), 0)

    @staticmethod
    def _common(a: np.ndarray, b: np.ndarray) -> int:
        n = min(len(a), len(b))
        differ = a[:n] != b[:n]
        at = int(differ.argmax()) if n else 0
        return at if n and differ[at] else n

    def _node(self, first: int, end: int, depth: int) -> tuple:
        """(run of shingles, depth after it, smallest and largest set below, sets that end here, children)."""
        todo = [(first, end, depth, top := [])]
        while todo:  # no recursion: a trie can be as deep as it has sets
            first, end, depth, into = todo.pop()
            to = min(self.shared[first : end - 1]) if end - first > 1 else len(self.sets[self.order[first]])
            sizes = [len(self.sets[i]) for i in self.order[first:end]]
            at, ends, children = first, [], []
            while at < end and len(self.sets[self.order[at]]) == to:
                ends.append(self.order[at])
                at += 1
            into.append((self.sets[self.order[first]][depth:to], to, min(sizes), max(sizes), ends, children))
            start = at
            for i in range(at, end):
                if i + 1 == end or self.shared[i] <= to:
                    todo.append((start, i + 1, to, children))
                    start = i + 1
        return top[0]

    def similar(self, query: np.ndarray) -> list[int]:
        """Numbers of the stored sets that are similar to ``query``."""
        found, todo, size = [], [(self.root, 0)], len(query)
        while todo:
            (run, depth, least, most, ends, children), overlap = todo.pop()
            rest = size
            if len(run):
                at = np.searchsorted(query, run)
                overlap += int((query[np.minimum(at, size - 1)] == run).sum())
                rest = size - int(at[-1])
            # What can still be shared is bounded by what remains of the sets below and of the query.
            if overlap + most - depth < needed_overlap(size, most) or overlap + rest < needed_overlap(size, least):
                continue
            found += [i for i in ends if overlap >= needed_overlap(size, depth)]
            todo += [(child, overlap) for child in children]
        return found


def _similar_pairs(pairs: DataFrame, rows: DataFrame, sets: DataFrame, levels: np.ndarray) -> DataFrame:
    """Those of ``pairs`` (a, b) that are similar; a's set is looked up in tries of its partners."""
    pairs = stored(pairs)
    # A set with very many partners is sent to several tasks, each with a part of them.
    split = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / _STREAM).cast("int").alias("tasks"))
    partners = pairs.join(split, "a").select("a", F.pmod(F.hash("b"), F.col("tasks")).alias("task"), F.lit(1).alias("side"), F.col("b").alias("name"))
    queries = split.select("a", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)).alias("task"), F.lit(0).alias("side"), F.col("a").alias("name"))
    # Texts are sent rather than sets, as they take half the room.
    meeting = queries.unionByName(partners).join(sets.select("name", "row_key"), "name").join(rows.select("row_key", "text"), "row_key")

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, query, names, held = None, None, [], []

        def links() -> Iterator[tuple[int, int]]:
            if held:
                yield from ((now[0], names[i]) for i in GramTrie(held).similar(query))
            names.clear()
            held.clear()

        for batch in batches:
            out = []
            columns = (batch[c].to_pylist() for c in ("a", "task", "side", "name"))
            for a, task, side, name, (_, grams) in zip(*columns, _sets(batch["text"])):
                if (a, task) != now:
                    out += links()
                    now = (a, task)
                own = _ordered(grams, levels)
                if side == 0:
                    query = own
                    continue
                names.append(name)
                held.append(own)
                if len(held) == _CHUNK:
                    out += links()
            yield _pair_batch(out)
        yield _pair_batch(list(links()))

    dealt = meeting.drop("row_key").repartition("a", "task").sortWithinPartitions("a", "task", "side")
    return stored(dealt.mapInArrow(walk, "a long, b long"))


def _pair_batch(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    columns = np.array(pairs, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(columns[:, 0]), pa.array(columns[:, 1])], ["a", "b"])


def _folded(bits: np.ndarray, words: int) -> np.ndarray:
    """The parity bits for fewer hash values: halves are added up until a row has ``words`` words."""
    while bits.shape[-1] > words:
        half = bits.shape[-1] // 2
        bits = bits[..., :half] ^ bits[..., half:]
    return bits


def _possible(n: np.ndarray, bits: np.ndarray, other_n: np.ndarray, other_bits: np.ndarray) -> np.ndarray:
    """Whether sizes and parity bits allow two sets to be similar: each differing bit is a shingle not shared."""
    words = min(bits.shape[-1], other_bits.shape[-1])
    differ = np.bitwise_count(_folded(bits, words) ^ _folded(other_bits, words)).sum(axis=-1, dtype=np.int64)
    return np.minimum(np.minimum(n, other_n), (n + other_n - differ) // 2) >= needed_overlap(n, other_n)


def _pair_possible(n: int, bits: bytes, other_n: int, other_bits: bytes) -> bool:
    """As ``_possible`` for a single pair, where plain integers are faster than arrays."""
    width, folded = 8 * min(len(bits), len(other_bits)), 0
    for raw in (bits, other_bits):
        number, size = int.from_bytes(raw, "little"), 8 * len(raw)
        while size > width:
            size //= 2
            number = (number >> size) ^ (number & ((1 << size) - 1))
        folded ^= number
    return min(n, other_n, (n + other_n - folded.bit_count()) // 2) >= needed_overlap(n, other_n)


def _by_length(raw: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, their parity bits) for each length that occurs."""
    lengths = np.array([len(x) for x in raw])
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, np.frombuffer(b"".join([raw[i] for i in rows]), np.uint64).reshape(len(rows), -1)


def _star_pairs(meetings: DataFrame, sets: DataFrame) -> DataFrame:
    """Each set with the most central ones that it meets, where the two may be similar.

    The text that near copies were made from shares more with each of them
    than they share with one another. So it meets the most sets.
    """
    central = meetings.groupBy("name").agg(F.sum("held").alias("met"))
    best = stored(meetings.join(central, "name").groupBy("gram").agg(F.max(F.struct("met", "name"))["name"].alias("a")))
    pairs = meetings.join(best, "gram").select("a", F.col("name").alias("b")).where("a != b").distinct()
    known = sets.select("name", "n", "parity")
    both = pairs.join(known.withColumnsRenamed({"name": "a", "n": "n1", "parity": "p1"}), "a")
    both = both.join(known.withColumnsRenamed({"name": "b", "n": "n2", "parity": "p2"}), "b").select("a", "b", "n1", "p1", "n2", "p2")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits, sizes = np.zeros(batch.num_rows, bool), (batch["n1"].to_numpy(), batch["n2"].to_numpy())
            first, second = batch["p1"].to_pylist(), batch["p2"].to_pylist()
            for rows, bits in _by_length(first):
                for inner, others in _by_length([second[i] for i in rows]):
                    own = rows[inner]
                    fits[own] = _possible(sizes[0][own], bits[inner], sizes[1][own], others)
            yield batch.select(["a", "b"]).filter(pa.array(fits))

    return both.mapInArrow(keep, "a long, b long")


def _bridging_pairs(meetings: DataFrame, sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs of sets that meet, belong to different groups as yet and may be similar."""
    labelled = sets.select("name", "n").join(groups.withColumnRenamed("node", "name"), "name", "left")
    # Similar sets differ by a quarter in size at most, so they share one of two neighbouring size classes.
    size_class = F.floor(F.log("n") / math.log(1.2501))
    labelled = meetings.select("gram", "name", "at").join(labelled, "name").select(
        "name", "at", F.coalesce("component", "name").alias("component"), "gram", F.explode(F.array(size_class, size_class + 1)).alias("class")
    )
    labelled = stored(labelled.withColumn("gram", F.xxhash64("gram", "class")).drop("class"))
    sizes = labelled.groupBy("gram", "component").agg(F.count(F.lit(1)).alias("size"))
    largest = (
        sizes.groupBy("gram")
        .agg(F.max(F.struct("size", "component")).alias("top"), F.count(F.lit(1)).alias("groups"), F.sum("size").alias("all"))
        .where("groups > 1")
        .select("gram", F.col("top.component").alias("top"), (F.col("all") - F.col("top.size")).alias("few"), "all")
    )
    largest = stored(largest)
    # Blocks: so many of the sets outside the largest group, against so many of all sets that share the shingle.
    members = labelled.join(largest, "gram").withColumns(
        {"blocks": F.ceil(F.col("few") / _STREAM).cast("int"), "tasks": F.ceil(F.col("all") / (4 * _STREAM)).cast("int")}
    )
    block, task = F.pmod(F.hash("name"), F.col("blocks")), F.pmod(F.hash("name", F.lit(1)), F.col("tasks"))
    every_task, every_block = (F.explode(F.sequence(F.lit(0), F.col(c) - 1)) for c in ("tasks", "blocks"))
    columns = ["gram", "name", "at", "component"]
    few = members.where("component != top").select(*columns, F.lit(0).alias("side"), block.alias("block"), every_task.alias("task"))
    all_ = members.select(*columns, F.lit(1).alias("side"), every_block.alias("block"), task.alias("task"))
    meeting = few.unionByName(all_).join(sets.select("name", "n", "parity"), "name")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, few_rows, known = None, [], []
        for batch in batches:
            found: dict[tuple[int, int], None] = {}
            columns = (batch[c].to_pylist() for c in ("gram", "block", "task", "side", "name", "component", "n", "at", "parity"))
            for gram, block, task, side, name, component, n, at, parity in zip(*columns):
                if (gram, block, task) != now:
                    now, few_rows, known = (gram, block, task), [], []
                if side == 0:
                    few_rows.append((name, component, n, n - at, parity))
                    continue
                if len(few_rows) <= _FEW:
                    for other, label, size, rest, bits in few_rows:
                        if label != component and min(n - at, rest) >= needed_overlap(n, size):
                            if _pair_possible(n, parity, size, bits):
                                found[min(name, other), max(name, other)] = None
                    continue
                if not known:
                    names, labels, sizes, rests, raw = zip(*few_rows)
                    numbers = np.array([names, labels, sizes, rests])
                    known = [(numbers[:, rows], bits) for rows, bits in _by_length(raw)]
                own = np.frombuffer(parity, np.uint64)
                for (names, labels, sizes, rests), bits in known:
                    # The first shingle that similar sets share is followed by enough others in both.
                    fits = (labels != component) & (np.minimum(n - at, rests) >= needed_overlap(n, sizes))
                    if fits.any():
                        fits &= _possible(n, own, sizes, bits)
                    found |= {(min(name, x), max(name, x)): None for x in names[fits].tolist()}
            yield _pair_batch(list(found))

    keys = ["gram", "block", "task"]
    dealt = meeting.repartition(*keys).sortWithinPartitions(*keys, "side")
    return dealt.mapInArrow(compare, "a long, b long").distinct()


def _components(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """(id, row_key, n, component) for every row of ``docs``; without words there is no component."""
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(doc_id).alias("id"), _row_key(doc_id, text).alias("row_key"), body.alias("text"))
    described, levels = _described(rows, docs.schema[doc_id])
    sets = stored(described.where("n > 0").groupBy("name").agg(F.first("n").alias("n"), F.first("parity").alias("parity"), F.min("row_key").alias("row_key")))
    meetings = _meetings(rows, levels)
    links = _similar_pairs(_star_pairs(meetings, sets), rows, sets, levels)
    groups = connected_components(links)
    more = _similar_pairs(_bridging_pairs(meetings, sets, groups), rows, sets, levels)
    if not more.isEmpty():
        groups = connected_components(links.unionByName(more))
    named = described.join(groups.withColumnRenamed("node", "name"), "name", "left").withColumn("component", F.coalesce("component", "name"))
    return named.select("id", "row_key", "n", "component")


def _row_key(doc_id: str, text: str) -> Column:
    return F.xxhash64(F.col(doc_id), F.coalesce(F.col(text), F.lit("")), F.lit(3))


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, row_key, n_shingles, component_id) for every row of ``docs``.

    Two documents are linked if they share 80 % of all their distinct
    five-word shingles; ``component_id`` is the smallest id that links lead
    to. A text of one to four words is one shingle; texts without words have
    none and stay alone, as do null texts. Repeated rows are in one group. A
    null id counts as larger than all others. ``row_key`` is a hash of id and
    text.
    """
    named = _components(docs, doc_id, text)
    least = stored(named.where("n > 0").groupBy("component").agg(F.min("id").alias("least")))
    return named.join(least, "component", "left").select(
        F.col("id").alias(doc_id), "row_key", F.col("n").alias("n_shingles"), F.coalesce("least", "id").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the document of the smallest id of each group, and all columns as they are.

    Ids only choose who stays: unrelated texts all stay, also with null or equal ids.
    """
    alone = F.when(F.col("n") == 0, F.col("row_key"))
    kept = _components(docs, doc_id, text).groupBy("component", alone.alias("alone"))
    key = free_name(docs, "_row_key")
    kept = kept.agg(F.min(F.struct(F.col("id").isNull(), "id", "row_key")).alias("first")).select(F.col("first.row_key").alias(key))
    return docs.withColumn(key, _row_key(doc_id, text)).join(kept, key, "left_semi").dropDuplicates([key]).drop(key)
