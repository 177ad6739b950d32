"""Near duplicates by b-bit MinHash, confirmed on the full sets of word shingles.

For each of 128 hash functions a text's smallest shingle hash is found. Texts
that agree in the four minima of one of 32 bands meet; of two texts with a
similarity of 0.8, fewer than one pair in ten million never does. Of every
minimum only four mixed bits are kept, packed into 64 bytes a text. The number
of minima that agree there, less those that agree by chance, estimates the
similarity of texts that meet. What the estimate leaves is held against exact
bounds and then confirmed on the full sets.

The result asks for groups, not for pairs, so most pairs are never made:

1. Each text is confirmed against one other only, the most similar by estimate
   of those at the centre of the bands' groups. That links nearly everything.
2. Where a band's group still holds texts of different groups, the closest pair
   of each two groups is confirmed, and after that every other pair that the
   estimate allows. So no link that the bands found is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from cartwheel.llm.components import chain_ends, connected_components
from cartwheel.llm.stages import stored
from cartwheel.llm.words import hashed_words, mixed, shingles, text_slices

SHINGLE = 4
MINIMA, BAND_ROWS, BITS = 128, 4, 4
#: Lies more than five standard deviations of the estimate below a similarity of 0.8.
LEAST_ESTIMATE = 0.6
_PARITY_WORDS = 16
_SKETCH_WORDS = MINIMA * BITS // 64 + _PARITY_WORDS
_BLOCK = 4096
#: So many pairs of sets are compared at once.
_PAIRS = 50_000

_U = np.uint64
_rng = np.random.default_rng(31)
_FLIPS, _FACTORS, _BANDS = (_rng.integers(2**62, 2**63, MINIMA, dtype=np.uint64) * _U(2) + _U(1) for _ in range(3))


def minima(grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """(text, function): the smallest hash of each text's shingles; every text has at least one."""
    out = np.empty((MINIMA, len(bounds) - 1), np.uint64)
    for row, flip, factor in zip(out, _FLIPS, _FACTORS):
        np.minimum.reduceat((grams ^ flip) * factor, bounds[:-1], out=row)
    return out.T


def packed(least: np.ndarray) -> np.ndarray:
    """Four bits of every minimum, sixteen minima to a 64-bit number."""
    bits = (mixed(least) & _U(15)).reshape(len(least), -1, 16)
    return np.bitwise_or.reduce(bits << (_U(4) * np.arange(16, dtype=np.uint64)), axis=2)


def band_keys(least: np.ndarray) -> np.ndarray:
    """One key for each band of a text, made of the band's number and its minima."""
    return mixed((mixed(least) * _BANDS).reshape(len(least), -1, BAND_ROWS).sum(axis=2, dtype=np.uint64))


def estimated_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarity by the bits that differ, corrected for minima that agree in four bits by chance."""
    differ = a ^ b
    differ |= differ >> _U(1)
    differ |= differ >> _U(2)
    agree = 1 - np.bitwise_count(differ & _U(0x1111111111111111)).sum(axis=-1, dtype=np.int64) / MINIMA
    return (agree - 2.0**-BITS) / (1 - 2.0**-BITS)


def _parity(grams: np.ndarray) -> np.ndarray:
    """For each of 1024 hash values: is the number of the set's shingles with it odd?"""
    odd = np.bincount((grams >> _U(20)) % _U(64 * _PARITY_WORDS), minlength=64 * _PARITY_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def _similar(shared: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return 100 * shared >= 80 * (a + b - shared)


def _likeness(sketch: np.ndarray, n: np.ndarray, others: np.ndarray, other_n: np.ndarray) -> np.ndarray:
    """Estimated similarity, or -1 where the estimate or an exact bound rules the pair out."""
    signature = MINIMA * BITS // 64
    found = estimated_similarity(sketch[..., :signature], others[..., :signature])
    # Each differing parity bit is a shingle that only one of the sets holds.
    differ = np.bitwise_count(sketch[..., signature:] ^ others[..., signature:]).sum(axis=-1, dtype=np.int64)
    most = np.minimum(np.minimum(n, other_n), (n + other_n - differ) // 2)
    return np.where((found >= LEAST_ESTIMATE) & _similar(most, n, other_n), found, -1.0)


def _sets(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(row, distinct shingles) of every text that has words."""
    for texts in text_slices(column):
        grams, bounds = shingles(hashed_words(texts), SHINGLE)
        for i in np.flatnonzero(np.diff(bounds)).tolist():
            yield texts.first_row + i, np.unique(grams[bounds[i] : bounds[i + 1]])


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, _SKETCH_WORDS)


def _described(rows: DataFrame, id_field: StructField) -> DataFrame:
    """Name, size, packed bits and band keys of each text's set; a text without words has only the size 0."""
    schema = StructType([StructField("id", id_field.dataType), *StructType.fromDDL("row_key long, name long, n long, sketch binary, bands array<long>")])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.num_rows
            names, counts, sketches, bands = [None] * size, np.zeros(size, np.int64), [None] * size, [None] * size

            def fill(held: list[tuple[int, np.ndarray]]) -> None:
                least = minima(np.concatenate([g for _, g in held]), np.cumsum([0, *(len(g) for _, g in held)]))
                for (row, grams), bits, keys in zip(held, packed(least), band_keys(least).view(np.int64)):
                    names[row] = int(mixed(grams + _U(7)).sum(dtype=np.uint64).astype(np.int64))
                    counts[row], sketches[row], bands[row] = len(grams), np.concatenate([bits, _parity(grams)]).tobytes(), keys

            held, grams_held = [], 0
            for row, grams in _sets(batch["text"]):
                held.append((row, grams))
                grams_held += len(grams)
                if grams_held > 50_000:
                    fill(held)
                    held, grams_held = [], 0
            if held:
                fill(held)
            columns = [pa.array(names, pa.int64()), pa.array(counts), pa.array(sketches, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["row_key"], *columns], schema.names)

    return stored(rows.mapInArrow(describe, schema))


def _shared_bands(sets: DataFrame) -> DataFrame:
    """(band, name, held): the sets of each band key that several sets have, and their number."""
    every = sets.select("name", F.explode("bands").alias("band"))
    shared = stored(every.groupBy("band").agg(F.count(F.lit(1)).alias("held")).where("held > 1"))
    return stored(every.join(shared, "band").select("band", "name", "held"))


def _closest_centres(members: DataFrame, sketches: DataFrame) -> DataFrame:
    """(a, b): for each set b the most similar a, by estimate, of those that meet the most others in a shared band."""
    met = members.groupBy("name").agg(F.sum("held").alias("met"))
    centres = stored(members.join(met, "name").groupBy("band").agg(F.max(F.struct("met", "name"))["name"].alias("a")))
    pairs = stored(members.join(centres, "band").select("a", F.col("name").alias("b")).where("a != b").distinct())
    both = pairs.join(sketches.toDF("a", "n1", "s1"), "a").join(sketches.toDF("b", "n2", "s2"), "b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            like = _likeness(_matrix(batch["s1"]), batch["n1"].to_numpy(), _matrix(batch["s2"]), batch["n2"].to_numpy())
            columns = pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(like)], ["a", "b", "like"])
            yield columns.filter(pa.array(like >= 0))

    found = both.select("a", "b", "n1", "s1", "n2", "s2").mapInArrow(compare, "a long, b long, like double")
    return found.groupBy("b").agg(F.max(F.struct("like", "a"))["a"].alias("a")).select("a", "b")


def _bridges(members: DataFrame, sketches: DataFrame, groups: DataFrame, closest: bool) -> DataFrame:
    """Pairs of sets that share a band, lie in different groups and may be similar; with ``closest`` one for each two groups."""
    labelled = members.select("band", "name").join(groups.withColumnRenamed("node", "name"), "name", "left")
    labelled = stored(labelled.select("band", "name", F.coalesce("component", "name").alias("component")))
    sizes = labelled.groupBy("band", "component").agg(F.count(F.lit(1)).alias("size"))
    mixed_bands = stored(
        sizes.groupBy("band")
        .agg(F.max(F.struct("size", "component")).alias("top"), F.count(F.lit(1)).alias("groups"), F.sum("size").alias("all"))
        .where("groups > 1")
        .select(
            "band", F.col("top.component").alias("top"),
            F.ceil((F.col("all") - F.col("top.size")) / _BLOCK).cast("int").alias("blocks"),
            F.ceil(F.col("all") / (4 * _BLOCK)).cast("int").alias("parts"),
        )
    )
    # A block of the sets outside the band's largest group meets a part of all its sets.
    rows = labelled.join(mixed_bands, "band")
    block, part = F.pmod(F.hash("name"), F.col("blocks")), F.pmod(F.hash("name", F.lit(1)), F.col("parts"))
    every_block, every_part = (F.explode(F.sequence(F.lit(0), F.col(c) - 1)) for c in ("blocks", "parts"))
    few = rows.where("component != top").select("band", "name", "component", F.lit(0).alias("side"), block.alias("block"), every_part.alias("part"))
    all_ = rows.select("band", "name", "component", F.lit(1).alias("side"), every_block.alias("block"), part.alias("part"))
    cells = few.unionByName(all_).select(F.xxhash64("band", "block", "part").alias("cell"), "side", "name", "component")
    dealt = cells.join(sketches, "name").repartition("cell").sortWithinPartitions("cell", "side")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, (side, names, labels, n), bits in _whole_cells(batches):
            for few, all_ in _meetings(keys, side):
                apart = labels[few] != labels[all_]
                few, all_ = few[apart], all_[apart]
                like = _likeness(bits[few], n[few], bits[all_], n[all_])
                fits = np.flatnonzero(like >= 0)
                few, all_ = few[fits], all_[fits]
                if closest:
                    between = np.sort([labels[few], labels[all_]], axis=0)
                    order = np.lexsort((-like[fits], *between))
                    order = order[np.unique(between[:, order], axis=1, return_index=True)[1]]
                    few, all_ = few[order], all_[order]
                pairs = np.sort([names[few], names[all_]], axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    return dealt.select("cell", "side", "name", "component", "n", "sketch").mapInArrow(compare, "a long, b long").distinct()


def _meetings(keys: np.ndarray, side: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """A bounded number of pairs at a time: each row of side 0 with each of side 1 in its cell; rows come in this order."""
    few = np.flatnonzero(side == 0)
    end = np.searchsorted(keys, keys[few], "right")
    before = np.concatenate([[0], np.cumsum(side == 0)])
    start = np.searchsorted(keys, keys[few])
    start += before[end] - before[start]
    total = np.cumsum(end - start)
    at = 0
    while at < len(few):
        to = max(at + 1, int(np.searchsorted(total, total[at] + _PAIRS)))
        count = (end - start)[at:to]
        first = np.cumsum(count) - count
        yield np.repeat(few[at:to], count), np.arange(count.sum()) + np.repeat(start[at:to] - first, count)
        at = to


def _whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(cells, (side, name, component, n), sketches) of whole cells, from rows in the order of cells."""
    keys, numbers, bits = np.zeros(0, np.int64), np.zeros((4, 0), np.int64), np.zeros((0, _SKETCH_WORDS), np.uint64)
    for batch in batches:
        keys = np.concatenate([keys, batch["cell"].to_numpy()])
        numbers = np.concatenate([numbers, np.array([batch[c].to_numpy() for c in ("side", "name", "component", "n")])], axis=1)
        bits = np.concatenate([bits, _matrix(batch["sketch"])])
        # The last cell may go on in the next batch.
        rest = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        yield keys[:rest], numbers[:, :rest], bits[:rest]
        keys, numbers, bits = keys[rest:], numbers[:, rest:], bits[rest:]
    yield keys, numbers, bits


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full sets are similar."""
    pairs = stored(pairs)
    both = pairs.join(texts.toDF("a", "text1"), "a").join(texts.toDF("b", "text2"), "b").select("a", "b", "text1", "text2")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [
                bool(_similar(len(np.intersect1d(x, y, assume_unique=True)), len(x), len(y)))
                for (_, x), (_, y) in zip(_sets(batch["text1"]), _sets(batch["text2"]))
            ]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return stored(both.mapInArrow(compare, "a long, b long"))


def _joined_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (node, component) after ``links`` (a, b) between them; a node without a row is a group of its own."""
    for end in ("a", "b"):
        known = groups.select(F.col("node").alias(end), "component")
        links = links.join(known, end, "left").withColumn(end, F.coalesce("component", end)).drop("component")
    joined = connected_components(links)
    moved = groups.join(joined.toDF("component", "to"), "component", "left")
    # Single sets and the centres of groups have no row in ``groups``.
    new = joined.join(groups, "node", "left_anti")
    return stored(moved.select("node", F.coalesce("to", "component").alias("component")).unionByName(new))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, n_shingles, component_id, kept) for every row of ``docs``.

    Two documents are linked if they share 80 % of all their distinct
    four-word shingles; ``component_id`` is the smallest id that links lead
    to, and ``kept`` marks the document that has it. A text of one to three
    words is one shingle. Null texts and texts without words have none, are
    linked with nothing and kept. Repeated rows lie in one group, and all that
    have its smallest id are kept. A null id counts as larger than all others.
    Other columns of ``docs`` are not read.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(doc_id).alias("id"), F.xxhash64(F.col(doc_id), body, F.lit(13)).alias("row_key"), body.alias("text"))
    described = _described(rows, docs.schema[doc_id])
    one = F.first(F.struct("n", "sketch", "bands", "row_key")).alias("one")
    sets = stored(described.where("n > 0").groupBy("name").agg(one).select("name", "one.*"))
    members = _shared_bands(sets)
    sketches = sets.select("name", "n", "sketch")
    meeting = sets.select("name", "row_key").join(members.select("name").distinct(), "name")
    texts = stored(rows.select("row_key", "text").join(meeting, "row_key").select("name", "text").dropDuplicates(["name"]))

    # Each set is linked to a single one that is more central, so these links are chains.
    chains = chain_ends(_confirmed(_closest_centres(members, sketches), texts).select(F.col("b").alias("node"), F.col("a").alias("next")))
    groups = chains.withColumnRenamed("end", "component")
    for closest in (True, False):
        links = _confirmed(_bridges(members, sketches, groups, closest), texts)
        if not links.isEmpty():
            groups = _joined_groups(groups, links)

    # Texts without words join by their own keys, so that they don't all meet in one task.
    named = described.select("id", "n", F.coalesce("name", "row_key").alias("name"))
    named = named.join(groups.withColumnRenamed("node", "name"), "name", "left")
    named = stored(named.select("id", "n", F.coalesce("component", "name").alias("component")))
    least = stored(named.where("n > 0").groupBy("component").agg(F.min("id").alias("least")))
    smallest = F.when(F.col("n") > 0, F.col("least")).otherwise(F.col("id"))
    return named.join(least, "component", "left").select(
        F.col("id").alias(doc_id), F.col("n").alias("n_shingles"), smallest.alias("component_id"), F.col("id").eqNullSafe(smallest).alias("kept")
    )
