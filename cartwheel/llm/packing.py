"""Packing documents into training sequences of fixed length.

Documents longer than a sequence are cut into full pieces after a shorter
first one; nothing else is cut. Pieces are dealt over groups of bounded size,
and each group is packed in one task: best fit in order of falling length,
then a local search that exchanges pieces between underfull sequences. It
moves one piece, swaps one for one or two for one, whenever a fuller sequence
gets fuller by it. So the sum of squared fills rises with each step, and the
emptiest sequences run empty and go. As a group fills thousands of sequences
and wastes about one, the groups cost next to nothing.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from cartwheel.llm.stages import stored
from cartwheel.llm.tokens import encoder

SEQUENCE_TOKENS = 1024
END_ID = 2
GROUP_PIECES = 16_384
_BATCH = 256


def piece_lengths(tokens: int, capacity: int = SEQUENCE_TOKENS) -> list[int]:
    """Lengths of a document's pieces in reading order."""
    full, first = divmod(tokens, capacity)
    return [first] * (first > 0) + [capacity] * full


class Bins:
    """Pieces in sequences: ``bin_of[i]`` is the sequence of piece i, ``free[b]`` the room left in b."""

    def __init__(self, lengths: np.ndarray, capacity: int):
        self.lengths, self.capacity = lengths, capacity
        self.bin_of = np.zeros(len(lengths), np.int64)
        self.free: np.ndarray = np.zeros(0, np.int64)

    def best_fit(self) -> None:
        """Each piece, the longest first, goes where it leaves the least room."""
        free: list[int] = []
        with_room: list[list[int]] = [[] for _ in range(self.capacity + 1)]
        rooms = 0  # bit r is set if a sequence with room r is open
        for i in np.argsort(-self.lengths, kind="stable").tolist():
            need = int(self.lengths[i])
            fitting = rooms >> need
            if fitting:
                room = need + (fitting & -fitting).bit_length() - 1
                chosen = with_room[room].pop()
                if not with_room[room]:
                    rooms ^= 1 << room
            else:
                room, chosen = self.capacity, len(free)
                free.append(room)
            left = room - need
            free[chosen] = left
            self.bin_of[i] = chosen
            if left:
                with_room[left].append(chosen)
                rooms |= 1 << left
        self.free = np.array(free, np.int64)

    def improve(self) -> None:
        """Empty the emptiest sequences by exchanges until none can be emptied."""
        least = -(-int(self.lengths.sum()) // self.capacity)
        emptied = True
        while emptied:
            emptied = False
            open_bins = np.flatnonzero((self.free > 0) & (self.free < self.capacity))
            self.pool = np.flatnonzero(np.isin(self.bin_of, open_bins))
            for donor in open_bins[np.argsort(-self.free[open_bins], kind="stable")]:
                if int((self.free < self.capacity).sum()) <= least:
                    return
                while self._exchange(int(donor)):
                    pass
                emptied |= bool(self.free[donor] == self.capacity)

    def _exchange(self, donor: int) -> bool:
        """One exchange that fills a sequence at least as full as ``donor``; False if there is none."""
        own = self.pool[self.bin_of[self.pool] == donor]
        if not len(own):
            return False
        own = own[np.argsort(-self.lengths[own], kind="stable")]
        targets = (self.free <= self.free[donor]) & (self.free > 0)
        targets[donor] = False
        for i in own:
            fits = np.flatnonzero(targets & (self.free >= self.lengths[i]))
            if len(fits):
                self._move(i, int(fits[self.free[fits].argmin()]))
                return True
        others = self.pool[targets[self.bin_of[self.pool]]]
        sizes, room = self.lengths[others], self.free[self.bin_of[others]]
        # takes[s]: somewhere a shorter piece can make way for pieces of s tokens.
        ends = (np.bincount(x + 1, minlength=self.capacity + 2) for x in (sizes, sizes + room))
        takes = np.cumsum(next(ends) - next(ends)) > 0
        # Short pieces fill gaps better, so pairs of the longest come first. Two pieces of each length give all sums.
        several = [i for at, i in enumerate(own) if at < 2 or self.lengths[i] != self.lengths[own[at - 2]]]
        for given in chain(((i,) for i in own), combinations(own[:8], 2), combinations(several, 2)):
            size = sum(int(self.lengths[i]) for i in given)
            if not takes[size]:
                continue
            gain = np.where((sizes < size) & (sizes + room >= size), size - sizes, 0)
            if len(gain) and gain.max() > 0:
                taken = others[gain.argmax()]
                target = int(self.bin_of[taken])
                self._move(taken, donor)
                for i in given:
                    self._move(i, target)
                return True
        return False

    def _move(self, i: int, to: int) -> None:
        self.free[self.bin_of[i]] += self.lengths[i]
        self.free[to] -= self.lengths[i]
        self.bin_of[i] = to


def pack_lengths(lengths: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of each piece; sequences are numbered from 0, offsets have no gaps."""
    bins = Bins(np.asarray(lengths, np.int64), capacity)
    bins.best_fit()
    bins.improve()
    order = np.argsort(bins.bin_of, kind="stable")
    number, sizes = bins.bin_of[order], bins.lengths[order]
    before = np.cumsum(sizes) - sizes
    first = np.r_[True, number[1:] != number[:-1]] if len(number) else np.zeros(0, bool)
    offset = np.empty(len(order), np.int64)
    offset[order] = before - before[first][np.cumsum(first) - 1] if len(order) else 0
    return np.unique(bins.bin_of, return_inverse=True)[1], offset


def token_pieces(
    docs: DataFrame, ranks: bytes, doc_id: str = "doc_id", text: str = "text", with_ids: bool = False
) -> DataFrame:
    """One row for each piece of each document: id, piece, start, length, ids_crc32 and, if wanted, its ids.

    A document's tokens are those of its text (null: none) and an end mark.
    """
    fields = "piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    schema = StructType([StructField(doc_id, docs.schema[doc_id].dataType), *StructType.fromDDL(fields)])
    end = np.array([END_ID], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks).ids
        for whole in batches:
            for at in range(0, whole.num_rows, _BATCH):
                batch, rows, out = whole.slice(at, _BATCH), [], []
                for row, body in enumerate(batch["text"].to_pylist()):
                    ids, start = (encode(body) if body else b"") + end, 0
                    for piece, length in enumerate(piece_lengths(len(ids) // 4)):
                        part = ids[4 * start : 4 * (start + length)]
                        rows.append(row)
                        out.append((piece, start, length, zlib.crc32(part), *[part] * with_ids))
                        start += length
                columns = [pa.array(x, pa.binary() if k == 4 else pa.int32() if k == 0 else pa.int64()) for k, x in enumerate(zip(*out))]
                yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(rows)), *columns], schema.names)

    return docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).mapInArrow(cut, schema)


def pack_documents(docs: DataFrame, ranks: bytes, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Where each piece of each document goes: the columns of ``token_pieces``, ``sequence_id`` and ``offset``.

    Null and empty texts give one piece with an end mark. Repeated rows and
    ids are packed each for itself. Other columns play no part.
    """
    pieces = stored(token_pieces(docs, ranks, doc_id, text).withColumn("_at", F.monotonically_increasing_id()))
    groups = max(1, -(-pieces.count() // GROUP_PIECES))
    names = [c for c in pieces.columns if c != "_at"]
    schema = StructType([*(pieces.schema[c] for c in names), *StructType.fromDDL("sequence_id long, offset long")])

    def pack(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("_at")
        number, offset = pack_lengths(rows["length"].to_numpy())
        columns = [*(rows[c] for c in names), pa.array((key[0].as_py() << 32) + number), pa.array(offset)]
        return pa.table(columns, schema.names)

    return pieces.groupBy(F.pmod(F.xxhash64("_at"), F.lit(groups)).alias("_group")).applyInArrow(pack, schema)


def packed_sequences(docs: DataFrame, ranks: bytes, placed: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(sequence_id, ids): the token ids of every sequence of ``placed``; document ids must be unique."""
    ids = token_pieces(docs, ranks, doc_id, text, with_ids=True).select(doc_id, "piece", "ids")
    part = F.struct("offset", F.hex("ids").alias("ids"))
    joined = F.array_join(F.transform(F.sort_array(F.collect_list(part)), lambda p: p["ids"]), "")
    return placed.join(ids, [doc_id, "piece"]).groupBy("sequence_id").agg(F.unhex(joined).alias("ids"))
