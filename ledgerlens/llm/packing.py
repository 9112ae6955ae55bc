"""Packing tokenised documents into fixed windows by the sum-of-squares rule.

Documents arrive one by one.  Each goes to the fill level that keeps the sum
of the squared numbers of partially filled windows per level smallest, which
keeps levels evenly used so that later documents find a window that they fill
exactly.  A level array holds those numbers; one placement looks at the array
once, whatever the number of windows.  Only the part of a document that is a
multiple of a 64th of a window is placed so; with few levels, few windows stay
open.  The few tokens that are left over go into windows of their own.

Every partition of the input is packed on its own, without a shuffle.  What
its windows lack at the end is made up from each other: their documents are
cut to fill whole windows, and the last remainder is cut into sequences whose
lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.bpe import WordEndEncoder, encoder
from ledgerlens.llm.tables import map_rows

# Id that ends each document.
SEPARATOR = 2
#: Fill levels of a window.
LEVELS = 64
_PIECE = ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


class Packer:
    """Places pieces of token ids into windows of ``size`` tokens."""

    def __init__(self, size: int, first_id: int = 0):
        self.size, self.next_id = size, first_id
        # Levels and what is placed by them are counted in units.
        self.unit = max(1, size // LEVELS)
        self.top = size // self.unit
        self.levels = np.zeros(self.top + 1, np.int64)
        self.windows: list[list[list]] = [[] for _ in range(self.top)]
        self.loose: list[tuple] = []
        self.free = size
        self.rows: list[tuple] = []

    def _close(self, pieces: list) -> None:
        at = 0
        for doc, start, ids, total in pieces:
            self.rows.append((doc, start, len(ids) // 4, zlib.crc32(ids), total, self.next_id, at))
            at += len(ids) // 4
        self.next_id += 1

    def _level_for(self, length: int) -> int:
        """Fill level (0: a new window) that keeps the sum of squares smallest; ties go to the fullest."""
        old = self.levels[: self.top - length + 1]
        # A window that moves from a level with ``a`` windows to one with ``b`` changes the sum by 2 * (b - a + 1).
        cost = 2 * (self.levels[length:] - old + 1)
        cost[1:][old[1:] == 0] = np.iinfo(np.int64).max
        # A full window counts no longer, and a new one is missing nowhere.
        cost[-1] -= 1 if old[-1] else 0
        cost[0] = 2 * self.levels[length] + 1
        return len(cost) - 1 - int(np.argmin(cost[::-1]))

    def add(self, doc: int | None, ids: bytes) -> None:
        """Place one document: whole windows first, then its remainder by the rule."""
        total, width = len(ids) // 4, 4 * self.size
        whole = len(ids) // width * width
        for at in range(0, whole, width):
            self._close([(doc, at // 4, ids[at : at + width], total)])
        length = (len(ids) - whole) // (4 * self.unit)
        rest = whole + 4 * self.unit * length
        if length:
            level = self._level_for(length)
            window = self.windows[level].pop() if level else []
            self.levels[level] -= level > 0
            window.append((doc, whole // 4, ids[whole:rest], total))
            if level + length == self.top:
                self._close(window)
            else:
                self.windows[level + length].append(window)
                self.levels[level + length] += 1
        while rest < len(ids):
            part = ids[rest : rest + 4 * self.free]
            self.loose.append((doc, rest // 4, part, total))
            rest, self.free = rest + len(part), self.free - len(part) // 4
            if not self.free:
                self._close(self.loose)
                self.loose, self.free = [], self.size

    def finish(self) -> None:
        """Fill the windows left open from each other, so that no sequence needs padding."""
        left = [p for level in reversed(self.windows) for window in level for p in window] + self.loose
        room = sum(len(p[2]) // 4 for p in left)
        self.windows = [[] for _ in range(self.top)]
        self.levels[:] = 0
        self.loose, self.free = [], self.size
        sequence: list[tuple] = []
        target = free = self._next_length(room)
        for doc, start, ids, total in left:
            while ids:
                part = ids[: 4 * free]
                sequence.append((doc, start, part, total))
                ids, start, free = ids[len(part) :], start + len(part) // 4, free - len(part) // 4
                if not free:
                    self._close(sequence)
                    room -= target
                    sequence, target = [], self._next_length(room)
                    free = target

    def _next_length(self, room: int) -> int:
        return self.size if room >= self.size else 1 << max(room.bit_length() - 1, 0)

    def take(self) -> dict:
        """Rows of the windows closed since the last call, as columns."""
        rows, self.rows = self.rows, []
        return dict(zip(_PIECE, map(list, zip(*rows)), strict=True)) if rows else {k: [] for k in _PIECE}


def pack_documents(docs: DataFrame, vocabulary: str, size: int = 4096) -> DataFrame:
    """Pack every document into sequences of at most ``size`` tokens.

    One row per piece: ``doc_id``, ``start`` (tokens of the document before
    it), ``length``, ``ids_crc32``, ``doc_tokens`` (with the separator that
    ends each document), ``sequence_id`` and ``offset`` in the sequence.
    A null or empty text is one separator.  Rows with the same or no id are
    packed as documents of their own.  An empty table gives no rows.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        encode = encoder(WordEndEncoder, vocabulary)
        packer = Packer(size, TaskContext.get().partitionId() << 36)
        end = np.array([SEPARATOR], "<u4").tobytes()
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                packer.add(doc, encode.encode(text.as_py()) + end)
            yield packer.take()
        packer.finish()
        yield packer.take()

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")))
    return map_rows(
        rows, task,
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long",
    )
