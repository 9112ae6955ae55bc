"""Removal of passages that occur more than once, to the byte.

A byte goes if it is covered by a string of ``LENGTH`` bytes that also starts
somewhere else, in the same text or another one.  Sorting every suffix of a
large collection takes more room than the collection; most suffixes are
unique, so those are ruled out first:

1. Polynomial prefix hashes give the hash of any substring in one step.  From
   every ``LENGTH`` bytes in a row the lowest-hashed gram is an anchor.
   Equal strings have equal anchors, so a repeated string holds an anchor
   that occurs elsewhere.
2. Around each repeated anchor, the suffixes of all occurrences are sorted by
   the hash of their first ``LENGTH`` bytes; neighbours in that order that
   agree have a common extension of that length.  Their bytes are compared,
   so that hashes that agree by chance remove nothing.

Equal surroundings within a task are sent on once, so a passage shared by
very many texts doesn't gather in one place.  A short line shared by very many
texts has different surroundings in each.  These are divided: strings whose
anchor lies at similar distances from their start have more bytes in common
than the anchor, and only those that agree in all of them are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import free_name, map_rows, stored

LENGTH = 200
GRAM = 32
_REACH = LENGTH - GRAM
_CHUNK = 1 << 20
_PLACE = np.uint64((1 << 21) - 1)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93
#: Bytes of surroundings whose suffixes are sorted at a time, unless one anchor has more.
_SORTED = 1 << 20
#: One text of so many is looked at to find anchors with many surroundings.
SAMPLE = 64
#: From so many different surroundings in the sample on, an anchor's surroundings are divided.
CROWD = 64


class PrefixHashes:
    """Hashes of substrings modulo 2^64 from running sums of byte times power."""

    def __init__(self, longest: int):
        self._grow(longest)

    def _grow(self, longest: int) -> None:
        self._powers, self._inverse = (np.full(longest + 1, base, np.uint64) for base in (_BASE, pow(_BASE, -1, 1 << 64)))
        for table in (self._powers, self._inverse):
            table[0] = 1
            np.multiply.accumulate(table, out=table)

    def of(self, data: np.ndarray, width: int) -> np.ndarray:
        """Hash of the ``width`` bytes from each position on."""
        if len(data) >= len(self._powers):
            self._grow(2 * len(data))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self._powers[: len(data)], out=sums[1:])
        found = (sums[width:] - sums[:-width]) * self._inverse[: len(data) - width + 1]
        found ^= found >> np.uint64(32)
        return found * _MIX


def anchors(text: bytes, hashes: PrefixHashes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the lowest gram of every ``LENGTH`` bytes in a row; of equal ones the first.

    With each come the first and the last start of the strings whose lowest
    gram it is, so every start belongs to one anchor.
    """
    width, found_at = _REACH + 1, [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    for base in range(0, max(len(text) - LENGTH + 1, 0), _CHUNK):
        data = np.frombuffer(text, np.uint8, min(_CHUNK + LENGTH - 1, len(text) - base), base)
        found = hashes.of(data, GRAM)
        keys = found & ~_PLACE | np.arange(len(found), dtype=np.uint64)
        # Smallest key of each window: the end of one block joined to the start of the next.
        padded = np.full(-(-len(keys) // width) * width, ~np.uint64(0))
        padded[: len(keys)] = keys
        blocks = padded.reshape(-1, width)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        lowest = np.minimum(behind[: len(keys) - width + 1], ahead[width - 1 : len(keys)])
        first = np.flatnonzero(np.append(True, lowest[1:] != lowest[:-1]))
        last = np.append(first[1:], len(lowest)) - 1
        found_at.append((first + base, last + base, found[(lowest[first] & _PLACE).astype(np.int64)]))
    first, last, grams = map(np.concatenate, zip(*found_at, strict=True))
    return first, last, grams


def _spans(starts: np.ndarray) -> list[tuple[int, int]]:
    """Runs covered by strings of ``LENGTH`` bytes from ascending ``starts``."""
    if not len(starts):
        return []
    breaks = np.flatnonzero(np.diff(starts) > LENGTH)
    return list(zip(starts[np.append(0, breaks + 1)].tolist(), (starts[np.append(breaks, len(starts) - 1)] + LENGTH).tolist(), strict=True))


def repeated_starts(parts: list[bytes], hashes: PrefixHashes) -> list[np.ndarray]:
    """For each part, the positions whose next ``LENGTH`` bytes also start elsewhere in the parts.

    Parts are cut out of different places; each has ``LENGTH`` bytes or more.
    """
    data = np.frombuffer(b"".join(parts), np.uint8)
    ends = np.cumsum([len(p) for p in parts])
    codes = hashes.of(data, LENGTH)
    inside = np.ones(len(codes), bool)
    for end in ends[:-1]:
        inside[end - LENGTH + 1 : end] = False
    starts = np.flatnonzero(inside)
    order = starts[np.argsort(codes[starts], kind="stable")]
    ranked = codes[order]
    group = np.append(True, ranked[1:] != ranked[:-1])
    first = order[np.maximum.accumulate(np.where(group, np.arange(len(order)), 0))]
    twin = np.full(len(codes), -1)
    twin[order] = first
    # The first of a group is compared with the next one.
    lead = np.flatnonzero(group[:-1] & ~group[1:])
    twin[order[lead]] = order[lead + 1]
    twin[order[np.append(group[1:], True) & group]] = -1
    found = starts[twin[starts] >= 0]
    # Where both sides moved on by one byte, only the new byte is left to compare.
    moved = np.zeros(len(found), bool)
    moved[1:] = (found[1:] == found[:-1] + 1) & (twin[found[1:]] == twin[found[:-1]] + 1)
    same = data[found + LENGTH - 1] == data[twin[found] + LENGTH - 1]
    whole = np.flatnonzero(~moved)
    steps = np.arange(LENGTH)
    for i in range(0, len(whole), 8192):
        at = found[whole[i : i + 8192]]
        same[whole[i : i + 8192]] = (data[at[:, None] + steps] == data[twin[at][:, None] + steps]).all(axis=1)
    found = found[same]
    cuts = np.searchsorted(found, np.append(0, ends))
    return [found[a:b] - (end - len(p)) for (a, b), end, p in zip(pairwise(cuts), ends, parts, strict=True)]


def _whole(data: bytes, first: int, last: int, gram: int, crowded: frozenset[int], hashes: PrefixHashes) -> tuple[int, tuple]:
    """Where the anchor lies (looked up only if its surroundings are divided), and its surroundings as one piece.

    A piece is a key, its first and last start, and the least and largest
    distance from a start to the anchor.
    """
    at = 0
    if gram in crowded:
        ahead = hashes.of(np.frombuffer(data, np.uint8, first + LENGTH - last, last), GRAM).view(np.int64)
        at = last + int(np.argmax(ahead == gram))
    return at, (gram, first, last, 0, _REACH)


def _halves(data: bytes, at: int, piece: tuple) -> list[tuple]:
    """A piece cut in two by the distance to the anchor; the keys are hashes of the bytes that all strings of a half share."""
    _, first, last, near, far = piece
    middle = (near + far) // 2
    return [
        (xxhash.xxh3_64_intdigest(data[at - a : at - b + LENGTH], a << 8 | b) >> 1, max(first, at - b), min(last, at - a), a, b)
        for a, b in ((near, middle), (middle + 1, far)) if max(first, at - b) <= min(last, at - a)
    ]


def _crowds(texts: DataFrame) -> tuple[frozenset[int], list[int]]:
    """Keys whose pieces are to be divided, and the anchors that occur very often, both found on a sample.

    A key missed by the sample costs time, not results.
    """
    sample = stored(texts.filter(F.pmod("mark", F.lit(SAMPLE)) == 0).select("text"), "sample")
    crowded: frozenset[int] = frozenset()
    frequent: list[int] = []
    while True:

        def task(batches: Iterator[pa.RecordBatch], crowded: frozenset[int] = crowded) -> Iterator[dict]:
            hashes = PrefixHashes(_CHUNK + LENGTH)
            for batch in batches:
                for text in batch.column(0):
                    data = text.as_py().encode("utf-8", "replace")
                    keys, arounds = [], []
                    for first, last, gram in zip(*(x.tolist() for x in _signed(anchors(data, hashes))), strict=True):
                        if crowded and gram not in crowded:
                            continue
                        at, whole = _whole(data, first, last, gram, crowded, hashes)
                        pieces = [whole]
                        for piece in pieces:
                            if piece[0] in crowded:
                                pieces += _halves(data, at, piece)
                            elif piece[3] < piece[4]:
                                keys.append(piece[0])
                                arounds.append(xxhash.xxh3_64_intdigest(data[piece[1] : piece[2] + LENGTH]) >> 1)
                    yield {"key": keys, "around": arounds}

        kinds = map_rows(sample, task, "key long, around long").groupBy("key", "around").agg(F.count("*").alias("n"))
        often = kinds.groupBy("key").agg(F.count("*").alias("kinds"), F.sum("n").alias("n")).filter(F.col("n") >= CROWD).collect()
        frequent = frequent if crowded else [row.key for row in often]
        new = {row.key for row in often if row.kinds >= CROWD}
        if not new:
            return crowded, frequent
        crowded |= new


def _signed(found: tuple[np.ndarray, np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return found[0], found[1], found[2].view(np.int64)


def _repeated_anchors(docs: DataFrame, frequent: list[int]) -> DataFrame:
    """Anchors that occur at two places or more: ``mark`` (hash of the text) and ``places`` (starts that belong to them).

    Those known to be ``frequent`` need no company to tell, so their rows are spread.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        hashes = PrefixHashes(_CHUNK + LENGTH)
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                found = [anchors(x.as_py().encode("utf-8", "replace"), hashes) for x in part.column(1)]
                yield {
                    "mark": np.repeat(part.column(0).to_numpy(), [len(x[0]) for x in found]),
                    "first": np.concatenate([x[0] for x in found]), "last": np.concatenate([x[1] for x in found]),
                    "gram": np.concatenate([x[2] for x in found]).view(np.int64),
                }

    rows = map_rows(docs.select("mark", "text"), task, "mark long, first long, last long, gram long")
    often = F.col("gram").isin(frequent)
    occurrence, everywhere = F.struct("mark", "first"), Window.partitionBy("gram", F.when(often, F.pmod("mark", F.lit(4096))))
    several = often | (F.min(occurrence).over(everywhere) != F.max(occurrence).over(everywhere))
    return rows.withColumn("several", several).filter("several").groupBy("mark").agg(
        F.collect_set(F.struct("first", "last", "gram")).alias("places")
    )


def _surroundings(texts: DataFrame, crowded: frozenset[int]) -> DataFrame:
    """What lies around each repeated anchor, in pieces where the key is ``crowded``.

    Rows with ``around`` are still to be compared.  Surroundings met before in
    the task are known to repeat: a text's spans of these are joined, and the
    second time they are sent on without an owner, for the first to be found.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        met: dict[bytes, bool] = {}
        hashes = PrefixHashes(LENGTH)
        for batch in batches:
            rows: list[tuple] = []
            for digest, text, places in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2), strict=True):
                data = text.as_py().encode("utf-8", "replace")
                known: list[dict] = []
                for place in places.as_py():
                    at, whole = _whole(data, place["first"], place["last"], place["gram"], crowded, hashes)
                    pieces = [whole]
                    for piece in pieces:
                        gram, start, last, near, far = piece
                        around, owner = data[start : last + LENGTH], digest
                        key = xxhash.xxh3_128_digest(around, near << 8 | far)
                        if key not in met:
                            if len(met) >= 500_000:
                                met.clear()
                            met[key] = False
                        else:
                            known.append({"start": start, "end": start + len(around)})
                            if met[key]:
                                continue
                            met[key], owner = True, None
                        if gram in crowded:
                            pieces += _halves(data, at, piece)
                        else:
                            rows.append((gram, owner, start, None, around))
                known.sort(key=lambda span: span["start"])
                # Spread over all keys, as they need no company.
                rows += [(xxhash.xxh3_64_intdigest(digest, a) >> 1, digest, a, b, None) for a, b in maximal(known)]
            yield dict(zip(("gram", "digest", "start", "end", "around"), map(list, zip(*rows, strict=True)) if rows else [[]] * 5, strict=True))

    return map_rows(texts, task, "gram long, digest binary, start long, end long, around binary")


def _compare(rows: DataFrame) -> DataFrame:
    """Spans of each row's ``around`` that repeat among the rows of its anchor, and the spans known before."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        hashes = PrefixHashes(_SORTED // 4)
        waiting: list[tuple] = []
        size, last = 0, None

        def found() -> dict:
            out = [
                (digest, start + a, start + b)
                for (digest, start, _), starts in zip(waiting, repeated_starts([w[2] for w in waiting], hashes), strict=True)
                if digest is not None for a, b in _spans(starts)
            ]
            return dict(zip(("digest", "start", "end"), map(list, zip(*out, strict=True)) if out else [[]] * 3, strict=True))

        for batch in batches:
            known = batch.filter(batch.column(4).is_null())
            yield {"digest": known.column(1), "start": known.column(2), "end": known.column(3)}
            open_ = batch.filter(batch.column(4).is_valid()).select([0, 1, 2, 4])
            for gram, digest, start, around in zip(*(c.to_pylist() for c in open_.columns), strict=True):
                if gram != last and size > _SORTED and waiting:
                    yield found()
                    waiting, size = [], 0
                last = gram
                waiting.append((digest, start, around))
                size += len(around)
        if waiting:
            yield found()

    ordered = rows.repartition("gram").sortWithinPartitions("gram")
    return map_rows(ordered, task, "digest binary, start long, end long")


def _candidates(texts: DataFrame) -> DataFrame:
    """Rows to compare (``gram`` has the key of those that meet) and spans known to repeat, of ``mark``, ``digest`` and ``text``."""
    crowded, frequent = _crowds(texts)
    marked = texts.join(_repeated_anchors(texts, frequent), "mark").select("digest", "text", "places")
    return _surroundings(marked, crowded)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Byte spans to remove from each text that has any: ``digest`` (MD5 of the text) and ``spans``.

    ``spans`` ascend and may overlap; :func:`maximal` joins them.  Texts that
    occur twice or more go whole if they have ``LENGTH`` bytes.
    """
    texts = docs.select("text").filter(F.octet_length("text") >= LENGTH).select(
        F.xxhash64("text").alias("mark"), F.unhex(F.md5("text")).alias("digest"), "text"
    )
    copies = texts.groupBy("digest").agg(F.count("*").alias("n"), F.any_value(F.octet_length("text")).alias("end")).filter("n > 1")
    spans = (
        _compare(_candidates(texts))
        .unionByName(copies.select("digest", F.lit(0).cast("long").alias("start"), F.col("end").cast("long").alias("end")))
    )
    return spans.groupBy("digest").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"))


def with_spans(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with the spans to remove as a last column ``name``, which it doesn't have yet; null where nothing repeats."""
    found = repeated_spans(docs).select(F.col("digest").alias("repeated_digest"), F.col("spans").alias("repeated_spans"))
    joined = docs.join(found, F.unhex(F.md5(docs["text"])) == found["repeated_digest"], "left")
    return joined.select(*[docs[n] for n in docs.columns], found["repeated_spans"].alias(name))


def maximal(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Ascending spans with those that touch or overlap joined."""
    out: list[tuple[int, int]] = []
    for span in () if spans is None else spans:
        if out and span["start"] <= out[-1][1]:
            out[-1] = out[-1][0], max(out[-1][1], span["end"])
        else:
            out.append((span["start"], span["end"]))
    return out


def outside(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    """Bytes of ``data`` that no span covers."""
    edges = [0, *(x for span in spans for x in span), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))


def repetition_digests(docs: DataFrame) -> DataFrame:
    """What removal does to every row.

    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs)
    and ``kept_sha256`` (of the bytes left, joined).  A null text counts as
    empty; repeated rows are copies of each other.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            rows = []
            for text, found in zip(batch.column(1), batch.column(2), strict=True):
                data, spans = text.as_py().encode("utf-8", "replace"), maximal(found.as_py())
                rows.append((len(data), sum(b - a for a, b in spans), len(spans), hashlib.sha256(outside(data, spans)).hexdigest()))
            columns = zip(*rows, strict=True) if rows else [()] * 4
            yield {"doc_id": batch.column(0)} | dict(zip(("n_bytes", "n_removed", "n_spans", "kept_sha256"), map(list, columns), strict=True))

    rows = with_spans(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")), "spans")
    return map_rows(rows, task, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def without_repetitions(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; other columns stay as they are.

    A cut in the middle of a character drops the rest of that character.  A
    null text stays null and an empty one empty.  Rows that repeat are copies
    of each other, so their texts go if they are long enough.  An empty table
    stays empty.
    """

    @F.pandas_udf("string")
    def trimmed(text: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([
            x if found is None else outside(x.encode("utf-8", "replace"), maximal(found)).decode("utf-8", "ignore")
            for x, found in zip(text, spans, strict=True)
        ], dtype=object)

    spans = free_name(docs, "repeated_spans")
    return with_spans(docs, spans).withColumn("text", trimmed("text", spans)).drop(spans)
