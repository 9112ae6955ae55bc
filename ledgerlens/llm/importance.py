"""Importance resampling: drawing the documents that look most like a target collection.

Every run of one or more words is a feature, and each feature falls into a
bucket by its checksum.  A bucket's gain says how much commoner it is in the
target than in the collection.  A document's weight is the sum of its
features' gains, and Gumbel noise on top of the weights turns taking the
highest scores into a draw without replacement in proportion to them.

The texts of a batch are joined with sentinels between them.  One regular
expression finds the words of all texts, and the sentinels' places tell which
runs would cross from one document into the next.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import map_rows, stored
from ledgerlens.llm.words import blocks, joined
from ledgerlens.operators.ranking import running_totals

BUCKETS = 10_000
_SENTINEL = "\0"
_WORDS = re.compile(rb"[0-9a-z\x80-\xff]+|\x00")


class _Buckets(dict):
    """Bucket of each feature, remembered for up to half a million of them; the sentinel has none."""

    def __init__(self, buckets: int):
        self.buckets = buckets

    def __missing__(self, feature: bytes) -> int:
        if feature == b"\0":
            return -1
        if len(self) >= 500_000:
            self.clear()
        value = self[feature] = zlib.crc32(feature) % self.buckets
        return value


def features(texts: pa.Array, known: _Buckets, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of words of each text, then text and bucket of every run of up to ``longest`` words."""
    words = _WORDS.findall(joined(texts, _SENTINEL))
    first = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
    ends = np.flatnonzero(first < 0)
    owner = np.searchsorted(ends, np.arange(len(words)))
    within = first >= 0
    owners, found = [owner[within]], [first[within]]
    for width in range(2, longest + 1):
        # A run crosses into another text if its ends belong to different ones, or if it ends on a sentinel.
        runs = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False))
        last = slice(width - 1, None)
        inside = within[last] & (owner[last] == owner[: len(owner) - width + 1])
        codes = np.fromiter((known[run] if fits else -1 for run, fits in zip(runs, inside, strict=True)), np.int64, len(inside))
        owners.append(owner[last][inside])
        found.append(codes[inside])
    return np.diff(ends, prepend=-1) - 1, np.concatenate(owners), np.concatenate(found)


def bucket_counts(docs: DataFrame, buckets: int = BUCKETS, longest: int = 1) -> np.ndarray:
    """Features of all texts of ``docs`` in each bucket; a task sends one number for each bucket it met."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        known, total = _Buckets(buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            for _, texts in blocks(batch.column(0)):
                total += np.bincount(features(texts, known, longest)[2], minlength=buckets)
        met = np.flatnonzero(total)
        yield {"bucket": met, "n": total[met]}

    counts = np.zeros(buckets, np.int64)
    # At most one row for each bucket.
    for row in map_rows(docs.select("text"), task, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-ratio of both smoothed shares, rounded down."""
    own, wanted = source.astype(float), target.astype(float)
    ratio = (wanted + 1) * (own.sum() + len(own)) / ((own + 1) * (wanted.sum() + len(own)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _noise(seed: int) -> Column:
    """Gumbel noise in thousandths, drawn from a digest of the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(share)))


def importance_scores(docs: DataFrame, target: DataFrame, buckets: int = BUCKETS, longest: int = 1, seed: int = 2024) -> DataFrame:
    """Weight and noisy score of every row of ``docs`` (``doc_id``, ``text``) against the texts of ``target``.

    Returns ``doc_id``, ``mark`` (hash of the text), ``n_words``,
    ``n_features``, ``weight`` and ``score``.  A null or empty text has no
    features and the weight 0.  A row without an id has no score.  Empty
    tables count as collections without features.
    """
    gains = bucket_gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        known = _Buckets(buckets)
        for batch in batches:
            for start, texts in blocks(batch.column(2)):
                words, owner, found = features(texts, known, longest)
                yield {
                    "doc_id": batch.column(0).slice(start, len(texts)), "mark": batch.column(1).slice(start, len(texts)),
                    "n_words": words, "n_features": np.bincount(owner, minlength=len(texts)),
                    # Sums of whole numbers, exact in doubles.
                    "weight": np.bincount(owner, gains[found], len(texts)).astype(np.int64),
                }

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text"), "text")
    weighed = map_rows(rows, task, "doc_id long, mark long, n_words long, n_features long, weight long")
    return weighed.withColumn("score", F.col("weight") + _noise(seed))


def drawn(scores: DataFrame, percent: int = 10, least_words: int = 20) -> DataFrame:
    """``scores`` with the ``rank`` of the drawn rows, null for all others.

    Of the rows with an id and ``least_words`` words, ``percent`` in a hundred
    are drawn: those with the highest scores, ties going to the smaller id.
    Rows that repeat take part one by one.
    """
    may = F.coalesce((F.col("n_words") >= least_words) & F.col("score").isNotNull(), F.lit(False))
    saved = stored(scores.withColumn("may", may), "importance")
    most = saved.filter("may").count() * percent // 100
    order = [F.desc("may"), F.desc("score"), F.asc("doc_id"), F.asc("mark")]
    ranked = running_totals(saved, [], order, count_name="rank")
    return ranked.withColumn("rank", F.when(F.col("may") & (F.col("rank") <= most), F.col("rank"))).drop("may")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, **settings: int) -> DataFrame:
    """Rows of ``docs`` that are drawn by their likeness to ``target``; all columns stay as they are.

    Rows that repeat an id and its text stay together if one of them is drawn.
    """
    taken = drawn(importance_scores(docs, target, **settings), percent, least_words).filter("rank is not null")
    taken = taken.select(F.col("doc_id").alias("taken_id"), F.col("mark").alias("taken_mark"))
    return docs.join(taken, (docs["doc_id"] == taken["taken_id"]) & (F.xxhash64(docs["text"]) == taken["taken_mark"]), "left_semi")
