"""Toxicity from the nearest labelled examples by exact TF-IDF cosine.

Labelled texts are turned into TF-IDF vectors over the terms whose presence
depends on the label; document frequencies are counted over the whole
collection.  Examples lie in an inverted index whose postings are cut into
blocks, each with its largest weight.  A query reads blocks in the order of
what they could add and skips blocks that can't bring an example among the
nearest, so the nearest examples are exact.  They vote with their similarity
as weight; the votes give a score and the examples are its evidence.

Most texts share few vectors, so each worker remembers the votes of the
vectors it has met.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.quality import labelled_rows
from ledgerlens.llm.tables import map_rows

# What surrounds a word in running text.
_EDGES = " \t\n\r.,;:!?\"'()[]{}<>|*#$%&~_-+=/\\"
BLOCK = 64
# A term counts as informative from this likelihood-ratio statistic on.
LEAST_GAIN = 12.0


def terms(text: str) -> list[str]:
    """Lower-case words without the signs around them."""
    return [w.strip(_EDGES) for w in text.lower().split()]


def _log_likelihood(ones: Column, rows: Column) -> Column:
    """Log likelihood of ``ones`` labels 1 among ``rows`` under their own share."""
    return sum(F.when(x > 0, x * F.log(x / rows)).otherwise(0.0) for x in (ones, rows - ones))


def informative_terms(sample: DataFrame, most: int) -> list[str]:
    """At most ``most`` terms of ``sample`` (``label``, ``terms``) whose presence makes label 1 clearly likelier.

    Terms are ranked by the likelihood ratio between one share of label 1 for
    all texts and one each for texts with and without the term.
    """
    totals = sample.agg(F.count("*").alias("n"), F.coalesce(F.sum("label"), F.lit(0)).alias("ones")).first()
    n, ones = F.lit(float(totals.n)), F.lit(float(totals.ones))
    found = sample.select("label", F.explode("terms").alias("term")).groupBy("term").agg(
        F.count("*").cast("double").alias("m"), F.sum("label").cast("double").alias("k")
    )
    gain = 2 * (
        _log_likelihood(F.col("k"), F.col("m")) + _log_likelihood(ones - F.col("k"), n - F.col("m")) - _log_likelihood(ones, n)
    )
    ranked = found.filter((F.col("term") != "") & (F.col("k") * n > 2 * F.col("m") * ones)).select("term", gain.alias("gain"))
    return [r.term for r in ranked.filter(F.col("gain") >= LEAST_GAIN).orderBy(F.desc("gain"), "term").limit(most).collect()]


class ExampleIndex:
    """Block-max inverted index over unit TF-IDF vectors of labelled examples.

    ``idf`` has the weight of each term; ``examples`` are (id, counts of
    terms, label).  Examples with the same counts are one entry with its
    number of rows, so thousands of copies cost no more than one.
    """

    def __init__(self, idf: dict[str, float], examples: list[tuple[int, dict[str, int], int]]):
        self.idf = idf
        self.place = {t: i for i, t in enumerate(idf)}
        groups: dict[tuple, list[int]] = {}
        for doc, counts, label in examples:
            entry = groups.setdefault(tuple(sorted(counts.items())), [0, 0, doc])
            entry[:] = entry[0] + 1, entry[1] + label, min(entry[2], doc)
        bare = groups.pop((), [0, 0, -1])
        self.rows, self.ones, self.docs = (np.array([g[i] for g in groups.values()], np.int64) for i in range(3))
        self.prior = (self.ones.sum() + bare[1] + 1) / (self.rows.sum() + bare[0] + 2)
        # Share of label 1 among examples without any informative term.
        self.bare = float((bare[1] + self.prior) / (bare[0] + 1))
        self.vectors = np.zeros((len(groups), len(idf)), np.float32)
        for i, key in enumerate(groups):
            where, values = self.vector(dict(key))
            self.vectors[i, where] = values
        self.postings: list[list[tuple[float, np.ndarray]]] = []
        for column in self.vectors.T:
            order = np.argsort(-column, kind="stable")[: np.count_nonzero(column)]
            self.postings.append([(float(column[order[i]]), order[i : i + BLOCK]) for i in range(0, len(order), BLOCK)])
        self._votes: dict[tuple, tuple[float, list[int]]] = {}

    def vector(self, counts: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
        """Places and values of the unit vector of log-damped counts times inverse document frequency."""
        values = np.array([(1 + np.log(c)) * self.idf[t] for t, c in counts.items()], np.float32)
        return np.array([self.place[t] for t in counts], np.int64), values / np.sqrt(values @ values)

    def nearest(self, counts: dict[str, int], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Entries that hold the ``k`` nearest examples, with their cosines; ties go to the smaller id.

        The largest weight of each unread block bounds what its term can still
        add.  Reading stops when all terms together can't reach the k-th
        example found.
        """
        where, values = self.vector(counts)
        unread = {int(p): 0 for p in where if self.postings[p]}
        weight = dict(zip(where.tolist(), values.tolist(), strict=True))
        found, cosines = np.zeros(0, np.int64), np.zeros(0, np.float32)
        floor = -1.0
        while unread:
            bounds = {p: weight[p] * self.postings[p][i][0] for p, i in unread.items()}
            if sum(bounds.values()) < floor - 1e-5:
                break
            term = max(bounds, key=bounds.__getitem__)
            new = np.setdiff1d(self.postings[term][unread[term]][1], found)
            found = np.append(found, new)
            cosines = np.append(cosines, self.vectors[np.ix_(new, where)] @ values)
            unread[term] += 1
            if unread[term] == len(self.postings[term]):
                del unread[term]
            order = np.lexsort((self.docs[found], -cosines))
            found, cosines = found[order], cosines[order]
            last = int(np.searchsorted(np.cumsum(self.rows[found]), k))
            floor = float(cosines[last]) if last < len(found) else -1.0
        last = int(np.searchsorted(np.cumsum(self.rows[found]), k)) + 1
        return found[:last], cosines[:last]

    def vote(self, counts: dict[str, int], k: int = 15, smoothing: float = 0.25) -> tuple[float, list[int]]:
        """Share of label 1 among the nearest, weighted by squared cosine, and the ids that speak for it.

        ``smoothing`` is the weight of the overall share, so that few or far
        examples give a score near it.  Without an informative term the score
        is that of the examples without one.
        """
        if not counts:
            return self.bare, []
        key = tuple(sorted(counts.items()))
        if key not in self._votes:
            if len(self._votes) > 50_000:
                self._votes.clear()
            found, cosines = self.nearest(counts, k)
            weight = cosines.astype(float) ** 2 * np.minimum(self.rows[found], k)
            share = self.ones[found] / np.maximum(self.rows[found], 1)
            score = (weight @ share + smoothing * self.prior) / (weight.sum() + smoothing)
            self._votes[key] = float(score), self.docs[found].tolist()
        return self._votes[key]


def train_toxicity(
    docs: DataFrame, labels: DataFrame, label: str = "toxic", most: int = 10_000, vocabulary: int = 500
) -> ExampleIndex:
    """Index at most ``most`` labelled examples over at most ``vocabulary`` terms.

    The labelled sample picks the terms; their document frequencies come from
    all documents.  Both passes return only counts of the picked terms.
    """
    sample = labelled_rows(docs, labels, label, most)

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                yield {"label": part.column(1), "terms": [list(set(terms(x.as_py()))) for x in part.column(0)]}

    picked = informative_terms(map_rows(sample.select("text", "label"), distinct, "label int, terms array<string>"), most=vocabulary)
    known = frozenset(picked)

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        count, rows = Counter(), 0
        for batch in batches:
            rows += batch.num_rows
            for x in batch.column(0):
                count.update(known.intersection(terms(x.as_py())))
        yield {"term": [*count, None], "n": [*count.values(), rows]}

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            counts = [Counter(w for w in terms(x.as_py()) if w in known) for x in batch.column(1)]
            yield {
                "doc_id": batch.column(0), "label": batch.column(2),
                "terms": [list(c) for c in counts], "counts": [list(c.values()) for c in counts],
            }

    texts = docs.select(F.coalesce("text", F.lit("")))
    in_docs = {r.term: r.n for r in map_rows(texts, frequencies, "term string, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    total = in_docs.pop(None, 0)
    idf = {t: float(np.log((1 + total) / (1 + in_docs.get(t, 0))) + 1) for t in picked}
    rows = map_rows(sample, examples, "doc_id long, label int, terms array<string>, counts array<int>").collect()
    return ExampleIndex(idf, [(r.doc_id, dict(zip(r.terms, r.counts, strict=True)), r.label) for r in rows])


def score_toxicity(docs: DataFrame, index: ExampleIndex) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher: label 1 likelier) and ``evidence`` of every row.

    ``evidence`` has the ids of the nearest labelled examples.  A null text
    counts as empty.  Repeated rows are scored one by one.
    """
    scored = with_toxicity(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), index, "vote", evidence=True)
    return scored.select("doc_id", "vote.score", "vote.evidence")


def with_toxicity(docs: DataFrame, index: ExampleIndex, name: str, evidence: bool = False) -> DataFrame:
    """``docs`` with the score of each text in the column ``name``, or the score and its evidence."""
    shared = docs.sparkSession.sparkContext.broadcast(index)
    known = frozenset(index.idf)

    @F.pandas_udf("score double, evidence array<long>")
    def vote(texts: pd.Series) -> pd.DataFrame:
        votes = []
        for x in texts:
            words = terms(x)
            votes.append(shared.value.vote({} if known.isdisjoint(words) else Counter(w for w in words if w in known)))
        return pd.DataFrame({"score": [v[0] for v in votes], "evidence": [v[1] for v in votes]})

    found = vote(F.coalesce("text", F.lit("")))
    return docs.withColumn(name, found if evidence else found["score"])
