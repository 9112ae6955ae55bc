"""Near-duplicate documents by circulant MinHash and exact Jaccard similarity.

A document's set holds its distinct five-word shingles.  Two permutations
give the whole signature: the first places each shingle on a circle, the
second ranks the places, and coordinate k is the smallest rank when the
circle is shifted by k.  Bands of the signature find candidates:

1. Documents with equal sets are one from here on, so thousands of copies
   cost no more than one.
2. Each document is compared on full sets with one other: the first document
   of most of its bands.  A group of near copies hangs together after this,
   at one comparison for each member.
3. Bands whose documents still lie in different components are left.  Their
   texts meet in groups and are compared through an inverted index, except
   those that the largest component of a group already joins.  A group too
   large for one task is cut into parts: each part outside that component
   meets every other part in a task of its own.
4. Connected links are the duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.components import connected_components
from ledgerlens.llm.tables import by_slots, map_rows, stored

WORDS = 5
#: Links need 100 * intersection >= SHARE * union.
SHARE = 75
#: At 0.75, one pair in 200,000 shares none of 32 bands of 4 coordinates.
BANDS, ROWS = 32, 4
PLACES = 1 << 20
#: Shingles that one task compares at a time through an inverted index.
PART = 2_000_000
#: Shingles and documents that one task compares with the same centre.
STAR, STAR_ROWS = 250_000, 500


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= 200_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_HASHES = _WordHashes()
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: str) -> np.ndarray:
    """Ascending 64-bit hashes of the distinct five-word shingles.

    Words are what stands between ASCII white space, with A-Z in lower case.
    A text of fewer words is one shingle; one without words has none.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))
    width = min(WORDS, len(words))
    mixed = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        mixed = (mixed ^ hashes[i : len(words) - width + 1 + i]) * _MIX
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


class CirculantSignature:
    """Signatures of ``size`` coordinates from two permutations of a circle of places."""

    def __init__(self, size: int, seed: int = 11):
        ranks = np.random.default_rng(seed).permutation(PLACES).astype(np.uint32)
        # Row p holds the ranks of the places p, p + 1, ...: one for each shift.
        self._shifts = np.lib.stride_tricks.sliding_window_view(np.append(ranks, ranks[:size]), size)

    def of(self, shingles: np.ndarray) -> np.ndarray:
        places = (shingles * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(44)
        lowest = [self._shifts[places[i : i + 2048]].min(axis=0) for i in range(0, len(places), 2048)]
        return np.minimum.reduce(lowest)


def _sketches(docs: DataFrame) -> DataFrame:
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        signature = CirculantSignature(BANDS * ROWS)
        salt = np.arange(1, BANDS + 1, dtype=np.uint64)
        for batch in batches:
            sizes, digests, bands = [], [], []
            for x in batch.column(1):
                shingles = shingle_set(x.as_py())
                sizes.append(len(shingles))
                digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                key = salt * _MIX if len(shingles) else salt[:0]
                for column in signature.of(shingles).reshape(BANDS, ROWS).T if len(shingles) else ():
                    key = (key ^ column) * _MIX
                    key ^= key >> np.uint64(31)
                bands.append(key.view(np.int64))
            yield {"doc_id": batch.column(0), "n_shingles": sizes, "digest": digests, "bands": bands}
        _HASHES.clear()

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")))
    return map_rows(rows, task, "doc_id long, n_shingles long, digest binary, bands array<long>")


def similar(shared: np.ndarray | int, size: np.ndarray | int, other: np.ndarray | int) -> np.ndarray | bool:
    """Whether sets of two sizes with so many common shingles are near-duplicates."""
    return 100 * shared >= SHARE * (size + other - shared)


def link_sets(nodes: list[int], joined: list[int], sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links between similar sets, as few as connect what all such links connect.

    Sets with the same ``joined`` are connected already.  An inverted index
    from shingles to sets gives the intersections of one set with all others
    at once; the most frequent value of ``joined`` needs no turn of its own.
    """
    sizes = np.array([len(s) for s in sets])
    _, place = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(place, kind="stable")
    counts = np.bincount(place)
    starts = np.cumsum(counts) - counts
    owners = owner[order]
    _, root = np.unique(np.array(joined, np.int64), return_inverse=True)
    links = []
    ends = np.cumsum(sizes)
    for i in np.flatnonzero(root != np.bincount(root).argmax()):
        mine = place[ends[i] - sizes[i] : ends[i]]
        mine = mine[counts[mine] > 1]
        if not len(mine):
            continue
        width = counts[mine]
        at = np.repeat(starts[mine] - np.cumsum(width) + width, width) + np.arange(width.sum())
        shared = np.bincount(owners[at], minlength=len(sets))
        near = np.flatnonzero(similar(shared, sizes, sizes[i]))
        for r in np.unique(root[near]):
            if r != root[i]:
                j = near[root[near] == r][0]
                links.append((nodes[i], nodes[j]))
                root[root == r] = root[i]
    return links


def _by_key(rows: DataFrame, first: str) -> DataFrame:
    """Rows of one ``key`` in a row in one partition, those with the smallest ``first`` leading."""
    return rows.repartition("key").sortWithinPartitions("key", first)


def _compare_stars(rows: DataFrame) -> DataFrame:
    """Links of rows (``key``, ``node``, ``member``, ``text``) with the centre of their key, which isn't a member."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        key, centres = None, []
        for batch in batches:
            a, b = [], []
            columns = (batch.column(i).to_pylist() for i in range(3))
            for k, node, member, text in zip(*columns, batch.column(3), strict=True):
                if k != key:
                    key, centres = k, []
                own = shingle_set(text.as_py())
                if not member:
                    centres.append((node, own))
                    continue
                for centre, other in centres:
                    shared = len(np.intersect1d(own, other, assume_unique=True))
                    if shared and similar(shared, len(own), len(other)):
                        a.append(node)
                        b.append(centre)
            yield {"a": a, "b": b}
        _HASHES.clear()

    return map_rows(_by_key(rows.select("key", "node", "member", "text"), "member"), task, "a long, b long")


def _compare_groups(rows: DataFrame) -> DataFrame:
    """Links among rows (``key``, ``node``, ``joined``, ``text``) of the same key."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        key, nodes, joined, sets = None, [], [], []

        def found() -> dict:
            links = link_sets(nodes, joined, sets) if len(nodes) > 1 else []
            return {"a": [x[0] for x in links], "b": [x[1] for x in links]}

        for batch in batches:
            columns = (batch.column(i).to_pylist() for i in range(3))
            for k, node, component, text in zip(*columns, batch.column(3), strict=True):
                if k != key:
                    yield found()
                    key, nodes, joined, sets = k, [], [], []
                nodes.append(node)
                joined.append(component)
                sets.append(shingle_set(text.as_py()))
        yield found()
        _HASHES.clear()

    return map_rows(_by_key(rows.select("key", "node", "joined", "text"), "node"), task, "a long, b long")


def _star_links(texts: DataFrame, banded: DataFrame, sizes: DataFrame) -> DataFrame:
    """Links of each document with the first document of most of its bands."""
    votes = banded.filter("node != low").groupBy("node", "low").count()
    stars = votes.groupBy("node").agg(F.max_by("low", F.struct("count", -F.col("low"))).alias("centre"))
    stars = stored(stars.join(sizes, "node"), "stars")
    parts = stars.groupBy("centre").agg(
        F.greatest(F.ceil(F.sum("size") / STAR), F.ceil(F.count("*") / STAR_ROWS)).cast("int").alias("parts")
    )
    members = stars.join(parts, "centre").select(
        "node", F.xxhash64("centre", F.pmod(F.xxhash64("node"), "parts").cast("int")).alias("key"), F.lit(True).alias("member")
    )
    centres = parts.select("centre", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")).select(
        F.col("centre").alias("node"), F.xxhash64("centre", "part").alias("key"), F.lit(False).alias("member")
    )
    return stored(_compare_stars(texts.join(members.unionByName(centres), "node")), "star-links")


def _joined(nodes: DataFrame, components: DataFrame, column: str, name: str) -> DataFrame:
    """``nodes`` with the component of ``column`` as ``name``; an id without links is its own."""
    found = components.select(F.col("node").alias("_node"), F.col("component").alias("_component"))
    return nodes.join(found, F.col(column) == F.col("_node"), "left").withColumn(
        name, F.coalesce("_component", column)
    ).drop("_node", "_component")


def _other_links(texts: DataFrame, banded: DataFrame, sizes: DataFrame, components: DataFrame, part: int) -> DataFrame:
    """Links between documents that share a band but no component yet."""
    banded = _joined(banded.select("node", "band"), components, "node", "joined")
    open_ = banded.groupBy("band").agg(F.min("joined").alias("low"), F.max("joined").alias("high")).filter("low < high")
    left = stored(banded.join(open_.select("band", "low"), "band").select("node", "joined", "low").distinct(), "open-bands")
    groups = connected_components(left.select(F.col("joined").alias("a"), F.col("low").alias("b")))
    left = _joined(left.select("node", "joined").distinct(), groups, "joined", "met").join(sizes, "node")

    # Part numbers from ``others`` on are those of the largest component of a large group.
    per_component = left.groupBy("met", "joined").agg(F.sum("size").alias("size"))
    plan = per_component.groupBy("met").agg(
        F.sum("size").alias("total"), F.max("size").alias("most"), F.max_by("joined", F.struct("size", "joined")).alias("largest")
    ).select(
        "met", F.when(F.col("total") > part, F.col("largest")).alias("largest"),
        F.when(F.col("total") > part, F.ceil((F.col("total") - F.col("most")) / part)).otherwise(1).cast("int").alias("others"),
        F.when(F.col("total") > part, F.ceil(F.col("most") / part)).otherwise(0).cast("int").alias("parts"),
    )
    within = F.coalesce(F.col("joined") == F.col("largest"), F.lit(False))
    place = F.when(within, F.col("others") + F.pmod(F.xxhash64("node"), F.greatest("parts", F.lit(1)))).otherwise(
        F.pmod(F.xxhash64("node"), "others")
    )
    last = F.when(within, F.col("others")).otherwise(F.col("others") + F.col("parts")) - 1
    members = left.join(plan, "met").withColumn("place", place.cast("int")).withColumn("last", last)
    keys = F.transform(
        F.sequence(F.lit(0), F.col("last")), lambda other: F.xxhash64("met", F.least("place", other), F.greatest("place", other))
    )
    return _compare_groups(texts.join(members.select("node", "joined", keys.alias("keys")), "node").select(
        F.explode("keys").alias("key"), "node", "joined", "text"
    ))


def near_duplicates(docs: DataFrame, part: int = PART) -> DataFrame:
    """Component of near-duplicates of every document.

    One row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id``
    (smallest id reachable over links, its own included) and ``kept`` (whether
    that is the row's own id).  A null or empty text has no shingles and no
    links.  Rows with the same id are one document in the links.  A row
    without an id is linked with nothing and kept.  ``part`` bounds the
    shingles that one task compares with each other.
    """
    sketches = stored(_sketches(docs), "sketches")
    present = sketches.filter("n_shingles > 0 and doc_id is not null")
    first = present.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.any_value("bands").alias("bands"), F.any_value("n_shingles").alias("size")
    )
    first = stored(first, "distinct-sets")
    copies = present.select("digest", "doc_id").join(first.select("digest", "first_id"), "digest").filter("doc_id != first_id")
    banded = first.select(F.col("first_id").alias("node"), F.explode("bands").alias("band"))
    lows = banded.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high")).filter("low < high")
    # Most bands belong to one document only; they end here.
    banded = stored(banded.join(lows.select("band", "low"), "band"), "shared-bands")
    sizes = first.groupBy(F.col("first_id").alias("node")).agg(F.sum("size").alias("size"))
    # Only texts that share a band are compared, so only they are moved, and only once.
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text").filter("text is not null")
    shared = stored(banded.select("node").distinct(), "shared-nodes")
    texts = stored(by_slots(texts, "node", shared)[0].join(shared, "node", "left_semi"), "shared-texts")

    stars = _star_links(texts, banded, sizes)
    others = stored(_other_links(texts, banded, sizes, connected_components(stars), part), "other-links")
    links = stars.unionByName(others).unionByName(copies.select(F.col("doc_id").alias("a"), F.col("first_id").alias("b")))

    found = connected_components(links)
    return sketches.join(found, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        (F.col("component").isNull() | (F.col("component") == F.col("doc_id"))).alias("kept"),
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each component: that of its smallest id.

    Rows without an id stay, and so do null and empty texts.  Rows that repeat
    an id and its text become one.  If an id has several texts, all of them
    stay, as a near-duplicate of one says nothing about the others.  An empty
    table stays empty.
    """
    found = near_duplicates(docs).filter("doc_id is not null").groupBy(F.col("doc_id").alias("found_id"))
    found = stored(found.agg(F.count("*").alias("rows"), F.bool_and("kept").alias("kept")).filter("rows > 1 or not kept"), "dropped")
    maybe, free = by_slots(docs, "doc_id", found.select("found_id"))
    same = docs["doc_id"] == found["found_id"]
    single = free.unionByName(maybe.join(found, same, "left_anti"))

    repeated = found.filter("rows > 1")
    several = maybe.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"])
    texts = several.groupBy(F.col("doc_id").alias("found_id")).agg(F.count("*").alias("texts"))
    stay = texts.join(repeated, "found_id").filter("kept or texts > 1")
    return single.unionByName(several.join(stay, several["doc_id"] == stay["found_id"], "left_semi"))
