"""Phrases whose words stand together more often than their parts would suggest.

Only windows of the longest phrase length are counted.  A window is a word
with the words that follow it in the same piece of text, padded where the
piece ends, so every occurrence of a shorter phrase is the beginning of
exactly one window, and ROLLUP sums the windows to the counts of all shorter
phrases.  Tasks count the windows of many texts before anything is shuffled
and send them in order, which packs them closely.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import map_rows, stored
from ledgerlens.llm.words import blocks, joined

#: What ends a piece becomes a line feed, and a tab a space.
_PLAIN = bytes.maketrans(b".,;:!?\x0b\x0c\r\t", b"\n" * 9 + b" ")
#: Words that a task gathers before it counts their windows.
GATHERED = 2_500_000
#: Partitions that share the windows of one first word.
SPREAD = 16
#: Windows that a task sums at a time.
SUMMED = 1 << 19
NO_LANGUAGE = "und"


def tokens(texts: pa.Array) -> pa.Array:
    """Words of all texts in a row, with a full stop (no word by itself) after each piece and an empty token now and then."""
    plain = joined(texts, "\n", "\n").translate(_PLAIN).replace(b"\n", b" . ")
    return pc.split_pattern(pa.array([plain], pa.large_binary()), b" ").flatten()


def window_counts(words: np.ndarray, longest: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Columns of the distinct windows of ``longest`` words, in order, and how often each occurs.

    0 ends a piece in ``words`` and pads a window.
    """
    at = np.flatnonzero(words)
    padded = np.append(words, np.zeros(longest, np.int64))
    columns = [padded[at]]
    for lead in range(1, longest):
        columns.append(np.where(columns[-1] == 0, 0, padded[at + lead]))
    base = int(words.max(initial=0)) + 1
    if base**longest < 1 << 63:
        code = columns[0]
        for column in columns[1:]:
            code = code * base + column
        code, counts = np.unique(code, return_counts=True)
        return [code // base**i % base for i in reversed(range(longest))], counts
    found, counts = np.unique(np.stack(columns, axis=1), axis=0, return_counts=True)
    return list(found.T), counts


def _windows(docs: DataFrame, longest: int) -> DataFrame:
    """Counted windows of each task: ``window`` (language, tab, words joined by spaces) and ``n``."""

    def counted(lang: str, parts: list[pa.Array]) -> Iterator[dict]:
        coded = pa.chunked_array(parts).combine_chunks().dictionary_encode()
        order = pc.array_sort_indices(coded.dictionary).to_numpy()
        # Numbers follow the order of the words; full stops get 0 and empty tokens go.
        place = np.zeros(len(order), np.int64)
        place[order] = np.arange(1, len(order) + 1)
        for token, number in ((b".", 0), (b"", -1)):
            at = pc.index(coded.dictionary, pa.scalar(token, pa.large_binary())).as_py()
            if at >= 0:
                place[at] = number
        numbers = place[coded.indices.to_numpy()]
        columns, counts = window_counts(numbers[numbers >= 0], longest)
        words = pa.concat_arrays([pa.nulls(1, pa.large_binary()), coded.dictionary.take(pa.array(order))]).cast(pa.binary()).cast(pa.string())
        for i in range(0, len(counts), 65536):
            parts = [words.take(pa.array(column[i : i + 65536])) for column in columns]
            window = pc.binary_join_element_wise(*parts, " ", null_handling="skip")
            yield {"window": pc.binary_join_element_wise(pa.scalar(lang), window, "\t"), "n": counts[i : i + 65536]}

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        gathered: dict[str, list[pa.Array]] = defaultdict(list)
        sizes: dict[str, int] = defaultdict(int)
        for batch in batches:
            for lang in pc.unique(batch.column(0)).to_pylist():
                # A line feed ends a piece, so it may stand between texts.
                for _, texts in blocks(batch.column(1).filter(pc.equal(batch.column(0), lang))):
                    gathered[lang].append(tokens(texts))
                    sizes[lang] += len(gathered[lang][-1])
                    if sum(sizes.values()) >= GATHERED:
                        largest = max(sizes, key=sizes.__getitem__)
                        del sizes[largest]
                        yield from counted(largest, gathered.pop(largest))
        for lang, parts in gathered.items():
            yield from counted(lang, parts)

    rows = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text").filter("text is not null")
    return map_rows(rows, task, "window string, n long")


def _summed(windows: pa.Array, n: pa.Array) -> tuple[pa.Array, pa.Array]:
    sums = pa.table({"window": windows, "n": n}).group_by("window", use_threads=False).aggregate([("n", "sum")]).combine_chunks()
    return sums["window"].combine_chunks(), sums["n_sum"].combine_chunks()


def _beginnings(windows: pa.Array) -> pa.Array:
    return pc.list_element(pc.split_pattern(windows, " ", max_splits=1, reverse=True), 0)


def collapse(windows: pa.Array, n: pa.Array, longest: int, least: int) -> tuple[pa.Array, pa.Array]:
    """Summed windows without the last words of those that are too rare to be a phrase.

    They count for their beginning instead, down to one word.  What is left of a
    window stays if a longer one that begins with it does.
    """
    windows, n = _summed(windows, n)
    held = pa.array([], pa.string())
    for width in range(longest, 1, -1):
        here = pc.equal(pc.count_substring(windows, " "), width - 1)
        often = pc.or_(pc.greater_equal(n, least), pc.is_in(windows, held))
        rare = pc.and_not(here, often)
        held = pc.unique(_beginnings(pa.concat_arrays([windows.filter(pc.and_(here, often)), held])))
        kept = pc.invert(rare)
        windows, n = _summed(
            pa.concat_arrays([windows.filter(kept), _beginnings(windows.filter(rare))]), pa.concat_arrays([n.filter(kept), n.filter(rare)])
        )
    return windows, n


def _without_rare(windows: DataFrame, longest: int, least: int) -> DataFrame:
    """Collapsed windows with their words in columns.

    Windows with the same first two words meet in one partition and follow each
    other there, so the counts that tell what is rare are complete.
    """
    names = [f"w{i}" for i in range(1, longest + 1)]

    def summed(parts: list[pa.RecordBatch]) -> dict:
        rows = pa.Table.from_batches(parts).combine_chunks()
        window, n = collapse(rows["window"].combine_chunks(), rows["n"].combine_chunks(), longest, least)
        named = pc.split_pattern(window, "\t", max_splits=1)
        words = pc.split_pattern(pc.list_element(named, 1), " ")
        sizes, starts = pc.list_value_length(words).to_numpy(), words.offsets.to_numpy()[:-1]
        columns = {
            name: words.values.take(pa.array(np.where(sizes > i, starts + i, 0), mask=sizes <= i)) for i, name in enumerate(names)
        }
        return columns | {"lang": pc.list_element(named, 0), "n": n}

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            marks = batch.column(0).to_numpy()
            # Windows that begin like the last one may go on in the next batch.
            last = int(np.flatnonzero(np.append(True, marks[1:] != marks[:-1]))[-1])
            if sum(x.num_rows for x in waiting) >= SUMMED and (last or marks[0] != waiting[-1].column(0)[-1].as_py()):
                yield summed([*waiting, batch.slice(0, last)])
                waiting, batch = [], batch.slice(last)
            waiting.append(batch)
        if waiting:
            yield summed(waiting)

    # A first word's windows are dealt over at most ``SPREAD`` partitions, and stand together in each.
    first, second = F.hash(F.substring_index("window", " ", 1)), F.hash(F.substring_index("window", " ", 2))
    near = windows.repartition(first, F.pmod(second, F.lit(SPREAD)))
    mark = F.shiftleft(first.cast("long"), 32) + second.cast("long")
    near = near.select(mark.alias("mark"), "window", "n").sortWithinPartitions("mark")
    return map_rows(near, task, ", ".join(["lang string", *(f"{name} string" for name in names), "n long"]))


def phrase_counts(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """How often each phrase of up to ``longest`` words (2 at least) occurs in its language, from ``least`` times on.

    ``lang``, ``phrase`` (words joined by spaces), ``size`` and ``n``.  The
    phrase without words has the number of all words of the language.
    """
    names = [f"w{i}" for i in range(1, longest + 1)]
    windows = _without_rare(_windows(docs, longest), longest, least)
    counts = windows.rollup("lang", *names).agg(F.sum("n").alias("n"), F.grouping_id().alias("left_out"))
    counts = counts.withColumn("size", F.lit(longest) - F.bit_count("left_out")).filter("size >= 0")
    words = F.slice(F.array(*names), F.lit(1), F.col("size"))
    return counts.filter(
        ((F.col("n") >= least) & ~F.exists(words, lambda word: word.isNull())) | (F.col("size") == 0)
    ).select("lang", F.array_join(words, " ").alias("phrase"), "size", "n")


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, covered: int = 50, most: int = 2000) -> DataFrame:
    """The ``most`` highest-scoring phrases of each language.

    A phrase has 2 to ``longest`` words and occurs ``least`` times.  Cut in
    two, its score is ``1000000 * a * a / (l * r)``, rounded down, from its own
    count and those of both parts; the cut with the lowest score counts, of
    equal ones the first.  A phrase goes if a longer one that holds it occurs
    at least ``covered`` times for every hundred of its own.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words
    of the language) and ``score``; ties go to the commoner phrase, then to the
    first in byte order.  Texts without a language form the language ``und``.
    Null and empty texts hold no words, rows that repeat count again, and an
    empty table has no phrases.
    """
    counts = stored(phrase_counts(docs, longest, least), "phrases")
    words = F.split("phrase", " ")
    phrases = counts.filter("size > 1").withColumnRenamed("n", "a")

    cuts = phrases.select("lang", "phrase", "size", "a", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    parts = counts.filter("size > 0")
    for name, part in (("l", F.slice(words, F.lit(1), F.col("k"))), ("r", F.slice(words, F.col("k") + 1, F.col("size")))):
        part_counts = parts.select("lang", F.col("phrase").alias("part"), F.col("n").alias(name))
        cuts = cuts.withColumn("part", F.array_join(part, " ")).join(part_counts, ["lang", "part"]).drop("part")
    a, l, r = (F.col(x).cast("decimal(19,0)") for x in "alr")
    cuts = cuts.withColumn("score", F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * a * a, l * r))
    lowest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inside = phrases.filter("size > 2").select(
        "lang", F.col("a").alias("longer"), "size", words.alias("words"),
        F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("width"),
    ).select("lang", "longer", "words", "width", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("width") + 1)).alias("at"))
    inside = inside.groupBy("lang", F.array_join(F.slice("words", F.col("at"), F.col("width")), " ").alias("phrase")).agg(
        F.max("longer").alias("longer")
    )
    open_ = lowest.join(inside, ["lang", "phrase"], "left").filter(
        F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a"))
    )

    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = open_.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= most)
    totals = counts.filter("size = 0").select("lang", "n")
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", F.col("cut.l").alias("l"), F.col("cut.r").alias("r"),
        "n", F.col("cut.score").alias("score"),
    )
