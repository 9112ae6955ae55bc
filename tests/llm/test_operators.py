"""Each corpus operator against a plain version of itself, on small rows made up for the test."""

from __future__ import annotations

import hashlib
import os
import random
import re
import textwrap
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm import (
    ball_tree, licenses, main_text, near_duplicates, neighbour_graph, packing, quality, repeated_text, tokenizing, toxicity,
)
from ledgerlens.operators.components import connected_components
from ledgerlens.llm.queries import vocabulary

# The extra columns have names that operators use inside.
SCHEMA = "doc_id long, text string, node long, score double, spans string"


def _docs(spark, texts):
    return spark.createDataFrame([(*row, 1, 0.5, "x") for row in texts], SCHEMA)


def _prose(rng, n):
    return " ".join(rng.choice(("river", "stone", "Boats", "green", "ein", "über", "the", "of,", "harvest.")) + str(rng.randint(0, 40)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    base = [_prose(rng, 120) for _ in range(6)]
    near = base[0].replace("river", "brook", 1)
    odd = [None, "", " \n\t ", "one two", "One  two", "a" * 5000, "word " * 900, "<|endoftext|> x", "é́ \x1c\x85 中文😀"]
    rows = base + [base[1], near, base[2] + " " + base[3][:400]] + odd
    return [*enumerate(rows), (3, base[3]), (None, base[4]), (None, None)]


def test_tokens_match_the_library_and_decode_back(spark, texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = tokenizing.token_digests(_docs(spark, texts), vocabulary("byte_bpe_50k.json")).collect()
    want = []
    for doc, text in texts:
        ids = library.encode(text or "", add_special_tokens=False).ids
        shown, back = ",".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)
        want.append((doc, len(ids), *(hashlib.sha256(x.encode()).hexdigest() for x in (shown, back))))
    assert Counter(map(tuple, found)) == Counter(want)


def test_packing_places_every_token_once(spark, texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    known = [(d, t) for d, t in texts if d is not None and d != 3]
    rows = packing.pack_documents(_docs(spark, known), vocabulary("word_bpe_49k.json"), size=256).collect()
    for doc, text in known:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, packing.SEPARATOR], "<u4")
        at = 0
        for r in sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for sequence in {r.sequence_id for r in rows}:
        pieces = sorted((r.offset, r.length) for r in rows if r.sequence_id == sequence)
        assert [p[0] for p in pieces] == [sum(x[1] for x in pieces[:i]) for i in range(len(pieces))]
        total = sum(p[1] for p in pieces)
        assert total <= 256 and total & (total - 1) == 0


def _components(rows):
    sets = {}
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
        sets.setdefault(doc, []).append(shingles)
    root = {d: d for d in sets}
    for a in sets:
        for b in sets:
            if any(x and 100 * len(x & y) >= 75 * len(x | y) for x in sets[a] for y in sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {d: low if r == high else r for d, r in root.items()}
    return root


def test_near_duplicates_match_all_pairs(spark, texts):
    docs = _docs(spark, texts)
    rows = near_duplicates.near_duplicates(docs).collect()
    want = _components([(d, t) for d, t in texts if d is not None])
    assert len(rows) == len(texts)
    assert all(r.component_id == want.get(r.doc_id) for r in rows)
    assert all(r.kept == (r.doc_id is None or r.component_id == r.doc_id) for r in rows)
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.filter("doc_id is not null").collect()) == sorted(set(want.values()))


@pytest.mark.parametrize("part", [near_duplicates.PART, 300])
def test_near_duplicates_in_chains_and_large_groups(spark, part):
    """Each text of a chain is like the next one only; a large group has neighbours just inside and outside the limit."""
    rng = random.Random(8)
    words = [f"w{i}" for i in range(400)]
    chain = [" ".join(words[6 * i : 6 * i + 60]) for i in range(30)]
    body = _prose(rng, 80).split()
    group = []
    for i in range(60):
        changed = list(body)
        for _ in range(i % 5):
            changed[rng.randrange(80)] = f"x{i}"
        group.append(" ".join(changed))
    rows = list(enumerate(rng.sample(chain + group, 90)))
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), part=part)
    assert {r.doc_id: r.component_id for r in found.collect()} == _components(rows)


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80), (80, 80), (90, 80)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {90: 80}


def _removed(texts):
    rows = [(d, (t or "").encode()) for d, t in texts]
    count = Counter(t[i : i + 200] for _, t in rows for i in range(len(t) - 199))
    want = Counter()
    for doc, data in rows:
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 199):
            gone[i : i + 200] |= count[data[i : i + 200]] > 1
        runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        kept = bytes(np.frombuffer(data, np.uint8)[~gone])
        want[(doc, len(data), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest())] += 1
    return want


def test_repeated_passages_match_a_count_of_all_strings(spark, texts):
    docs = _docs(spark, texts)
    assert Counter(map(tuple, repeated_text.repetition_digests(docs).collect())) == _removed(texts)
    trimmed = repeated_text.without_repetitions(docs)
    assert trimmed.columns == docs.columns and trimmed.count() == len(texts)


def test_surroundings_of_a_common_line_are_divided(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "SAMPLE", 1)
    monkeypatch.setattr(repeated_text, "CROWD", 8)
    rng = random.Random(12)
    line, longer = _prose(rng, 40)[:150], _prose(rng, 60)[:260]
    rows = [f"{_prose(rng, 40)} {line if i % 3 else longer} {_prose(rng, 40)}" for i in range(150)]
    # Repeated strings that reach over the line to one side or both.
    rows += [rows[1][150:500] + _prose(rng, 30), _prose(rng, 30) + rows[2][:420], _prose(rng, 30) + rows[4][200:520]]
    docs = _docs(spark, enumerate(rows))
    assert Counter(map(tuple, repeated_text.repetition_digests(docs).collect())) == _removed(list(enumerate(rows)))
    texts = docs.select(F.xxhash64("text").alias("mark"), F.unhex(F.md5("text")).alias("digest"), "text")
    compared = repeated_text._candidates(texts).filter("around is not null")
    different = compared.groupBy("gram").agg(F.count_distinct("around").alias("n"))
    assert different.agg(F.max("n")).first()[0] < 8


def test_equal_hashes_alone_remove_nothing():
    class Equal(repeated_text.PrefixHashes):
        def of(self, data, width):
            return np.zeros(len(data) - width + 1, np.uint64)

    rng = np.random.default_rng(1)
    parts = [rng.integers(0, 256, 300, np.uint8).tobytes() for _ in range(3)]
    assert not any(len(x) for x in repeated_text.repeated_starts(parts, Equal(2000)))


def _labelled(spark, word, n=240):
    rng = random.Random(9)
    rows = [(i, _prose(rng, 60) + (f" {word} " if i % 3 == 0 else " ") + _prose(rng, 20)) for i in range(n)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(n) if i % 4] + [(1, None), (None, 1)], "doc_id long, label int")
    return _docs(spark, [*rows, (None, None), (5000, "")]), labels


@pytest.mark.parametrize("kind", ["quality", "toxicity"])
def test_classifiers_on_rows_left_out(spark, kind):
    # A made-up word stands for what the label marks.
    docs, labels = _labelled(spark, "zzqx###")
    if kind == "quality":
        scores = quality.score_quality(docs, quality.train_quality(docs, labels, "label")).collect()
    else:
        scores = toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels, "label")).collect()
    assert len(scores) == 242 and all(0 <= r.score <= 1 for r in scores)
    left_out = [r for r in scores if r.doc_id is not None and r.doc_id < 5000 and r.doc_id % 4 == 0]
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 3 == 0) for r in left_out]) >= 0.9


def test_classifiers_without_labels(spark):
    docs, labels = _docs(spark, [(1, "a b"), (2, None)]), spark.createDataFrame([], "doc_id long, label int")
    assert quality.score_quality(docs, quality.train_quality(docs, labels, "label")).count() == 2
    assert toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels, "label")).count() == 2


def test_nearest_examples_match_all_cosines():
    rng = np.random.default_rng(3)
    idf = {f"t{i}": float(1 + i % 5) for i in range(12)}
    examples = [(i, {f"t{j}": int(rng.integers(1, 4)) for j in rng.choice(12, 3, replace=False)}, i % 2) for i in range(500)]
    index = toxicity.ExampleIndex(idf, examples)
    for _, counts, _ in examples[:40]:
        where, values = index.vector(counts)
        every = np.repeat(index.vectors[:, where] @ values, index.rows)
        found, cosines = index.nearest(counts, 10)
        assert np.allclose(np.repeat(cosines, index.rows[found])[:10], np.sort(every)[::-1][:10], atol=1e-5)


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=8).astype(np.float32).tolist()) for i in range(400)]
    rows += [(400 + i, rows[7][1]) for i in range(20)] + [(7, rows[7][1])]
    odd = [(900, None), (901, [None] * 8), (902, [float("nan")] * 8), (None, [1.0] * 8), (903, [0.0] * 8)]
    return rows, spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")


def test_largest_products_are_exact(vectors):
    rows, frame = vectors
    rows = dict(rows) | {903: [0.0] * 8}
    whole = {i: np.floor(1024 * np.array(v, float)).astype(int) for i, v in rows.items()}
    found = ball_tree.largest_inner_products(frame, F.col("vec_id") % 50 == 7, k=5).collect()
    for own in (i for i in rows if i % 50 == 7):
        best = sorted((-int(whole[own] @ v), i) for i, v in whole.items() if i != own)[:5]
        assert [(-r.score, r.vec_id) for r in sorted(found, key=lambda r: r.rank) if r.query_id == own] == best


def test_nearest_vectors_are_found(vectors):
    rows, frame = vectors
    known = {i: np.array(v, float) for i, v in rows}
    found = neighbour_graph.nearest_vectors(frame, F.col("vec_id") % 50 == 7, k=5).collect()
    hits = total = 0
    for own in (i for i in known if i % 50 == 7):
        best = sorted((float(np.sqrt(((known[own] - v) ** 2).sum())), i) for i, v in known.items() if i != own)[:5]
        mine = {(round(r.score, 9), r.vec_id) for r in found if r.query_id == own}
        hits, total = hits + len(mine & {(round(d, 9), i) for d, i in best}), total + 5
    assert hits >= 0.9 * total


def test_nearest_vectors_in_many_tight_clusters(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(120, 8))
    points = np.repeat(centres, 25, axis=0) + rng.normal(size=(3000, 8)) / 1000
    frame = spark.createDataFrame(list(enumerate(points.tolist())), "vec_id long, embedding array<double>")
    found = neighbour_graph.nearest_vectors(frame, F.col("vec_id") % 25 == 0, k=10).collect()
    hits = 0
    for own in range(0, 3000, 25):
        away = ((points - points[own]) ** 2).sum(axis=1)
        away[own] = np.inf
        hits += len({r.vec_id for r in found if r.query_id == own} & set(np.argsort(away)[:10].tolist()))
    assert hits >= 0.9 * 1200


def test_main_text_of_pages(spark):
    # Made-up pages: one marks its article, one doesn't.
    story = "The river rose again in spring, and the people of the town moved their boats to higher ground."
    marked = f"<title>T</title><nav><a href=/>Home</a></nav><article><h1>High &amp; dry</h1><p>{story}<br>More.<p>Second\n part &lt;b&gt;.</article><footer>(c)</footer>"
    plain = f'<div class="menu"><a href="/">Home</a></div><div class="content"><p>{story}</p><p>{story}</p></div><div class="comments"><p>{story}</p></div>'
    rows = [(1, "u", marked), (2, "u", plain), (3, None, None), (4, "u", ""), (5, "u", "<p <<< &#xZ; <!-- x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    many = pages.unionByName(spark.createDataFrame([(10 + i, "u", marked) for i in range(40)], pages.schema))
    found = {r.page_id: r for r in main_text.extract_main_text(pages, main_text.train_field(many)).collect()}
    assert found[1].text == f"High & dry\n{story} More.\nSecond part <b>."
    assert found[2].text == f"{story}\n{story}"
    assert found[3].text == found[4].text == "" and len(found) == 5
    assert all(r.n_chars == len(r.text) for r in found.values())


def test_training_sees_whole_pages(spark, monkeypatch):
    monkeypatch.setattr(main_text, "fit_field", lambda sample: sample)
    page = "<article>" + "<p>High water in town.</p>" * 12_000 + "</article><footer>Printed in town.</footer>"
    names, main = main_text.train_field(spark.createDataFrame([(1, page)], "page_id long, html string"))[-1]
    assert len(names) == 12_001 and main == [True] * 12_000 + [False]


def test_page_whose_head_stays_open():
    page = "<html><head><title>T</title><style>p {}</style><meta charset=utf-8><article><p>High water.</article>"
    assert [(b.text, b.around) for b in main_text.blocks(page)] == [("High water.", ("html", "article", "p"))]


def test_decoding_finds_the_best_row_of_labels():
    rng = np.random.default_rng(8)
    for _ in range(30):
        model = main_text.PageField({f"f{i}": rng.normal() for i in range(5)}, rng.normal(size=(2, 2)))
        row = [[f"f{rng.integers(5)}"] for _ in range(6)]

        def value(labels):
            pairs = sum(model.pairs[int(a), int(b)] for a, b in zip(labels, labels[1:]))
            return pairs + sum(s for s, y in zip(model.scores(row), labels, strict=True) if y)

        every = [[bool(m >> i & 1) for i in range(6)] for m in range(64)]
        assert np.isclose(value(model.decode(row)), max(map(value, every)))


def test_license_notices(spark):
    notice = "Licensed under the apache license -- version 2.0"
    docs = _docs(spark, [(1, f"Some text.\n{notice}\nMore"), (2, None), (3, ""), (4, "under the license of the river"), (1, notice)])
    found = licenses.license_notices(docs).collect()
    assert sorted((r.doc_id, r.line_no, r.license, r.dice) for r in found) == [(1, 0, "Apache-2.0", 1.0), (1, 1, "Apache-2.0", 1.0)]


def test_license_texts_over_several_lines_and_inside_paragraphs(spark):
    # Made-up documents around real licence texts.
    texts = {name: text for name, text in licenses.NOTICES if len(text) > 400}
    rows = [(i, "Copyright (c) 2020 A. Writer\n\n" + textwrap.fill(text, 60) + "\n\nint main() {}") for i, text in enumerate(texts.values())]
    wrapped = "This project is licensed under\nthe terms of the MIT license."
    rows += [(50, "The river rose.\n" + wrapped), (51, f"{'The boats were moved to higher ground. ' * 5}{wrapped} {'Nobody saw it. ' * 9}")]
    found = {(r.doc_id, r.line_no, r.license) for r in licenses.license_notices(_docs(spark, rows)).collect()}
    assert found == {(i, 2, name) for i, name in enumerate(texts)} | {(50, 1, "MIT"), (51, 0, "MIT")}


def test_empty_tables(spark):
    docs = _docs(spark, [])
    assert near_duplicates.near_duplicates(docs).count() == 0
    assert repeated_text.repetition_digests(docs).count() == 0
    assert packing.pack_documents(docs, vocabulary("word_bpe_49k.json")).count() == 0
    assert licenses.license_notices(docs).count() == 0
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert ball_tree.largest_inner_products(none, F.col("vec_id") % 2 == 0).count() == 0
    assert neighbour_graph.nearest_vectors(none, F.col("vec_id") % 2 == 0).count() == 0
