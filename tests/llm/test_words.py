"""Resampling and phrases against plain versions of themselves, on texts made up for the test."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from ledgerlens.llm import importance, phrases

# The extra columns have names that operators use inside.
SCHEMA = "doc_id long, text string, lang string, rank long, mark long, w1 string, n long"


def _docs(spark, rows):
    return spark.createDataFrame([(i, text, lang, 1, 2, "x", 3) for i, text, lang in rows], SCHEMA)


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    words = ["The", "river", "élan", "É", "runs.", "far", "a,b", "x\0y", "don't", "9", "\x0bstone", "中文", "tab\there", "!", "far"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(0, 60))) for _ in range(150)]
    texts += [None, "", " . ", "the river " * 4000, "river", *texts[:5]]
    found = [(i, text, rng.choice(("en", "de", None))) for i, text in enumerate(texts)]
    return [*found, found[3], (None, texts[4], "en"), (7, "another text with the same id " * 5, "en")]


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_draws_as_a_plain_count_does(spark, rows, longest):
    target = _docs(spark, [(1, "the stone river runs far", None), (2, None, None), (3, "far river 9", "en")])

    def found(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text))
        runs = [" ".join(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)]
        return len(words), [zlib.crc32(x.encode()) % 50 for x in runs]

    own = Counter(b for _, text, _ in rows for b in found(text)[1])
    wanted = Counter(b for r in target.collect() for b in found(r.text)[1])
    s, t = own.total(), wanted.total()
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s + 50) / ((own[b] + 1) * (t + 50)))) for b in range(50)]
    want = []
    for doc, text, _ in rows:
        n_words, buckets = found(text)
        weight, score = sum(gain[b] for b in buckets), None
        if doc is not None:
            h = int(hashlib.sha256(f"2024:{doc}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        want.append((doc, n_words, len(buckets), weight, score))
    draw = sorted((-r[4], r[0]) for r in want if r[1] >= 20 and r[4] is not None)
    docs = _docs(spark, rows)
    scores = importance.drawn(importance.importance_scores(docs, target, buckets=50, longest=longest), percent=30)
    got = scores.collect()
    assert Counter((r.doc_id, r.n_words, r.n_features, r.weight, r.score) for r in got) == Counter(want)
    ranked = sorted((r.rank, -r.score, r.doc_id) for r in got if r.rank)
    assert ranked == [(i + 1, *x) for i, x in enumerate(draw[: len(draw) * 30 // 100])]
    taken = importance.resample(docs, target, percent=30, buckets=50, longest=longest)
    assert taken.columns == docs.columns and {r.doc_id for r in taken.collect()} == {x[2] for x in ranked}


def test_resampling_of_empty_tables(spark):
    none = _docs(spark, [])
    assert importance.drawn(importance.importance_scores(none, none)).collect() == []
    one = importance.drawn(importance.importance_scores(_docs(spark, [(1, "a " * 30, None)]), none), percent=100).first()
    assert (one.n_features, one.rank) == (30, 1)


def _plain_phrases(rows, longest, least, covered, most):
    counts = defaultdict(Counter)
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", _lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for k in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = Counter()
        for p, a in candidates.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    inside[p[i : i + k]] = max(inside[p[i : i + k]], a)
        found = []
        for p, a in candidates.items():
            if not inside[p] or 100 * inside[p] < covered * a:
                score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        n = sum(a for p, a in f.items() if len(p) == 1)
        out += [(lang, i + 1, p.decode(), -a, l, r, n, -score) for i, (score, a, p, l, r) in enumerate(sorted(found)[:most])]
    return sorted(out)


@pytest.mark.parametrize(("longest", "least", "gathered"), [(2, 3, 4_000_000), (3, 5, 500), (4, 2, 2000)])
def test_phrases_match_a_plain_count(spark, rows, monkeypatch, longest, least, gathered):
    monkeypatch.setattr(phrases, "GATHERED", gathered)
    got = phrases.collocations(_docs(spark, rows), longest=longest, least=least, most=40).collect()
    assert sorted(map(tuple, got)) == _plain_phrases(rows, longest, least, 50, 40)


def test_phrases_of_an_empty_table(spark):
    assert phrases.collocations(_docs(spark, [])).collect() == []
    assert phrases.collocations(_docs(spark, [(1, None, "en"), (2, "", None)])).collect() == []


def test_a_frequent_beginning_keeps_its_rare_windows():
    windows = pa.array(["en\ta b c", "en\ta b d", "en\ta b", "en\ta x y", "en\ta b c"])
    found, n = phrases.collapse(windows, pa.array([6, 2, 1, 3, 5]), longest=3, least=10)
    assert dict(zip(found.to_pylist(), n.to_pylist(), strict=True)) == {"en\ta b c": 11, "en\ta b": 3, "en\ta": 3}
