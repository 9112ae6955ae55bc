"""Main text of web pages by a linear-chain conditional random field.

A page becomes a row of leaf blocks: the text between two tags that start or
end a block.  Features of a block are the names of the elements around it,
the words in their class and id, and what its text looks like.  The field
scores each block by its features and each pair of neighbours by their
labels; Viterbi decoding picks the best row of labels for the whole page.

It is trained on labelled pages: a few written for this module, and pages of
the collection that say themselves where their article is.  For half of the
latter the elements that say so are hidden, so that the field also learns to
do without them.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import map_rows

# Elements whose content is never shown as text.
_SILENT = "template|noscript|svg|iframe|title"
# A script or style ends at its end tag only, whatever else its text holds.  A
# quote in a tag counts right after an equals sign; elsewhere it is a character.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<code>script|style)\b[^>]*>.*?(?:</(?P=code)\b[^>]*>|\Z)"
    rf"|<(?P<silent>{_SILENT})\b[^>]*>.*?(?:</(?P=silent)\s*>|(?=<body\b)|\Z)"
    r"|<[!?][^>]*>|<(?P<end>/?)(?P<name>[a-zA-Z][a-zA-Z0-9-]*)(?P<attributes>(?:=\s*+(?:\"[^\"]*\"|'[^']*')|[^>])*+)>",
    re.S | re.I,
)
# Elements that run within a line of text.
_INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup "
    "time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_LABEL = re.compile(r"\bdata-main\b", re.I)
_ARTICLE = frozenset(("article", "main"))
_AROUND = frozenset("nav aside footer form header menu dialog".split())


@dataclass
class Block:
    """Text of a leaf block, the elements around it, and the label of a training page."""

    text: str
    around: tuple[str, ...]
    words: tuple[str, ...]
    linked: float
    main: bool


@dataclass
class _Open:
    name: str
    words: tuple[str, ...]
    main: bool


def blocks(page: str) -> list[Block]:
    """Leaf blocks in page order, with references decoded and white space joined.

    Elements left open end with what contains them; a paragraph ends where
    the next block starts.
    """
    found: list[Block] = []
    stack: list[_Open] = []
    text: list[str] = []
    linked, links, at = 0, 0, 0

    def close() -> None:
        nonlocal linked
        joined = " ".join(html.unescape("".join(text)).split())
        if joined:
            found.append(Block(
                joined, tuple(dict.fromkeys(o.name for o in stack)), tuple(dict.fromkeys(w for o in stack for w in o.words)),
                min(linked / len(joined), 1.0), any(o.main for o in stack),
            ))
        text.clear()
        linked = 0

    for token in _TOKEN.finditer(page):
        if token.start() > at:
            text.append(page[at : token.start()])
            linked += (token.start() - at) * (links > 0)
        at = token.end()
        name = (token["name"] or "").lower()
        if not name:
            continue
        if name in _INLINE:
            if name == "br":
                text.append(" ")
            elif name == "a":
                links = 0 if token["end"] else 1
            continue
        close()
        if token["end"]:
            if any(o.name == name for o in stack):
                while stack.pop().name != name:
                    pass
        elif name not in _VOID and name != "head":
            # A head ends where its content does, with or without an end tag, so it is never around a block.
            if stack and stack[-1].name == "p":
                stack.pop()
            attributes = token["attributes"]
            words = tuple(w for m in _NAMED.finditer(attributes) for w in re.findall("[a-z]+", "".join(filter(None, m.groups())).lower())) if attributes else ()
            stack.append(_Open(name, words, bool(_LABEL.search(attributes)) if attributes else False))
    text.append(page[at:])
    close()
    return found


def features(row: list[Block], hidden: frozenset[str] = frozenset()) -> list[list[str]]:
    """Names of the features of each block; elements in ``hidden`` give none."""
    out = []
    for block in row:
        size = len(block.text)
        names = ["in " + n for n in block.around if n not in hidden]
        names += ["named " + w for w in block.words]
        names.append(f"length {min(size.bit_length(), 10)}")
        names.append(f"linked {int(3 * block.linked)}")
        names.append("sentence" if block.text[-1] in ".!?…\"”»" and size > 40 else "fragment")
        names.append("last " + (block.around[-1] if block.around and block.around[-1] not in hidden else "none"))
        out.append(names)
    return out


@dataclass
class PageField:
    """Weights of features for the label "main", and of pairs of neighbouring labels."""

    weights: dict[str, float] = field(default_factory=dict)
    pairs: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))

    def scores(self, row: list[list[str]]) -> list[float]:
        known = self.weights
        return [sum(known.get(n, 0.0) for n in names) for names in row]

    def decode(self, row: list[list[str]]) -> list[bool]:
        """Most likely labels of a page's blocks (Viterbi)."""
        (stay0, turn1), (turn0, stay1) = self.pairs.tolist()
        best0 = best1 = 0.0
        came: list[tuple[bool, bool]] = []
        for i, score in enumerate(self.scores(row)):
            if i:
                from0, from1 = best1 + turn0 > best0 + stay0, best1 + stay1 > best0 + turn1
                came.append((from0, from1))
                best0, best1 = max(best0 + stay0, best1 + turn0), max(best0 + turn1, best1 + stay1)
            best1 += score
        labels = [best1 > best0] if row else []
        for from0, from1 in reversed(came):
            labels.append(from1 if labels[-1] else from0)
        return labels[::-1]

    def expected(self, row: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Probability of "main" per block and expected number of each pair of labels (forward-backward)."""
        emit = np.column_stack([np.zeros(len(row)), np.clip(self.scores(row), -30, 30)])
        ahead, behind = np.zeros((len(row), 2)), np.zeros((len(row), 2))
        ahead[0] = emit[0]
        for i in range(1, len(row)):
            ahead[i] = emit[i] + np.logaddexp(ahead[i - 1, 0] + self.pairs[0], ahead[i - 1, 1] + self.pairs[1])
        for i in range(len(row) - 2, -1, -1):
            after = emit[i + 1] + behind[i + 1]
            behind[i] = np.logaddexp(self.pairs[:, 0] + after[0], self.pairs[:, 1] + after[1])
        total = np.logaddexp(*ahead[-1])
        pairs = np.zeros((2, 2))
        for i in range(1, len(row)):
            pairs += np.exp(ahead[i - 1][:, None] + self.pairs + emit[i] + behind[i] - total)
        return np.exp(ahead[:, 1] + behind[:, 1] - total), pairs


def fit_field(pages: list[tuple[list[list[str]], list[bool]]], passes: int = 12, step: float = 0.3, shrink: float = 1e-3, seed: int = 5) -> PageField:
    """Maximise the likelihood of the labels page by page, with steps that shrink per weight."""
    model, rng = PageField(), np.random.default_rng(seed)
    squares: dict[str, float] = {}
    pair_squares = np.full((2, 2), 1e-6)
    for _ in range(passes):
        for i in rng.permutation(len(pages)):
            row, labels = pages[i]
            if not row:
                continue
            chance, pairs = model.expected(row)
            slope: dict[str, float] = {}
            for names, label, p in zip(row, labels, chance, strict=True):
                for n in names:
                    slope[n] = slope.get(n, 0.0) + label - p
            for n, g in slope.items():
                g -= shrink * model.weights.get(n, 0.0)
                squares[n] = squares.get(n, 1e-6) + g * g
                model.weights[n] = model.weights.get(n, 0.0) + step * g / squares[n] ** 0.5
            seen = np.zeros((2, 2))
            np.add.at(seen, (np.array(labels[:-1], int), np.array(labels[1:], int)), 1)
            slope_pairs = seen - pairs - shrink * model.pairs
            pair_squares += slope_pairs**2
            model.pairs += step * slope_pairs / np.sqrt(pair_squares)
    return model


def _long(words: str) -> str:
    return " ".join([words] * 4) + "."


# Pages written for training; data-main marks the main text.
_TEXT = [_long("the river rose again in spring and people moved their boats"), _long("nobody had seen such a harvest before"), "It was late."]
_PARAGRAPHS = "".join(f"<p>{t}</p>" for t in _TEXT)
_LINKS = "".join(f'<li><a href="/{w}">{w}</a></li>' for w in ("home", "news", "about us", "contact"))
_PROSE = "<p>We use cookies to improve this site. By reading on you agree to their use.</p>"
LABELLED_PAGES = [
    f'<body><div class="header"><h2>Daily paper</h2><ul class="menu">{_LINKS}</ul></div><div class="content" data-main><h1>High water</h1>{_PARAGRAPHS}</div>'
    f'<div class="sidebar"><h3>Most read</h3><ul>{_LINKS}</ul></div><div class="comments"><p>{_TEXT[1]}</p><p>{_TEXT[0]}</p></div><div class="footer">All rights reserved.</div></body>',
    f'<body><div id="cookie-notice">{_PROSE}<button>Accept</button></div><nav><ul>{_LINKS}</ul></nav><main><div class="ad">{_TEXT[0]}</div><div data-main><h1>A harvest</h1>{_PARAGRAPHS}'
    f'<ul><li>Wheat and barley.</li><li>Oats.</li></ul></div><aside class="related"><p>{_TEXT[1]}</p></aside></main><footer><p>Printed in town. {_TEXT[2]}</p></footer></body>',
    f'<body><header><p>{_TEXT[1]}</p></header><article><div data-main><h1>Boats</h1>{_PARAGRAPHS}<blockquote>{_TEXT[0]}</blockquote><table><tr><td>Boats</td><td>12</td></tr></table></div>'
    f'<form class="newsletter"><p>Get our letter every week.</p><label>Mail</label></form><section id="comments" class="comment"><h3>Comments</h3><p>{_TEXT[0]}</p></section></article></body>',
    f'<body><div class="advert banner"><p>{_TEXT[0]}</p></div><div class="post"><div class="entry" data-main><h2>Short</h2><p>{_TEXT[2]}</p><p>{_TEXT[1]}</p></div>'
    f'<div class="share social"><a href="#">Share</a></div></div><div class="notice popup">{_PROSE}</div></body>',
    # Text that reads like an article right behind one: only the names around it tell.
    *(
        f'<body><div class="menu">{_LINKS}</div><div class="{body}" data-main>{_PARAGRAPHS}</div><div class="{name}">{after}</div></body>'
        for body, name in (("content", "comments"), ("text", "sidebar"), ("article body", "related"), ("story", "advert ads ad"), ("post", "footer"), ("content", "cookie notice banner"))
        for after in (f"<p>{_TEXT[0]}</p>", f"<p>{_TEXT[0]}</p><p>{_TEXT[1]}</p>")
    ),
]


def _own_labels(row: list[Block]) -> list[bool]:
    """Labels of a page that marks its article with elements made for it."""
    return [bool(_ARTICLE & set(b.around)) and not _AROUND & set(b.around) for b in row]


def train_field(pages: DataFrame, most: int = 200) -> PageField:
    """Fit the field on the labelled pages and on at most ``most`` pages that mark their article."""
    marked = pages.filter(F.lower("html").rlike(r"<(article|main)\b")).select("page_id", "html")
    picked = marked.withColumn("mark", F.xxhash64("page_id", "html")).orderBy("mark").limit(most)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for place, page in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                row = blocks(page.as_py())
                hidden = frozenset() if place % 2 else _ARTICLE
                yield {"place": [place], "names": [features(row, hidden)], "main": [_own_labels(row)]}

    numbered = picked.select(F.row_number().over(Window.orderBy("mark")).alias("place"), "html")
    rows = sorted(map_rows(numbered, task, "place int, names array<array<string>>, main array<boolean>").collect())
    sample = [(features(b), [x.main for x in b]) for b in map(blocks, LABELLED_PAGES)] * max(8, len(rows) // 8)
    return fit_field(sample + [(r.names, r.main) for r in rows])


def extract_main_text(pages: DataFrame, model: PageField) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row.

    ``text`` has the main blocks in page order, joined by line feeds; it is
    empty for a null or empty page and for one without main text.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            texts = []
            for page in batch.column(2):
                row = blocks(page.as_py())
                texts.append("\n".join(b.text for b, main in zip(row, model.decode(features(row)), strict=True) if main))
            yield {"page_id": batch.column(0), "url": batch.column(1), "text": texts, "n_chars": [len(t) for t in texts]}

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce("html", F.lit("")))
    return map_rows(rows, task, "page_id long, url string, text string, n_chars long")
