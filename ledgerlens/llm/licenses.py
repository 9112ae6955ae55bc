"""Licence notices in documents by Dice coefficient over word bigrams.

A text is normalised to lower-case words, and windows of them are compared
with notice templates, so line breaks and the text around a notice don't
matter.  The sizes of two bigram sets bound their coefficient: they give the
lengths of the windows and rule out most texts and templates by a count.  All
steps are DataFrame functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_AS_IS = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, '
    "THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS "
    "BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE "
    "GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT "
    "LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation "
    "and/or other materials provided with the distribution. "
)


def _gnu(name: str, version: str) -> str:
    """Header that the GNU licences ask for in each file."""
    return (
        f"This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software Foundation, "
        f"either version {version} of the License, or (at your option) any later version. This program is distributed in the hope that it will be useful, but "
        "WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. "
        f"See the {name} for more details."
    )


def _gnu_text(name: str, dated: str, year: str) -> str:
    """How the full text of a GNU licence begins."""
    return (
        f"{name} Version {dated} Copyright (C) {year} Free Software Foundation, Inc. Everyone is permitted to copy and distribute verbatim copies of this "
        "license document, but changing it is not allowed."
    )


# Usual notices, headers and licence texts, by SPDX identifier.  Texts of many pages are known by their beginning.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0."),
    ("MIT", (
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to '
        "deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or "
        "sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright "
        "notice and this permission notice shall be included in all copies or substantial portions of the Software. "
        'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, '
        "FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER "
        "LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN "
        "THE SOFTWARE."
    )),
    ("BSD-2-Clause", _BSD + _AS_IS),
    ("BSD-3-Clause", _BSD + (
        "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission. "
    ) + _AS_IS),
    ("ISC", (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright "
        'notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS '
        "SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR "
        "CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER "
        "TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."
    )),
    ("Apache-2.0", (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of '
        "the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the "
        'License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific '
        "language governing permissions and limitations under the License."
    )),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"),
    ("GPL-2.0", _gnu("GNU General Public License", "2")),
    ("GPL-3.0", _gnu("GNU General Public License", "3")),
    ("LGPL-2.1", _gnu("GNU Lesser General Public License", "2.1")),
    ("LGPL-3.0", _gnu("GNU Lesser General Public License", "3")),
    ("AGPL-3.0", _gnu("GNU Affero General Public License", "3")),
    ("GPL-2.0", _gnu_text("GNU GENERAL PUBLIC LICENSE", "2, June 1991", "1989, 1991")),
    ("GPL-3.0", _gnu_text("GNU GENERAL PUBLIC LICENSE", "3, 29 June 2007", "2007")),
    ("LGPL-2.1", _gnu_text("GNU LESSER GENERAL PUBLIC LICENSE", "2.1, February 1999", "1991, 1999")),
    ("LGPL-3.0", _gnu_text("GNU LESSER GENERAL PUBLIC LICENSE", "3, 29 June 2007", "2007")),
    ("AGPL-3.0", _gnu_text("GNU AFFERO GENERAL PUBLIC LICENSE", "3, 19 November 2007", "2007")),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions 1.1. \"Contributor\" means each individual or legal entity that creates, contributes to the creation of, or owns Covered Software."),
]


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def _pairs(text: str) -> list[str]:
    """Pairs of neighbouring words of a template."""
    found = "".join(c.lower() if c.isalnum() else " " for c in text).split()
    return list(map(" ".join, zip(found, found[1:])))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once."""
    return F.get(F.transform(F.array(value), use), 0)


def _windows(template: Column, hits: Column, pairs: Column, least: float) -> Column:
    """Windows of a text that are like a template: ``dice``, ``length``, ``license``, ``first`` and ``last`` (places of pairs).

    The best window begins and ends with a pair of the template.  From each
    such beginning the end is picked by counts, then the sets are compared.
    """
    size = F.size(template.pairs)

    def at(own: Column, i: Column) -> Column:
        return F.get(own, i)["at"]

    def ends(own: Column, i: Column) -> Column:
        last = F.least(F.size(own) - 1, i + template.longest - 1)
        near = F.filter(F.sequence(i + template.needed - 1, last), lambda j: at(own, j) - at(own, i) < template.longest)
        return F.array_max(F.transform(near, lambda j: F.struct(
            (F.least(j - i + 1, template.length) / (template.length + at(own, j) - at(own, i) + 1)).alias("share"), at(own, i).alias("first"), at(own, j).alias("last")
        )))

    def compared(window: Column) -> Column:
        length = window["last"] - window["first"] + 1
        return _let(F.array_distinct(F.slice(pairs, window["first"] + 1, length)), lambda inside: F.struct(
            (2 * F.size(F.array_intersect(template.pairs, inside)) / (size + F.size(inside))).alias("dice"), length.alias("length"),
            template["name"].alias("license"), window["first"].alias("first"), window["last"].alias("last"),
        ))

    def found(own: Column) -> Column:
        starts = F.filter(
            F.sequence(F.lit(0), F.size(own) - template.needed), lambda i: at(own, i + template.needed - 1) - at(own, i) < template.longest
        )
        return F.filter(F.transform(F.transform(starts, lambda i: ends(own, i)), compared), lambda w: w.dice >= least)

    return _let(F.filter(hits, lambda h: F.array_contains(template.pairs, h.pair)), found)


def _line_at(counts: Column, word: Column) -> Column:
    """Number of the line that holds a word, from the words in each line."""
    start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("line"))
    return F.aggregate(counts, start, lambda done, n: F.struct(
        (done["words"] + n).alias("words"), (done["line"] + (done["words"] + n <= word).cast("int")).alias("line")
    ))["line"]


def license_notices(docs: DataFrame, least: float = 0.8, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """Licence notices, headers and texts in documents.

    ``doc_id``, ``line_no`` (from 0, where the notice begins), ``license``
    (SPDX identifier of the most similar template; ties go to the longer
    notice, then to the last in the alphabet), ``dice`` and ``line`` (all lines
    that the notice touches).  Of overlapping notices the most similar counts.
    ``least`` is the smallest coefficient; templates have two words or more.
    Null and empty texts have no notices; repeated rows are reported each.
    """
    # 2 min(a, b) / (a + b) is the largest coefficient of sets of a and b pairs.
    ratio = least / (2 - least)
    pairs = [(name, _pairs(text)) for name, text in notices]
    lengths = [len(p) for _, p in pairs]
    pairs = [(name, list(dict.fromkeys(p))) for name, p in pairs]
    needed = [math.ceil(len(p) * ratio - 1e-9) for _, p in pairs]
    templates = F.array(*[
        F.struct(
            F.lit(name).alias("name"), F.array(*map(F.lit, p)).alias("pairs"), F.lit(n).alias("needed"),
            F.lit(length).alias("length"), F.lit(math.floor(length / ratio + 1e-9)).alias("longest"),
        ) for (name, p), n, length in zip(pairs, needed, lengths, strict=True)
    ])
    known = sorted({x for _, p in pairs for x in p})
    texts = _once(docs.select("doc_id", "text").filter("text is not null"), words(F.col("text")), "words")
    following = F.slice("words", 2, F.size("words"))
    paired = _once(texts, F.zip_with("words", following, lambda a, b: F.concat_ws(" ", a, b)), "pairs")
    placed = F.transform("pairs", lambda x, i: F.when(x.isin(known), F.struct(i.alias("at"), x.alias("pair"))))
    hits = _once(paired, F.filter(placed, lambda h: h.isNotNull()), "hits").filter(F.size("hits") >= min(needed))
    close = F.filter(templates, lambda t: F.size(F.array_intersect(t.pairs, F.col("hits.pair"))) >= t.needed)
    likely = _once(hits, close, "close").filter(F.size("close") > 0)
    windows = F.flatten(F.transform("close", lambda t: _windows(t, F.col("hits"), F.col("pairs"), least)))
    ordered = _once(likely, F.sort_array(windows, asc=False), "windows").filter(F.size("windows") > 0)
    apart = F.aggregate("windows", F.slice("windows", 1, 0), lambda kept, w: F.when(
        F.exists(kept, lambda k: (k["first"] <= w["last"]) & (w["first"] <= k["last"])), kept
    ).otherwise(F.array_append(kept, w)))
    lines = F.split("text", "\n")
    counts = F.transform(lines, lambda x: F.size(F.filter(words(x), lambda w: w != "")))

    def reported(w: Column) -> Column:
        return _let(F.struct(_line_at(counts, w["first"]).alias("first"), _line_at(counts, w["last"] + 1).alias("last")), lambda span: F.struct(
            span["first"].alias("line_no"), w["license"].alias("license"), w["dice"].alias("dice"),
            F.array_join(F.slice(lines, span["first"] + 1, span["last"] - span["first"] + 1), "\n").alias("line"),
        ))

    return ordered.select("doc_id", F.inline(F.transform(apart, reported)))


def _once(rows: DataFrame, value: Column, name: str) -> DataFrame:
    """``rows`` with a column that is worked out once per row.

    The optimiser copies a plain column into every place that uses it, which
    would repeat the expression many times; it doesn't copy generated rows.
    """
    return rows.select("*", F.explode_outer(F.array(value)).alias(name))
