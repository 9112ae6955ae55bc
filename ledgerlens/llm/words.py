"""Texts of a batch as one string, so that one regular expression finds the words of all of them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are searched for words at a time; a longer text is searched alone.
BLOCK = 1 << 20


def blocks(texts: pa.Array, most: int = BLOCK) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive parts of a text column with at most ``most`` bytes, or one text, and where each starts."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
        yield start, texts.slice(start, stop - start)
        start = stop


def joined(texts: pa.Array, sentinel: str, instead: str = " ") -> bytes:
    """All texts in UTF-8 with A-Z in lower case, each ended by ``sentinel``.

    Null texts are empty.  A ``sentinel`` within a text becomes ``instead``,
    which must separate words as well; the same string for both changes nothing.
    """
    whole = pc.fill_null(texts, "")
    if instead != sentinel:
        whole = pc.replace_substring(whole, sentinel, instead)
    return b"".join(x + sentinel.encode() for x in whole.cast(pa.binary()).to_pylist()).lower()
