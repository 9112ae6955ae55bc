"""Exact byte-pair encoding in linear time, and decoding through an offset table.

Applying merges one by one takes time quadratic in a word.  This encoder
reads a word from left to right instead.  An Aho-Corasick automaton lists the
longest vocabulary token that starts at each position.  A token is accepted
if it may stand after the token before it: the pair-compatibility table says
whether merging the bytes of both tokens would leave exactly these two.  If
it may not, the next shorter token that starts there is tried, and when none
is left the encoder takes back the previous token and marks the position as
dead, so that no position is tried twice.  The result is the same as that of
applying the merges in order.

Words repeat, so each Python worker keeps the words it has met in a cache of
bounded size.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import regex

# A word-end marker is folded into the last symbol of a word: byte b becomes b + 256.
_END = 256
_SPACE = r"\p{White_Space}"
# How byte-level vocabularies split text before merging.
BYTE_LEVEL_WORDS = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{_SPACE}\p{{L}}\p{{N}}]+|{_SPACE}+(?![^{_SPACE}])|{_SPACE}+"
)


def _byte_of_symbol() -> dict[str, int]:
    """The printable characters that vocabulary files write for the 256 bytes.

    Bytes that print as themselves stand for themselves; the others are
    numbered from code point 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class MergeVocabulary:
    """Tokens, merges and the tables the encoder and decoder look things up in.

    ``text`` is the content of a tokenizer file; reading the file is up to the
    caller, so executors need no access to it.
    """

    def __init__(self, text: str):
        spec = json.loads(text)
        model = spec["model"]
        suffix = model.get("end_of_word_suffix") or ""
        byte_of = _byte_of_symbol()

        def symbols(token: str) -> str:
            ends = bool(suffix) and token.endswith(suffix)
            codes = [byte_of[c] for c in (token[: -len(suffix)] if ends else token)]
            if ends:
                codes[-1] += _END
            return "".join(map(chr, codes))

        size = 1 + max([*model["vocab"].values(), *(t["id"] for t in spec["added_tokens"])])
        self.marks_end = bool(suffix)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.lengths = [0] * size
        self.left, self.right, self.born = [-1] * size, [-1] * size, [-1] * size
        self.shorter = [-1] * size
        self.merged: dict[int, int] = {}
        written = {t: symbols(t) for t in model["vocab"]}
        vocab = model["vocab"]
        for rank, pair in enumerate(model["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            made = vocab[a + b]
            self.merged.setdefault(vocab[a] << 20 | vocab[b], rank)
            if self.born[made] < 0:
                self.left[made], self.right[made], self.born[made] = vocab[a], vocab[b], rank
        self._pairs: dict[int, bool] = {}
        by_symbols: dict[str, int] = {}
        self.automaton = ahocorasick.Automaton()
        self.single: dict[str, int] = {}
        for token, tid in sorted(vocab.items(), key=lambda kv: len(written[kv[0]])):
            word = written[token]
            self.lengths[tid] = len(word)
            if len(word) > 1 and not self._whole(tid):
                continue
            by_symbols[word] = tid
            self.shorter[tid] = next((by_symbols[p] for n in range(len(word) - 1, 0, -1) if (p := word[:n]) in by_symbols), -1)
            if len(word) > 1:
                self.automaton.add_word(word, tid)
            else:
                self.single[word] = tid
        self.automaton.make_automaton()
        content = [b""] * size
        for token, tid in vocab.items():
            content[tid] = bytes(ord(c) % _END for c in written[token])
        for token, tid in self.special.items():
            content[tid] = token.encode()
        self._offsets = np.cumsum([0, *map(len, content)]).astype(np.int64)
        self._bytes = np.frombuffer(b"".join(content), np.uint8)

    def _crossed(self, a: int, b: int, until: float = float("inf")) -> bool:
        """Whether some merge joins the end of ``a`` to the start of ``b`` before rank ``until``.

        Walks back in time: the part that was merged last is taken apart
        first, and a pair that touches counts if its merge comes before
        either part was used up.  Of equal merges the left one comes first.
        """
        used_a = used_b = until
        while True:
            rank = self.merged.get(a << 20 | b)
            if rank is not None and rank < used_a and (rank <= used_b if used_b != until else rank < until):
                return True
            if self.born[a] > self.born[b]:
                used_a = self.born[a]
                a = self.right[a]
            elif self.born[b] >= 0:
                used_b = self.born[b]
                b = self.left[b]
            else:
                return False

    def _whole(self, token: int) -> bool:
        """Whether merging the token's own bytes gives the token back."""
        return self.born[token] >= 0 and not self._crossed(self.left[token], self.right[token], self.born[token])

    def follows(self, a: int, b: int) -> bool:
        """Pair-compatibility table, filled as pairs turn up."""
        key = a << 20 | b
        known = self._pairs.get(key)
        if known is None:
            if len(self._pairs) >= 1_000_000:
                self._pairs.clear()
            known = self._pairs[key] = not self._crossed(a, b)
        return known

    def encode_word(self, data: bytes) -> list[int]:
        """Token ids of one word (one match of the split pattern)."""
        word = data.decode("latin-1")
        if self.marks_end:
            word = word[:-1] + chr(ord(word[-1]) + _END)
        size, lengths, shorter, follows = len(word), self.lengths, self.shorter, self.follows
        longest = [self.single[c] for c in word]
        for end, token in self.automaton.iter(word):
            longest[end - lengths[token] + 1] = token
        out: list[int] = []
        dead: set[int] = set()
        at, token = 0, longest[0]
        while True:
            if token >= 0:
                end = at + lengths[token]
                if end not in dead and (not out or follows(out[-1], token)):
                    out.append(token)
                    if end == size:
                        return out
                    at, token = end, longest[end]
                else:
                    token = shorter[token]
            else:
                dead.add(at)
                token = out.pop()
                at -= lengths[token]
                token = shorter[token]

    def decode(self, ids: np.ndarray) -> bytes:
        """Bytes of a sequence of ids, copied out of one table by offset and length."""
        starts = self._offsets[ids]
        sizes = self._offsets[ids + 1] - starts
        ends = np.cumsum(sizes)
        if not len(ends):
            return b""
        return self._bytes[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1])].tobytes()


class _Cache(dict):
    """Remembers what ``compute`` gave for a key; starts anew beyond ``most`` entries."""

    def __init__(self, compute: Callable, most: int):
        super().__init__()
        self.compute, self.most = compute, most

    def __missing__(self, key):
        if len(self) >= self.most:
            self.clear()
        value = self[key] = self.compute(key)
        return value


class _Encoder:
    """Splits text at special tokens, then into pieces that never share a token."""

    def __init__(self, vocabulary: MergeVocabulary):
        self.vocabulary = vocabulary
        self._specials = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")") if vocabulary.special else None

    def _parts(self, text: str) -> Iterator[tuple[str, int]]:
        """Stretches of plain text, each with the special id after it (-1 at the end)."""
        if "<" not in text or not self._specials or not self._specials.search(text):
            yield text, -1
            return
        pieces = self._specials.split(text)
        for i in range(0, len(pieces), 2):
            yield pieces[i], self.vocabulary.special[pieces[i + 1]] if i + 1 < len(pieces) else -1


class ByteLevelEncoder(_Encoder):
    """Encodes text with a byte-level vocabulary.

    A space between two characters that aren't white space always starts a new
    word, so text is cut there and the pieces are looked up whole.
    """

    def __init__(self, vocabulary: MergeVocabulary, remembered: int = 500_000):
        super().__init__(vocabulary)
        self._words = regex.compile(BYTE_LEVEL_WORDS)
        self._runs = regex.compile(rf"{_SPACE}{_SPACE}")
        self._cuts = regex.compile(rf"(?<=[^{_SPACE}]) (?=[^{_SPACE}])")
        self._pieces = _Cache(self._encode_piece, remembered)

    def _encode_piece(self, piece: str) -> tuple[bytes, bytes]:
        encode = self.vocabulary.encode_word
        ids = [i for word in self._words.findall(piece) for i in encode(word.encode())]
        return np.array(ids, "<u4").tobytes(), b",".join(b"%d" % i for i in ids)

    def encode(self, text: str) -> tuple[np.ndarray, bytes]:
        """Token ids, and the same ids as decimal text joined by commas."""
        found: list[tuple[bytes, bytes]] = []
        for part, special in self._parts(text):
            if part:
                cuts = self._cuts.split(part) if self._runs.search(part) else part.split(" ")
                first, *rest = cuts
                if first:
                    found.append(self._pieces[first])
                found += map(self._pieces.__getitem__, [" " + x for x in rest])
            if special >= 0:
                found.append((np.array([special], "<u4").tobytes(), b"%d" % special))
        return np.frombuffer(b"".join([x[0] for x in found]), "<u4"), b",".join([x[1] for x in found])


class WordEndEncoder(_Encoder):
    """Encodes text with a vocabulary that marks word ends and drops white space and case."""

    def __init__(self, vocabulary: MergeVocabulary, remembered: int = 200_000):
        super().__init__(vocabulary)
        self._words = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{_SPACE}\p{{L}}\p{{N}}]+")
        # Python's split() also cuts at these four control characters.
        self._controls = regex.compile("[\x1c-\x1f]")
        self._spaces = regex.compile(rf"{_SPACE}+")
        self._pieces = _Cache(self._encode_piece, remembered)
        # The same word comes with many signs around it.
        self._known = _Cache(self._encode_known, remembered // 2)

    def _encode_known(self, word: str) -> bytes:
        return np.array(self.vocabulary.encode_word(word.encode()), "<u4").tobytes()

    def _encode_piece(self, piece: str) -> bytes:
        # Case is folded character by character: a capital sigma never becomes the final form.
        plain = piece.lower() if piece.isascii() else unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
        if plain.isalpha() and plain.isascii():
            return self._known[plain]
        return b"".join(map(self._known.__getitem__, self._words.findall(plain)))

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        out = []
        for part, special in self._parts(text):
            pieces = self._spaces.split(part) if self._controls.search(part) else part.split()
            out.extend(map(self._pieces.__getitem__, pieces))
            if special >= 0:
                out.append(np.array([special], "<u4").tobytes())
        return b"".join(out)


_ENCODERS: dict[tuple[type, int], _Encoder] = {}


def encoder(kind: type, text: str) -> _Encoder:
    """The worker's encoder for a vocabulary, built on first use and kept between tasks."""
    key = (kind, hash(text))
    if key not in _ENCODERS:
        _ENCODERS[key] = kind(MergeVocabulary(text))
    return _ENCODERS[key]
