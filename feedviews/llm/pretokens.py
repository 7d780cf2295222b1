"""Cut whole texts into pre-tokens and look each distinct pre-token up once.

Byte-level BPE never merges across pre-tokens, so a text's ids are those of its
pre-tokens, one after another.  Cuts are found for a whole slice of texts at a time
from the class of every character, by the rules that this pattern states:

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex

from feedviews.llm.words import buffers, spans_hash

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
#: What follows an apostrophe in the pattern's contractions.
SHORT_ENDINGS, LONG_ENDINGS = "stmd", ("re", "ve", "ll")


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """The class of every code point."""
    classes = np.full(0x110000, _OTHER, np.uint8)
    for first, last in ((0, 0xD800), (0xE000, 0x110000)):  # all but surrogates, which no text holds
        characters = "".join(map(chr, range(first, last)))
        for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\p{White_Space}+")):
            for run in regex.finditer(pattern, characters):
                classes[first + run.start() : first + run.end()] = kind
    return classes


def cuts(points: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where pre-tokens begin in ``points``, the code points of texts that begin at ``texts``."""
    size = len(points)
    kind = np.full(size + 3, 255, np.uint8)  # 255: beyond the end
    kind[:size] = character_classes()[points]
    padded = np.zeros(size + 3, np.uint32)
    padded[:size] = points
    first = np.zeros(size + 3, bool)  # of a text
    first[texts] = True
    first[size:] = True
    begins = first.copy()
    begins[1:size] |= kind[1:size] != kind[: size - 1]
    cut = begins.copy()

    # A space goes with the word that follows; any other last white space stands alone.
    last = np.flatnonzero((kind[:size] == _SPACE) & begins[1 : size + 1] & ~first[1 : size + 1])
    cut[last] = True
    cut[last[points[last] == 0x20] + 1] = False

    # A lone apostrophe takes a contraction's letters from the word that follows.
    quote = np.flatnonzero((points == 0x27) & begins[:size] & begins[1 : size + 1] & (kind[1 : size + 1] == _LETTER) & ~first[1 : size + 1])
    quote = quote[first[quote] | (quote == 0) | (padded[quote - 1] != 0x20)]
    one, two = padded[quote + 1], padded[quote + 2]
    short = quote[np.isin(one, [ord(c) for c in SHORT_ENDINGS])]
    pair = np.zeros(len(quote), bool)
    for a, b in LONG_ENDINGS:
        pair |= (one == ord(a)) & (two == ord(b))
    long = quote[pair & ~first[quote + 2]]
    cut[np.concatenate([short, long]) + 1] = False
    cut[short + 2] = True
    cut[long + 3] = True
    return np.flatnonzero(cut[:size])


def gather(values: np.ndarray, offsets: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join the runs ``values[offsets[p]:offsets[p + 1]]`` of all picks; also where each begins, and the end."""
    lengths = offsets[picks + 1] - offsets[picks]
    ends = np.concatenate([[0], np.cumsum(lengths)])
    return values[np.repeat(offsets[picks] - ends[:-1], lengths) + np.arange(ends[-1])], ends


class PretokenIds:
    """Ids of pre-tokens, remembered across the texts that one task reads.

    ``encode`` gives the ids of distinct pre-tokens.  At most ``capacity`` pre-tokens
    are remembered; beyond that the memory starts afresh.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[list[int]]], capacity: int = 1 << 21):
        self.encode_pieces, self.capacity = encode, capacity
        self._forget()

    def _forget(self) -> None:
        self.known = np.empty(0, np.uint64)  # sorted hashes
        self.slots = np.empty(0, np.int64)
        self.ids = np.empty(0, np.uint32)
        self.offsets = np.zeros(1, np.int64)

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        if len(self.known) + len(pieces) > self.capacity:
            self._forget()
        new = list(self.encode_pieces(pieces))
        lengths = np.fromiter(map(len, new), np.int64, len(new))
        slots = len(self.offsets) - 1 + np.arange(len(new))
        self.ids = np.concatenate([self.ids, np.fromiter((i for x in new for i in x), np.uint32, int(lengths.sum()))])
        self.offsets = np.concatenate([self.offsets, self.offsets[-1] + np.cumsum(lengths)])
        known, slots = np.concatenate([self.known, hashes]), np.concatenate([self.slots, slots])
        order = np.argsort(known, kind="stable")
        self.known, self.slots = known[order], slots[order]

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts (null: none), joined, and where each text's ids begin, and the end."""
        data, texts = buffers(column)
        if not len(data):
            return np.empty(0, np.uint32), np.zeros(len(texts), np.int64)
        string = data.tobytes().decode()
        points = np.frombuffer(string.encode("utf-32-le"), np.uint32)
        texts = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[texts]
        start = cuts(points, texts[:-1])
        end = np.append(start[1:], len(points))
        hashes, where, piece_of = np.unique(spans_hash(points, start, end), return_index=True, return_inverse=True)
        if len(hashes) > self.capacity:
            self.capacity = len(hashes)
        for _ in range(2):  # a second time if the memory started afresh
            at = np.searchsorted(self.known, hashes)
            new = np.flatnonzero(np.append(self.known, np.uint64(0))[at] != hashes) if len(self.known) else np.arange(len(hashes))
            if len(new):
                self._learn(hashes[new], [string[a:b] for a, b in zip(start[where[new]].tolist(), end[where[new]].tolist())])
        slots = self.slots[np.searchsorted(self.known, hashes)]
        ids, begins = gather(self.ids, self.offsets, slots[piece_of])
        return ids, begins[np.searchsorted(start, texts)]
