"""Word hashes of whole texts, computed over Arrow string buffers.

A word is a maximal run of word bytes.  Its hash is a polynomial over its bytes,
taken from one prefix sum over the buffer, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes between words: space and the five ASCII control characters from tab to carriage return.
WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
#: Texts are hashed in slices of about this many bytes, so buffers stay small beside long tables.
SLICE_BYTES = 1 << 20


def byte_table(separators: bytes) -> np.ndarray:
    """True for every byte that belongs to a word."""
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


#: Words between white space, punctuation included.
SPACED = byte_table(WHITE_SPACE)
#: Words of letters and digits; every byte of a non-ASCII character counts as a letter.
LETTERS = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))

#: Lower-cases A to Z and leaves all other bytes alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, _BASE_INVERSE):
        powers = np.full(size, base, dtype=np.uint64)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all of their bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@dataclass
class Words:
    """Words of consecutive texts: text ``i`` owns words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray  # the texts' bytes
    texts: np.ndarray  # byte offset of each text, and the end
    start: np.ndarray  # byte offset of each word
    end: np.ndarray
    hash: np.ndarray  # uint64
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.texts) - 1

    @property
    def text_of(self) -> np.ndarray:
        """The text number of each word."""
        return np.repeat(np.arange(len(self)), np.diff(self.first))

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """A hash of every run of ``n`` words within one text, and the number of its first word."""
        if len(self.hash) < n:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        last = len(self.hash) - n + 1
        text = self.text_of
        inside = text[:last] == text[n - 1 :]
        total = np.zeros(last, np.uint64)
        for i in range(n):
            total = mix(total * np.uint64(3) + self.hash[i : i + last])
        return total[inside], np.flatnonzero(inside)

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """A hash of every run of ``n`` words within one text, and its text number."""
        hashes, first = self.windows(n)
        return hashes, self.text_of[first]


def spans_hash(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span ``data[start:end]``."""
    powers, inverse = _powers(1 << max(16, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * inverse[start])


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column (null: empty) and the offset of each text, and the end."""
    if column.null_count:
        column = column.fill_null("")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(column.buffers()[1], width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of whole rows with about ``SLICE_BYTES`` of text each."""
    if not batch.num_rows:
        return
    _, offsets = buffers(batch.column(column))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, side="right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def words(column: pa.Array, word_bytes: np.ndarray = SPACED, lower: bool = False) -> Words:
    """Find and hash the words of each text; null and empty texts have none."""
    data, texts = buffers(column)
    if lower:
        data = LOWER[data]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = word_bytes[data]
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    edge = texts[:-1][np.diff(texts) > 0]  # a text's edge also parts words
    begins[edge] = inside[1:-1][edge]
    last = texts[1:][np.diff(texts) > 0] - 1
    ends[last] = inside[1:-1][last]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(data, texts, start, end, spans_hash(data, start, end), np.searchsorted(start, texts))
