"""Byte-level BPE: texts to token ids and back.

Encoding looks a pre-token up in two tiers.  A minimal perfect hash over the
vocabulary finds pre-tokens that are tokens as a whole.  The others start as single
bytes, linked in order; a heap gives the adjacent pair of lowest rank to merge next.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession

from feedviews.llm.pretokens import PretokenIds, gather
from feedviews.llm.stored import documents
from feedviews.llm.words import mix, slices

RANKS_FILE = "byte_bpe_50k.tiktoken"


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file (one base64 token and its rank a line), by rank."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in (line.split() for line in lines if line.strip())}
    return [ranks[i] for i in range(len(ranks))]


class PerfectHash:
    """A minimal perfect hash: each of n known keys gets its own number below n.

    Each level gives the keys left over a table twice their count; keys alone in
    their cell stay there, the rest go to the next level.  A key's number is the
    count of taken cells before its own.
    """

    def __init__(self, keys: np.ndarray):
        self.sizes, taken, left = [], [], keys
        while len(left):
            cells = self._cell(left, len(self.sizes), 2 * len(left))
            count = np.bincount(cells, minlength=2 * len(left))
            self.sizes.append(2 * len(left))
            taken.append(count == 1)
            left = left[count[cells] != 1]
        self.taken = np.concatenate([*taken, np.zeros(1, bool)])
        self.rank = np.cumsum(self.taken) - 1

    @staticmethod
    def _cell(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(level)) % np.uint64(size)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, or -1; an unknown key may get a known key's number."""
        found, base = np.full(len(keys), -1, np.int64), 0
        for level, size in enumerate(self.sizes):
            open_ = np.flatnonzero(found < 0)
            cells = base + self._cell(keys[open_], level, size)
            hit = self.taken[cells]
            found[open_[hit]] = self.rank[cells[hit]]
            base += size
        return found


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge the adjacent pair of lowest rank, the leftmost of equals, until none is a token."""
    size = len(piece)
    end = list(range(1, size + 1))  # of the part that begins here; 0 once it is merged away
    before = list(range(-1, size))  # where the part before begins
    heap = [(rank, i, i + 2) for i in range(size - 1) if (rank := ranks.get(piece[i : i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, to = heapq.heappop(heap)
        middle = end[i]
        if not middle or middle >= size or end[middle] != to:
            continue  # one of the two parts has merged with another since
        end[middle], end[i], before[to] = 0, to, i
        if to < size and (rank := ranks.get(piece[i : end[to]])) is not None:
            heapq.heappush(heap, (rank, i, end[to]))
        if i and (rank := ranks.get(piece[before[i] : to])) is not None:
            heapq.heappush(heap, (rank, before[i], to))
    ids, i = [], 0
    while i < size:
        ids.append(ranks[piece[i : end[i]]])
        i = end[i]
    return ids


class Codec:
    """Encodes and decodes whole columns with the tokens of a rank file."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.ranks = {token: rank for rank, token in enumerate(tokens)}
        keys = self._keys(tokens)
        self.whole = PerfectHash(keys)
        self.token_at = np.empty(len(tokens), np.int64)
        self.token_at[self.whole(keys)] = np.arange(len(tokens))
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(t) for t in tokens])])
        self.encode = PretokenIds(self.encode_pieces)

    @staticmethod
    def _keys(pieces: list[bytes]) -> np.ndarray:
        return np.fromiter(map(xxhash.xxh3_64_intdigest, pieces), np.uint64, len(pieces))

    def encode_pieces(self, pieces: list[str]) -> Iterator[list[int]]:
        """The ids of each pre-token."""
        raw = [piece.encode() for piece in pieces]
        numbers = self.whole(self._keys(raw))
        for piece, rank in zip(raw, np.where(numbers < 0, -1, self.token_at[numbers]).tolist()):
            yield [rank] if rank >= 0 and self.tokens[rank] == piece else merge_bytes(piece, self.ranks)

    def decode(self, ids: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all texts, joined, and where each begins, and the end."""
        data, ends = gather(self.bytes, self.offsets, ids.astype(np.int64))
        return data, ends[begins]


def encode_texts(docs: DataFrame, tokens: list[bytes]) -> DataFrame:
    """``docs (doc_id, text)`` as doc_id, ids (array of int); a null or empty text has no ids."""
    shared = docs.sparkSession.sparkContext.broadcast(tokens)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(shared.value)
        for batch in (part for whole in batches for part in slices(whole)):
            ids, begins = codec.encode(batch.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(ids.astype(np.int32)))
            yield pa.record_batch([batch.column("doc_id"), lists], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, tokens: list[bytes]) -> DataFrame:
    """``encoded (doc_id, ids)`` as doc_id, text: the inverse of ``encode_texts``, where null becomes empty."""
    shared = encoded.sparkSession.sparkContext.broadcast(tokens)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [b"".join(shared.value[i] for i in ids or ()).decode(errors="replace") for ids in batch.column("ids").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")


def round_trip_digests(docs: DataFrame, tokens: list[bytes]) -> DataFrame:
    """Encode and decode each text in one pass and keep digests of both, to audit a tokenised corpus.

    Returns doc_id, n_tokens, ids_sha256 (of the ids as little-endian unsigned 32-bit
    integers) and decoded_sha256 (of the decoded bytes), for every row; null counts as
    empty.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokens)

    def digests(data: np.ndarray, begins: np.ndarray) -> pa.Array:
        view = memoryview(np.ascontiguousarray(data)).cast("B")
        at = (begins * data.itemsize).tolist()
        return pa.array([hashlib.sha256(view[a:b]).hexdigest() for a, b in zip(at, at[1:])], pa.string())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(shared.value)
        for batch in (part for whole in batches for part in slices(whole)):
            ids, begins = codec.encode(batch.column("text"))
            columns = [batch.column("doc_id"), pa.array(np.diff(begins)), digests(ids.astype("<u4"), begins), digests(*codec.decode(ids, begins))]
            yield pa.record_batch(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def tokenised_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of the documents table's token ids and of the texts decoded from them."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return round_trip_digests(documents(spark, tables_dir), read_ranks(os.path.join(folder, RANKS_FILE)))
