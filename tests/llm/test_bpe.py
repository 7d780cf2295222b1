import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from feedviews.llm.bpe import RANKS_FILE, Codec, PerfectHash, decode_ids, encode_texts, read_ranks, round_trip_digests
from tests.llm.helpers import docs_frame

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD = [
    None, "", " ", "'", "'s", "''s", " 's", "\n's", "don't they'll've I'm 'tis '", "a  b\n\n c \t\n", "x" * 3000, "'r", "'re", "'l l", "x'é",
    "12 345,6 ٤٥", "café 你好 \U0001f600 　z", "\x1c\x1d a\x00b", "<|endoftext|> tail", "   ", "end  ", "'st 'd'd't", "a'", "re",
]


@pytest.fixture(scope="module")
def tokens():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))


@pytest.fixture(scope="module")
def reference(tokens):
    return tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})


def test_perfect_hash_numbers_each_key_once():
    keys = np.random.default_rng(3).integers(0, 1 << 63, 5000).astype(np.uint64)
    assert sorted(PerfectHash(keys)(keys)) == list(range(5000))


def test_random_texts_encode_as_the_reference_encoder(tokens, reference):
    rng = random.Random(5)
    parts = ["'", "s", "re", "ll", " ", "  ", "\n", "\t", "the", "T", "7", "é", "!", "_", "你", " ", "'t", "ve"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(4000)]
    codec = Codec(tokens)
    codec.encode.capacity = 500  # small enough to start afresh several times
    for at in range(0, len(texts), 400):
        ids, begins = codec.encode(pa.array(texts[at : at + 400]))
        for k, text in enumerate(texts[at : at + 400]):
            assert ids[begins[k] : begins[k + 1]].tolist() == reference.encode_ordinary(text), repr(text)


def test_every_character_encodes_as_the_reference_encoder(tokens, reference):
    texts = [f"a{chr(c)}b {chr(c)}{chr(c)}" for c in range(0, 0x3000) if not 0xD800 <= c < 0xE000]
    ids, begins = Codec(tokens).encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(begins, begins[1:])] == [reference.encode_ordinary(t) for t in texts]


def test_encode_decode_and_digests(spark, tokens, reference):
    docs = docs_frame(spark, list(enumerate(ODD)) + [(None, "no id"), (0, "twice")]).withColumnRenamed("lang", "ids")
    encoded = encode_texts(docs, tokens)
    expected = {i: reference.encode_ordinary(t or "") for i, t in enumerate(ODD)}
    got = {r.doc_id: r.ids for r in encoded.collect() if r.doc_id}
    assert got == {i: ids for i, ids in expected.items() if i}
    assert {r.doc_id: r.text for r in decode_ids(encoded, tokens).collect() if r.doc_id} == {i: t or "" for i, t in enumerate(ODD) if i}
    rows = round_trip_digests(docs, tokens).collect()
    assert len(rows) == len(ODD) + 2
    for r in rows:
        if r.doc_id:
            ids = np.array(expected[r.doc_id], "<u4").tobytes()
            assert (r.n_tokens, r.ids_sha256) == (len(expected[r.doc_id]), hashlib.sha256(ids).hexdigest())
            assert r.decoded_sha256 == hashlib.sha256((ODD[r.doc_id] or "").encode()).hexdigest()
    assert round_trip_digests(docs_frame(spark, []), tokens).count() == 0
