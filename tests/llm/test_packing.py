import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from feedviews.llm.cutting_stock import plan
from feedviews.llm.packing import TOKENIZER_FILE, pack_documents
from tests.llm.helpers import docs_frame


def test_plan_places_every_piece_within_capacity():
    rng = np.random.default_rng(4)
    for capacity, pieces in ((12, 50), (64, 5000), (128, 20000)):
        lengths = np.sort(rng.integers(1, capacity + 1, pieces))
        sizes, demand = np.unique(lengths, return_counts=True)
        rank = np.concatenate([np.arange(n) for n in demand])
        sequence = plan(sizes, demand, capacity).sequences(lengths, rank)
        filled = np.bincount(sequence, lengths)
        assert filled.max() <= capacity and filled.min() > 0
        assert len(filled) <= np.ceil(lengths.sum() / capacity) * 1.06 + 2


def test_packed_pieces_hold_every_id_once(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(["alpha", "be", "gamma's", "12", "\n", "désolé"], k=rng.randint(0, 900)))) for i in range(150)]
    rows += [(1000, None), (1001, ""), (1002, "word " * 5000), (1003, "x"), (1004, "x")]
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    docs = docs_frame(spark, rows).withColumnsRenamed({"lang": "length", "source": "sequence_id"})
    got = pack_documents(docs).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in got:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for i, text in rows:
        expected = [*model.encode(text or "", add_special_tokens=False).ids, 0]
        pieces = sorted(by_doc[i], key=lambda r: r.start)
        assert [x for r in pieces for x in r.ids] == expected
        for r in pieces:
            ids = np.array(expected[r.start : r.start + r.length], "<u4")
            assert (r.length, r.doc_tokens, r.ids_crc32) == (len(ids), len(expected), zlib.crc32(ids.tobytes()))
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 1024
    assert len(by_sequence) <= sum(r.length for r in got) / 1024 * 1.1 + 2


@pytest.mark.parametrize("rows", [[], [(1, "twice"), (1, "twice"), (None, "no id")]])
def test_small_tables(spark, rows):
    got = pack_documents(docs_frame(spark, rows)).collect()
    assert len(got) == len(rows)
    assert len({r.offset for r in got}) == len(rows)
