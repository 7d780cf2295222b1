import random
import re

import numpy as np
import pytest

from feedviews.llm import near_dedup
from feedviews.llm.components import components
from feedviews.llm.near_dedup import BATCHES, fewest_matches, near_duplicates, near_duplicates_of_documents
from tests.llm.helpers import docs_frame


def shingles(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def brute(rows):
    sets = {i: shingles(t) for i, t in rows}
    label = {i: i for i in sets}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    ids = sorted(sets)
    for n, i in enumerate(ids):
        for j in ids[n + 1 :]:
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                label[b] = a
    return sorted((i, len(s), root(i), root(i) == i) for i, s in sets.items())


@pytest.mark.parametrize("block", [512, 3])
def test_groups_of_edited_copies_as_a_plain_version(spark, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    rng = random.Random(8)
    vocabulary = [f"Word{i}," for i in range(500)]
    rows = []
    for group in range(12):
        text = rng.choices(vocabulary, k=rng.randint(3, 150))
        for _ in range(rng.randint(1, 25)):
            copy = list(text)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append((len(rows), " ".join(copy)))
    rows += [(1000, None), (1001, ""), (1002, "\n"), (1003, "one two"), (1004, "ONE\ttwo"), (1005, "one two three"), (1006, "é " * 9000), (1007, "é " * 7000)]
    got = sorted(map(tuple, near_duplicates(docs_frame(spark, rows).withColumnRenamed("lang", "band")).collect()))
    assert got == brute(rows)


def test_pruning_hardly_drops_pairs_at_the_threshold():
    equal = np.random.default_rng(9).binomial(64, (1 + 0.75) / 2, (1_000_000, BATCHES)).cumsum(axis=1)
    dropped = (equal < fewest_matches()).any(axis=1)
    assert dropped.mean() < 3e-4  # what the bands miss


def test_documents_table(spark, data_dir):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").collect()]
    assert sorted(map(tuple, near_duplicates_of_documents(spark, f"{data_dir}/sf0.01").collect())) == brute(rows)


def test_repeated_rows_missing_ids_and_no_rows(spark):
    got = near_duplicates(docs_frame(spark, [(1, "a b"), (1, "a b"), (None, "a b"), (2, "A b")])).collect()
    assert sorted((str(r.doc_id), str(r.component_id), r.kept) for r in got) == [("1", "1", True), ("1", "1", True), ("2", "1", False), ("None", "None", True)]
    assert near_duplicates(docs_frame(spark, [])).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(201, 200), (202, 201)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{100 + i: 100 for i in range(30)}, 200: 200, 201: 200, 202: 200}
