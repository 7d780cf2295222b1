import hashlib
import random
from collections import defaultdict

from feedviews.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string"


def brute(conversations):
    """The trie of {id: [(role, text), ...]}, node by node."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
        ends[tuple(turns)].append(conv)
    out = {}
    for node in members:
        below = [x for x in members if x[: len(node)] == node]
        children = [x for x in below if len(x) == len(node) + 1]
        leaves = [x for x in below if not any(y[: len(x)] == x and len(y) > len(x) for y in below)]
        saved = sum((len(members[x]) - 1) * len(x[-1][1]) for x in below if x)
        ids = ",".join(map(str, sorted(ends[node])))
        out[min(members[node]), len(node)] = (
            min(members[node[:-1]]) if node else None,
            len(members[node]),
            len(children),
            len(leaves),
            saved,
            hashlib.sha256(ids.encode()).hexdigest(),
        )
    return out


def nodes(frame):
    rows = frame.collect()
    found = {(r.conv_id, r.depth): tuple(r)[2:] for r in rows}
    assert len(found) == len(rows)
    return found


def test_random_conversations_as_a_plain_version(spark):
    rng = random.Random(3)
    said = [("user", "a"), ("user", "bé"), ("assistant", "a"), ("assistant", "")]
    conversations = {i * 7: rng.choices(said, k=rng.randint(0, 6)) for i in range(400)}
    conversations |= {5000 + i: [("user", "a")] * 3 for i in range(300)}  # copies of one conversation
    conversations[9000] = [("user", "a")] * 150
    rows = [(i, n, role, text) for i, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    assert nodes(prefix_trie(spark.createDataFrame(rows, TURNS).repartition(5), ids)) == brute(conversations)


def test_nulls_ties_and_other_columns(spark):
    rows = [(1, None, None, None), (1, 5, "user", "x"), (1, 5, "user", "x"), (2, 0, "", ""), (2, 1, "user", "x"), (None, 0, "user", "x"), (-3, 0, "user:", "x")]
    turns = spark.createDataFrame([(*r, "y") for r in rows], f"{TURNS}, node string")
    expected = {1: [("", ""), ("user", "x"), ("user", "x")], 2: [("", ""), ("user", "x")], -3: [("user:", "x")]}
    assert nodes(prefix_trie(turns)) == brute(expected)


def test_no_conversation_and_one_without_turns(spark):
    empty = spark.createDataFrame([], TURNS)
    assert prefix_trie(empty).count() == 0
    assert nodes(prefix_trie(empty, spark.createDataFrame([(4,), (4,), (None,)], "conv_id long"))) == brute({4: []})
