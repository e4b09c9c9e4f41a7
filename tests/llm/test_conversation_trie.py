"""The conversation trie against a plain count of all openings. The chat turns are made up for the tests."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from metricseal.llm.conversation_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, note string"


def made_up_turns():
    draw = np.random.default_rng(5)
    openings = [[("system", "Be kind."), ("user", "Hi")], [("user", "Hi")], [("user", "Grüße"), ("assistant", "")], []]
    rows = []
    for conv in range(1, 160):
        turns = openings[draw.integers(4)] + [("user", f"q{draw.integers(3)}") for _ in range(draw.integers(1, 5))]
        rows += [(conv, 10 * i - 5, role, text, "x") for i, (role, text) in enumerate(turns)]
    # A large group of equal conversations, one very long one, and odd rows.
    rows += [(1000 + i, 0, "user", "same", None) for i in range(300)]
    rows += [(2000, i, "user", str(i % 7), None) for i in range(3000)]
    rows += [(3000, None, "user", None, None), (3000, 1, None, "b", None), (3000, 1, None, "a", None), (3000, 1, None, "a", None)]
    return rows + [(None, 1, "user", "nobody's", None)]


def plain_trie(rows, turnless=()):
    turns = defaultdict(list, {c: [] for c in turnless})
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(all_)) for c, all_ in turns.items()}
    members, children, leaves, saved = defaultdict(list), Counter(), Counter(), Counter()
    for conv, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    for path in sorted(members, key=len, reverse=True):
        leaves[path] += not children[path]
        if path:
            saved[path] += (len(members[path]) - 1) * len(path[-1][1].encode())
            for total in (leaves, saved):
                total[path[:-1]] += total[path]
            children[path[:-1]] += 1
    digest = lambda path, all_: hashlib.sha256(",".join(str(c) for c in all_ if paths[c] == path).encode()).hexdigest()
    return sorted(
        (all_[0], len(p), members[p[:-1]][0] if p else -1, len(all_), children[p], leaves[p], saved[p], digest(p, all_))
        for p, all_ in members.items()
    )


def rows_of(trie):
    return sorted(tuple(-1 if v is None else v for v in row) for row in trie.collect())


@pytest.mark.parametrize("range_turns", [250_000, 60])
def test_trie_counts_every_opening(spark, range_turns):
    rows = made_up_turns()
    trie = prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(3), range_turns=range_turns)
    assert rows_of(trie) == plain_trie(rows)


def test_turnless_conversations_are_members_of_the_root(spark):
    rows = made_up_turns()[:40]
    turnless = spark.createDataFrame([(0,), (None,), (1,), (7000,)], "conv_id long")
    assert rows_of(prefix_trie(spark.createDataFrame(rows, SCHEMA), turnless)) == plain_trie(rows, (0, 7000))


def test_no_conversations_no_nodes(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
