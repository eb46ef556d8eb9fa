"""The prefix tree against brute force on small made-up conversations."""

import hashlib
import random
import re
import zlib

import pytest

from gamelens.llm import prefix_trie as trie


def plain_trie(rows):
    """Every prefix of every conversation, counted one by one."""
    original = {}
    for conv, turn, role, text in sorted(rows, key=lambda row: (row[1] is not None, row[1] or 0)):
        original.setdefault(conv, []).append((role or "", text or ""))
    members = {}
    ends = {}
    for conv, turns in original.items():
        taken = zlib.crc32(str(conv).encode()) % 4
        rebuilt = tuple(original.get(conv - conv % 20, [])[:taken] + turns[taken:])
        ends.setdefault(rebuilt, []).append(conv)
        for depth in range(len(rebuilt) + 1):
            members.setdefault(rebuilt[:depth], []).append(conv)
    children = {node: 0 for node in members}
    leaves, saved = dict(children), dict(children)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node in members:
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += children[node] == 0
            saved[node[:depth]] += (len(members[node]) - 1) * words
    digest = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    return sorted((min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), children[n], leaves[n], saved[n],
                   digest(ends.get(n, []))) for n, m in members.items())


def built_trie(spark, rows, block_rows):
    conversations = spark.createDataFrame([(*row, "extra", 1) for row in rows],
                                          "conv_id long, turn long, role string, text string, path string, depth int")
    paths = trie.with_shared_openings(trie.conversation_paths(conversations))
    return sorted((*row[:2], -1 if row[2] is None else row[2], *row[3:])
                  for row in map(tuple, trie.prefix_trie(paths, block_rows).collect()))


@pytest.fixture(scope="module")
def conversations():
    # Made-up turns with few different texts, so that many conversations begin alike.
    draw = random.Random(5)
    texts = ["", None, "one", "two  words", "a\tb c", "é   ß"]
    rows = [(conv, turn or None, draw.choice(["user", "assistant", None]) if conv % 3 else "user", draw.choice(texts[:2 + conv % 5]))
            for conv in range(1, 140) if conv != 60 for turn in range(draw.randint(1, 5))]
    rows += [(conv, turn, "user", "the same") for conv in range(200, 260) for turn in range(3)]
    return rows + [(300, turn, "user", "the same" if turn < 9 else f"long {turn}") for turn in range(200)]


@pytest.mark.parametrize("block_rows", [1, 7, 10_000])
def test_trie_equals_counting_every_prefix(spark, conversations, block_rows):
    assert built_trie(spark, conversations, block_rows) == plain_trie(conversations)


def test_trie_of_odd_rows(spark):
    assert built_trie(spark, [], 10) == []
    # Conversation 1 keeps none of its turns and takes none over, so it ends at the root.
    short = [(1, 0, "user", "gone")]
    assert zlib.crc32(b"1") % 4 == 3
    assert built_trie(spark, short + [(None, 0, "user", "no id")], 10) == plain_trie(short)
    repeated = [(5, 1, "user", "twice")] * 6 + [(6, 1, "user", "x " * 50_000)]
    assert built_trie(spark, repeated, 10) == plain_trie(repeated)
