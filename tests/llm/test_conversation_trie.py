"""The trie against a plain one built from tuples, on conversations made up for the tests."""

import random
import zlib
from collections import defaultdict
from hashlib import sha256

import pyarrow as pa
import pytest

from citeweave.llm import conversation_trie
from citeweave.llm.radix_tree import RadixTree

SCHEMA = "conv_id long, turn long, role string, text string, key string"


def plain(rows):
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            own[conv].append(((turn is not None, turn or 0), role or "", text or ""))
    own = {c: [t[1:] for t in sorted(ts)] for c, ts in own.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in own.items():
        h = zlib.crc32(str(c).encode()) % 4
        turns = tuple(own.get(c - c % 20, [])[:h] + turns[h:])
        ends[turns].append(c)
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    found, sums = [], {}
    for node in sorted(members, key=len, reverse=True):
        saved = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        below = [sums[c] for c in children[node]]
        sums[node] = (sum(b[0] for b in below) or 1, saved + sum(b[1] for b in below))
        listed = ",".join(map(str, sorted(ends[node])))
        found.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                      len(children[node]), *sums[node], sha256(listed.encode()).hexdigest()))
    return sorted(found, key=lambda r: r[:2])


def check(spark, rows, tmp_path):
    spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA).write.parquet(f"{tmp_path}/conversations.parquet")
    got = [tuple(r) for r in conversation_trie.prefix_trie(spark, str(tmp_path)).collect()]
    assert sorted(got, key=lambda r: r[:2]) == plain(rows)


def test_trie_of_copies_long_chains_and_odd_rows(spark, tmp_path):
    rng = random.Random(2)
    rows = []
    for c in range(400):
        pool = "ab" if c % 3 else "abcdefgh"
        rows += [(c, t, "user" if t % 2 == 0 else None, " ".join(rng.choices(pool, k=rng.randrange(3)))) for t in range(rng.randrange(1, 7))]
    rows += [(c, t, "user", "the same words") for c in range(1000, 3500) for t in range(3)]  # one very common conversation
    rows += [(5000, t, "user", f"turn {t}") for t in range(2000)]
    rows += [(6001, 0, "user", "x"), (6002, None, None, None), (6002, 5, None, "a b"), (6003, 1, "u", "r"), (6003, 1, "u", "r"), (None, 1, "u", "x")]
    check(spark, rows, tmp_path)


@pytest.mark.parametrize("rows", [[], [(20, 0, "user", "one")], [(c, 0, "user", "same") for c in range(50)]])
def test_small_tables(spark, tmp_path, rows):
    check(spark, rows, tmp_path)


def test_layouts_of_the_tree_keep_all_keys():
    rng = random.Random(1)
    made = {rng.randbytes(rng.choice([1, 2, 3, 4])) for _ in range(20_000)} | {b"", b"a" * 300, b"a" * 299 + b"b"}
    tree = RadixTree()
    for key in made:
        tree.values(key).append(key)
    assert all(tree.values(key) == [key] for key in made)
    found, open_ = [], [tree.root]
    while open_:
        node = open_.pop()
        found += node.values
        open_ += reversed(list(node.below()))
    assert len(found) == len(made)


def test_words_split_at_ascii_white_space_only(spark):
    turns = spark.createDataFrame([(1, 0, "u", "a b c\x0bd", "")], SCHEMA)
    assert conversation_trie.turn_lists(turns).first().turns[0].words == 3
