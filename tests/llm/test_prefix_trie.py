"""The conversation trie against plain Python, on small made-up chats."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from roadcast.llm.prefix_trie import SparseTable, conversation_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth int, whole string"


def expected(chats):
    members, children = defaultdict(list), defaultdict(list)
    for conv_id, turns in chats.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[child] for child in children[node]) or 1
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        saved[node] = sum(saved[child] for child in children[node]) + (len(members[node]) - 1) * words
        if node:
            children[node[:-1]].append(node)
    return sorted((
        (min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]), leaves[node], saved[node],
         hashlib.sha256(",".join(str(i) for i in sorted(ids) if len(chats[i]) == len(node)).encode()).hexdigest())
        for node, ids in members.items()
    ), key=str)


@pytest.mark.parametrize("ranges", [1, 2, 7])
def test_every_beginning_over_any_number_of_ranges(spark, ranges):
    draw = random.Random(ranges)
    turns = [("user", "hi"), ("user", "hi there  you"), ("assistant", "one two three"), (None, None), ("", "")]
    chats = {conv_id: [draw.choice(turns) for _ in range(draw.choice([0, 1, 2, 3, 6]))] for conv_id in range(-2, 90)}
    chats |= {conv_id: [turns[0], turns[2], turns[0]] for conv_id in range(200, 260)}  # very many alike
    chats[300] = [turns[0], turns[2]] * 300  # a long one
    rows = [(conv_id, place, role, text, 1, "x") for conv_id, chat in chats.items() for place, (role, text) in enumerate(chat)]
    rows = [(*row[:1], None, *row[2:]) if row[1] == 0 else row for row in rows] + [(None, 1, "user", "nobody's", 1, "x")]
    keys = {"spark.sql.shuffle.partitions": str(ranges), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in keys}
    try:
        for key, value in keys.items():
            spark.conf.set(key, value)
        everyone = spark.createDataFrame([(conv_id,) for conv_id in chats], "conv_id long")
        got = conversation_trie(spark.createDataFrame(rows, SCHEMA), everyone).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sorted(map(tuple, got), key=str) == expected({conv_id: tuple((role or "", text or "") for role, text in chat) for conv_id, chat in chats.items()})


def test_no_conversations(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_turns_with_one_number_and_repeated_rows(spark):
    rows = [(1, 1, "user", "b", 1, ""), (1, 1, "user", "a", 1, ""), (1, 1, "user", "a", 1, ""), (2, 1, "user", "a", 1, ""), (2, 1, "user", "b", 1, ""), (2, 1, "user", "a", 1, "")]
    got = conversation_trie(spark.createDataFrame(rows, SCHEMA)).select("depth", "n_convs").collect()
    assert sorted(map(tuple, got)) == [(0, 2), (1, 2), (2, 2), (3, 2)]


def test_extents_of_stretches():
    draw = np.random.default_rng(5)
    for rows in (1, 2, 3, 8, 31):
        common = np.concatenate([[-1], draw.integers(0, 4, rows - 1)])
        table = SparseTable(common)
        for at in range(rows):
            for depth in range(5):
                left = right = at
                while left > 0 and common[left] >= depth:
                    left -= 1
                while right + 1 < rows and common[right + 1] >= depth:
                    right += 1
                assert [int(end[0]) for end in table.extents(np.array([at]), np.array([depth]))] == [left, right]
                assert table.least(np.array([left]), np.array([right]))[0] == common[left : right + 1].min()
