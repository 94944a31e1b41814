"""Shared beginnings of conversations against a plain tree. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tideline.llm import turn_tree

DDL = "conv_id long, turn int, role string, text string"


def plain(convs: dict[int, list[tuple[str, str]]]):
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(list)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
        ends[tuple(turns)].append(c)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        if node:
            children[node[:-1]].append(node)
        leaves[node] = sum(leaves[x] for x in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        saved[node] = own + sum(saved[x] for x in children[node])
    return {
        (min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), leaves[n], saved[n],
         hashlib.sha256(",".join(map(str, sorted(ends[n]))).encode()).hexdigest())
        for n, m in members.items()
    }


def as_rows(convs):
    return [(c, i, r, t) for c, turns in convs.items() for i, (r, t) in enumerate(turns)]


def columns(df):
    return [tuple(r)[:8] for r in df.collect()]


@pytest.mark.parametrize("at_once", [3, turn_tree.ARCS_AT_ONCE])
def test_equals_a_plain_tree(spark, at_once):
    rng = random.Random(at_once)
    convs = {c: [("user" if d % 2 == 0 else "assistant", rng.choice(["yes", "nö", ""])) for d in range(rng.randrange(1, 6))] for c in range(700)}
    convs |= {c: [("user", "yes"), ("assistant", "nö")] for c in range(1000, 1300)}
    got = columns(turn_tree.shared_beginnings(spark.createDataFrame(as_rows(convs), DDL), at_once=at_once))
    assert len(got) == len(set(got)) and set(got) == plain(convs)


def test_tour_places_enclose_the_subtree(spark):
    convs = {c: [("user", str(c % 3)), ("assistant", str(c))] for c in range(12)}
    nodes = turn_tree.shared_beginnings(spark.createDataFrame(as_rows(convs), DDL), at_once=5).collect()
    assert sorted(x for n in nodes for x in (n.entered, n.left)) == list(range(2 * len(nodes)))
    for n in nodes:
        below = [m for m in nodes if n.entered <= m.entered and m.left <= n.left]
        assert sum(m.n_children == 0 for m in below) == n.n_leaves


def test_many_siblings_over_several_ranges(spark, monkeypatch):
    monkeypatch.setattr(turn_tree, "SIBLINGS", 4)
    convs = {c: [("user", str(c))] for c in range(60)}
    assert set(columns(turn_tree.shared_beginnings(spark.createDataFrame(as_rows(convs), DDL)))) == plain(convs)


def test_odd_rows(spark):
    rows = [
        (1, None, None, "first"), (1, 1, "user", None), (1, 1, "user", None), (2, 1, "", "first"), (2, 2, "user", ""),
        (None, 1, "user", "nobody's"), (3, 1, "user", "long " * 200_000),
    ]
    table = spark.createDataFrame(rows, DDL).withColumn("depth", F.lit("clash")).withColumn("node", F.lit("clash"))
    ids = spark.createDataFrame([(9,), (1,), (None,)], "conv_id long")
    convs = {1: [("", "first"), ("user", ""), ("user", "")], 2: [("", "first"), ("user", "")], 3: [("user", "long " * 200_000)], 9: []}
    assert set(columns(turn_tree.shared_beginnings(table, ids))) == plain(convs)


def test_no_conversations(spark):
    assert turn_tree.shared_beginnings(spark.createDataFrame([], DDL)).count() == 0
