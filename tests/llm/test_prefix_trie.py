"""The prefix trie against a plain dictionary of prefixes."""

import collections
import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from folio.llm import prefix_trie as P


def _expected(conversations):
    """conversations: {conv_id: [(role, text), ...]}"""
    members = collections.defaultdict(list)
    for c in sorted(conversations):
        for d in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:d])].append(c)
    children = collections.Counter(p[:-1] for p in members if p)
    leaves, saved = collections.Counter(), collections.Counter()
    for p, inside in members.items():
        for d in range(len(p) + 1):
            leaves[p[:d]] += not children[p]
            saved[p[:d]] += (len(inside) - 1) * len(p[-1][1].split()) if p else 0
    return sorted(
        (
            m[0], len(p), members[p[:-1]][0] if p else -1, len(m), children[p], leaves[p], saved[p],
            hashlib.sha256(",".join(str(c) for c in m if len(conversations[c]) == len(p)).encode()).hexdigest(),
        )
        for p, m in members.items()
    )


def _found(df):
    return sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in df.collect())


def _table(spark, conversations):
    rows = [(c, i, role, text) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    return turns.withColumn("key", F.lit("extra")).withColumn("Path", F.lit(1)), spark.createDataFrame([(c,) for c in conversations], "conv_id long")


@pytest.mark.parametrize("most", [3, 40, 200_000])
def test_random_conversations(spark, most):
    # Turns made up for the test, from few texts so that beginnings repeat; a third are one conversation.
    rng = random.Random(most)
    texts = ["", "yes", "no no", "a b c", "tell me more"]
    conversations = {c: [(rng.choice("ua"), rng.choice(texts)) for _ in range(rng.choice([0, 1, 2, 3, 5, 9]))] for c in range(600)}
    for c in range(0, 600, 3):
        conversations[c] = [("u", "yes"), ("a", "no no"), ("u", "a b c")]
    conversations[1000] = [("u", "yes")] * 300
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7 if most < 100 else 10_000)
    try:
        assert _found(P.prefix_trie(*_table(spark, conversations), most=most)) == _expected(conversations)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_odd_turns(spark):
    # Made-up turns: nulls, a repeated turn, no turn number, no conversation.
    rows = [(1, 0, None, None), (1, 1, "u", "x"), (2, None, "", ""), (2, 5, "u", "x"), (3, 0, "u", "x y"), (3, 0, "u", "x y"), (None, 0, "u", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    expected = _expected({1: [("", ""), ("u", "x")], 2: [("", ""), ("u", "x")], 3: [("u", "x y"), ("u", "x y")]})
    assert _found(P.prefix_trie(turns)) == expected
    assert P.prefix_trie(turns.limit(0)).collect() == []


def test_closing_parentheses():
    rng = random.Random(1)
    steps, depth = [1], 1
    while depth and len(steps) < 3000:
        step = 1 if depth < 2 or rng.random() < 0.55 else -1
        steps.append(step)
        depth += step
    steps += [-1] * depth
    stack, close = [], {}
    for i, s in enumerate(steps):
        if s == 1:
            stack.append(i)
        else:
            close[stack.pop()] = i
    opens = np.array(sorted(close))
    assert P.Parentheses(np.array(steps), 4).close(opens).tolist() == [close[i] for i in sorted(close)]
