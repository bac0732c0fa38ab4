"""Graph jobs against brute-force computations in plain Python."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from folio import jobs
from folio.operators.graph import connected_components, pagerank
from tests.compare import duck_rows


def _components(nodes, pairs):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in pairs:
        ru, rv = find(u), find(v)
        if ru != rv:
            parent[max(ru, rv)] = min(ru, rv)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    out = {}
    for members in groups.values():
        smallest = min(members)
        for m in members:
            out[m] = (smallest, len(members))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_also_view_components_match_union_find(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    got = {r.asin: (r.component, r.size) for r in jobs.also_view_components(spark, data_dir).collect()}
    nodes = {r[0] for r in duck_rows(data_dir, "SELECT DISTINCT asin FROM book_meta")}
    pairs = duck_rows(
        data_dir,
        "SELECT DISTINCT asin, v FROM (SELECT asin, unnest(also_view) AS v FROM book_meta) WHERE v IS NOT NULL",
    )
    nodes |= {v for _, v in pairs}
    assert got == _components(nodes, pairs)


def test_components_of_chain_and_isolated_nodes(spark):
    nodes = spark.createDataFrame([(x,) for x in "abcdefgh"], "id string")
    # a chain written in scrambled order, a separate pair, and isolated nodes
    pairs = spark.createDataFrame([("d", "c"), ("b", "c"), ("a", "b"), ("e", "d"), ("g", "h"), ("f", "f")], "u string, v string")
    got = {r.id: r.component for r in connected_components(nodes, pairs).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "a", "f": "f", "g": "g", "h": "g"}


def _pagerank(nodes, edges, d=0.85):
    idx = {n: i for i, n in enumerate(sorted(nodes))}
    n = len(idx)
    out = defaultdict(list)
    for s, t in edges:
        out[s].append(t)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        new = np.full(n, (1 - d) / n)
        dangling = sum(r[idx[v]] for v in idx if not out.get(v))
        new += d * dangling / n
        for s, ts in out.items():
            share = r[idx[s]] / len(ts)
            for t in ts:
                new[idx[t]] += d * share
        if np.abs(new - r).max() < 1e-15:
            r = new
            break
        r = new
    return {v: r[i] for v, i in idx.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_pagerank_matches_power_iteration(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    got = {r.asin: r.rank for r in jobs.also_bought_pagerank(spark, data_dir).collect()}
    edges = duck_rows(
        data_dir,
        "SELECT DISTINCT asin, v FROM (SELECT asin, unnest(also_buy) AS v FROM book_meta) WHERE v IS NOT NULL AND v <> asin",
    )
    nodes = {r[0] for r in duck_rows(data_dir, "SELECT DISTINCT asin FROM book_meta")} | {v for _, v in edges}
    want = _pagerank(nodes, edges)
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for k, v in want.items():
        assert abs(got[k] - v) <= 1e-3 * v


def test_pagerank_small_graph_with_dangling_node(spark):
    nodes = spark.createDataFrame([("a",), ("b",), ("c",)], "id string")
    edges = spark.createDataFrame([("a", "b"), ("b", "a"), ("b", "c")], "src string, dst string")
    got = {r.id: r.rank for r in pagerank(nodes, edges).collect()}
    want = _pagerank({"a", "b", "c"}, [("a", "b"), ("b", "a"), ("b", "c")])
    for k in want:
        assert abs(got[k] - want[k]) <= 1e-6


def test_reciprocal_links_ignore_self_links(spark):
    books = spark.createDataFrame(
        [("a", ["b", "a", "b"]), ("b", ["a"]), ("c", ["a"]), ("a", ["c"])],
        "asin string, also_buy array<string>",
    ).withColumn("also_view", F.array().cast("array<string>"))
    from folio.plans.graph import reciprocal_links

    assert sorted(tuple(r) for r in reciprocal_links(books).collect()) == [("a", "b"), ("a", "c")]
