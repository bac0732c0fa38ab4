"""The product graph as DataFrames: edge tables and iterative algorithms.

Edges are rows (src, dst); neighbourhoods are never collected into arrays,
so a node named by millions of lists is just many rows that Spark spreads
across tasks. Iterative algorithms cut their lineage by writing to the
cluster's shared checkpoint folder, so a lost executor costs one iteration
rather than the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from folio.session import written

EDGE_KINDS = ("also_buy", "also_view")


def list_edges(books: DataFrame, edge: str) -> DataFrame:
    """Distinct (src, dst) pairs from one link list; null elements dropped."""
    if edge not in EDGE_KINDS:
        raise ValueError(f"edge must be one of {EDGE_KINDS}")
    return (
        books.select(F.col("asin").alias("src"), F.explode(edge).alias("dst"))
        .where(F.col("dst").isNotNull())
        .distinct()
    )


def catalog_ids(books: DataFrame) -> DataFrame:
    return books.select("asin").distinct()


def product_link_edges(books: DataFrame) -> DataFrame:
    """Distinct (edge, src, dst) rows over both lists, with whether dst is
    the asin of some listing.

    Edges with and without a listing come from a semi- and an anti-join
    against the plain catalog, joins in which Spark can split a hot target."""
    edges = list_edges(books, "also_buy").withColumn("edge", F.lit("also_buy")).unionByName(
        list_edges(books, "also_view").withColumn("edge", F.lit("also_view"))
    )
    catalog = books.select(F.col("asin").alias("dst"))
    columns = ["edge", "src", "dst"]
    listed = edges.join(catalog, "dst", "left_semi").select(*columns, F.lit(True).alias("in_catalog"))
    return listed.unionByName(edges.join(catalog, "dst", "left_anti").select(*columns, F.lit(False).alias("in_catalog")))


def link_in_degree(edges: DataFrame) -> DataFrame:
    """Distinct sources pointing at each node, per link kind, from
    product_link_edges output; self links are ignored."""
    return (
        edges.where(F.col("src") != F.col("dst"))
        .groupBy(F.col("dst").alias("asin"))
        .agg(
            F.count_if(F.col("edge") == "also_buy").alias("buy_in_degree"),
            F.count_if(F.col("edge") == "also_view").alias("view_in_degree"),
            F.first("in_catalog").alias("in_catalog"),
        )
    )


def reciprocal_pairs(edges: DataFrame) -> DataFrame:
    """Pairs a < b with edges both ways, from distinct (src, dst) edges.

    Each edge is keyed by its unordered pair and tagged with its direction;
    a pair is reciprocal when both directions occur, found by one grouping
    instead of a self-join.
    """
    keyed = edges.where(F.col("src") != F.col("dst")).select(
        F.least("src", "dst").alias("asin_a"),
        F.greatest("src", "dst").alias("asin_b"),
        (F.col("src") < F.col("dst")).alias("forward"),
    )
    return (
        keyed.groupBy("asin_a", "asin_b")
        .agg(F.count_distinct("forward").alias("_directions"))
        .where(F.col("_directions") == 2)
        .select("asin_a", "asin_b")
    )


def two_hop(books: DataFrame, seed: str, edge: str = "also_buy") -> DataFrame:
    """Nodes two steps from the seed that are neither the seed nor one step
    away, with the number of distinct one-step nodes leading to each."""
    hop1 = list_edges(books.where(F.col("asin") == seed), edge).select(F.col("dst").alias("asin"))
    second = list_edges(books.join(hop1, "asin", "left_semi"), edge)
    return (
        second.where(F.col("dst") != seed)
        .join(hop1.select(F.col("asin").alias("dst")), "dst", "left_anti")
        .groupBy(F.col("dst").alias("asin"))
        .agg(F.count_distinct("src").alias("paths"))
    )


def _edges(rows: DataFrame, *pairs: tuple[str, str]) -> DataFrame:
    """Both directions of the pairs of columns in each row, without self loops or repeats."""
    both = [F.struct(F.col(a).alias("u"), F.col(b).alias("v")) for x, y in pairs for a, b in ((x, y), (y, x))]
    return rows.select(F.explode(F.array(*both)).alias("e")).select("e.u", "e.v").where(F.col("u") != F.col("v")).distinct()


def _large_star(nbr: DataFrame) -> DataFrame:
    """Link every higher neighbour of u to the smallest node around u."""
    low = nbr.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return _edges(nbr.where(F.col("v") > F.col("u")).join(low, "u"), ("v", "m"))


def _small_star(nbr: DataFrame) -> DataFrame:
    """Link u and its lower neighbours to the smallest of them; edges to
    higher neighbours are rebuilt by those neighbours' own step."""
    lower = nbr.where(F.col("v") < F.col("u"))
    low = lower.groupBy("u").agg(F.min("v").alias("m"))
    return _edges(lower.join(low, "u"), ("v", "m"), ("u", "m"))


def _is_star_forest(nbr: DataFrame) -> bool:
    """True when every node is either a centre (no smaller neighbour) or a
    leaf whose only neighbour is a centre smaller than itself: then each
    component is a star around its smallest node and labelling is done."""
    per = nbr.groupBy("u").agg(F.count(F.lit(1)).alias("deg"), F.min("v").alias("m"))
    centre_of = per.select(F.col("u").alias("m"), F.col("m").alias("mm"))
    bad = per.where(F.col("m") < F.col("u")).join(centre_of, "m", "left").where(
        (F.col("deg") > 1) | (F.col("mm") < F.col("m"))
    )
    return bad.limit(1).count() == 0


def connected_components(nodes: DataFrame, pairs: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes`` has one column ``id``; ``pairs`` has columns ``u`` and ``v``
    (direction ignored). Alternates the large-star and small-star steps of
    Kiveris et al. (2014), which takes O(log^2 n) rounds, until each
    component is a star around its smallest node. Each round's edges are
    written to the shared folder. Returns (id, component).
    """
    nbr = written(_edges(pairs, ("u", "v")), "graph")
    rounds = 0
    while not _is_star_forest(nbr):
        if rounds == max_rounds:
            raise RuntimeError("connected components did not converge")
        nbr = written(_small_star(_large_star(nbr)), "graph")
        rounds += 1
    centre = nbr.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("component"))
    return (
        nodes.join(centre, nodes["id"] == centre["u"], "left")
        .select("id", F.coalesce("component", "id").alias("component"))
    )


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    rel_tol: float = 1e-6,
    max_iter: int = 1000,
) -> DataFrame:
    """PageRank fixed point with dangling mass spread evenly over all nodes.

    ``nodes`` has column ``id``; ``edges`` has distinct (src, dst) with
    src != dst. Iterates r(v) = (1-d)/N + d * (sum r(u)/outdeg(u) + D/N)
    until no rank changes by more than ``rel_tol`` of its value. Every
    iteration's ranks are checkpointed (the plan of an iteration refers to
    the previous ranks twice, so it must not grow), and the largest relative
    change and the dangling mass D for the next step are observed while
    that checkpoint is written. Returns (id, rank).
    """
    n = nodes.count()
    if n == 0:
        return nodes.select("id", F.lit(None).cast("double").alias("rank"))
    out_deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    weighted = edges.join(out_deg, "src").select("src", "dst", (F.lit(1.0) / F.col("deg")).alias("w")).checkpoint()
    ranks = (
        nodes.join(out_deg.select(F.col("src").alias("id"), F.lit(True).alias("has_out")), "id", "left")
        .select("id", F.coalesce("has_out", F.lit(False)).alias("has_out"), F.lit(1.0 / n).alias("rank"))
        .checkpoint()
    )
    dangling = ranks.where(~F.col("has_out")).agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
    base = (1.0 - damping) / n
    for _ in range(max_iter):
        flow = (
            weighted.join(ranks.select(F.col("id").alias("src"), "rank"), "src")
            .groupBy(F.col("dst").alias("id"))
            .agg(F.sum(F.col("rank") * F.col("w")).alias("inflow"))
        )
        step = ranks.join(flow, "id", "left").select(
            "id",
            "has_out",
            (F.lit(base) + F.lit(damping) * (F.coalesce("inflow", F.lit(0.0)) + F.lit(dangling / n))).alias("rank"),
            F.col("rank").alias("_prev"),
        )
        # The largest relative change and the next dangling mass are observed
        # while the checkpoint is written, so each iteration is one job.
        seen = Observation()
        new = step.observe(
            seen,
            F.max(F.abs(F.col("rank") - F.col("_prev")) / F.col("rank")).alias("change"),
            F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("rank"))), F.lit(0.0)).alias("dangling"),
        ).checkpoint()
        change, dangling = seen.get["change"], seen.get["dangling"]
        ranks = new.drop("_prev")
        if change is None or change < rel_tol:
            break
    else:
        raise RuntimeError("pagerank did not converge")
    return ranks.select("id", "rank")
