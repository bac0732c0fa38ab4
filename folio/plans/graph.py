"""Product-graph analyses over the also-bought and also-viewed lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.operators import graph as G


def product_link_edges(books: DataFrame) -> DataFrame:
    """Distinct (edge, src, dst, in_catalog) rows of the product graph."""
    return G.product_link_edges(books)


def link_in_degree(books: DataFrame) -> DataFrame:
    """Distinct books pointing at each book, per link kind."""
    return G.link_in_degree(G.product_link_edges(books))


def reciprocal_links(books: DataFrame) -> DataFrame:
    """Pairs of books naming each other in their also-bought lists."""
    return G.reciprocal_pairs(G.list_edges(books, "also_buy"))


def two_hop_also_bought(books: DataFrame, seed: str) -> DataFrame:
    """Books two also-bought steps from the seed, beyond its direct list."""
    return G.two_hop(books, seed, "also_buy")


def also_view_components(books: DataFrame) -> DataFrame:
    """Connected groups under also-viewed links taken as undirected: each
    node with the smallest asin of its group and the group's size."""
    edges = G.list_edges(books, "also_view")
    nodes = (
        G.catalog_ids(books).select(F.col("asin").alias("id"))
        .unionByName(edges.select(F.col("dst").alias("id")))
        .distinct()
    )
    labels = G.connected_components(nodes, edges.select(F.col("src").alias("u"), F.col("dst").alias("v")))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(F.col("id").alias("asin"), "component", "size")


def also_bought_pagerank(books: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of every node of the also-bought graph."""
    edges = G.list_edges(books, "also_buy").where(F.col("src") != F.col("dst"))
    nodes = (
        G.catalog_ids(books).select(F.col("asin").alias("id"))
        .unionByName(edges.select(F.col("dst").alias("id")))
        .distinct()
    )
    return G.pagerank(nodes, edges, damping=damping).select(F.col("id").alias("asin"), "rank")
