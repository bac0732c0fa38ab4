"""Recommendations drawn from the also-bought and also-viewed links.

The product graph is stored as out-edge lists on each listing. These jobs
follow edges with joins on exploded lists, never by collecting ids on the
Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.operators.stats import mean_rating, review_stats, with_review_stats
from folio.operators.topk import top_k_per_group

EDGES = ("also_buy", "also_view")


def _check_edge(edge: str) -> None:
    if edge not in EDGES:
        raise ValueError(f"edge must be one of {EDGES}")


def find_seed_book(books: DataFrame, title_text: str) -> DataFrame:
    """One row with the smallest asin among listings whose title contains
    the text (case-sensitive), or no row when nothing matches."""
    return (
        books.where(F.col("title").contains(title_text))
        .agg(F.min("asin").alias("asin"))
        .where(F.col("asin").isNotNull())
    )


def books_linking_to(books: DataFrame, seed_asin, edge: str = "also_buy") -> DataFrame:
    """Listings whose chosen list names the seed: one reverse hop.

    ``seed_asin`` is a literal or a Column such as a scalar subquery. Each
    listing appears once however often it names the seed.
    """
    _check_edge(edge)
    seed = seed_asin if not isinstance(seed_asin, str) else F.lit(seed_asin)
    return books.where(F.coalesce(F.array_contains(edge, seed), F.lit(False)))


def recommend_by_links(reviews: DataFrame, books: DataFrame, title_text: str, edge: str = "also_buy") -> DataFrame:
    """Books whose ``edge`` list names the seed found by title text, grouped
    by title and ranked by mean rating then reviews; unreviewed ones last
    with count 0 and a null mean."""
    _check_edge(edge)
    seed = find_seed_book(books, title_text).scalar()
    candidates = books_linking_to(books, seed, edge).select("asin", "title")
    # Only the reviews of candidate books are aggregated; the candidate id
    # list is small and Spark broadcasts it once its runtime size is known.
    return (
        with_review_stats(candidates, reviews)
        .groupBy("title")
        .agg(
            F.coalesce(F.sum("reviewers"), F.lit(0)).alias("review_count"),
            mean_rating().alias("avg_rating"),
        )
        .orderBy(F.desc_nulls_last("avg_rating"), F.desc("review_count"), F.asc_nulls_last("title"))
    )


def recommend_also_bought(reviews: DataFrame, books: DataFrame, title_text: str) -> DataFrame:
    return recommend_by_links(reviews, books, title_text, "also_buy")


def recommend_also_viewed(reviews: DataFrame, books: DataFrame, title_text: str) -> DataFrame:
    return recommend_by_links(reviews, books, title_text, "also_view")


def _book_stats(reviews: DataFrame) -> DataFrame:
    s = review_stats(reviews)
    return s.select(
        "asin",
        F.col("reviewers").alias("review_count"),
        F.try_divide(F.col("rating_sum"), F.col("rated")).alias("avg_rating"),
    )


def recommend_forward_also_bought(reviews: DataFrame, books: DataFrame, title_text: str) -> DataFrame:
    """The seed's own also-bought list, restricted to catalog books, with
    review statistics (0 and null for unreviewed targets)."""
    seed = find_seed_book(books, title_text).scalar()
    targets = (
        books.where(F.col("asin") == seed)
        .select(F.explode("also_buy").alias("asin"))
        .where(F.col("asin").isNotNull())
        .distinct()
        .join(books.select("asin").distinct(), "asin", "left_semi")
    )
    wanted = reviews.join(targets, "asin", "left_semi")
    return (
        targets.join(_book_stats(wanted), "asin", "left")
        .select(
            "asin",
            F.coalesce("review_count", F.lit(0)).alias("review_count"),
            "avg_rating",
        )
        .orderBy(F.desc_nulls_last("avg_rating"), F.desc("review_count"), "asin")
    )


def all_book_recommendations(reviews: DataFrame, books: DataFrame, k: int = 5) -> DataFrame:
    """For every catalog book, the k best-rated books whose also-bought list
    names it, for all seeds at once.

    Reverse edges come from exploding each list once; a hugely popular seed
    (the bestseller is named by many lists) is ranked by many tasks through
    the salted two-level top-k, never in one.
    """
    catalog = books.select("asin")
    edges = (
        books.select(F.col("asin").alias("rec_asin"), F.explode("also_buy").alias("seed_asin"))
        .where(F.col("seed_asin").isNotNull())
        .distinct()
        .join(catalog.withColumnRenamed("asin", "seed_asin"), "seed_asin", "left_semi")
    )
    stats = _book_stats(reviews).withColumnRenamed("asin", "rec_asin")
    scored = edges.join(stats, "rec_asin", "left").select(
        "seed_asin",
        "rec_asin",
        F.coalesce("review_count", F.lit(0)).alias("review_count"),
        "avg_rating",
    )
    order = [F.desc_nulls_last("avg_rating"), F.desc("review_count"), F.asc("rec_asin")]
    ranked = top_k_per_group(scored, ["seed_asin"], order, k, rank_col="rank", tie_col="rec_asin")
    return ranked.select(
        "seed_asin", F.col("rank").cast("int").alias("rank"), "rec_asin", "review_count", "avg_rating"
    )
