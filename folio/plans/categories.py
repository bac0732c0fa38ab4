"""Review counts along the category hierarchy and per top-level shelf.

Reviews are normalised and first reduced to one row per book (and month),
so the hot book never meets the catalog as millions of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.functions import columns as C
from folio.operators.stats import mean_rating, review_stats, with_books
from folio.operators.topk import top_k_per_group


def label_review_counts(reviews: DataFrame, books: DataFrame) -> DataFrame:
    """Reviews per single decoded label at any depth (a label repeated in one
    list counts once per pair), and the distinct books behind them."""
    labels = books.select("asin", F.explode(F.array_distinct("category_path")).alias("label")).where(
        F.col("label").isNotNull()
    )
    paired = with_books(review_stats(reviews), labels)
    return paired.groupBy("label").agg(
        F.sum("rows").alias("review_count"),
        F.count_distinct("asin").alias("book_count"),
    )


def category_rollup_counts(reviews: DataFrame, books: DataFrame) -> DataFrame:
    """Reviews under every path prefix, so parents include their children.

    Paths are told apart by their text alone. Where labels with commas make
    different lists read alike, the smallest depth is given."""
    prefixes = books.where(F.size("category_path") > 0).select(
        "asin",
        F.explode(
            F.transform(F.sequence(F.lit(1), F.size("category_path")), lambda i: F.slice("category_path", 1, i))
        ).alias("prefix"),
    )
    keyed = prefixes.select("asin", C.path_label("prefix").alias("category"), F.size("prefix").alias("depth"))
    paired = with_books(review_stats(reviews), keyed)
    return paired.groupBy("category").agg(
        F.min("depth").alias("depth"), F.sum("rows").alias("review_count")
    )


def monthly_reviews_by_shelf(reviews: DataFrame, books: DataFrame) -> DataFrame:
    """Reviews and mean rating per top-level shelf and review month."""
    monthly = review_stats(
        reviews.where(F.col("review_date").isNotNull()).withColumn("month", F.trunc("review_date", "month")),
        "month",
    )
    shelves = books.select("asin", C.shelf("category").alias("shelf")).where(F.col("shelf").isNotNull())
    return (
        with_books(monthly, shelves)
        .groupBy("shelf", "month")
        .agg(F.sum("rows").alias("review_count"), mean_rating().alias("avg_rating"))
    )


def top_books_per_shelf(reviews: DataFrame, books: DataFrame, k: int = 10) -> DataFrame:
    """The k most reviewed books of every shelf (ties by asin). A book counts
    once per shelf however many of its listings name the shelf."""
    counts = reviews.groupBy("asin").agg(F.count(F.lit(1)).alias("review_count"))
    shelves = books.select("asin", C.shelf("category").alias("shelf")).where(F.col("shelf").isNotNull()).distinct()
    scored = shelves.join(counts, "asin", "inner")
    ranked = top_k_per_group(
        scored, ["shelf"], [F.desc("review_count"), F.asc("asin")], k, rank_col="rank", tie_col="asin"
    )
    return ranked.select("shelf", F.col("rank").cast("int").alias("rank"), "asin", "review_count")
