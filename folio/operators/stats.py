"""Review statistics that can be rolled up.

The review table is the large, skewed side of every analysis. Reducing it
to one row per book (and optional extra key) before any join lets Spark's
map-side partial aggregation collapse a hot book inside each task, so the
join downstream sees one row per book however popular it is. Sums and
counts roll up exactly; means are only formed at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def _stat_columns():
    return [
        F.count(F.lit(1)).alias("rows"),
        F.count("reviewer_id").alias("reviewers"),
        F.sum("rating").alias("rating_sum"),
        F.count("rating").alias("rated"),
    ]


def review_stats(reviews: DataFrame, *keys: str) -> DataFrame:
    """Per asin (and keys): rows, rows with a reviewer id, rating sum and
    number of ratings, from normalised reviews."""
    return reviews.groupBy("asin", *keys).agg(*_stat_columns())


def rating_stats(reviews: DataFrame, *keys: str) -> DataFrame:
    """Rating statistics per any keys (asin, title, brand, year...): the
    rollable rows, reviewers, rating_sum and rated, plus avg_rating (null
    when nothing was rated)."""
    return reviews.groupBy(*keys).agg(*_stat_columns()).withColumn(
        "avg_rating", F.try_divide(F.col("rating_sum"), F.col("rated"))
    )


def mean_rating(sum_col: str = "rating_sum", n_col: str = "rated") -> Column:
    """Mean from rolled-up sum and count; null when nothing was rated."""
    return F.try_divide(F.sum(sum_col), F.sum(n_col))


def with_books(stats: DataFrame, books: DataFrame) -> DataFrame:
    """Inner equi-join on asin. A book listed k times pairs with its reviews
    k times, and reviews of unlisted books drop out. Spark picks the join
    strategy from runtime sizes, so a large catalog is never forced into a
    broadcast."""
    return stats.join(books, "asin", "inner")


def with_titles(top: DataFrame, books: DataFrame) -> DataFrame:
    """Attach every listing title to a small, bounded set of asins (such as
    a top-n), keeping asins without a listing: the catalog is first reduced
    by a semi-join against the broadcast small side, then outer-joined."""
    titles = books.select("asin", "title").join(F.broadcast(top.select("asin")), "asin", "left_semi")
    return top.join(titles, "asin", "left")


def with_review_stats(candidates: DataFrame, reviews: DataFrame) -> DataFrame:
    """Attach per-asin review statistics to candidate listings, keeping
    candidates without reviews. Reviews are reduced to a row per book before
    the join."""
    return candidates.join(review_stats(reviews), "asin", "left")


def mean_price(df: DataFrame, *keys: str, price: str = "price") -> DataFrame:
    """Mean of the present prices per key: the exact decimal sum, cast to
    double, divided by the number of prices."""
    return df.groupBy(*keys).agg(
        F.try_divide(F.sum(price).cast("double"), F.count(price)).alias("avg_price")
    )


def count_by_path(paired: DataFrame, path: str = "category", count: str = "reviewers") -> DataFrame:
    """Sum a count per rendered category path, already cleaned, so spellings
    that differ only by '&amp;' fall into one group."""
    return paired.groupBy(path).agg(F.sum(count).alias("review_count"))
