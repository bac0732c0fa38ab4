"""Reading formats of a category's reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.functions import columns as C
from folio.operators.predicates import in_category
from folio.operators.stats import review_stats, with_books


def format_counts(reviews: DataFrame, books: DataFrame, category: str, compat: bool = False) -> DataFrame:
    """Review rows per reading format within a category; rows without a
    format drop out. An unknown label gives no rows. ``compat`` matches the
    label and its '&amp;' form only (no ' and ' rewrite)."""
    kept = books.where(in_category("category", category, and_alias=not compat)).select("asin")
    per_book = review_stats(reviews.where(F.col("format").isNotNull()), "format")
    return (
        with_books(per_book, kept)
        .groupBy("format")
        .agg(F.sum("rows").alias("review_count"))
        .orderBy(F.desc("review_count"), F.asc("format"))
    )


def format_share(reviews: DataFrame, books: DataFrame, category: str, k: int = 5) -> DataFrame:
    """The k largest formats of a category, then one 'All other formats' row
    (kept at zero), each with its share of all reviews in percent."""
    if k < 1:
        raise ValueError("k must be at least 1")
    counts = format_counts(reviews, books, category)
    return top_k_with_other(counts, "format", "review_count", k, C.OTHER_FORMATS_LABEL)


def top_k_with_other(counts: DataFrame, key: str, count: str, k: int, other_label: str) -> DataFrame:
    """Keep the k largest groups, fold the rest into one row, add percent.

    Only k rows are ever ranked together; the total comes from a scalar
    subquery, so no group list is collected and no cross join is needed.
    """
    order = [F.desc(count), F.asc(key)]
    total = counts.agg(F.sum(count)).scalar()
    top = counts.orderBy(*order).limit(k).withColumn(
        "position", F.row_number().over(Window.orderBy(*order))
    )
    other = top.agg(
        (F.count(F.lit(1)) + 1).cast("int").alias("position"),
        F.lit(other_label).alias(key),
        (total - F.coalesce(F.sum(count), F.lit(0))).alias(count),
    ).where(total.isNotNull())
    both = top.select("position", key, count).unionByName(other)
    return both.select(
        F.col("position").cast("int").alias("position"),
        key,
        F.col(count).cast("bigint").alias(count),
        C.percent(F.col(count), total).alias("pct"),
    ).orderBy("position")
