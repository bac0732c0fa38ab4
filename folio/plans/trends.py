"""Yearly series over a category's reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.functions import columns as C
from folio.operators.predicates import in_category
from folio.operators.stats import mean_rating, review_stats, with_books


def rating_by_year(reviews: DataFrame, books: DataFrame, category: str, compat: bool = False) -> DataFrame:
    """Mean rating per review year of a category, rounded half up to two
    places; reviews without a readable date form a null-year group.
    ``compat`` matches only the label with ' and ' rewritten to ' & ' (no
    '&amp;' spellings)."""
    if compat:
        match = in_category("category", category.replace(" and ", " & "), entities=False, and_alias=False)
    else:
        match = in_category("category", category)
    kept = books.where(match).select("asin")
    paired = with_books(review_stats(reviews, "review_year"), kept)
    return (
        paired.groupBy(F.col("review_year").alias("year"))
        .agg(C.round_half_up(mean_rating()).alias("avg_rating"))
        .orderBy(F.asc_nulls_first("year"))
    )


def price_by_year(
    reviews: DataFrame,
    books: DataFrame,
    category: str,
    first_year: int,
    last_year: int,
    compat: bool = False,
) -> DataFrame:
    """Mean catalog price of a category's reviewed books per review year.

    Not a price history: each listing has one price, weighted by the number
    of its reviews in that year. ``compat`` matches the label and its
    '&amp;' form only, strips only '$' from prices and cuts each mean to its
    first four characters.
    """
    if first_year > last_year:
        raise ValueError("first_year must not exceed last_year")
    if compat:
        price = C.parse_price_dollar_only("price_raw")
        match = in_category("category", category, entities=True, and_alias=False)
    else:
        price = F.col("price")
        match = in_category("category", category)
    kept = books.where(match).select("asin", price.alias("book_price")).where(F.col("book_price").isNotNull())
    in_range = reviews.where(F.col("review_year").between(first_year, last_year))
    paired = with_books(review_stats(in_range, "review_year"), kept)
    weighted = F.sum(F.col("book_price") * F.col("rows"))
    if compat:
        mean = C.truncate_number_text(weighted / F.sum("rows"))
    else:
        mean = F.try_divide(weighted.cast("double"), F.sum("rows"))
    return (
        paired.groupBy(F.col("review_year").alias("year"))
        .agg(mean.alias("avg_price"))
        .where(F.col("avg_price").isNotNull())
        .orderBy("year")
    )


def author_review_trend(reviews: DataFrame, books: DataFrame) -> DataFrame:
    """Reviews and mean rating per clean author and review year, to follow
    how an author's reception changes. A review counts once per author
    however often its book is listed; reviews without a readable date and
    listings without an author (null or empty) are left out."""
    authors = (
        books.where(F.col("author").isNotNull() & (F.col("author") != ""))
        .select("asin", "author")
        .distinct()
    )
    dated = reviews.where(F.col("review_year").isNotNull())
    paired = with_books(review_stats(dated, "review_year"), authors)
    return (
        paired.groupBy("author", F.col("review_year").alias("year"))
        .agg(F.sum("rows").alias("review_count"), mean_rating().alias("avg_rating"))
        .orderBy("author", "year")
    )


def shelf_rating_by_year(reviews: DataFrame, books: DataFrame) -> DataFrame:
    """Mean rating (rounded half up to two places) and reviews per top-level
    shelf and review year: the yearly rating series of every shelf in one
    pass. A review counts once per shelf however many of its book's
    listings name the shelf; reviews without a readable date are left out."""
    shelves = books.select("asin", C.shelf("category").alias("shelf")).where(F.col("shelf").isNotNull()).distinct()
    dated = reviews.where(F.col("review_year").isNotNull())
    paired = with_books(review_stats(dated, "review_year"), shelves)
    return (
        paired.groupBy("shelf", F.col("review_year").alias("year"))
        .agg(F.sum("rows").alias("review_count"), C.round_half_up(mean_rating()).alias("avg_rating"))
        .orderBy("shelf", "year")
    )
