"""Catalog price listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.functions import columns as C
from folio.operators.stats import mean_price


def author_books_in_price_range(books: DataFrame, author: str, low, high, compat: bool = False) -> DataFrame:
    """Mean price per raw author text and title for listings whose brand
    contains ``author`` (case-sensitive) and whose price is in [low, high].

    ``compat`` strips only '$' and compares the whole-dollar part of the
    price with the bounds, so 40.99 passes 10-40.
    """
    if low > high:
        raise ValueError("low must not exceed high")
    if compat:
        price = C.parse_price_dollar_only("price_raw")
        in_range = F.floor(price).between(low, high)
        mean = F.avg("book_price")
    else:
        price = F.col("price")
        in_range = price.between(F.lit(low).cast("decimal(14,2)"), F.lit(high).cast("decimal(14,2)"))
        mean = F.try_divide(F.sum("book_price").cast("double"), F.count("book_price"))
    kept = books.where(F.col("brand").contains(author) & in_range).select(
        "brand", "title", price.alias("book_price")
    )
    grouped = kept.withColumnRenamed("brand", "author")
    result = mean_price(grouped, "author", "title", price="book_price") if not compat else (
        grouped.groupBy("author", "title").agg(mean.alias("avg_price"))
    )
    return (
        result
        .orderBy(F.desc("avg_price"), F.asc("author"), F.asc_nulls_last("title"))
    )
