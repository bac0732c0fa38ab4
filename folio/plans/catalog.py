"""Catalog views: prices, paths, authors, editions, duplicates and links.

Functions take raw catalog listings (the book_meta schema) unless noted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.functions import columns as C
from folio.operators.predicates import in_category
from folio.operators.stats import review_stats

LINK_EDGES = ("also_buy", "also_view")


def books_in_category(books: DataFrame, label: str) -> DataFrame:
    """Listings carrying the label in any of its spellings, repeats kept."""
    return books.where(in_category("category", label)).select("asin", "title", "category")


def book_prices(books: DataFrame) -> DataFrame:
    """Numeric price of every listing next to its dollar text."""
    return books.select("asin", F.col("price").alias("price_raw"), C.parse_price("price").alias("price"))


def category_paths(books: DataFrame) -> DataFrame:
    """Decoded category paths, distinct by their text, with their depth (the
    smallest, where labels with commas make different lists read alike) and
    listing count."""
    path = C.decode_path("category")
    return (
        books.where(F.size("category") > 0)
        .select(C.path_label(path).alias("category"), F.size(path).alias("depth"))
        .groupBy("category")
        .agg(F.min("depth").alias("depth"), F.count(F.lit(1)).alias("listing_count"))
    )


def author_names(books: DataFrame) -> DataFrame:
    """Clean author name for every distinct non-null brand text."""
    return (
        books.where(F.col("brand").isNotNull())
        .groupBy("brand")
        .agg(F.count(F.lit(1)).alias("listing_count"))
        .select("brand", C.clean_author("brand").alias("author"), "listing_count")
    )


def title_key(c) -> F.Column:
    """Title compared without regard to case, spacing or '&amp;'."""
    spaced = F.regexp_replace(C.decode_ampersand(c), r"\s+", " ")
    return F.lower(F.trim(spaced))


def title_editions(books: DataFrame) -> DataFrame:
    """Title keys shared by at least two distinct asins, with those asins."""
    keyed = (
        books.where(F.col("title").isNotNull())
        .select(title_key(F.col("title")).alias("title_key"), "asin")
        .distinct()
    )
    return (
        keyed.groupBy("title_key")
        .agg(F.count(F.lit(1)).alias("asin_count"), F.array_sort(F.collect_list("asin")).alias("asins"))
        .where(F.col("asin_count") >= 2)
    )


def duplicate_catalog_listings(books: DataFrame) -> DataFrame:
    """Asins listed more than once, with how many distinct versions and
    distinct price texts their listings carry."""
    per_asin = books.groupBy("asin").agg(
        F.count(F.lit(1)).alias("listing_count"),
        F.count_distinct("price").alias("distinct_prices"),
    ).where(F.col("listing_count") > 1)
    repeated = books.join(per_asin.select("asin"), "asin", "left_semi")
    versions = repeated.distinct().groupBy("asin").agg(F.count(F.lit(1)).alias("distinct_versions"))
    return per_asin.join(versions, "asin", "inner").select(
        "asin", "listing_count", "distinct_versions", "distinct_prices"
    )


def link_rows(books: DataFrame) -> DataFrame:
    """(edge, src, dst) for every non-null element of both link lists."""
    parts = [
        books.select(
            F.lit(edge).alias("edge"), F.col("asin").alias("src"), F.explode(edge).alias("dst")
        )
        for edge in LINK_EDGES
    ]
    return parts[0].unionByName(parts[1]).where(F.col("dst").isNotNull())


def dangling_links(books: DataFrame) -> DataFrame:
    """Distinct links whose target is not the asin of any listing."""
    catalog = books.select(F.col("asin").alias("dst"))
    return (
        link_rows(books).distinct()
        .join(catalog, "dst", "left_anti")
        .select("edge", F.col("src").alias("asin"), F.col("dst").alias("target"))
    )


def shelf_price_stats(books: DataFrame) -> DataFrame:
    """Listings, priced listings and price range and mean per top-level shelf."""
    priced = books.select(C.shelf("category").alias("shelf"), C.parse_price("price").alias("price"))
    return (
        priced.where(F.col("shelf").isNotNull())
        .groupBy("shelf")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.count("price").alias("priced"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.try_divide(F.sum("price").cast("double"), F.count("price")).alias("avg_price"),
        )
    )


def author_summary(reviews: DataFrame, books: DataFrame) -> DataFrame:
    """Per clean author: books, priced books, price range and the reviews of
    those books (each review once per author, however often a book is listed).

    ``reviews`` are normalised; ``books`` are normalised listings.
    """
    per_book = (
        books.where(F.col("author").isNotNull() & (F.col("author") != ""))
        .groupBy("author", "asin")
        .agg(
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.count("price").alias("prices"),
        )
    )
    stats = review_stats(reviews)
    return (
        per_book.join(stats, "asin", "left")
        .groupBy("author")
        .agg(
            F.count(F.lit(1)).alias("books"),
            F.count(F.when(F.col("prices") > 0, 1)).alias("priced_books"),
            F.min("min_price").alias("min_price"),
            F.max("max_price").alias("max_price"),
            F.coalesce(F.sum("rows"), F.lit(0)).alias("review_rows"),
            F.try_divide(F.sum("rating_sum"), F.sum("rated")).alias("avg_rating"),
        )
    )


def validate_books(books: DataFrame) -> DataFrame:
    """Rows breaking each catalog quality rule; every rule reported, even at 0."""
    price = F.col("price")
    bare_price = C.parse_price(price)
    repeated = (
        books.groupBy("asin").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        .agg(F.coalesce(F.sum("n"), F.lit(0))).scalar()
    )
    counts = books.agg(
        F.count_if(F.col("title").isNull()).alias("null_title"),
        F.count_if(F.col("brand").isNull() | (F.col("brand") == "")).alias("null_brand"),
        F.count_if(F.coalesce(F.size("category") <= 0, F.lit(True))).alias("no_category"),
        F.count_if(price.isNull() | (price == "")).alias("no_price"),
        F.count_if((price != "") & bare_price.isNull()).alias("bad_price"),
    ).withColumn("repeated_asin", repeated.cast("bigint"))
    rules = ["null_title", "null_brand", "no_category", "no_price", "bad_price", "repeated_asin"]
    return counts.unpivot([], rules, "rule", "row_count")
