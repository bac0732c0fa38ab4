"""Rankings of books, titles, categories and authors by their reviews.

All functions take normalised reviews and books (see
``folio.operators.normalize``) and return a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.functions import columns as C
from folio.operators.predicates import in_all_categories, in_category
from folio.operators.topk import top_k
from folio.operators.stats import count_by_path, mean_rating, review_stats, with_books, with_titles


def most_reviewed_books(reviews: DataFrame, books: DataFrame, n: int, distinct_reviewers: bool = False) -> DataFrame:
    """The n books with the most reviews, with every catalog title they carry.

    review_count counts rows with a reviewer id (repeats count again), or
    distinct reviewer ids with ``distinct_reviewers``. Ties are broken by
    asin. An asin listed k times gives k rows; one never listed gives one row
    with a null title, so the result may exceed n rows.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    count = F.count_distinct("reviewer_id") if distinct_reviewers else F.count("reviewer_id")
    per_book = reviews.groupBy("asin").agg(
        count.alias("review_count"),
        C.round_half_up(F.avg("rating")).alias("avg_rating"),
    )
    # Sort and limit fuse into one top-n per task plus a merge of n rows each.
    top = top_k(per_book, [F.desc("review_count"), F.asc("asin")], n)
    # Only titles of the n winners are needed (see with_titles).
    return (
        with_titles(top, books)
        .select("asin", "title", "review_count", "avg_rating")
        .orderBy(F.desc("review_count"), F.asc("asin"), F.asc_nulls_last("title"))
    )


def best_books_in_categories(reviews: DataFrame, books: DataFrame, categories, compat: bool = False) -> DataFrame:
    """Titles of reviewed books carrying every given category label.

    A listing carries a label when some element of its category list equals
    the label, its ' & ' form, or the '&amp;' forms of both; ``compat`` uses
    the label as written only. Reviews pair with every kept listing of their
    asin, then group by title (editions and namesakes merge):
    review_count = pairs with a reviewer id, avg_rating = unrounded mean.
    """
    labels = list(categories)
    if not labels:
        raise ValueError("at least one category label is required")
    kept = books.where(
        in_all_categories("category", labels, entities=not compat, and_alias=not compat)
    ).select("asin", "title")
    paired = with_books(review_stats(reviews), kept)
    return (
        paired.groupBy("title")
        .agg(F.sum("reviewers").alias("review_count"), mean_rating().alias("avg_rating"))
        .orderBy(F.desc_nulls_last("avg_rating"), F.desc("review_count"), F.asc_nulls_last("title"))
    )


def popular_categories(reviews: DataFrame, books: DataFrame) -> DataFrame:
    """Reviews per whole category path, rendered '[a, b, c]' after decoding
    '&amp;'. A parent path does not include its children."""
    paths = books.where(F.size("category_path") > 0).select(
        "asin", C.path_label("category_path").alias("category")
    )
    paired = with_books(review_stats(reviews), paths)
    return count_by_path(paired).orderBy(F.desc("review_count"), F.asc("category"))


def top_authors(
    reviews: DataFrame, books: DataFrame, category: str, merge_aliases: bool = False, compat: bool = False
) -> DataFrame:
    """Authors of a category by rounded mean rating, then review rows.

    The author is the raw brand text (wrapped and plain spellings differ,
    the empty text is an author); ``merge_aliases`` groups on the cleaned
    name instead. Listings without a brand are left out. ``compat`` rewrites
    ' and ' to ' & ' in the label instead of also trying it as written, and
    accepts the '&amp;' spelling of the result.
    """
    key = F.col("author") if merge_aliases else F.col("brand")
    if compat:
        match = in_category("category", category.replace(" and ", " & "), entities=True, and_alias=False)
    else:
        match = in_category("category", category)
    kept = books.where(match & F.col("brand").isNotNull()).select("asin", key.alias("author_key"))
    paired = with_books(review_stats(reviews), kept)
    return (
        paired.groupBy(F.col("author_key").alias("author"))
        .agg(
            C.round_half_up(mean_rating()).alias("avg_rating"),
            F.sum("rows").alias("review_count"),
        )
        .orderBy(F.desc_nulls_last("avg_rating"), F.desc("review_count"), F.asc("author"))
    )


def top_author_terms(reviews: DataFrame, books: DataFrame, category: str, k: int = 20, compat: bool = False) -> DataFrame:
    """Word-cloud input: the leading k authors of top_authors, each cleaned
    and squeezed into one token, weighted by how many of them give it.

    ``compat`` keeps 19 names when more than 20 exist and deletes every
    'Visit Amazon's ' and ' Page' anywhere in the text.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ranked = top_authors(reviews, books, category)
    order = [F.desc_nulls_last("avg_rating"), F.desc("review_count"), F.asc("author")]
    if compat:
        total = ranked.agg(F.count(F.lit(1))).scalar()
        leading = (
            ranked.limit(20)
            .withColumn("_pos", F.row_number().over(Window.orderBy(*order)))
            .where(F.col("_pos") <= F.when(total > 20, 19).otherwise(20))
        )
        text = F.replace(F.replace(F.col("author"), F.lit("Visit Amazon's "), F.lit("")), F.lit(" Page"), F.lit(""))
        term = C.author_term(text)
    else:
        leading = ranked.limit(k)
        term = C.author_term(C.clean_author("author"))
    return (
        leading.select(term.alias("term"))
        .where(F.col("term") != "")
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("weight"))
        .orderBy(F.desc("weight"), F.asc("term"))
    )
