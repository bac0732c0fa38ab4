"""How readers stay and what they read next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.session import written


def reviewer_retention(reviews: DataFrame) -> DataFrame:
    """Of the reviewers who started in a year, how many wrote again in each later one.

    ``reviews`` are normalised; rows without a reviewer or year are left out.
    Returns cohort_year, years_later, cohort_size, active and share for every
    year in which anyone of the cohort was active.
    """
    years = (
        reviews.where(F.col("reviewer_id").isNotNull() & F.col("review_year").isNotNull())
        .groupBy("reviewer_id")
        .agg(F.min("review_year").alias("cohort_year"), F.collect_set("review_year").alias("_years"))
    )
    active = (
        years.select("cohort_year", F.explode("_years").alias("_year"))
        .groupBy("cohort_year", (F.col("_year") - F.col("cohort_year")).alias("years_later"))
        .agg(F.count(F.lit(1)).alias("active"))
    )
    size = F.max(F.when(F.col("years_later") == 0, F.col("active"))).over(Window.partitionBy("cohort_year"))
    return active.withColumn("cohort_size", size).select(
        "cohort_year", "years_later", "cohort_size", "active", (F.col("active") / F.col("cohort_size")).alias("share")
    )


def next_book_sequences(ratings: DataFrame, least: int = 20) -> DataFrame:
    """Sequences of books that at least ``least`` readers rated one after another.

    ``ratings`` has reviewerID, asin and unixReviewTime. A book counts once for
    a reader, when first rated; books of one moment follow each other in no
    order. Returns books, readers and share: of the readers who followed the
    sequence up to its last book, how many went on to that one.

    Sequences grow by one book at a time. Each reader's own sequences are joined
    with that reader's next steps only, so the work follows what readers did, not
    the number of readers times that of sequences.
    """
    first = (
        ratings.where(F.col("unixReviewTime").isNotNull())
        .groupBy("reviewerID", "asin")
        .agg(F.min("unixReviewTime").alias("at"))
    )
    keep = lambda table: written(table, "next_book_sequences")

    def often(followed: DataFrame) -> DataFrame:
        return keep(followed.groupBy("books").agg(F.count(F.lit(1)).alias("readers")).where(F.col("readers") >= least))

    # A book with fewer readers is part of no such sequence.
    found = often(first.select(F.array("asin").alias("books")))
    rated = keep(first.join(found.select(F.col("books")[0].alias("asin")), "asin", "left_semi"))
    same_reader = F.col("a.reviewerID") == F.col("b.reviewerID")
    followed = rated.alias("a").join(rated.alias("b"), same_reader & (F.col("a.at") < F.col("b.at"))).select(
        "a.reviewerID", F.array("a.asin", "b.asin").alias("books")
    )
    single, steps = found, None
    while not found.isEmpty():
        found = often(followed)
        single = single.unionByName(found)
        # Who follows a sequence goes on to a longer one by a step that is frequent itself.
        held = keep(followed.join(found, "books", "left_semi"))
        steps = held if steps is None else steps
        followed = held.alias("a").join(steps.alias("b"), same_reader & (F.element_at("a.books", -1) == F.col("b.books")[0])).select(
            "a.reviewerID", F.concat("a.books", F.slice("b.books", 2, 1)).alias("books")
        )
    before = single.select(F.col("books").alias("_before"), F.col("readers").alias("_began"))
    return (
        single.where(F.size("books") > 1)
        .withColumn("_before", F.slice("books", 1, F.size("books") - 1))
        .join(before, "_before")
        .select("books", "readers", (F.col("readers") / F.col("_began")).alias("share"))
    )
