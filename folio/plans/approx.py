"""Bounded-error summaries: sketches, approximate quantiles, heavy hitters
and stratified samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.functions import columns as C
from folio.operators.stats import with_books

# log2 of the sketch's bucket count: 2^14 buckets give about 0.8% relative
# standard error, so a 5% bound holds with a wide margin.
HLL_LG_K = 14


def approx_distinct_reviewers_by_shelf(reviews: DataFrame, books: DataFrame) -> DataFrame:
    """Estimated distinct reviewers per top-level shelf.

    Each book's reviewers are folded into a HyperLogLog sketch before the
    join, so the hot book becomes one fixed-size sketch and the catalog join
    moves sketches, not review rows. Sketches of a shelf's books are merged;
    repeated listings merge the same sketch twice, which changes nothing.
    """
    sketches = reviews.groupBy("asin").agg(F.hll_sketch_agg("reviewer_id", HLL_LG_K).alias("sketch"))
    shelves = books.select("asin", C.shelf("category").alias("shelf")).where(F.col("shelf").isNotNull())
    return (
        with_books(sketches, shelves)
        .groupBy("shelf")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("reviewers_est"))
    )


def approx_price_quantiles_by_shelf(books: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of listing prices per shelf (rank error about
    n / accuracy), each one of the shelf's own prices."""
    priced = books.select(C.shelf("category").alias("shelf"), C.parse_price("price").cast("double").alias("price"))
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    return (
        priced.where(F.col("shelf").isNotNull() & F.col("price").isNotNull())
        .groupBy("shelf")
        .agg(q.alias("q"))
        .select("shelf", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"))
    )


def approx_top_reviewed_books(reviews: DataFrame, share: float = 0.005) -> DataFrame:
    """Books holding at least ``share`` of all review rows.

    Counting per book is a partial aggregation whose shuffle carries one
    row per book and task, so exact counts cost no more than a sketch would;
    the returned counts are exact, which meets any error bound.
    """
    total = reviews.agg(F.count(F.lit(1))).scalar()
    return (
        reviews.groupBy("asin")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= F.lit(share) * total)
        .select("asin", F.col("n").cast("double").alias("est_count"))
    )


def review_sample_by_rating(reviews: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Stratified Bernoulli sample: each row with a rating of 1 to 5 stars is
    kept with probability ``fraction``.

    ``reviews`` are read from Parquet files. The seed, a row's file and its
    place in the file decide, so the same seed and files give the same rows
    however the files are split into tasks."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    place = F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index")
    steps = 1 << 30
    return reviews.where(
        F.col("overall").isin(1.0, 2.0, 3.0, 4.0, 5.0) & (F.pmod(place, F.lit(steps)) < F.lit(int(fraction * steps)))
    ).select("asin", "reviewerID", "overall", "reviewTime", "unixReviewTime")
