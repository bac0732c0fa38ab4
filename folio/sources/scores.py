"""Review scores of the catalog, kept up to date delivery by delivery.

State lives below one root folder: ``catalog`` (the merged catalog),
``reviews`` (the incremental review load), ``totals/version=N`` (what the
reviews new to refresh N add to each book), ``scores/version=N`` (the table that
refresh N left) and ``finished``, a row for each refresh with what it had seen.
A refresh that stops midway is done again by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from folio.functions import columns as C
from folio.operators.normalize import normalize_reviews
from folio.sources import incremental, loaders
from folio.sources.sinks import write_parquet

_FINISHED = "version long, catalog_version long, review_run long"
_SCORES = "asin string, title string, author string, price decimal(12,2), review_rows long, avg_rating double, last_review date"


def _last_refresh(spark: SparkSession, root: str) -> tuple[int, int, int]:
    """Number of the last finished refresh, with the catalog version and review run that it covers."""
    try:
        finished = spark.read.schema(_FINISHED).parquet(f"{root}/finished")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, 0, 0
    last = finished.agg(F.max(F.struct("version", "catalog_version", "review_run")).alias("last")).first()["last"]
    return tuple(last) if last else (0, 0, 0)


def book_scores(spark: SparkSession, root: str) -> DataFrame:
    """The score table as the last finished refresh left it."""
    return spark.read.schema(_SCORES).parquet(f"{root}/scores/version={_last_refresh(spark, root)[0]}")


def refresh_book_scores(
    spark: SparkSession, reviews: DataFrame, review_lines: DataFrame, books: DataFrame, meta_lines: DataFrame, root: str
) -> DataFrame:
    """Take in what was delivered since the last refresh and return the score table.

    The first refresh starts from the tables already held, ``reviews`` and
    ``books`` (both raw); later ones leave those aside. Lines and crawl records
    that were seen before change nothing, so the order and number of refreshes
    don't matter. Only books with new reviews or a new catalog record are scored
    again: their totals are added up from the refreshes' own, not from reviews.

    Returns a row for each catalog row: asin, title, author, price,
    review_rows, avg_rating and last_review.
    """
    version, catalog_seen, run_seen = _last_refresh(spark, root)
    catalog = loaders.upsert_catalog(spark, books, meta_lines, f"{root}/catalog")
    incremental.load_new_review_files(spark, review_lines, f"{root}/reviews")
    catalog_now = loaders.catalog_version(spark, f"{root}/catalog")
    run_now = max(incremental.committed_runs(spark, f"{root}/reviews"))
    columns = ["asin", "rating", "review_date"]
    fresh = incremental.loaded_reviews(spark, f"{root}/reviews").where(F.col("run") > run_seen).select(columns)
    if not version:
        fresh = fresh.unionByName(normalize_reviews(reviews).select(columns))
    added = fresh.where(F.col("asin").isNotNull()).groupBy("asin").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("stars"), F.count("rating").alias("rated"), F.max("review_date").alias("last")
    )
    now = version + 1
    write_parquet(added, f"{root}/totals/version={now}")
    totals = spark.read.schema(added.schema).parquet(*[f"{root}/totals/version={v}" for v in range(1, now + 1)])
    kept = None
    if version:
        touched = (
            spark.read.schema(added.schema).parquet(f"{root}/totals/version={now}").select("asin")
            .union(loaders.catalog_changes(spark, f"{root}/catalog", catalog_seen, catalog_now))
            .distinct()
        )
        kept = book_scores(spark, root).join(touched, "asin", "left_anti")
        catalog, totals = (df.join(touched, "asin", "left_semi") for df in (catalog, totals))
    summed = totals.groupBy("asin").agg(
        F.sum("n").alias("n"), F.sum("stars").alias("stars"), F.sum("rated").alias("rated"), F.max("last").alias("last")
    )
    scored = catalog.join(summed, "asin", "left").select(
        "asin", "title", C.clean_author("brand").alias("author"), C.parse_price("price").alias("price"),
        F.coalesce("n", F.lit(0)).alias("review_rows"), F.try_divide(F.col("stars"), F.col("rated")).alias("avg_rating"),
        F.col("last").alias("last_review"),
    )
    write_parquet(kept.unionByName(scored) if version else scored, f"{root}/scores/version={now}")
    write_parquet(spark.createDataFrame([(now, catalog_now, run_now)], _FINISHED), f"{root}/finished", mode="append")
    return book_scores(spark, root)
