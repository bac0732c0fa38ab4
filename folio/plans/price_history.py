"""What books cost over time, from the records of repeated crawls."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.functions import columns as C


def catalog_price_history(feed: DataFrame) -> DataFrame:
    """Periods during which a book's price did not change.

    ``feed`` holds crawl records (asin, crawl_ts, source_file, line_no, price
    text). Of several records of one moment the last one counts. Neighbouring
    records with the same price, or both without one, form a period; a price
    that returns opens a new one. Returns asin, price, valid_from, valid_to
    (null while the price holds) and crawls, the records behind the period.
    """
    at_once = feed.groupBy("asin", "crawl_ts").agg(F.max_by("price", F.struct("source_file", "line_no")).alias("_text"))
    # One row per book and crawl: a window holds as many rows as there were crawls.
    in_order = Window.partitionBy("asin").orderBy("crawl_ts")
    priced = at_once.select("asin", "crawl_ts", C.parse_price("_text").alias("price"))
    same = F.col("price").eqNullSafe(F.lag("price").over(in_order)) & (F.row_number().over(in_order) > 1)
    periods = (
        priced.withColumn("_new", F.when(same, 0).otherwise(1))
        .withColumn("_period", F.sum("_new").over(in_order))
        .groupBy("asin", "_period")
        .agg(F.first("price").alias("price"), F.min("crawl_ts").alias("valid_from"), F.count(F.lit(1)).alias("crawls"))
    )
    by_start = Window.partitionBy("asin").orderBy("valid_from")
    return periods.select("asin", "price", "valid_from", F.lead("valid_from").over(by_start).alias("valid_to"), "crawls")


def price_at_review(reviews: DataFrame, periods: DataFrame) -> DataFrame:
    """The price in force when each review was written.

    ``reviews`` are normalised, ``periods`` come from catalog_price_history. A
    review at the very moment of a change has the new price. ``price`` and
    ``priced_since`` are null for a review without a book or time, or from
    before the book's first crawl.

    A book's periods travel as one short list, so reviews are neither
    multiplied nor sorted, and those of a popular book can be split over tasks.
    """
    start = (F.unix_micros("valid_from") / F.lit(1e6)).alias("start")
    listed = periods.groupBy("asin").agg(F.sort_array(F.collect_list(F.struct(start, "price", "valid_from"))).alias("_periods"))
    begun = F.filter("_periods", lambda p: p["start"] <= F.col("unix_review_time").cast("double"))
    found = F.try_element_at(begun, F.lit(-1))
    return reviews.join(listed, "asin", "left").select(
        "asin", "reviewer_id", "rating", "unix_review_time", found["price"].alias("price"), found["valid_from"].alias("priced_since")
    )
