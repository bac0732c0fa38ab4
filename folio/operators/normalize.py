"""One normalising projection per raw table.

Every analysis starts from these typed, snake_case columns, so cleaning
rules live in one place and Catalyst can prune whatever a job does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.functions import columns as C

REVIEW_COLUMNS = [
    "asin", "reviewer_id", "rating", "review_date", "review_year", "format",
    "verified", "unix_review_time",
]


def normalize_reviews(raw: DataFrame, keep_text: bool = False) -> DataFrame:
    """Typed review rows: renamed ids, date and year from the review text,
    reading format from the style map. Repeated rows are kept."""
    date = C.review_date("reviewTime")
    cols = [
        F.col("asin"),
        F.col("reviewerID").alias("reviewer_id"),
        F.col("overall").alias("rating"),
        date.alias("review_date"),
        C.review_year("reviewTime").alias("review_year"),
        C.review_format("style").alias("format"),
        F.col("verified"),
        F.col("unixReviewTime").alias("unix_review_time"),
    ]
    if keep_text:
        cols += [
            F.col("reviewerName").alias("reviewer_name"),
            F.col("summary"),
            F.col("reviewText").alias("review_text"),
        ]
    return raw.select(*cols)


def normalize_books(raw: DataFrame) -> DataFrame:
    """Typed catalog rows: clean author, decoded category path and numeric
    price next to the raw values they come from. Repeated rows are kept."""
    return raw.select(
        "asin",
        "title",
        "brand",
        C.clean_author("brand").alias("author"),
        "category",
        C.decode_path("category").alias("category_path"),
        F.col("price").alias("price_raw"),
        C.parse_price("price").alias("price"),
        "also_buy",
        "also_view",
    )
