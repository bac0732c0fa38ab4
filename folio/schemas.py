"""Declared schemas of the raw inputs, so that no read ever infers one."""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_A = T.ArrayType(T.StringType())

# Raw review record, field names as exported.
REVIEW_FIELDS = [
    T.StructField("asin", _S),
    T.StructField("reviewerID", _S),
    T.StructField("overall", T.DoubleType()),
    T.StructField("reviewTime", _S),
    T.StructField("unixReviewTime", T.LongType()),
    T.StructField("verified", T.BooleanType()),
    T.StructField("style", T.MapType(_S, _S)),
    T.StructField("reviewerName", _S),
    T.StructField("summary", _S),
    T.StructField("reviewText", _S),
]
REVIEW_SCHEMA = T.StructType(REVIEW_FIELDS)

# Raw catalog listing, field names as crawled.
BOOK_FIELDS = [
    T.StructField("asin", _S),
    T.StructField("title", _S),
    T.StructField("brand", _S),
    T.StructField("category", _A),
    T.StructField("price", _S),
    T.StructField("also_buy", _A),
    T.StructField("also_view", _A),
    T.StructField("description", _A),
    T.StructField("rank", _S),
    T.StructField("main_cat", _S),
    T.StructField("date", _S),
    T.StructField("feature", _A),
    T.StructField("tech1", _S),
    T.StructField("tech2", _S),
    T.StructField("fit", _S),
    T.StructField("similar_item", _S),
    T.StructField("imageURL", _A),
    T.StructField("imageURLHighRes", _A),
]
BOOK_SCHEMA = T.StructType(BOOK_FIELDS)
BOOK_LIST_FIELDS = [f.name for f in BOOK_FIELDS if isinstance(f.dataType, T.ArrayType)]

# Delivered files, one row per text line.
REVIEW_LINE_SCHEMA = T.StructType([
    T.StructField("source_file", _S),
    T.StructField("line_no", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("value", _S),
])
META_LINE_SCHEMA = T.StructType([
    T.StructField("source_file", _S),
    T.StructField("line_no", T.LongType()),
    T.StructField("crawl_ts", T.TimestampType()),
    T.StructField("value", _S),
])

# Typed review table produced by the loaders.
TYPED_REVIEW_COLUMNS = [
    "source_file", "line_no", "asin", "reviewer_id", "rating", "review_date",
    "review_year", "format", "verified", "unix_review_time",
]
