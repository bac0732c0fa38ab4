"""Readers for the two raw tables with declared schemas.

Data lives as one folder (or file) per table below a data directory:
``<data_dir>/book_reviews.parquet`` and ``<data_dir>/book_meta.parquet``.
Where there is no such table, JSON exports of the same records are read from
``book_reviews.json`` and ``book_meta.json``: one object a line, or indented.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.schemas import (
    BOOK_SCHEMA,
    META_LINE_SCHEMA,
    REVIEW_LINE_SCHEMA,
    REVIEW_SCHEMA,
)

REVIEWS = "book_reviews"
BOOKS = "book_meta"
REVIEW_LINES = "review_json"
META_LINES = "meta_json"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, path: str, schema, fmt: str) -> DataFrame:
    if fmt == "pretty":
        return read_pretty_json(spark, path, schema).drop("_corrupt_record")
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "json":
        # JSON Lines; bad lines keep null fields instead of failing the scan.
        return reader.option("mode", "PERMISSIVE").json(path)
    raise ValueError(f"unknown format {fmt!r}")


def read_reviews(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw review records with the declared review schema; ``fmt`` is
    'parquet', 'json' (JSON Lines) or 'pretty' (indented objects)."""
    return _read(spark, path, REVIEW_SCHEMA, fmt)


def read_books(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw catalog listings with the declared book schema; ``fmt`` as for
    read_reviews."""
    return _read(spark, path, BOOK_SCHEMA, fmt)


def read_review_lines(spark: SparkSession, path: str) -> DataFrame:
    """Delivered review files as (source_file, line_no, arrival_ts, value) rows."""
    return spark.read.schema(REVIEW_LINE_SCHEMA).parquet(path)


def read_meta_lines(spark: SparkSession, path: str) -> DataFrame:
    """Crawled catalog files as (source_file, line_no, crawl_ts, value) rows."""
    return spark.read.schema(META_LINE_SCHEMA).parquet(path)


def json_layout(spark: SparkSession, path: str) -> str:
    """'pretty' if the first line with text is a lone '{', as in indented
    objects, else 'json' (JSON Lines). All files of a table share one layout."""
    first = spark.read.text(path).where(F.col("value").rlike(r"\S")).first()
    return "pretty" if first is not None and first.value.strip() == "{" else "json"


def _parquet_or_json(spark: SparkSession, data_dir: str, name: str, read) -> DataFrame:
    try:
        return read(spark, table_path(data_dir, name))
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        path = f"{data_dir.rstrip('/')}/{name}.json"
        return read(spark, path, fmt=json_layout(spark, path))


def reviews_in(spark: SparkSession, data_dir: str) -> DataFrame:
    return _parquet_or_json(spark, data_dir, REVIEWS, read_reviews)


def books_in(spark: SparkSession, data_dir: str) -> DataFrame:
    return _parquet_or_json(spark, data_dir, BOOKS, read_books)


def review_lines_in(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_review_lines(spark, table_path(data_dir, REVIEW_LINES))


def meta_lines_in(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_meta_lines(spark, table_path(data_dir, META_LINES))


def read_pretty_json(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read files of indented JSON objects placed back to back, each closing
    with a line '}' (nested braces indented).

    Records are split at each newline followed by '}', which Hadoop's line
    reader does while splitting large files across tasks; the brace is put
    back and each piece parsed with the declared schema. Pieces that do not
    parse keep the text in ``_corrupt_record``.
    """
    from pyspark.sql import types as T

    from folio.functions.columns import strip_whitespace

    with_corrupt = T.StructType(schema.fields + [T.StructField("_corrupt_record", T.StringType())])
    pieces = spark.read.option("lineSep", "\n}").text(path)
    text = strip_whitespace(F.col("value"))
    parsed = F.from_json(
        F.concat(text, F.lit("}")), with_corrupt,
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"},
    )
    return pieces.where(text != "").select(parsed.alias("r")).select("r.*")
