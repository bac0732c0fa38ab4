"""Loading jobs that turn delivered text into typed tables.

Each loader writes its tables below a root folder and returns a DataFrame
read back from what it wrote, so callers see exactly the stored rows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from folio.operators.normalize import REVIEW_COLUMNS, normalize_reviews
from folio.schemas import BOOK_FIELDS, TYPED_REVIEW_COLUMNS
from folio.sources import json_lines as J
from folio.sources.sinks import write_parquet

CATALOG_COLUMNS = ["asin", "title", "brand", "category", "price", "also_buy", "also_view", "crawl_ts"]


def load_reviews(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Parse review lines once each into ``<root>/reviews`` (typed, with
    reviewer name, summary and text) and ``<root>/quarantine`` (invalid
    lines with source_file, line_no and value). Returns the typed table."""
    parsed = J.parse_review_lines(J.distinct_lines(lines)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_parquet(J.typed_reviews(parsed, keep_text=True), f"{root}/reviews")
        write_parquet(J.quarantine_lines(parsed), f"{root}/quarantine")
    finally:
        parsed.unpersist()
    return spark.read.parquet(f"{root}/reviews").select(*TYPED_REVIEW_COLUMNS)


def load_books(spark: SparkSession, meta_lines: DataFrame, root: str) -> DataFrame:
    """Parse JSON-Lines crawl records into ``<root>/books`` (all eighteen
    fields, list fields decoded from JSON text where needed) and quarantine
    invalid lines in ``<root>/quarantine``."""
    parsed = J.parse_book_lines(J.jsonl_files(meta_lines)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_parquet(J.typed_books(parsed, all_fields=True), f"{root}/books")
        write_parquet(J.quarantine_lines(parsed), f"{root}/quarantine")
    finally:
        parsed.unpersist()
    return spark.read.parquet(f"{root}/books").select("source_file", "line_no", "crawl_ts", *J.BOOK_OUTPUT)


def pretty_layout_records(meta_lines: DataFrame) -> DataFrame:
    """Objects of indented-layout crawl files, parsed: source_file,
    first_line, crawl_ts, text, ``b`` (parsed struct) and ``valid``."""
    objects = J.assemble_pretty_objects(J.pretty_files(meta_lines))
    return objects.withColumn("b", J.parse_book_text(F.col("text"))).withColumn("valid", F.col("b.valid"))


def load_books_pretty_layout(spark: SparkSession, meta_lines: DataFrame, root: str) -> DataFrame:
    """Read indented-layout crawl files into ``<root>/books``; objects that
    do not parse go to ``<root>/quarantine`` with their text."""
    parsed = pretty_layout_records(meta_lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_parquet(J.typed_books(parsed, all_fields=True, key="first_line"), f"{root}/books")
        write_parquet(parsed.where(~F.col("valid")).select("source_file", "first_line", "text"), f"{root}/quarantine")
    finally:
        parsed.unpersist()
    return spark.read.parquet(f"{root}/books").select("source_file", "first_line", "crawl_ts", *J.BOOK_OUTPUT)


def decode_list_columns(meta_lines: DataFrame) -> DataFrame:
    """Valid JSON-Lines records with their three link and path lists decoded,
    flagged when any arrived as a string holding array text."""
    parsed = J.parse_book_lines(J.jsonl_files(meta_lines)).where("valid")
    return parsed.select(
        "source_file",
        "line_no",
        F.col("b.asin").alias("asin"),
        F.col("b.category").alias("category"),
        F.col("b.also_buy").alias("also_buy"),
        F.col("b.also_view").alias("also_view"),
        F.col("b.text_encoded").alias("text_encoded"),
    )


def crawl_feed(meta_lines: DataFrame) -> DataFrame:
    """Valid crawl records of both layouts with an asin: the catalog columns
    plus crawl_ts, source_file and the record's line number."""
    jsonl = J.typed_books(J.parse_book_lines(J.jsonl_files(meta_lines)))
    pretty = J.typed_books(pretty_layout_records(meta_lines), key="first_line").withColumnRenamed(
        "first_line", "line_no"
    )
    return jsonl.unionByName(pretty).where(F.col("asin").isNotNull())


# Where a catalog row comes from; null for listings that no crawl has touched.
_ORIGIN = ["crawl_ts", "source_file", "line_no"]


def latest_records(feed: DataFrame) -> DataFrame:
    """Latest record per asin (by crawl_ts, then source_file, then line_no).

    ``max_by`` is an ordinary aggregate with map-side partial results, so an
    asin crawled very often is reduced inside each task before the shuffle.
    """
    record = F.struct(*CATALOG_COLUMNS, *_ORIGIN[1:])
    return feed.groupBy("asin").agg(F.max_by(record, F.struct(*_ORIGIN)).alias("rec")).select("rec.*")


_VERSIONS = T.StructType([T.StructField("version", T.LongType())])
_CATALOG = T.StructType(
    [f for name in CATALOG_COLUMNS for f in BOOK_FIELDS if f.name == name]
    + [T.StructField("crawl_ts", T.TimestampType()), T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType())]
)


def catalog_version(spark: SparkSession, table: str) -> int:
    """The last finished version of the catalog table, 0 if there is none."""
    try:
        finished = spark.read.schema(_VERSIONS).parquet(f"{table}/finished")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0
    return finished.agg(F.max("version")).first()[0] or 0


def _stored_catalog(spark: SparkSession, table: str, version: int) -> DataFrame:
    return spark.read.schema(_CATALOG).parquet(f"{table}/version={version}")


def read_catalog(spark: SparkSession, table: str) -> DataFrame:
    """The merged catalog as the last finished upsert left it."""
    return _stored_catalog(spark, table, catalog_version(spark, table)).select(*CATALOG_COLUMNS)


def catalog_changes(spark: SparkSession, table: str, after: int, upto: int) -> DataFrame:
    """The asins whose records were replaced or added by versions ``after`` + 1 to ``upto``."""
    schema = T.StructType([_CATALOG["asin"]])
    if upto <= after:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{table}/changes/version={v}" for v in range(after + 1, upto + 1)]).distinct()


def upsert_catalog(spark: SparkSession, books: DataFrame, meta_lines: DataFrame, table: str) -> DataFrame:
    """Merge the crawl feed into the catalog table at ``table``.

    A missing table starts from ``books``. Every asin with feed
    records ends with exactly its latest record; other listings stay as they
    are (repeats included). A record that arrives late does not replace a newer
    one. Each run that changes something writes a new version and then records
    it as finished, so a run that stops midway leaves the last version in force.
    Running again with the same feed leaves the table unchanged.
    """
    version = catalog_version(spark, table)
    if version:
        current = _stored_catalog(spark, table, version)
    else:
        current = books.select(*CATALOG_COLUMNS[:-1], *[F.lit(None).cast(_CATALOG[c].dataType).alias(c) for c in _ORIGIN])
    held = current.where(F.col("crawl_ts").isNotNull()).select("asin", F.struct(*_ORIGIN).alias("_held"))
    newer = (
        latest_records(crawl_feed(meta_lines))
        .join(held, "asin", "left")
        .where(F.col("_held").isNull() | (F.struct(*_ORIGIN) > F.col("_held")))
        .select(*_CATALOG.names)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        if version and newer.isEmpty():
            return read_catalog(spark, table)
        write_parquet(newer.select("asin"), f"{table}/changes/version={version + 1}")
        merged = current.join(newer.select("asin"), "asin", "left_anti").select(*_CATALOG.names).unionByName(newer)
        write_parquet(merged, f"{table}/version={version + 1}")
    finally:
        newer.unpersist()
    write_parquet(spark.createDataFrame([(version + 1,)], _VERSIONS), f"{table}/finished", mode="append")
    return read_catalog(spark, table)


REVIEWS_BY_YEAR_SCHEMA = T.StructType(
    [
        T.StructField("asin", T.StringType()),
        T.StructField("reviewer_id", T.StringType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("review_date", T.DateType()),
        T.StructField("format", T.StringType()),
        T.StructField("verified", T.BooleanType()),
        T.StructField("unix_review_time", T.LongType()),
        T.StructField("review_year", T.IntegerType()),
    ]
)


def write_reviews_by_year(spark: SparkSession, raw_reviews: DataFrame, table: str) -> DataFrame:
    """Write normalised reviews partitioned by review year (null years in
    their own partition), replacing any earlier table. Returns rows written
    per year, counted from the stored table."""
    normalized = normalize_reviews(raw_reviews).select(*REVIEW_COLUMNS)
    # A year's rows go to a few tasks, not every task's rows to every year.
    spread = normalized.repartition("review_year", F.pmod(F.xxhash64("asin", "reviewer_id"), F.lit(16)))
    write_parquet(spread, table, partition_by=["review_year"])
    return read_reviews_by_year(spark, table).groupBy("review_year").agg(F.count(F.lit(1)).alias("row_count"))


def read_reviews_by_year(spark: SparkSession, table: str) -> DataFrame:
    """The year-partitioned review table with its declared types."""
    return spark.read.schema(REVIEWS_BY_YEAR_SCHEMA).parquet(table).select(*REVIEW_COLUMNS)
