"""Remove lines that many sites share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.words import broadcast_bounded, row_key


def remove_shared_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    site_col: str = "source",
    min_sites: int = 3,
    long_words: int = 50,
    long_min_docs: int = 2,
) -> DataFrame:
    """Documents without the lines that spread over many sites.

    Returns every input row with its columns in order, the text cleaned, plus
    ``n_lines`` and ``n_removed`` (replaced if the input has them). A line,
    compared without white space around it, is boilerplate when at least
    ``min_sites`` distinct sites hold it. A line of more than ``long_words``
    words does not repeat by chance: it is measured in documents instead of
    sites, from ``long_min_docs``. One occurrence stays, the first by document
    id and position, so no content leaves the corpus; the others are removed
    everywhere. Blank lines are never removed. A null text stays null, with no
    lines; a null site counts as one site. Rows with the same id and text
    count as one document and are treated alike.

    Each line hash has a HyperLogLog sketch of the sites, merged by
    aggregation. Sketches settle the lines that are clearly below or above the
    threshold; those near it get an exact distinct count.
    """
    kept = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    line = F.trim(F.col("_line"))
    long = F.size(F.split(line, r"\s+")) > long_words
    lines = (
        docs.select(F.col(id_col).alias("_id"), *row_key(id_col, text_col), F.col(site_col).alias("_site"), F.col(text_col).alias("_text"))
        .select("*", F.posexplode(F.split("_text", "\n")).alias("_at", "_line"))
        .where(line != "")
        .select(
            F.xxhash64(line).alias("_h1"),
            F.hash(line).alias("_h2"),
            long.alias("_long"),
            F.when(long, F.xxhash64("_k1", "_k2")).otherwise(F.xxhash64("_site")).alias("_unit"),
            F.struct("_id", "_k1", "_k2", "_at").alias("_place"),
        )
    )
    due = F.when(F.col("_long"), F.lit(long_min_docs)).otherwise(F.lit(min_sites))
    line_key = ["_h1", "_h2", "_long"]
    spread = (
        lines.groupBy(*line_key)
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("_unit", F.lit(10))).alias("_sites"), F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n"))
        .where((F.col("_n") > 1) & (F.col("_sites") >= F.floor(due * 0.8)))
        .checkpoint()
    )
    near = broadcast_bounded(spread.where(F.col("_sites") <= F.ceil(due * 1.2)).select(*line_key))
    exact = lines.join(near, line_key, "left_semi").select(*line_key, "_unit").distinct().groupBy(*line_key).agg(F.count(F.lit(1)).alias("_exact"))
    shared = (
        spread.join(exact, line_key, "left")
        .where(F.coalesce("_exact", "_sites") >= due)
        .select(*line_key, "_first")
    )
    drops = (
        lines.join(broadcast_bounded(shared), line_key)
        .where(~F.col("_place").eqNullSafe(F.col("_first")))
        .groupBy("_place._k1", "_place._k2")
        .agg(F.collect_set("_place._at").alias("_drop"))
    )
    parts = F.split(F.col(text_col), "\n")
    cleaned = F.when(F.col("_drop").isNull(), F.col(text_col)).otherwise(
        F.array_join(F.filter(parts, lambda x, i: ~F.array_contains("_drop", i)), "\n")
    )
    return (
        docs.select(*[F.col(f"`{c}`") for c in kept], *row_key(id_col, text_col))
        .join(broadcast_bounded(drops, 200_000), ["_k1", "_k2"], "left")
        .select(
            *[cleaned.alias(c) if c == text_col else F.col(f"`{c}`") for c in kept],
            F.coalesce(F.size(parts), F.lit(0)).alias("n_lines"),
            F.coalesce(F.size("_drop"), F.lit(0)).alias("n_removed"),
        )
    )


def documents_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with lines shared across sites removed."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source")
    return remove_shared_lines(docs)
