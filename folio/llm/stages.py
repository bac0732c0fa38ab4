"""The corpus operators as steps that keep or drop documents.

Each takes a session, the documents so far and the folder of the tables, and
returns the documents it keeps, with the same columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm import decontaminate, lines, near_copies, packing, toxicity
from folio.llm.words import broadcast_bounded, row_key


def _columns(docs: DataFrame) -> list:
    return [F.col(f"`{c}`") for c in docs.columns]


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are likelier toxic than not, by a model trained on their labels."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = toxicity.fit_on_sample(docs, labels)
    # Numbered names keep the columns apart from those of the scores, and each text goes to the tasks' Python once.
    names = {c: f"_{i}" for i, c in enumerate(docs.columns)}
    scored = toxicity.score_texts(docs.toDF(*names.values()), model, names["text"])
    return scored.where(F.col("score") < 0.5).select(*[F.col(name).alias(c) for c, name in names.items()])


def without_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines shared across sites from the texts; all documents stay."""
    return lines.remove_shared_lines(docs).select(*_columns(docs))


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Of rows that repeat an id one stays. Rows without an id all stay.
    """
    groups = near_copies.near_copy_groups(docs)
    copies = groups.where(F.col("doc_id") > F.col("component_id")).select("doc_id").distinct()
    return docs.join(broadcast_bounded(copies), "doc_id", "left_anti").select(*_columns(docs))


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a window of a benchmark item."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    hits = decontaminate.benchmark_hits(docs, items).where(F.col("n_hit") > 0).select("_k1", "_k2").distinct()
    return docs.select("*", *row_key("doc_id", "text")).join(broadcast_bounded(hits), ["_k1", "_k2"], "left_anti").select(*_columns(docs))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens; a row for each piece, with its ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(packing.token_pieces(docs.select("doc_id", "text"), tokenizer))
