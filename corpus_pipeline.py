"""Clean and pack a text corpus for training, stage by stage.

``run`` applies the stages of ``STAGES`` to the ``documents`` table. Each
stage reads what its predecessor wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from folio.llm import stages
from folio.session import run_dir

STAGES = [
    ("toxicity", stages.without_toxic),
    ("line dedup", stages.without_shared_lines),
    ("near copies", stages.without_near_copies),
    ("decontamination", stages.without_benchmark_passages),
    ("packing", stages.packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences of the cleaned corpus, a row for each piece of a document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    out = run_dir(spark, "corpus")
    for name, stage in STAGES:
        path = f"{out}/{name.replace(' ', '_')}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
