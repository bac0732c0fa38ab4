"""Where jobs keep the tables they write and the checkpoints they cut.

A job never invents a machine-local folder: everything it writes on its own
goes below the shared folder that the cluster names in
``spark.checkpoint.dir`` (or, for written tables when that is unset, the
session's table warehouse ``spark.sql.warehouse.dir``) unless the caller
passes an explicit location. ``checkpoint()`` itself always uses
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it."""
    found = None
    try:
        found = spark.sparkContext.getCheckpointDir()
    except Exception:
        found = None
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return found.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Where jobs write tables of their own: the shared checkpoint folder,
    else the session's table warehouse."""
    try:
        return shared_dir(spark)
    except RuntimeError:
        return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, below the shared folder."""
    return f"{output_root(spark)}/folio/{job}/{uuid.uuid4().hex}"


def written(table: DataFrame, job: str) -> DataFrame:
    """The table, written below the shared folder and read back.

    Cuts the lineage as ``checkpoint()`` does. The reader also knows the
    table's true size, so later joins of a small table need no shuffle, and it
    packs small files into few tasks.
    """
    path = run_dir(table.sparkSession, job)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
