"""Writers for results and tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# CSV settings shared by the writer and the reader, so text keeps its
# surrounding spaces, quotes and line breaks across a round trip.
_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite ``path`` with the result as a CSV folder with a header.

    Sorted rows go to part files in order. ``single_file`` writes one file,
    by one task; keep it for small results.
    """
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            raise ValueError(f"column {field.name} cannot be written as CSV")
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by write_csv back with its declared schema."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def write_csv_result(spark: SparkSession, df: DataFrame, path: str, rows_path: str) -> DataFrame:
    """Compute a result once, write it as one CSV folder and return it.

    The result is first written as a Parquet table at ``rows_path`` (which
    cuts its lineage); the CSV is written from that table, and the returned
    DataFrame reads it too, so the plan runs once. The returned rows keep
    their exact values and types, which CSV text cannot always carry (an
    empty string reads back as null).
    """
    df.write.mode("overwrite").parquet(rows_path)
    stored = spark.read.parquet(rows_path)
    write_csv(stored, path)
    return stored


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by=None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
