"""Incremental, restartable loading of delivered review files.

State lives in tables below one root folder:

- ``staged/run=N``    the raw lines run N takes on,
- ``ready/run=N``     written once run N's lines are all staged,
- ``reviews/run=N``   typed reviews of run N,
- ``quarantine/run=N`` invalid lines of run N,
- ``ledger/run=N``    the source files run N loaded lines from,
- ``commits``         one row per finished run.

A run stages the lines whose (source_file, line_no) no finished run has
loaded. Keys alone decide, never arrival times, so a file that turns up late
with an old time is loaded, and a file delivered again is skipped. If a run
stops while staging, its lines are staged afresh; if it stops later, the next
start redoes it from its staged lines, overwriting its partial output. No
line is lost or loaded twice. Readers only see finished runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from folio.schemas import REVIEW_LINE_SCHEMA, TYPED_REVIEW_COLUMNS
from folio.sources import json_lines as J
from folio.sources.sinks import write_parquet

_COMMITS_SCHEMA = T.StructType([
    T.StructField("run", T.LongType()),
    T.StructField("lines", T.LongType()),
])


def _read_or_none(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        df = reader.parquet(path)
        df.schema
        return df
    except AnalysisException:
        return None


def committed_runs(spark: SparkSession, root: str) -> list[int]:
    """Ids of finished runs (a handful of rows, one per run)."""
    commits = _read_or_none(spark, f"{root}/commits", _COMMITS_SCHEMA)
    if commits is None:
        return []
    return sorted(r.run for r in commits.select("run").distinct().collect())


def _staged_runs(spark: SparkSession, root: str) -> list[int]:
    """Runs whose lines are all staged."""
    ready = _read_or_none(spark, f"{root}/ready")
    if ready is None:
        return []
    return sorted(r.run for r in ready.select("run").distinct().collect())


def _committed(spark: SparkSession, root: str, name: str, runs: list[int]) -> DataFrame | None:
    df = _read_or_none(spark, f"{root}/{name}")
    if df is None or not runs:
        return None
    return df.where(F.col("run").isin(runs))


def loaded_reviews(spark: SparkSession, root: str) -> DataFrame:
    """The typed review table: rows of committed runs only."""
    runs = committed_runs(spark, root)
    df = _committed(spark, root, "reviews", runs)
    if df is None:
        return J.typed_reviews(J.parse_review_lines(spark.createDataFrame([], REVIEW_LINE_SCHEMA)))
    return df


def _stage(spark: SparkSession, lines: DataFrame, root: str, run: int, committed: list[int], upto) -> None:
    window = lines.select(*REVIEW_LINE_SCHEMA.fieldNames())
    if upto is not None:
        window = window.where(F.col("arrival_ts") <= F.lit(upto))
    fresh = J.distinct_lines(window)
    keys = []
    for name in ("reviews", "quarantine"):
        done = _committed(spark, root, name, committed)
        if done is not None:
            keys.append(done.select("source_file", "line_no"))
    if keys:
        seen = keys[0] if len(keys) == 1 else keys[0].unionByName(keys[1])
        fresh = fresh.join(seen, ["source_file", "line_no"], "left_anti")
    write_parquet(fresh, f"{root}/staged/run={run}")
    write_parquet(spark.range(1), f"{root}/ready/run={run}")


def _process(spark: SparkSession, root: str, run: int) -> None:
    staged = spark.read.schema(REVIEW_LINE_SCHEMA).parquet(f"{root}/staged/run={run}")
    parsed = J.parse_review_lines(staged)
    write_parquet(J.typed_reviews(parsed, keep_text=True), f"{root}/reviews/run={run}")
    write_parquet(J.quarantine_lines(parsed), f"{root}/quarantine/run={run}")
    write_parquet(staged.select("source_file").distinct(), f"{root}/ledger/run={run}")
    n = spark.read.parquet(f"{root}/staged/run={run}").count()
    spark.createDataFrame([(run, n)], _COMMITS_SCHEMA).write.mode("append").parquet(f"{root}/commits")


def load_new_review_files(
    spark: SparkSession,
    lines: DataFrame,
    root: str,
    arrived_by=None,
    stop_after_staging: bool = False,
) -> DataFrame:
    """One run of the incremental loader over ``lines`` (the delivered
    review lines), taking those with arrival_ts at or before ``arrived_by``
    (all when None). Returns the typed review table after the run.

    ``stop_after_staging`` ends the run right after its lines are staged,
    the way an interrupted run would; the next call finishes it first.
    """
    committed = committed_runs(spark, root)
    staged = _staged_runs(spark, root)
    pending = [r for r in staged if r not in committed]
    for run in pending:
        _process(spark, root, run)
        committed.append(run)
    run = max(staged + committed + [0]) + 1
    _stage(spark, lines, root, run, sorted(committed), arrived_by)
    if stop_after_staging:
        return loaded_reviews(spark, root).select(*TYPED_REVIEW_COLUMNS)
    _process(spark, root, run)
    return loaded_reviews(spark, root).select(*TYPED_REVIEW_COLUMNS)


def loaded_files(spark: SparkSession, root: str) -> DataFrame:
    """Source files loaded by committed runs, with the first run of each."""
    runs = committed_runs(spark, root)
    ledger = _committed(spark, root, "ledger", runs)
    if ledger is None:
        return spark.createDataFrame([], "source_file string, first_run long")
    return ledger.groupBy("source_file").agg(F.min("run").cast("long").alias("first_run"))
