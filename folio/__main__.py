"""Run one job from the command line and write its result.

    python -m folio JOB --data DIR --out FOLDER [--param NAME=VALUE ...]

DIR holds the tables as ``<name>.parquet``; the result is written to FOLDER
as Parquet (or CSV for report jobs, which write their own CSV folder).
Parameter values are read as Python literals when possible, e.g.
``--param categories='["Books", "Medical Books"]'`` or ``--param n=4``.
"""

from __future__ import annotations

import argparse
import ast
import sys

from pyspark.sql import SparkSession

from folio import jobs

# Jobs whose own output is a CSV report folder.
REPORT_JOBS = {
    "most_reviewed_books", "best_books_in_categories", "popular_categories", "format_counts",
    "author_books_in_price_range", "price_by_year", "recommend_also_bought", "recommend_also_viewed",
}


def _value(text: str):
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return text


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m folio", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("--data", required=True)
    parser.add_argument("--out", required=True)
    parser.add_argument("--param", action="append", default=[])
    args = parser.parse_args(argv)
    fn = getattr(jobs, args.job, None)
    if fn is None or args.job.startswith("_") or not callable(fn):
        parser.error(f"unknown job {args.job}")
    params = dict(p.split("=", 1) for p in args.param)
    params = {k: _value(v) for k, v in params.items()}
    spark = SparkSession.builder.appName(f"folio-{args.job}").getOrCreate()
    if args.job in REPORT_JOBS:
        fn(spark, args.data, output=args.out, **params)
    else:
        fn(spark, args.data, **params).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
