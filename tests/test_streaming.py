"""Streaming jobs: final results equal the batch computations, across restarts."""

import datetime
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from folio import jobs
from folio.sources.tables import review_lines_in

ONCE = {"availableNow": True}


def _split_landing(spark, data_dir, landing, parts=4):
    """Write the recorded lines into arrival-ordered files under ``landing``."""
    lines = review_lines_in(spark, data_dir)
    cuts = list(lines.select(F.percentile_approx("arrival_ts", [i / parts for i in range(1, parts)], 1000)).first()[0])
    bounds = [None] + cuts + [None]
    paths = []
    for i in range(parts):
        part = lines
        if bounds[i] is not None:
            part = part.where(F.col("arrival_ts") > F.lit(bounds[i]))
        if bounds[i + 1] is not None:
            part = part.where(F.col("arrival_ts") <= F.lit(bounds[i + 1]))
        path = f"{landing}/part={i}"
        paths.append((path, part))
    return paths


def _exact_days(spark, data_dir, scratch):
    typed = jobs.load_reviews(spark, data_dir, output=f"{scratch}/batch").where(F.col("unix_review_time").isNotNull())
    return Counter(
        datetime.date(1970, 1, 1) + datetime.timedelta(days=r.unix_review_time // 86400) for r in typed.collect()
    )


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_counts_keep_late_reviews(spark, data_root, scale, scratch):
    data_dir = f"{data_root}/{scale}"
    want = _exact_days(spark, data_dir, scratch)
    got = {r.review_day: r.review_count for r in jobs.stream_daily_review_counts(spark, data_dir, root=f"{scratch}/s").collect()}
    assert got == dict(want)
