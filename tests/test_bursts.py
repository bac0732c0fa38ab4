"""Review bursts in the stream against a plain search over all lines."""

import collections
import datetime
import json

import pytest

from folio import jobs
from folio.sources.tables import review_lines_in

_EPOCH = datetime.datetime(1970, 1, 1)


def _expected(lines, loaded):
    """lines: all lines; loaded: the valid reviews by (source_file, line_no)."""
    arrived = {}
    for r in lines:
        key = r.source_file, r.line_no
        arrived[key] = min(arrived.get(key, r.arrival_ts), r.arrival_ts)
    now = max(r.arrival_ts for r in lines)
    days = collections.defaultdict(lambda: collections.defaultdict(list))
    for r in loaded:
        if r.asin is None or r.unix_review_time is None:
            continue
        day = r.unix_review_time // 86_400
        if arrived[r.source_file, r.line_no] < _EPOCH + datetime.timedelta(day + 3):
            days[r.asin][day].append(r.rating)
    found = set()
    for asin, by_day in days.items():
        run = []
        for day in [*sorted(by_day), 10**9]:
            if run and day > run[-1] + 3:
                ratings = [x for d in run for x in by_day[d]]
                if len(ratings) >= 5 and _EPOCH + datetime.timedelta(run[-1] + 6) <= now:
                    stars = [x for x in ratings if x is not None]
                    ends = [(_EPOCH + datetime.timedelta(d)).date() for d in (run[0], run[-1])]
                    found.add((asin, *ends, len(ratings), round(sum(stars) / len(stars), 9) if stars else None))
                run = []
            run.append(day)
    return found


def _found(df):
    rows = [(r.asin, r.first_day, r.last_day, r.review_count, None if r.avg_rating is None else round(r.avg_rating, 9)) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.fixture(scope="module")
def made(spark):
    """Review lines made up for the test: two books with bursts, late reviews, a file that comes twice."""
    lines = []
    for i in range(400):
        day = 17_600 + i // 40 * 12 + i % 40 // 10
        late = datetime.timedelta(days=[0.5, 1.2, 2.5, 3.5, 40][i % 5 if i % 3 else 0])
        review = {"asin": ["a", "b", None][i % 3 if i % 11 else 2], "overall": [5.0, 1.0, None][i % 3], "unixReviewTime": day * 86_400}
        lines.append((f"f{i // 20}", i, _EPOCH + datetime.timedelta(day) + late, "broken" if i % 50 == 7 else json.dumps(review)))
    lines += [(f, i, at + datetime.timedelta(hours=5), v) for f, i, at, v in lines if f in ("f2", "f9")]
    return spark.createDataFrame(lines, "source_file string, line_no long, arrival_ts timestamp, value string")


def test_job_over_the_delivered_files(spark, sf001, scratch):
    loaded = jobs.load_reviews(spark, sf001, output=scratch).collect()
    assert _found(jobs.stream_review_bursts(spark, sf001)) == _expected(review_lines_in(spark, sf001).collect(), loaded)
