"""Lines that only look like records are quarantined."""

import datetime

import pytest

from folio.sources import incremental

# Lines made up for the test, each broken in one way.
BAD_REVIEWS = [
    '{"asin":123}',
    '{"summary":{"a":"b"}}',
    '{"style":{"Format:":1}}',
    '{"overall":NaN}',
    '{"overall":"NaN"}',
    '{"overall":"4.0"}',
    '{"asin":"a"} and more',
    '{"asin":"a"}{"asin":"b"}',
    '{"asin":"a"},{"asin":"b"}',
    '{"asin":"a"}}',
    '{"asin":"a"}]',
    "{'asin':'a'}",
    '{"unixReviewTime":1.5}',
    '["a"]',
    "",
]
GOOD_REVIEWS = [
    '{"asin":"a","overall":5,"style":{"Format:":" Paperback"},"verified":true,"unixReviewTime":1,"vote":"3"}',
    ' {"asin":null,"overall":4.5} ',
    "{}",
]
BAD_BOOKS = ['{"title":5}', '{"category":[1,2]}', '{"category":"[1,2]"}', '{"title":"a"} x']
GOOD_BOOKS = ['{"title":"a","category":["Books"],"also_buy":[]}', '{"category":"[\\"Books\\"]"}']


def _lines(spark, values, time):
    rows = [("f", i, datetime.datetime(2018, 1, 1), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"source_file string, line_no long, {time} timestamp, value string")


@pytest.mark.parametrize("late", ["2018-01-01", "2017-01-01"])
def test_a_late_file_with_an_old_time_is_loaded(spark, scratch, late):
    line = "source_file string, line_no long, arrival_ts timestamp, value string"
    first = [("a", 1, datetime.datetime(2018, 1, 1), '{"asin":"a"}')]
    second = [*first, ("b", 1, datetime.datetime.fromisoformat(late), '{"asin":"b"}')]
    root = f"{scratch}/late-{late}"
    assert incremental.load_new_review_files(spark, spark.createDataFrame(first, line), root).count() == 1
    assert incremental.load_new_review_files(spark, spark.createDataFrame(second, line), root).count() == 2


def test_a_half_staged_run_is_staged_again(spark, scratch):
    line = "source_file string, line_no long, arrival_ts timestamp, value string"
    rows = [("a", i, datetime.datetime(2018, 1, 1), '{"asin":"a"}') for i in range(3)]
    root = f"{scratch}/half"
    # What a run leaves that stopped while its lines were being staged.
    spark.createDataFrame(rows[:1], line).write.parquet(f"{root}/staged/run=1")
    assert incremental.load_new_review_files(spark, spark.createDataFrame(rows, line), root).count() == 3
