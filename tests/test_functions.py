"""Column functions on edge cases."""

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from folio.functions import columns as C


def _one(spark, value, ddl, fn):
    return spark.createDataFrame([(value,)], f"v {ddl}").select(fn(F.col("v")).alias("o")).first()[0]


def test_prices(spark):
    cases = {
        "$1,299.00": Decimal("1299.00"), "$7.5": Decimal("7.50"), "": None, None: None,
        "$4.99 - $12.99": None, " $5.00": None, "$12.999": None, "<span>$3</span>": None, "$0.99": Decimal("0.99"),
    }
    for text, want in cases.items():
        assert _one(spark, text, "string", C.parse_price) == want, text
    assert _one(spark, "$1,299.00", "string", C.parse_price_dollar_only) is None
    assert _one(spark, "$40.99", "string", C.parse_price_dollar_only) == 40.99


def test_review_dates(spark):
    cases = {
        "05 2, 2015": datetime.date(2015, 5, 2), "5 2, 2015": datetime.date(2015, 5, 2),
        "12 31, 2016": datetime.date(2016, 12, 31), "2015-05-12": None, "02 30, 2015": None,
        "05 2, 15": None, None: None, " 05 2, 2015": None,
    }
    for text, want in cases.items():
        assert _one(spark, text, "string", C.review_date) == want, text


def test_formats(spark):
    cases = [({"Format:": " Paperback"}, "Paperback"), ({"Format:": "Kindle Edition "}, "Kindle Edition"),
             ({"Format:": " null"}, None), ({"Format:": "  "}, None), ({"Edition:": " First"}, None), (None, None),
             ({"Format:": " Audio CD", "Size:": " 3 Pages"}, "Audio CD")]
    for style, want in cases:
        assert _one(spark, style, "map<string,string>", C.review_format) == want, style


def test_authors_and_terms(spark):
    assert _one(spark, "Visit Amazon's Ana Ruiz Page", "string", C.clean_author) == "Ana Ruiz"
    assert _one(spark, "Tom Page", "string", C.clean_author) == "Tom Page"
    assert _one(spark, "Visit Amazon's Ana Ruiz Page ", "string", C.clean_author) == "Visit Amazon's Ana Ruiz Page "
    assert _one(spark, "Ana  Ruiz", "string", C.author_term) == "AnaRuiz"


def test_paths_and_spellings(spark):
    assert _one(spark, ["Books", "Arts &amp; Photography"], "array<string>", lambda c: C.path_label(C.decode_path(c))) == (
        "[Books, Arts & Photography]"
    )
    assert _one(spark, ["Books"], "array<string>", C.shelf) is None
    assert C.category_spellings("Arts and Photography") == [
        "Arts and Photography", "Arts & Photography", "Arts &amp; Photography"
    ]
    assert C.category_spellings("Arts and Photography", entities=False, and_alias=False) == ["Arts and Photography"]


def test_decode_array_columns(spark):
    df = spark.createDataFrame([('["a", "b"]', "[]", None), ("not json", '["x"]', "[1]")], "c string, d string, e string")
    got = [tuple(r) for r in C.decode_array_columns(df, "c", "d", "e").collect()]
    assert got == [(["a", "b"], [], None), (None, ["x"], ["1"])]


def test_rating_stats_and_top_k(spark):
    from folio.operators.stats import rating_stats
    from folio.operators.topk import top_k

    df = spark.createDataFrame(
        [("a", "u1", 5.0), ("a", None, 3.0), ("a", "u2", None), ("b", "u1", None)],
        "asin string, reviewer_id string, rating double",
    )
    got = {r.asin: (r.rows, r.reviewers, r.rating_sum, r.rated, r.avg_rating) for r in rating_stats(df, "asin").collect()}
    assert got == {"a": (3, 2, 8.0, 2, 4.0), "b": (1, 1, None, 0, None)}
    assert [r.asin for r in top_k(df.select("asin").distinct(), [F.desc("asin")], 1).collect()] == ["b"]
    assert _one(spark, "05 2, 2015", "string", C.review_year) == 2015
    assert _one(spark, 22.2934, "double", C.truncate_price) == 22.2


def test_a_line_break_at_the_end_counts(spark):
    from pyspark.sql import functions as F

    from folio.functions import columns as C

    row = spark.createDataFrame([("$12.99\n", "Visit Amazon's Ana Lorvel Page\n")], "p string, a string")
    found = row.select(C.parse_price("p").alias("p"), C.clean_author("a").alias("a"), F.col("a").alias("raw")).first()
    assert found.p is None and found.a == found.raw
