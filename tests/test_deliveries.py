"""Jobs over repeated deliveries: scores, price history and prices at reviews."""

import datetime
import json
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from folio import jobs
from folio.plans import catalog, price_history
from folio.schemas import BOOK_SCHEMA, META_LINE_SCHEMA
from folio.sources import loaders, scores
from folio.sources.tables import books_in, meta_lines_in, review_lines_in, reviews_in

TOO_LATE = 9_000_000_000_000_000_000  # epoch seconds beyond any timestamp


def _rows(df):
    return sorted(map(repr, df.collect()))


def _day(n):
    return datetime.datetime(2018, 1, n)


def _crawl(spark, *records):
    """Crawl lines made up for the test, from (day, asin, price)."""
    lines = [(f"meta/{d}-{i}.jsonl", 1, _day(d), json.dumps({"asin": a, "price": p})) for i, (d, a, p) in enumerate(records)]
    return spark.createDataFrame(lines, META_LINE_SCHEMA)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_any_order_of_deliveries_gives_the_scores_of_one(spark, data_root, folder, scratch):
    data_dir = f"{data_root}/{folder}"
    reviews, books = reviews_in(spark, data_dir), books_in(spark, data_dir)
    tables = review_lines_in(spark, data_dir), meta_lines_in(spark, data_dir)
    whole = _rows(scores.refresh_book_scores(spark, reviews, tables[0], books, tables[1], f"{scratch}/whole"))
    part = F.pmod(F.xxhash64("source_file"), F.lit(3))
    for wanted in (2, 0, 0, 1):  # one part comes twice
        some = [t.where(part == wanted) for t in tables]
        found = scores.refresh_book_scores(spark, reviews, some[0], books, some[1], f"{scratch}/parts")
    assert _rows(found) == whole


def test_scores_equal_a_plain_join(spark, sf0001, scratch):
    found = jobs.refresh_book_scores(spark, sf0001, root=f"{scratch}/scores").collect()
    stats = {}
    loaded = jobs.load_reviews(spark, sf0001, output=f"{scratch}/reviews")
    columns = ["asin", "rating", "review_date"]
    for r in jobs.normalize_reviews(spark, sf0001).select(columns).unionByName(loaded.select(columns)).collect():
        stats.setdefault(r.asin, []).append((r.rating, r.review_date))
    books = jobs.upsert_catalog(spark, sf0001, table=f"{scratch}/catalog").collect()
    assert sorted(r.asin for r in found) == sorted(b.asin for b in books)
    for r in found:
        seen = stats.get(r.asin, [])
        stars = [s for s, _ in seen if s is not None]
        assert r.review_rows == len(seen)
        assert r.last_review == max((d for _, d in seen if d), default=None)
        assert r.avg_rating == (pytest.approx(sum(stars) / len(stars)) if stars else None)


def test_a_late_record_does_not_replace_a_newer_one(spark, scratch):
    books = spark.createDataFrame([], BOOK_SCHEMA)
    loaders.upsert_catalog(spark, books, _crawl(spark, (9, "a", "$9.00"), (1, "b", "$1.00")), scratch)
    found = loaders.upsert_catalog(spark, books, _crawl(spark, (2, "a", "$2.00"), (3, "b", "$3.00")), scratch)
    assert {(r.asin, r.price) for r in found.collect()} == {("a", "$9.00"), ("b", "$3.00")}
    assert [r.asin for r in loaders.catalog_changes(spark, scratch, 1, 2).collect()] == ["b"]


def test_a_price_that_returns_opens_a_new_period(spark):
    feed = _crawl(spark, (1, "a", "$5.00"), (2, "a", "$5.00"), (3, "a", ""), (4, "a", None), (5, "a", "$5.00"), (5, "a", "$6.00"), (7, "a", "$5.00"))
    found = price_history.catalog_price_history(loaders.crawl_feed(feed)).orderBy("valid_from").collect()
    assert [(r.price, r.valid_from, r.valid_to, r.crawls) for r in found] == [
        (Decimal("5.00"), _day(1), _day(3), 2), (None, _day(3), _day(5), 2), (Decimal("6.00"), _day(5), _day(7), 1), (Decimal("5.00"), _day(7), None, 1),
    ]


def test_price_history_has_no_gaps(spark, sf001):
    periods = {}
    for r in jobs.catalog_price_history(spark, sf001).collect():
        periods.setdefault(r.asin, []).append(r)
    feed = loaders.crawl_feed(meta_lines_in(spark, sf001)).select("asin", "crawl_ts").distinct().collect()
    assert sum(r.crawls for rows in periods.values() for r in rows) == len(feed)
    for rows in periods.values():
        rows.sort(key=lambda r: r.valid_from)
        assert rows[-1].valid_to is None
        assert all(a.valid_to == b.valid_from and a.price != b.price for a, b in zip(rows, rows[1:]))


def test_prices_at_reviews_equal_a_nested_loop(spark):
    rng = random.Random(5)
    start = int(datetime.datetime(2018, 1, 1, tzinfo=datetime.timezone.utc).timestamp())
    crawls = [(rng.randrange(1, 28), rng.choice("abc"), rng.choice(["$1.00", "$2.00", ""])) for _ in range(40)]
    periods = price_history.catalog_price_history(loaders.crawl_feed(_crawl(spark, *crawls)))
    times = [start + rng.randrange(-3, 30) * 43_200 for _ in range(300)] + [None, TOO_LATE, -TOO_LATE]
    rows = [(rng.choice(["a", "b", "c", "d", None]), "r", 4.0, t) for t in times]
    reviews = spark.createDataFrame(rows, "asin string, reviewer_id string, rating double, unix_review_time long")
    held = [(p, int(p.valid_from.replace(tzinfo=datetime.timezone.utc).timestamp())) for p in periods.collect()]

    def in_force(asin, t):
        begun = [(s, p) for p, s in held if p.asin == asin and t is not None and s <= t]
        return (lambda p: (p.price, p.valid_from))(max(begun, key=lambda x: x[0])[1]) if begun else (None, None)

    found = price_history.price_at_review(reviews, periods).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(repr((*r, *in_force(r[0], r[3]))) for r in rows)


def test_paths_that_read_alike_are_one(spark):
    made = [tuple({"asin": "a", "category": c}.get(f.name) for f in BOOK_SCHEMA) for c in (["a, b"], ["a", "b"])]
    assert [tuple(r) for r in catalog.category_paths(spark.createDataFrame(made, BOOK_SCHEMA)).collect()] == [("[a, b]", 1, 2)]
