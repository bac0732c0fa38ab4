"""Bounded-error jobs checked against exact answers computed by DuckDB."""

import math

import pytest

from folio import jobs
from tests.compare import duck_rows

SHELF = "replace(category[2], '&amp;', '&')"
PRICE = (
    "CASE WHEN regexp_full_match(replace(replace(price, '$', ''), ',', ''), '[0-9]+(\\.[0-9]{1,2})?') "
    "THEN TRY_CAST(replace(replace(price, '$', ''), ',', '') AS DECIMAL(12,2)) END"
)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_reviewers_within_five_percent(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    exact = dict(duck_rows(data_dir, f"""
        SELECT {SHELF} AS shelf, count(DISTINCT r.reviewerID)
        FROM book_reviews r JOIN book_meta b ON r.asin = b.asin
        WHERE {SHELF} IS NOT NULL GROUP BY 1"""))
    got = {r.shelf: r.reviewers_est for r in jobs.approx_distinct_reviewers_by_shelf(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for shelf, n in exact.items():
        assert abs(got[shelf] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_price_quartiles_within_rank_bound(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    rows = duck_rows(data_dir, f"""
        SELECT shelf, list_sort(list(p)) FROM (SELECT {SHELF} AS shelf, CAST({PRICE} AS DOUBLE) AS p FROM book_meta)
        WHERE shelf IS NOT NULL AND p IS NOT NULL GROUP BY shelf""")
    prices = dict(rows)
    got = {r.shelf: (r.p25, r.p50, r.p75) for r in jobs.approx_price_quantiles_by_shelf(spark, data_dir).collect()}
    assert set(got) == set(prices)
    for shelf, values in prices.items():
        n = len(values)
        for q, v in zip((0.25, 0.5, 0.75), got[shelf]):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, f"{v} is not a price of {shelf}"
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_hitters_bounds(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    counts = dict(duck_rows(data_dir, "SELECT asin, count(*) FROM book_reviews GROUP BY asin"))
    total = sum(counts.values())
    got = {r.asin: r.est_count for r in jobs.approx_top_reviewed_books(spark, data_dir).collect()}
    for asin, c in counts.items():
        if c >= 0.005 * total:
            assert asin in got
        if c < 0.004 * total:
            assert asin not in got
    for asin, est in got.items():
        assert abs(est - counts[asin]) <= 0.001 * total
    assert "0000000000" in got


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_stratified_sample_is_reproducible_and_sized(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    first = jobs.review_sample_by_rating(spark, data_dir, fraction=0.01, seed=11).collect()
    again = jobs.review_sample_by_rating(spark, data_dir, fraction=0.01, seed=11).collect()
    assert sorted(map(repr, first)) == sorted(map(repr, again))
    per = dict(duck_rows(data_dir, "SELECT overall, count(*) FROM book_reviews WHERE overall IN (1,2,3,4,5) GROUP BY overall"))
    for rating, n in per.items():
        k = sum(1 for r in first if r.overall == rating)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1
    assert all(r.overall in per for r in first)


def test_sample_does_not_depend_on_splits(spark, sf001):
    from folio.plans import approx
    from folio.sources.tables import reviews_in

    kept = []
    for size in ("128m", "16k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            kept.append(sorted(map(repr, approx.review_sample_by_rating(reviews_in(spark, sf001), 0.2).collect())))
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert kept[0] == kept[1] and kept[0]
