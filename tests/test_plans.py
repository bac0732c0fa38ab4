"""Plan properties and laws of the core analyses."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from folio.operators.normalize import normalize_books, normalize_reviews
from folio.plans import formats, pricing, rankings, recommend, trends
from folio.sources.tables import books_in, reviews_in

CAT = "Literature & Fiction"

CORE = {
    "most_reviewed_books": lambda r, b: rankings.most_reviewed_books(r, b, 50),
    "most_reviewed_books_distinct": lambda r, b: rankings.most_reviewed_books(r, b, 50, distinct_reviewers=True),
    "best_books_in_categories": lambda r, b: rankings.best_books_in_categories(r, b, ["Children's Books"]),
    "best_books_in_categories_compat": lambda r, b: rankings.best_books_in_categories(r, b, ["Children's Books"], compat=True),
    "popular_categories": lambda r, b: rankings.popular_categories(r, b),
    "format_counts": lambda r, b: formats.format_counts(r, b, CAT),
    "format_share": lambda r, b: formats.format_share(r, b, CAT),
    "top_authors": lambda r, b: rankings.top_authors(r, b, CAT),
    "top_author_terms": lambda r, b: rankings.top_author_terms(r, b, CAT),
    "top_author_terms_compat": lambda r, b: rankings.top_author_terms(r, b, CAT, compat=True),
    "author_books_in_price_range": lambda r, b: pricing.author_books_in_price_range(b, "or", 10, 40),
    "author_books_in_price_range_compat": lambda r, b: pricing.author_books_in_price_range(b, "or", 10, 40, compat=True),
    "rating_by_year": lambda r, b: trends.rating_by_year(r, b, CAT),
    "price_by_year": lambda r, b: trends.price_by_year(r, b, CAT, 2010, 2018),
    "price_by_year_compat": lambda r, b: trends.price_by_year(r, b, CAT, 2010, 2018, compat=True),
    "recommend_also_bought": lambda r, b: recommend.recommend_also_bought(r, b, "(Book 1)"),
    "recommend_also_viewed": lambda r, b: recommend.recommend_also_viewed(r, b, "(Book 1)"),
}


@pytest.fixture(scope="module")
def frames(spark, sf001):
    return normalize_reviews(reviews_in(spark, sf001)), normalize_books(books_in(spark, sf001))


def _plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_building_plans_starts_no_job_and_needs_no_python(spark, frames):
    sc = spark.sparkContext
    sc.setJobGroup("folio-plan-building", "building plans only")
    try:
        plans = {name: build(*frames) for name, build in CORE.items()}
    finally:
        sc.setJobGroup("folio-tests", "tests")
    assert list(sc.statusTracker().getJobIdsForGroup("folio-plan-building")) == []
    for name, df in plans.items():
        text = _plan_text(df)
        assert "EvalPython" not in text and "PythonUDF" not in text, name


def test_same_results_with_and_without_ansi_mode(spark, frames):
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        results = {}
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            results[mode] = {name: sorted(map(repr, build(*frames).collect())) for name, build in CORE.items()}
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert results["true"] == results["false"]


def test_format_share_sums_to_format_counts(frames):
    share = formats.format_share(*frames, CAT).collect()
    counts = formats.format_counts(*frames, CAT).collect()
    assert sum(r.review_count for r in share) == sum(r.review_count for r in counts)
    assert abs(sum(r.pct for r in share) - 100.0) < 0.05 * len(share)


def test_adding_a_label_never_adds_a_title(frames):
    one = {r.title for r in rankings.best_books_in_categories(*frames, ["Children's Books"]).collect()}
    two = {r.title for r in rankings.best_books_in_categories(*frames, ["Children's Books", "Books"]).collect()}
    assert two <= one


def test_top_n_is_prefix_of_top_n_plus_one(frames):
    def order(n):
        rows = rankings.most_reviewed_books(*frames, n).collect()
        seen = []
        for r in rows:
            if r.asin not in seen:
                seen.append(r.asin)
        return seen

    for n in (1, 4, 17):
        assert order(n + 1)[:n] == order(n)


def test_aggregating_before_the_join_equals_after(frames):
    reviews, books = frames
    kept = books.where(F.arrays_overlap("category", F.array(F.lit("Children's Books")))).select("asin", "title")
    naive = (
        reviews.join(kept, "asin")
        .groupBy("title")
        .agg(F.count("reviewer_id").alias("review_count"), F.avg("rating").alias("avg_rating"))
    )
    got = {r.title: (r.review_count, r.avg_rating) for r in rankings.best_books_in_categories(reviews, books, ["Children's Books"]).collect()}
    want = {r.title: (r.review_count, r.avg_rating) for r in naive.collect()}
    assert got.keys() == want.keys()
    for k, (n, avg) in want.items():
        assert got[k][0] == n and (avg is None and got[k][1] is None or abs(got[k][1] - avg) < 1e-9)


def test_repartitioning_changes_nothing(frames):
    reviews, books = frames
    for name in ("best_books_in_categories", "top_authors", "price_by_year", "recommend_also_bought"):
        build = CORE[name]
        a = sorted(map(repr, build(reviews, books).collect()))
        b = sorted(map(repr, build(reviews.repartition(13, "reviewer_id"), books.repartition(5)).collect()))
        assert a == b, name


def test_scans_read_only_the_columns_they_use(frames):
    text = _plan_text(CORE["best_books_in_categories"](*frames))
    assert "ReadSchema: struct<asin:string,reviewerID:string,overall:double>" in text
    assert "ReadSchema: struct<asin:string,title:string,category:array<string>>" in text
    # the catalog filter runs below the join, on the scanned listings
    join_at = text.index("Join")
    assert text.index("arrays_overlap", join_at) > join_at


def test_escaping_ampersands_does_not_change_category_matches(spark, data_root):
    from folio.plans.catalog import books_in_category

    books = books_in(spark, f"{data_root}/odd")
    escaped = books.withColumn(
        "category", F.transform("category", lambda c: F.replace(F.replace(c, F.lit("&amp;"), F.lit("&")), F.lit("&"), F.lit("&amp;")))
    )
    for label in ("Literature & Fiction", "Children's Books", "Arts and Photography"):
        plain = sorted(map(repr, books_in_category(books, label).select("asin", "title").collect()))
        other = sorted(map(repr, books_in_category(escaped, label).select("asin", "title").collect()))
        assert plain == other, label
