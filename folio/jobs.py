"""Runnable jobs: read the tables below a data directory, run one analysis.

Every job takes ``(spark, data_dir)`` plus keyword parameters with the
defaults below and returns a DataFrame. Jobs whose purpose is a report
write it as one CSV folder with a header (overwriting), keep its rows as a
Parquet table, and return those rows; pass ``output`` to choose the CSV
folder, else a fresh folder below the cluster's shared folder is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.operators import normalize as norm
from folio.plans import approx, catalog, collaborative, fairness, formats, graph, identities, price_history, pricing, rankings, readers, recommend, similarity, trends, wording
from folio.plans import categories as hierarchy
from folio.plans import reviews as review_plans
from folio.session import run_dir, written
from folio.sources.sinks import write_csv_result, write_parquet
from folio.sources import incremental, loaders, scores
from folio.sources.tables import (
    REVIEW_LINES,
    books_in,
    meta_lines_in,
    read_reviews,
    review_lines_in,
    reviews_in,
    table_path,
)
from folio.streaming import bursts
from folio.streaming import reviews as streaming

# Default parameters of the jobs.
# Labels of the best-titles report; "Children's Books" is its usual shelf.
DEFAULT_LABELS = ("Children's Books",)
DEFAULT_CATEGORY = "Literature & Fiction"
DEFAULT_TOP_N = 50
DEFAULT_AUTHOR_TEXT = "or"
DEFAULT_LOW_PRICE = 10
DEFAULT_HIGH_PRICE = 40
DEFAULT_FIRST_YEAR = 2010
DEFAULT_LAST_YEAR = 2018
DEFAULT_TITLE_TEXT = "(Book 1)"
# The most reviewed book, a well-linked starting point for graph walks.
DEFAULT_SEED_ASIN = "0000000000"


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return norm.normalize_reviews(reviews_in(spark, data_dir))


def _books(spark: SparkSession, data_dir: str) -> DataFrame:
    return norm.normalize_books(books_in(spark, data_dir))


def _report(spark: SparkSession, name: str, df: DataFrame, output: str | None) -> DataFrame:
    run = run_dir(spark, name)
    return write_csv_result(spark, df, output or f"{run}/csv", f"{run}/rows")


def most_reviewed_books(spark, data_dir, n=DEFAULT_TOP_N, output=None):
    """The n most reviewed books with their titles, as a CSV report."""
    df = rankings.most_reviewed_books(_reviews(spark, data_dir), _books(spark, data_dir), n)
    return _report(spark, "most_reviewed_books", df, output)


def most_reviewed_books_distinct_reviewers(spark, data_dir, n=DEFAULT_TOP_N):
    """The n books with the most distinct reviewers."""
    return rankings.most_reviewed_books(
        _reviews(spark, data_dir), _books(spark, data_dir), n, distinct_reviewers=True
    )


def best_books_in_categories(spark, data_dir, categories=DEFAULT_LABELS, output=None):
    """Best titles carrying all labels, as a CSV report."""
    df = rankings.best_books_in_categories(_reviews(spark, data_dir), _books(spark, data_dir), categories)
    return _report(spark, "best_books_in_categories", df, output)


def best_books_in_categories_compat(spark, data_dir, categories=DEFAULT_LABELS):
    """Best titles with literal label matching only."""
    return rankings.best_books_in_categories(
        _reviews(spark, data_dir), _books(spark, data_dir), categories, compat=True
    )


def popular_categories(spark, data_dir, output=None):
    """Reviews per whole category path, as a CSV report."""
    df = rankings.popular_categories(_reviews(spark, data_dir), _books(spark, data_dir))
    return _report(spark, "popular_categories", df, output)


def format_counts(spark, data_dir, category=DEFAULT_CATEGORY, output=None):
    """Reviews per reading format of a category, as a CSV report."""
    df = formats.format_counts(_reviews(spark, data_dir), _books(spark, data_dir), category)
    return _report(spark, "format_counts", df, output)


def format_share(spark, data_dir, category=DEFAULT_CATEGORY, k=5):
    """Largest formats of a category plus an 'All other formats' row."""
    return formats.format_share(_reviews(spark, data_dir), _books(spark, data_dir), category, k)


def top_authors(spark, data_dir, category=DEFAULT_CATEGORY):
    """Authors of a category by rounded mean rating, then reviews."""
    return rankings.top_authors(_reviews(spark, data_dir), _books(spark, data_dir), category)


def top_authors_merged_aliases(spark, data_dir, category=DEFAULT_CATEGORY):
    """As top_authors, with wrapped and plain spellings of a name merged."""
    return rankings.top_authors(
        _reviews(spark, data_dir), _books(spark, data_dir), category, merge_aliases=True
    )


def top_author_terms(spark, data_dir, category=DEFAULT_CATEGORY, k=20):
    """Word-cloud terms of a category's leading authors."""
    return rankings.top_author_terms(_reviews(spark, data_dir), _books(spark, data_dir), category, k)


def top_author_terms_compat(spark, data_dir, category=DEFAULT_CATEGORY):
    """Word-cloud terms built the lenient way (19 of more than 20, ' Page' cut)."""
    return rankings.top_author_terms(
        _reviews(spark, data_dir), _books(spark, data_dir), category, compat=True
    )


def author_books_in_price_range(
    spark, data_dir, author=DEFAULT_AUTHOR_TEXT, low=DEFAULT_LOW_PRICE, high=DEFAULT_HIGH_PRICE, output=None
):
    """Mean price per author text and title within a price range, as a CSV report."""
    df = pricing.author_books_in_price_range(_books(spark, data_dir), author, low, high)
    return _report(spark, "author_books_in_price_range", df, output)


def author_books_in_price_range_compat(
    spark, data_dir, author=DEFAULT_AUTHOR_TEXT, low=DEFAULT_LOW_PRICE, high=DEFAULT_HIGH_PRICE
):
    """Price-range listing with dollar-only stripping and whole-dollar bounds."""
    return pricing.author_books_in_price_range(_books(spark, data_dir), author, low, high, compat=True)


def rating_by_year(spark, data_dir, category=DEFAULT_CATEGORY):
    """Mean rating per review year of a category."""
    return trends.rating_by_year(_reviews(spark, data_dir), _books(spark, data_dir), category)


def price_by_year(
    spark, data_dir, category=DEFAULT_CATEGORY, first_year=DEFAULT_FIRST_YEAR, last_year=DEFAULT_LAST_YEAR, output=None
):
    """Review-weighted mean catalog price per year, as a CSV report."""
    df = trends.price_by_year(
        _reviews(spark, data_dir), _books(spark, data_dir), category, first_year, last_year
    )
    return _report(spark, "price_by_year", df, output)


def price_by_year_compat(
    spark, data_dir, category=DEFAULT_CATEGORY, first_year=DEFAULT_FIRST_YEAR, last_year=DEFAULT_LAST_YEAR
):
    """Yearly price with dollar-only stripping and four-character means."""
    return trends.price_by_year(
        _reviews(spark, data_dir), _books(spark, data_dir), category, first_year, last_year, compat=True
    )


def recommend_also_bought(spark, data_dir, title_text=DEFAULT_TITLE_TEXT, output=None):
    """Books whose also-bought list names the seed, as a CSV report."""
    df = recommend.recommend_also_bought(_reviews(spark, data_dir), _books(spark, data_dir), title_text)
    return _report(spark, "recommend_also_bought", df, output)


def recommend_also_viewed(spark, data_dir, title_text=DEFAULT_TITLE_TEXT, output=None):
    """Books whose also-viewed list names the seed, as a CSV report."""
    df = recommend.recommend_also_viewed(_reviews(spark, data_dir), _books(spark, data_dir), title_text)
    return _report(spark, "recommend_also_viewed", df, output)


def recommend_forward_also_bought(spark, data_dir, title_text=DEFAULT_TITLE_TEXT):
    """The seed's own also-bought list with review statistics."""
    return recommend.recommend_forward_also_bought(
        _reviews(spark, data_dir), _books(spark, data_dir), title_text
    )


def find_seed_book(spark, data_dir, title_text=DEFAULT_TITLE_TEXT):
    """Resolve title text to one seed asin."""
    return recommend.find_seed_book(books_in(spark, data_dir), title_text)


def all_book_recommendations(spark, data_dir, k=5):
    """For every catalog book, the k best-rated books that list it as also bought."""
    return recommend.all_book_recommendations(_reviews(spark, data_dir), books_in(spark, data_dir), k)


# Catalog views ---------------------------------------------------------------

def books_in_category(spark, data_dir, label=DEFAULT_CATEGORY):
    """Listings carrying a category label in any spelling."""
    return catalog.books_in_category(books_in(spark, data_dir), label)


def book_prices(spark, data_dir):
    """Numeric price of every listing."""
    return catalog.book_prices(books_in(spark, data_dir))


def category_paths(spark, data_dir):
    """Distinct decoded category paths with depth and listing count."""
    return catalog.category_paths(books_in(spark, data_dir))


def author_names(spark, data_dir):
    """Clean author name of every distinct brand text."""
    return catalog.author_names(books_in(spark, data_dir))


def title_editions(spark, data_dir):
    """Title keys shared by several asins."""
    return catalog.title_editions(books_in(spark, data_dir))


def duplicate_catalog_listings(spark, data_dir):
    """Asins listed more than once and whether their copies disagree."""
    return catalog.duplicate_catalog_listings(books_in(spark, data_dir))


def dangling_links(spark, data_dir):
    """Links to books missing from the catalog."""
    return catalog.dangling_links(books_in(spark, data_dir))


def shelf_price_stats(spark, data_dir):
    """Price range and mean per top-level shelf."""
    return catalog.shelf_price_stats(books_in(spark, data_dir))


def author_summary(spark, data_dir):
    """Catalog size, prices and review reception per clean author."""
    return catalog.author_summary(_reviews(spark, data_dir), _books(spark, data_dir))


def validate_books(spark, data_dir):
    """Catalog rows breaking each quality rule."""
    return catalog.validate_books(books_in(spark, data_dir))


# Review profiles and quality -------------------------------------------------

def dedup_reviews(spark, data_dir, output=None):
    """Write the review table without exact repeats and return it."""
    path = output or run_dir(spark, "dedup_reviews")
    write_parquet(review_plans.dedup_reviews(reviews_in(spark, data_dir)), path)
    return read_reviews(spark, path)


def repeated_reviews(spark, data_dir):
    """Review rows occurring more than once, with their number of copies."""
    return review_plans.repeated_reviews(reviews_in(spark, data_dir))


def reviewer_activity(spark, data_dir):
    """Volume, breadth, mean rating and active period per reviewer."""
    return review_plans.reviewer_activity(_reviews(spark, data_dir))


def rating_histogram_per_book(spark, data_dir):
    """Rows per star rating for every reviewed book."""
    return review_plans.rating_histogram_per_book(_reviews(spark, data_dir))


def review_length_by_rating(spark, data_dir):
    """Length of review texts per star rating."""
    return review_plans.review_length_by_rating(norm.normalize_reviews(reviews_in(spark, data_dir), keep_text=True))


def verified_rating_gap(spark, data_dir):
    """Verified against unverified mean rating per year."""
    return review_plans.verified_rating_gap(_reviews(spark, data_dir))


def format_share_by_year(spark, data_dir):
    """Share of each reading format per review year."""
    return review_plans.format_share_by_year(_reviews(spark, data_dir))


def orphan_reviews(spark, data_dir):
    """Reviewed books missing from the catalog."""
    return review_plans.orphan_reviews(reviews_in(spark, data_dir), books_in(spark, data_dir))


def unreviewed_books(spark, data_dir):
    """Catalog books without any review."""
    return review_plans.unreviewed_books(reviews_in(spark, data_dir), books_in(spark, data_dir))


def book_review_stats(spark, data_dir):
    """Review statistics for every catalog book."""
    return review_plans.book_review_stats(_reviews(spark, data_dir), books_in(spark, data_dir))


def validate_reviews(spark, data_dir, quarantine=None):
    """Write rows breaking any row-level review rule to a quarantine table
    (with the rule names) and return the number of rows per rule.

    Rows that break no row-level rule add nothing to those counts, so the
    counts are taken from the quarantine table once it is written.
    """
    raw = reviews_in(spark, data_dir)
    path = quarantine or run_dir(spark, "review_quarantine")
    write_parquet(review_plans.quarantined_reviews(review_plans.flag_review_rules(raw, books_in(spark, data_dir))), path)
    held = spark.read.parquet(path)
    rule_names = review_plans.REVIEW_RULES[:-1]
    counts = held.agg(
        *[F.count_if(F.array_contains("rules", n)).alias(n) for n in rule_names]
    ).withColumn("repeat", review_plans.repeat_count(raw))
    return counts.unpivot([], review_plans.REVIEW_RULES, "rule", "row_count")


# Category hierarchy ----------------------------------------------------------

def label_review_counts(spark, data_dir):
    """Reviews per single category label at any depth."""
    return hierarchy.label_review_counts(_reviews(spark, data_dir), _books(spark, data_dir))


def category_rollup_counts(spark, data_dir):
    """Reviews under every category path prefix."""
    return hierarchy.category_rollup_counts(_reviews(spark, data_dir), _books(spark, data_dir))


def monthly_reviews_by_shelf(spark, data_dir):
    """Monthly reviews and mean rating per top-level shelf."""
    return hierarchy.monthly_reviews_by_shelf(_reviews(spark, data_dir), books_in(spark, data_dir))


def top_books_per_shelf(spark, data_dir, k=10):
    """The most reviewed books of every top-level shelf."""
    return hierarchy.top_books_per_shelf(_reviews(spark, data_dir), books_in(spark, data_dir), k)


# Product graph ---------------------------------------------------------------

def product_link_edges(spark, data_dir):
    """The product graph as a distinct edge table."""
    return graph.product_link_edges(books_in(spark, data_dir))


def link_in_degree(spark, data_dir):
    """Distinct books pointing at each book."""
    return graph.link_in_degree(books_in(spark, data_dir))


def reciprocal_links(spark, data_dir):
    """Pairs of books naming each other as also bought."""
    return graph.reciprocal_links(books_in(spark, data_dir))


def two_hop_also_bought(spark, data_dir, seed=DEFAULT_SEED_ASIN):
    """Books two also-bought steps from a seed asin."""
    return graph.two_hop_also_bought(books_in(spark, data_dir), seed)


def also_view_components(spark, data_dir):
    """Connected groups of books under also-viewed links."""
    return graph.also_view_components(books_in(spark, data_dir))


def also_bought_pagerank(spark, data_dir):
    """PageRank of the also-bought graph."""
    return graph.also_bought_pagerank(books_in(spark, data_dir))


# Bounded-error summaries -----------------------------------------------------

def approx_distinct_reviewers_by_shelf(spark, data_dir):
    """Estimated distinct reviewers per top-level shelf."""
    return approx.approx_distinct_reviewers_by_shelf(_reviews(spark, data_dir), books_in(spark, data_dir))


def approx_price_quantiles_by_shelf(spark, data_dir):
    """Approximate price quartiles per top-level shelf."""
    return approx.approx_price_quantiles_by_shelf(books_in(spark, data_dir))


def approx_top_reviewed_books(spark, data_dir, share=0.005):
    """Books holding a large share of all review rows."""
    return approx.approx_top_reviewed_books(reviews_in(spark, data_dir), share)


def review_sample_by_rating(spark, data_dir, fraction=0.01, seed=7):
    """Reproducible sample of reviews stratified by star rating."""
    return approx.review_sample_by_rating(reviews_in(spark, data_dir), fraction, seed)


# Loading ---------------------------------------------------------------------

def load_reviews(spark, data_dir, output=None):
    """Typed review table from delivered review lines, with a quarantine."""
    root = output or run_dir(spark, "load_reviews")
    return loaders.load_reviews(spark, review_lines_in(spark, data_dir), root)


def load_books(spark, data_dir, output=None):
    """Typed book table from JSON-Lines crawl files, with a quarantine."""
    root = output or run_dir(spark, "load_books")
    return loaders.load_books(spark, meta_lines_in(spark, data_dir), root)


def load_books_pretty_layout(spark, data_dir, output=None):
    """Typed book table from indented-layout crawl files, with a quarantine."""
    root = output or run_dir(spark, "load_books_pretty_layout")
    return loaders.load_books_pretty_layout(spark, meta_lines_in(spark, data_dir), root)


def decode_list_columns(spark, data_dir):
    """Crawl records with list fields decoded from JSON text."""
    return loaders.decode_list_columns(meta_lines_in(spark, data_dir))


def upsert_catalog(spark, data_dir, table=None):
    """Merge the crawl feed into a catalog table in place and return it.

    Without ``table`` a new catalog table is started from the listings.
    """
    path = table or f"{run_dir(spark, 'upsert_catalog')}/catalog"
    return loaders.upsert_catalog(spark, books_in(spark, data_dir), meta_lines_in(spark, data_dir), path)


def write_reviews_by_year(spark, data_dir, table=None):
    """Write normalised reviews partitioned by year; rows written per year."""
    path = table or f"{run_dir(spark, 'write_reviews_by_year')}/reviews"
    return loaders.write_reviews_by_year(spark, reviews_in(spark, data_dir), path)


def incremental_review_load(spark, data_dir, state=None, arrived_by=None):
    """Load review lines of files not loaded before into a typed table kept
    under ``state``; returns the table after this run."""
    root = state or run_dir(spark, "incremental_review_load")
    return incremental.load_new_review_files(spark, review_lines_in(spark, data_dir), root, arrived_by)


# Streaming -------------------------------------------------------------------

_ONCE = {"availableNow": True}


def _review_stream(spark, data_dir):
    return streaming.review_line_stream(spark, table_path(data_dir, REVIEW_LINES))


def stream_review_ingest(spark, data_dir, root=None):
    """Stream delivered review lines into the typed review table (with a
    quarantine side output) until caught up; returns the table."""
    root = root or run_dir(spark, "stream_review_ingest")
    q = streaming.start_review_ingest(
        _review_stream(spark, data_dir), f"{root}/reviews", f"{root}/quarantine", f"{root}/checkpoint", _ONCE
    )
    q.awaitTermination()
    return streaming.ingested_reviews(spark, f"{root}/reviews")


def stream_book_review_counts(spark, data_dir, root=None):
    """Running review count and mean rating per book over the review stream."""
    root = root or run_dir(spark, "stream_book_review_counts")
    q = streaming.start_book_review_counts(
        _review_stream(spark, data_dir), f"{root}/updates", f"{root}/checkpoint", _ONCE
    )
    q.awaitTermination()
    return streaming.book_review_counts(spark, f"{root}/updates")


def stream_daily_review_counts(spark, data_dir, root=None):
    """Reviews per UTC review day over the stream, late reviews included."""
    root = root or run_dir(spark, "stream_daily_review_counts")
    q = streaming.start_daily_review_counts(
        _review_stream(spark, data_dir), f"{root}/updates", f"{root}/checkpoint", _ONCE
    )
    q.awaitTermination()
    return streaming.daily_review_counts(spark, f"{root}/updates")


# Links, overlaps and taste ---------------------------------------------------

def books_linking_to_seed(spark, data_dir, seed=DEFAULT_SEED_ASIN, edge="also_buy"):
    """Listings whose chosen link list names the seed asin."""
    return recommend.books_linking_to(books_in(spark, data_dir), seed, edge).select("asin", "title")


def co_reviewed_pairs(spark, data_dir, m=3):
    """Pairs of books sharing at least m distinct reviewers."""
    return similarity.co_reviewed_pairs(_reviews(spark, data_dir), m)


def near_duplicate_reviews(spark, data_dir, threshold=0.8):
    """Groups of reviews whose texts are near copies."""
    return similarity.near_duplicate_reviews(reviews_in(spark, data_dir), threshold)


def collaborative_recommendations(spark, data_dir, k=10):
    """ALS recommendations of unread catalog books for every reviewer."""
    return collaborative.collaborative_recommendations(_reviews(spark, data_dir), books_in(spark, data_dir), k)


# Normalised tables -----------------------------------------------------------

def normalize_reviews(spark, data_dir):
    """Typed review rows with date, year and format derived once."""
    return _reviews(spark, data_dir)


def normalize_books(spark, data_dir):
    """Typed catalog rows with clean author, decoded path and numeric price."""
    return _books(spark, data_dir)


def author_review_trend(spark, data_dir):
    """Reviews and mean rating per clean author and review year."""
    return trends.author_review_trend(_reviews(spark, data_dir), _books(spark, data_dir))


def shelf_rating_by_year(spark, data_dir):
    """Mean rating and reviews per top-level shelf and review year."""
    return trends.shelf_rating_by_year(_reviews(spark, data_dir), books_in(spark, data_dir))


# Deliveries, prices and readers ----------------------------------------------

def refresh_book_scores(spark, data_dir, root=None):
    """Review scores of every catalog row, brought up to date with the
    delivered files; ``root`` keeps the state from one run to the next."""
    return scores.refresh_book_scores(
        spark, reviews_in(spark, data_dir), review_lines_in(spark, data_dir), books_in(spark, data_dir),
        meta_lines_in(spark, data_dir), root or run_dir(spark, "refresh_book_scores"),
    )


def catalog_price_history(spark, data_dir):
    """Periods of unchanged price of every crawled book."""
    return price_history.catalog_price_history(loaders.crawl_feed(meta_lines_in(spark, data_dir)))


def price_at_review(spark, data_dir):
    """The price in force when each review was written."""
    loaded = loaders.load_reviews(spark, review_lines_in(spark, data_dir), run_dir(spark, "price_at_review"))
    reviews = _reviews(spark, data_dir).select(norm.REVIEW_COLUMNS).unionByName(loaded.select(norm.REVIEW_COLUMNS))
    return price_history.price_at_review(reviews, written(catalog_price_history(spark, data_dir), "price_at_review"))


def reviewer_retention(spark, data_dir):
    """Reviewers who started in a year and still write in later ones."""
    return readers.reviewer_retention(_reviews(spark, data_dir))


def shelf_keywords(spark, data_dir, k=20):
    """The words most typical of the reviews on each top-level shelf."""
    return wording.shelf_keywords(reviews_in(spark, data_dir), books_in(spark, data_dir), k)


def rating_from_text(spark, data_dir):
    """Predicted rating of club reviews that are unrated or set aside (every
    fifth id), learned from the wording of the others."""
    reviews = spark.read.parquet(table_path(data_dir, "club_reviews"))
    return wording.rating_from_text(reviews, F.col("review_id") % 5 != 0)


def next_book_sequences(spark, data_dir, least=20):
    """Sequences of books that many readers rate one after another."""
    return readers.next_book_sequences(spark.read.parquet(table_path(data_dir, "reader_ratings")), least)


def stream_review_bursts(spark, data_dir, root=None):
    """Spells of many reviews of a book, found while reviews stream in."""
    root = root or run_dir(spark, "stream_review_bursts")
    q = bursts.start_review_bursts(_review_stream(spark, data_dir), f"{root}/bursts", f"{root}/checkpoint", trigger=_ONCE)
    q.awaitTermination()
    return bursts.review_bursts(spark, f"{root}/bursts")


def author_identities(spark, data_dir):
    """The person behind each author record of several catalogs."""
    return identities.author_identities(spark.read.parquet(table_path(data_dir, "author_records")))


def fair_book_ratings(spark, data_dir):
    """Book ratings that allow for how generously their readers rate."""
    return fairness.fair_book_ratings(spark.read.parquet(table_path(data_dir, "reader_ratings")))


def copied_review_impact(spark, data_dir, output=None):
    """Book scores with copied club reviews set aside; the list of copies is
    written to ``<output>/copies``."""
    reviews = spark.read.parquet(table_path(data_dir, "club_reviews"))
    path = f"{output or run_dir(spark, 'copied_review_impact')}/copies"
    write_parquet(similarity.copied_reviews(reviews), path)
    return similarity.copied_review_impact(reviews, spark.read.parquet(path))
