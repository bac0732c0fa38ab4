"""A small hand-checked dataset with expected rows, default and lenient.

Books and reviews below are made up for the test; keys are ten-character
ids, left-padded with zeros.
"""

import json

import pytest
from pyspark.sql import functions as F

from folio.operators.normalize import normalize_books, normalize_reviews
from folio.plans import formats, pricing, rankings, recommend, trends
from folio.schemas import BOOK_SCHEMA, REVIEW_SCHEMA
from folio.sources.sinks import read_csv, write_csv
from folio.sources.tables import read_books, read_reviews

ARTS = "Arts & Photography"


def k(x):
    return str(x).rjust(10, "0")


BOOKS = [
    (k(1), "River Atlas", "Ana Ruiz", ["Books", "Arts & Photography"], "$10.00", [k(4)], []),
    (k(2), "River Atlas", "Visit Amazon's Ana Ruiz Page", ["Books", "Arts &amp; Photography"], "$40.99", [k(1)], []),
    (k(3), "Quiet Maps", "Tom Page", ["Books", "Arts & Photography"], "", [k(1), k(1)], [k(1)]),
    (k(4), "Salt", None, [], "$1,299.00", [], None),
    (k("5X"), "Unread", "Ana Ruiz", None, "$9.99", [k(1)], [k(1)]),
]

REVIEWS = [
    (k(1), "U1", 5.0, "01 5, 2014", "Paperback"),
    (k(1), "U1", 3.0, "11 25, 2015", "Paperback"),
    (k(1), "U2", 4.0, "02 1, 2015", "Hardcover"),
    (k(2), "U3", 2.0, "03 9, 2015", None),
    (k(3), None, 5.0, "12 31, 2016", "Paperback"),
    (k(4), "U2", 1.0, "06 6, 2016", "Audio CD"),
    (k(9), "U4", 4.0, "07 7, 2016", "Paperback"),
    (k(9), "U5", 5.0, "07 8, 2016", "Paperback"),
]


@pytest.fixture(scope="module")
def frames(spark):
    books = spark.createDataFrame(
        [b + (None,) * 11 for b in BOOKS], BOOK_SCHEMA
    )
    reviews = spark.createDataFrame(
        [
            (a, r, o, t, None, None, None if f is None else {"Format:": " " + f}, None, None, None)
            for a, r, o, t, f in REVIEWS
        ],
        REVIEW_SCHEMA,
    )
    return normalize_reviews(reviews), normalize_books(books)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_most_reviewed(frames):
    reviews, books = frames
    assert rows(rankings.most_reviewed_books(reviews, books, 2)) == [(k(1), "River Atlas", 3, 4.0), (k(9), None, 2, 4.5)]


def test_best_books_default_and_compat(frames):
    reviews, books = frames
    assert rows(rankings.best_books_in_categories(reviews, books, [ARTS])) == [("Quiet Maps", 0, 5.0), ("River Atlas", 4, 3.5)]
    assert rows(rankings.best_books_in_categories(reviews, books, [ARTS], compat=True)) == [
        ("Quiet Maps", 0, 5.0), ("River Atlas", 3, 4.0)
    ]


def test_popular_categories(frames):
    assert rows(rankings.popular_categories(*frames)) == [("[Books, Arts & Photography]", 4)]


def test_formats_and_share(frames):
    reviews, books = frames
    assert rows(formats.format_counts(reviews, books, ARTS)) == [("Paperback", 3), ("Hardcover", 1)]
    assert rows(formats.format_share(reviews, books, ARTS)) == [
        (1, "Paperback", 3, 75.0), (2, "Hardcover", 1, 25.0), (3, "All other formats", 0, 0.0)
    ]


def test_authors_and_terms(frames):
    reviews, books = frames
    assert rows(rankings.top_authors(reviews, books, ARTS)) == [
        ("Tom Page", 5.0, 1), ("Ana Ruiz", 4.0, 3), ("Visit Amazon's Ana Ruiz Page", 2.0, 1)
    ]
    assert rows(rankings.top_author_terms(reviews, books, ARTS)) == [("AnaRuiz", 2), ("TomPage", 1)]
    assert rows(rankings.top_author_terms(reviews, books, ARTS, compat=True)) == [("AnaRuiz", 2), ("Tom", 1)]


def test_price_range_default_and_compat(frames):
    _, books = frames
    assert rows(pricing.author_books_in_price_range(books, "Ana Ruiz", 10, 40)) == [("Ana Ruiz", "River Atlas", 10.0)]
    assert rows(pricing.author_books_in_price_range(books, "Ana Ruiz", 10, 40, compat=True)) == [
        ("Visit Amazon's Ana Ruiz Page", "River Atlas", 40.99), ("Ana Ruiz", "River Atlas", 10.0)
    ]


def test_rating_and_price_by_year(frames):
    reviews, books = frames
    assert rows(trends.rating_by_year(reviews, books, ARTS)) == [(2014, 5.0), (2015, 3.0), (2016, 5.0)]
    assert rows(trends.rating_by_year(reviews, books, ARTS, compat=True)) == [(2014, 5.0), (2015, 3.5), (2016, 5.0)]
    got = rows(trends.price_by_year(reviews, books, ARTS, 2014, 2016))
    assert [y for y, _ in got] == [2014, 2015] and got[0][1] == 10.0 and abs(got[1][1] - 60.99 / 3) < 1e-9
    assert rows(trends.price_by_year(reviews, books, ARTS, 2014, 2016, compat=True)) == [(2014, 10.0), (2015, 20.3)]


def test_recommendations(frames):
    reviews, books = frames
    assert rows(recommend.recommend_also_bought(reviews, books, "River")) == [
        ("Quiet Maps", 0, 5.0), ("River Atlas", 1, 2.0), ("Unread", 0, None)
    ]
    assert rows(recommend.recommend_also_viewed(reviews, books, "River")) == [("Quiet Maps", 0, 5.0), ("Unread", 0, None)]
    assert rows(recommend.recommend_also_bought(reviews, books, "no such title")) == []


def test_empty_inputs_give_no_rows_with_full_schema(frames):
    reviews, books = frames
    out = formats.format_share(reviews, books, "No Such Shelf")
    assert out.collect() == [] and out.columns == ["position", "format", "review_count", "pct"]
    with pytest.raises(ValueError):
        rankings.best_books_in_categories(reviews, books, [])
    with pytest.raises(ValueError):
        rankings.most_reviewed_books(reviews, books, 0)


def test_pretty_layout_round_trip(spark, scratch):
    objects = [
        {"asin": k(1), "title": "River {Atlas}", "category": ["Books", "Arts & Photography"], "price": "$10.00"},
        {"asin": k(2), "title": None, "category": [], "also_buy": [k(1)]},
    ]
    text = "\n".join(json.dumps(o, indent=2) for o in objects) + "\n"
    with open(f"{scratch}/books.json", "w") as fh:
        fh.write(text)
    got = read_books(spark, f"{scratch}/books.json", fmt="pretty").orderBy("asin").collect()
    assert [(r.asin, r.title, r.category) for r in got] == [(o["asin"], o.get("title"), o.get("category")) for o in objects]
    reviews = read_reviews(spark, f"{scratch}/books.json", fmt="pretty")
    assert reviews.count() == 2


def test_csv_round_trip_keeps_odd_text(spark, scratch):
    # made-up titles with quotes, commas, line breaks and surrounding spaces
    data = [(' "Quoted", title ', 1, 2.5), ("line\nbreak", 2, None), ("", 3, 1.0), (None, 4, 0.1 + 0.2)]
    df = spark.createDataFrame(data, "title string, review_count bigint, avg_rating double")
    write_csv(df, f"{scratch}/out")
    back = read_csv(spark, f"{scratch}/out", df.schema).collect()
    # CSV has one spelling for an empty field, so the empty title reads back as null
    want = [(t if t != "" else None, n, a) for t, n, a in data]
    assert sorted(map(tuple, back), key=lambda r: r[1]) == want


def test_lenient_author_matching_rewrites_the_label(spark, frames):
    reviews, books = frames
    spaced = books.withColumn("category", F.transform("category", lambda c: F.replace(c, F.lit(" & "), F.lit(" and "))))
    # labels written with ' and ' in the data are only found by the default
    # matching; the lenient one still finds the escaped '&amp;' spelling
    assert len(rows(rankings.top_authors(reviews, spaced, "Arts and Photography"))) == 3
    assert rows(rankings.top_authors(reviews, spaced, "Arts and Photography", compat=True)) == [
        ("Visit Amazon's Ana Ruiz Page", 2.0, 1)
    ]
    assert rows(rankings.top_authors(reviews, books, "Arts and Photography", compat=True)) == rows(
        rankings.top_authors(reviews, books, ARTS)
    )


@pytest.mark.parametrize("table", ["book_reviews", "book_meta"])
def test_json_lines_round_trip(spark, data_root, scratch, table):
    from folio.sources.tables import read_books, read_reviews, table_path

    data_dir = f"{data_root}/odd"
    reader = read_reviews if table == "book_reviews" else read_books
    original = reader(spark, table_path(data_dir, table))
    original.write.mode("overwrite").json(f"{scratch}/{table}")
    back = reader(spark, f"{scratch}/{table}", fmt="json")
    if table == "book_reviews":
        def key(df):
            return df.withColumn("style", F.array_sort(F.map_entries("style")))
        original, back = key(original), key(back)
    assert back.count() == original.count()
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0
