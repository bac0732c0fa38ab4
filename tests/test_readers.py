"""What readers read next, and what their words tell."""

import collections
import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from folio import jobs
from folio.plans import readers, wording


def test_sequences_equal_a_plain_count(spark):
    rng = random.Random(2)
    rows = [(f"r{rng.randrange(30)}", rng.choice("abcdef"), rng.choice([None, *range(12)])) for _ in range(260)]
    first = collections.defaultdict(dict)
    for reader, book, at in rows:
        if at is not None:
            first[reader][book] = min(at, first[reader].get(book, at))
    counts = collections.Counter()
    for books in first.values():
        for n in range(1, 7):
            for s in itertools.permutations(books, n):
                counts[s] += all(books[a] < books[b] for a, b in zip(s, s[1:]))
    found = readers.next_book_sequences(spark.createDataFrame(rows, "reviewerID string, asin string, unixReviewTime long"), least=5).collect()
    assert {tuple(r.books): r.readers for r in found} == {s: n for s, n in counts.items() if n >= 5 and len(s) > 1}
    assert any(len(r.books) > 2 for r in found)
    for r in found:
        assert r.share == pytest.approx(r.readers / counts[tuple(r.books[:-1])])


def test_few_readers_have_no_sequences(spark):
    table = spark.createDataFrame([("r", "a", 1), ("r", "b", 2)], "reviewerID string, asin string, unixReviewTime long")
    assert readers.next_book_sequences(table).collect() == []
    assert readers.next_book_sequences(table.limit(0)).collect() == []


def test_words_predict_held_out_ratings(spark, sf001):
    told = {r.review_id: r for r in spark.read.parquet(f"{sf001}/club_reviews.parquet").collect()}
    found = {r.review_id: r.predicted for r in jobs.rating_from_text(spark, sf001).collect()}

    def rated(r):
        return r.overall is not None and 1 <= r.overall <= 5

    assert set(found) == {i for i, r in told.items() if r.reviewText is not None and (i % 5 == 0 or not rated(r))}
    known = [r.overall for i, r in told.items() if rated(r) and i % 5 and r.reviewText is not None]
    mean = sum(known) / len(known)
    pairs = [(p, told[i].overall) for i, p in found.items() if rated(told[i])]
    assert math.sqrt(sum((p - y) ** 2 for p, y in pairs)) <= 0.85 * math.sqrt(sum((mean - y) ** 2 for _, y in pairs))
    by_text = collections.defaultdict(set)
    for i, p in found.items():
        by_text[told[i].reviewText].add(p)
        assert 1 <= p <= 5
    assert all(len(p) == 1 for p in by_text.values())


def test_nothing_to_learn_ratings_from(spark):
    rows = spark.createDataFrame([(1, None, "x"), (2, 9.0, ""), (3, 4.0, None)], "review_id long, overall double, reviewText string")
    assert sorted(map(tuple, wording.rating_from_text(rows, F.lit(True)).collect())) == [(1, 3.0), (2, 3.0)]
