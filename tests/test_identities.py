"""Author records of one person, and fair ratings."""

import collections
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from folio import jobs
from folio.plans import fairness, identities


def test_name_forms(spark):
    forms = ["Ana  Lorvel", "LORVEL, Ana", "Visit Amazon's Ana Lorvel Page", " ána lorvel ", "A. Lorvel", "Lorvel", "", None]
    given, surname = identities.name_parts("name")
    found = spark.createDataFrame([(i, n) for i, n in enumerate(forms)], "i int, name string").select("i", given, surname).orderBy("i").collect()
    assert [tuple(r)[1:] for r in found] == [("ana", "lorvel")] * 4 + [("a", "lorvel"), (None, "lorvel"), (None, None), (None, None)]


def test_registry_numbers_confirm_the_matches(spark, data_root):
    records = spark.read.parquet(f"{data_root}/sf0.1/author_records.parquet")
    registry = {r.record_id: r.registry_id for r in records.collect()}
    person = {r.record_id: r.author_id for r in jobs.author_identities(spark, f"{data_root}/sf0.1").collect()}
    assert set(person) == set(registry) and all(a <= r for r, a in person.items())
    by_number, by_person = collections.defaultdict(list), collections.defaultdict(list)
    for r, number in registry.items():
        if number:
            by_number[number].append(r)
            by_person[person[r]].append(r)
    true = [p for rows in by_number.values() for p in itertools.combinations(rows, 2)]
    made = [p for rows in by_person.values() for p in itertools.combinations(rows, 2)]
    assert len(true) > 1000
    assert sum(person[a] == person[b] for a, b in true) >= 0.85 * len(true)
    assert sum(registry[a] == registry[b] for a, b in made) >= 0.9 * len(made)
    # Neither case, white space nor the registry number matters.
    changed = records.withColumns({"name": F.concat(F.lit(" "), F.upper("name")), "registry_id": F.lit("x")})
    assert {r.record_id: r.author_id for r in identities.author_identities(changed).collect()} == person


def test_records_without_much_to_go_by(spark):
    rows = [(1, None, None, None, None), (2, " ", 1950, "x", "y"), (3, "A B", None, None, None)]
    records = spark.createDataFrame(rows, "record_id long, name string, birth_year int, city string, publisher string")
    assert sorted(map(tuple, identities.author_identities(records).collect())) == [(1, 1), (2, 2), (3, 3)]
    assert identities.author_identities(records.limit(0)).collect() == []


def test_fair_ratings_equal_the_exact_solution(spark, sf0001):
    rows = [r for r in spark.read.parquet(f"{sf0001}/reader_ratings.parquet").collect() if r.overall is not None and 1 <= r.overall <= 5]
    readers, books = ({x: i for i, x in enumerate(sorted({r[c] for r in rows}))} for c in ("reviewerID", "asin"))
    x = np.zeros((len(rows), len(readers) + len(books)))
    for i, r in enumerate(rows):
        x[i, readers[r.reviewerID]] = x[i, len(readers) + books[r.asin]] = 1
    y = np.array([r.overall for r in rows])
    exact = y.mean() + np.linalg.solve(x.T @ x + 5 * np.eye(x.shape[1]), x.T @ (y - y.mean()))[len(readers):]
    found = jobs.fair_book_ratings(spark, sf0001).collect()
    assert len(found) == len(books)
    for r in found:
        own = [q.overall for q in rows if q.asin == r.asin]
        assert (r.rating_count, r.avg_rating) == (len(own), pytest.approx(np.mean(own)))
        assert r.fair_rating == pytest.approx(exact[books[r.asin]], rel=3e-4)


def test_equal_ratings_are_fair(spark):
    table = spark.createDataFrame([("r", "a", 4.0), ("r", "b", 4.0), ("q", "b", 4.0), ("q", "b", None), ("q", "b", 9.0)], "reviewerID string, asin string, overall double")
    assert sorted((r.asin, r.rating_count, r.fair_rating) for r in fairness.fair_book_ratings(table).collect()) == [("a", 1, 4.0), ("b", 2, 4.0)]
    assert fairness.fair_book_ratings(table.limit(0)).collect() == []
