"""Results stay exact when one key holds most of the rows."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from folio.operators.normalize import normalize_books, normalize_reviews
from folio.operators.topk import top_k_per_group
from folio.plans import rankings
from folio.schemas import BOOK_SCHEMA, REVIEW_SCHEMA


def test_top_k_per_group_with_one_hot_group(spark):
    rng = random.Random(11)
    rows = [("hot", f"i{i:05d}", rng.randint(0, 50)) for i in range(5000)]
    rows += [(f"g{g}", f"i{i:05d}", rng.randint(0, 50)) for g in range(30) for i in range(rng.randint(1, 12))]
    df = spark.createDataFrame(rows, "grp string, item string, score int")
    got = top_k_per_group(df, ["grp"], [F.desc("score"), F.asc("item")], 7, tie_col="item", salt_buckets=16)
    got = {(r.grp, r.rank): r.item for r in got.collect()}
    groups = defaultdict(list)
    for g, i, s in rows:
        groups[g].append((-s, i))
    want = {}
    for g, items in groups.items():
        for rank, (_, i) in enumerate(sorted(items)[:7], start=1):
            want[(g, rank)] = i
    assert got == want


def test_best_books_with_a_book_holding_most_reviews(spark):
    # made-up catalog: one bestseller reviewed far more often than the rest
    books = [(f"{i:010d}", f"Title {i % 40}", "A", ["Books", "Children's Books"], "$5.00") + (None,) * 13 for i in range(200)]
    rng = random.Random(5)
    reviews = []
    for n in range(6000):
        asin = "0000000000" if n % 3 else f"{rng.randint(0, 260):010d}"
        reviewer = None if n % 97 == 0 else f"U{rng.randint(0, 500)}"
        reviews.append((asin, reviewer, float(rng.randint(1, 5)), "01 2, 2015") + (None,) * 6)
    b = normalize_books(spark.createDataFrame(books, BOOK_SCHEMA))
    r = normalize_reviews(spark.createDataFrame(reviews, REVIEW_SCHEMA))
    got = {x.title: (x.review_count, x.avg_rating) for x in rankings.best_books_in_categories(r, b, ["Children's Books"]).collect()}
    titles = {row[0]: row[1] for row in books}
    counts = defaultdict(int)
    ratings = defaultdict(list)
    for asin, reviewer, rating, *_ in reviews:
        if asin in titles:
            t = titles[asin]
            counts[t] += reviewer is not None
            ratings[t].append(rating)
    assert set(got) == set(ratings)
    for t in ratings:
        assert got[t][0] == counts[t]
        assert abs(got[t][1] - sum(ratings[t]) / len(ratings[t])) < 1e-9
