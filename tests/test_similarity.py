"""Pair counting, near copies and collaborative filtering against brute force."""

import itertools
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from folio.operators.similarity import shared_shingles, tiled_pair_counts
from folio.plans.similarity import near_duplicate_reviews
from folio.session import shared_dir


def test_pair_counting_takes_more_tasks_for_more_pairs(spark):
    members = spark.range(200).selectExpr("'all' grp", "id item")
    counts = tiled_pair_counts(members, "grp", "item", tile_size=20, task_pairs=1000)
    assert counts.where("common = 1").count() == 200 * 199 // 2
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression" in plan and ", 20" in plan


def test_tiled_pairs_equal_plain_self_join(spark):
    rng = random.Random(3)
    rows = set()
    # one group holds most memberships, as a prolific reviewer would
    for item in range(300):
        rows.add(("hot", f"i{item:03d}"))
    for g in range(40):
        for item in rng.sample(range(300), 6):
            rows.add((f"g{g}", f"i{item:03d}"))
    members = spark.createDataFrame(sorted(rows), "grp string, item string")
    got = {(r.a, r.b): r.common for r in tiled_pair_counts(members, "grp", "item", tile_size=17).collect()}
    want = {}
    by_group = {}
    for g, i in rows:
        by_group.setdefault(g, []).append(i)
    for items in by_group.values():
        for a, b in itertools.combinations(sorted(items), 2):
            want[(a, b)] = want.get((a, b), 0) + 1
    assert got == want


def _review(asin, text, reviewer="R"):
    return (asin, reviewer, 5.0, "01 2, 2015", 1420156800, True, {"Format:": " Paperback"}, "N", "S", text)


SCHEMA = (
    "asin string, reviewerID string, overall double, reviewTime string, unixReviewTime long, verified boolean, "
    "style map<string,string>, reviewerName string, summary string, reviewText string"
)


def test_near_duplicates_group_copies_and_leave_others(spark):
    rng = random.Random(5)
    words = ["plot", "river", "quiet", "map", "lantern", "keeper", "story", "slow", "bright", "ending", "chapter"]
    base = [" ".join(rng.choice(words) for _ in range(120)) for _ in range(4)]
    rows = []
    # made-up review texts: exact copies, copies with small edits, and unrelated texts
    rows.append(_review("a1", base[0]))
    rows.append(_review("a2", base[0].upper(), "R2"))
    rows.append(_review("a3", base[0][:-12] + " the end!!", "R3"))
    rows.append(_review("b1", base[1]))
    rows.append(_review("b2", "  " + base[1].replace(" ", "  ") + "\n", "R4"))
    rows.append(_review("c1", base[2]))
    rows.append(_review("d1", base[3]))
    rows.append(_review("e1", ""))
    rows.append(_review("e2", None))
    df = spark.createDataFrame(rows, SCHEMA)
    got = near_duplicate_reviews(df).collect()
    groups = {}
    for r in got:
        groups.setdefault(r.group_key, set()).add(r.asin)
    assert sorted(map(sorted, groups.values())) == [["a1", "a2", "a3"], ["b1", "b2"]]
    assert all(r.group_size == len(groups[r.group_key]) for r in got)


def test_near_duplicates_just_above_the_threshold_are_found(spark):
    # Made-up review texts: 200 pairs that differ in some words.
    rng = random.Random(8)

    def word():
        return "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(6))

    def similarity(a, b):
        a, b = ({t[i : i + 5] for i in range(len(t) - 4)} for t in (a, b))
        return len(a & b) / len(a | b)

    rows, expected, near = [], set(), 0
    for i in range(200):
        words = [word() for _ in range(100)]
        a = " ".join(words)
        for at in rng.sample(range(100), rng.choice([5, 6, 7, 8])):
            words[at] = word()
        b = " ".join(words)
        rows += [_review(f"a{i}", a), _review(f"b{i}", b)]
        if similarity(a, b) >= 0.8:
            expected.add((f"a{i}", f"b{i}"))
            near += similarity(a, b) < 0.87
    assert near > 80 and len(expected) < 200
    groups = {}
    for r in near_duplicate_reviews(spark.createDataFrame(rows, SCHEMA)).collect():
        groups.setdefault(r.group_key, []).append(r.asin)
    assert {tuple(sorted(g)) for g in groups.values()} == expected


def test_near_copies_write_less_than_their_texts(spark):
    # Made-up review texts without copies: nothing but their buckets has to be kept.
    rng = random.Random(4)
    texts = [" ".join("".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(6)) for _ in range(300)) for _ in range(300)]

    def kept():
        return sum(os.path.getsize(os.path.join(at, f)) for at, _, files in os.walk(shared_dir(spark).removeprefix("file:")) for f in files)

    before = kept()
    assert near_duplicate_reviews(spark.createDataFrame([_review(f"a{i}", t) for i, t in enumerate(texts)], SCHEMA)).collect() == []
    assert kept() - before < sum(map(len, texts)) / 2


def test_shared_shingles_equal_a_plain_count():
    texts = ["", "abc", "abcd", "abcde", "abcdefabcde", "žluťoučký kůň", "žluťoučký kůň úpěl", "日本語の本です"]
    pairs = list(itertools.product(texts, texts))
    common, union = shared_shingles(pa.array([a for a, _ in pairs]), pa.array([b for _, b in pairs]))
    for (a, b), both, either in zip(pairs, common.tolist(), union.tolist()):
        a, b = ({t[i : i + 5] for i in range(max(len(t) - 4, 1))} - {""} for t in (a, b))
        assert (both, either) == (len(a & b), len(a | b))


def test_copies_are_set_aside(spark, sf0001, scratch):
    from folio import jobs

    reviews = {r.review_id: r for r in spark.read.parquet(f"{sf0001}/club_reviews.parquet").collect()}
    found = jobs.copied_review_impact(spark, sf0001, output=scratch).collect()
    copies = {r.review_id: r.original_id for r in spark.read.parquet(f"{scratch}/copies").collect()}
    assert copies and not set(copies.values()) & set(copies)

    def order(i):
        return reviews[i].unixReviewTime is None, reviews[i].unixReviewTime or 0, i

    assert all(order(original) < order(copy) for copy, original in copies.items())
    first = {}
    for i in sorted(reviews, key=order):  # exact copies follow the same original
        if (reviews[i].reviewText or "").strip():
            first.setdefault(reviews[i].reviewText, i)
            assert copies.get(i, i) == copies.get(first[reviews[i].reviewText], first[reviews[i].reviewText])
    books = {r.asin for r in reviews.values()} - {None}
    assert {r.asin for r in found} == books and len(found) == len(books)
    for r in found:
        own = [q for q in reviews.values() if q.asin == r.asin]
        assert (r.review_count, r.copied_count) == (len(own), sum(q.review_id in copies for q in own))
        for rating, some in ((r.avg_rating, own), (r.own_rating, [q for q in own if q.review_id not in copies])):
            stars = [q.overall for q in some if q.overall is not None]
            assert rating == (pytest.approx(sum(stars) / len(stars)) if stars else None)
