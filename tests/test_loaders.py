"""Loading jobs compared with plain-Python parsing of the same lines."""

import datetime
import json
import re

import pytest
from pyspark.sql import functions as F

from folio import jobs
from folio.sources import loaders
from folio.operators.normalize import normalize_reviews
from folio.sources import incremental
from folio.sources.loaders import read_reviews_by_year
from folio.sources.tables import review_lines_in, reviews_in
from tests.compare import duck_rows

DATE = re.compile(r"^[0-9]{1,2} [0-9]{1,2}, [0-9]{4}$")
WS = " \t\n\r\f\x0b"
REVIEW_TYPES = {
    "overall": (int, float), "unixReviewTime": (int,), "verified": (bool,), "asin": (str,),
    "reviewerID": (str,), "reviewTime": (str,), "reviewerName": (str,), "summary": (str,), "reviewText": (str,),
}
BOOK_STRINGS = ["asin", "title", "brand", "price", "rank", "main_cat", "date", "tech1", "tech2", "fit", "similar_item"]
BOOK_LISTS = ["category", "also_buy", "also_view", "description", "feature", "imageURL", "imageURLHighRes"]


def _typed_ok(value, types):
    if value is None:
        return True
    if isinstance(value, bool) and bool not in types:
        return False
    return isinstance(value, types)


def strict_review(text):
    try:
        obj = json.loads(text)
    except Exception:
        return None
    if not isinstance(obj, dict):
        return None
    for k, t in REVIEW_TYPES.items():
        if not _typed_ok(obj.get(k), t):
            return None
    style = obj.get("style")
    if style is not None and (not isinstance(style, dict) or any(v is not None and not isinstance(v, str) for v in style.values())):
        return None
    return obj


def review_date(text):
    if text is None or not DATE.match(text):
        return None
    try:
        return datetime.datetime.strptime(text, "%m %d, %Y").date()
    except ValueError:
        return None


def review_format(style):
    if not style or style.get("Format:") is None:
        return None
    f = style["Format:"].strip(WS)
    return None if f in ("", "null") else f


def expected_reviews(data_dir):
    lines = {}
    for src, no, value in duck_rows(data_dir, "SELECT source_file, line_no, value FROM review_json"):
        lines[(src, no)] = value
    out = {}
    for key, value in lines.items():
        obj = strict_review(value)
        if obj is None:
            continue
        d = review_date(obj.get("reviewTime"))
        out[key] = (
            obj.get("asin"), obj.get("reviewerID"),
            None if obj.get("overall") is None else float(obj["overall"]),
            d, d.year if d else None, review_format(obj.get("style")), obj.get("verified"), obj.get("unixReviewTime"),
        )
    return out, lines


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_load_reviews_matches_python_parse(spark, data_root, scale, scratch):
    data_dir = f"{data_root}/{scale}"
    got = jobs.load_reviews(spark, data_dir, output=scratch).collect()
    want, lines = expected_reviews(data_dir)
    assert len(got) == len(want)
    for r in got:
        assert tuple(r)[2:] == want[(r.source_file, r.line_no)]
    held = spark.read.parquet(f"{scratch}/quarantine").collect()
    assert {(q.source_file, q.line_no) for q in held} == set(lines) - set(want)
    assert len(held) == len(set(lines) - set(want))
    text_cols = spark.read.parquet(f"{scratch}/reviews").columns
    assert {"reviewer_name", "summary", "review_text"} <= set(text_cols)


def strict_book(text):
    try:
        obj = json.loads(text)
    except Exception:
        return None
    if not isinstance(obj, dict):
        return None
    for k in BOOK_STRINGS:
        if not _typed_ok(obj.get(k), (str,)):
            return None
    encoded = False
    for k in BOOK_LISTS:
        v = obj.get(k)
        if isinstance(v, str):
            try:
                v = json.loads(v)
            except Exception:
                return None
            if not isinstance(v, list):
                return None
            if k in ("category", "also_buy", "also_view"):
                encoded = True
        if v is not None and (not isinstance(v, list) or any(x is not None and not isinstance(x, str) for x in v)):
            return None
        obj[k] = v
    obj["_encoded"] = encoded
    return obj


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_load_books_and_decoding_match_python_parse(spark, data_root, scale, scratch):
    data_dir = f"{data_root}/{scale}"
    rows = duck_rows(data_dir, "SELECT source_file, line_no, value FROM meta_json WHERE source_file LIKE '%.jsonl'")
    want = {}
    for src, no, value in rows:
        obj = strict_book(value)
        if obj is not None:
            want[(src, no)] = obj
    got = jobs.load_books(spark, data_dir, output=scratch).collect()
    assert len(got) == len(want)
    for r in got:
        obj = want[(r.source_file, r.line_no)]
        assert (r.asin, r.title, r.brand, r.category, r.price, r.also_buy, r.also_view) == tuple(
            obj.get(k) for k in ("asin", "title", "brand", "category", "price", "also_buy", "also_view")
        )
    assert len(spark.read.parquet(f"{scratch}/books").columns) == 21
    assert spark.read.parquet(f"{scratch}/quarantine").count() == len(rows) - len(want)
    decoded = {(r.source_file, r.line_no): r for r in jobs.decode_list_columns(spark, data_dir).collect()}
    assert set(decoded) == set(want)
    for key, r in decoded.items():
        assert r.text_encoded == want[key]["_encoded"]
        assert r.category == want[key].get("category")


def python_pretty_objects(data_dir):
    rows = duck_rows(data_dir, "SELECT source_file, line_no, value, crawl_ts FROM meta_json WHERE source_file LIKE '%.json'")
    files = {}
    for src, no, value, ts in rows:
        files.setdefault(src, []).append((no, value, ts))
    objects = {}
    for src, lines in files.items():
        lines.sort()
        current = None
        for no, value, ts in lines:
            if value == "{":
                current = (src, no)
                objects[current] = [[], ts]
            if current is not None:
                objects[current][0].append(value)
    return {k: ("\n".join(v[0]), v[1]) for k, v in objects.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_pretty_layout_matches_python_split(spark, data_root, scale, scratch):
    data_dir = f"{data_root}/{scale}"
    objects = python_pretty_objects(data_dir)
    want = {k: strict_book(text) for k, (text, _) in objects.items()}
    want = {k: v for k, v in want.items() if v is not None}
    got = jobs.load_books_pretty_layout(spark, data_dir, output=scratch).collect()
    assert len(got) == len(want)
    for r in got:
        obj = want[(r.source_file, r.first_line)]
        assert (r.asin, r.title, r.category, r.also_view) == (obj.get("asin"), obj.get("title"), obj.get("category"), obj.get("also_view"))
    assert spark.read.parquet(f"{scratch}/quarantine").count() == len(objects) - len(want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_upsert_catalog_keeps_latest_and_is_idempotent(spark, data_root, scale, scratch):
    data_dir = f"{data_root}/{scale}"
    table = f"{scratch}/catalog"
    first = sorted(map(repr, jobs.upsert_catalog(spark, data_dir, table=table).collect()))
    again = sorted(map(repr, jobs.upsert_catalog(spark, data_dir, table=table).collect()))
    assert first == again
    feed = {}
    for (src, no), obj in ((k, strict_book(t)) for k, (t, _) in python_pretty_objects(data_dir).items()):
        if obj and obj.get("asin"):
            feed.setdefault(obj["asin"], []).append((obj["_ts"] if "_ts" in obj else None, src, no, obj))
    ts = {(s, n): t for s, n, t in duck_rows(data_dir, "SELECT source_file, line_no, crawl_ts FROM meta_json")}
    for src, no, value in duck_rows(data_dir, "SELECT source_file, line_no, value FROM meta_json WHERE source_file LIKE '%.jsonl'"):
        obj = strict_book(value)
        if obj and obj.get("asin"):
            feed.setdefault(obj["asin"], []).append((None, src, no, obj))
    latest = {}
    for asin, recs in feed.items():
        latest[asin] = max(recs, key=lambda r: (ts[(r[1], r[2])], r[1], r[2]))
    table_rows = loaders.read_catalog(spark, table).collect()
    by_asin = {}
    for r in table_rows:
        by_asin.setdefault(r.asin, []).append(r)
    for asin, rec in latest.items():
        assert len(by_asin[asin]) == 1
        assert by_asin[asin][0].price == rec[3].get("price")
    untouched = duck_rows(data_dir, "SELECT count(*) FROM book_meta WHERE asin NOT IN (SELECT unnest(?))".replace("?", "[" + ",".join("'" + a.replace("'", "''") + "'" for a in latest) + "]"))[0][0] if latest else None
    assert sum(len(v) for k, v in by_asin.items() if k not in latest) == untouched


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reviews_by_year_round_trip_and_overwrite(spark, data_root, scale, scratch):
    data_dir = f"{data_root}/{scale}"
    table = f"{scratch}/reviews"
    jobs.write_reviews_by_year(spark, data_dir, table=table)
    counts = {r.review_year: r.row_count for r in jobs.write_reviews_by_year(spark, data_dir, table=table).collect()}
    stored = read_reviews_by_year(spark, table)
    source = normalize_reviews(reviews_in(spark, data_dir))
    assert stored.count() == source.count() == sum(counts.values())
    assert stored.exceptAll(source).count() == 0 and source.exceptAll(stored).count() == 0
    assert None in counts


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_incremental_runs_with_stop_equal_full_load(spark, data_root, scale, scratch):
    data_dir = f"{data_root}/{scale}"
    full = {tuple(r) for r in jobs.load_reviews(spark, data_dir, output=f"{scratch}/full").collect()}
    lines = review_lines_in(spark, data_dir)
    cuts = list(lines.select(F.percentile_approx("arrival_ts", [0.3, 0.6, 0.8], 1000)).first()[0])
    root = f"{scratch}/state"
    incremental.load_new_review_files(spark, lines, root, arrived_by=cuts[0])
    incremental.load_new_review_files(spark, lines, root, arrived_by=cuts[1], stop_after_staging=True)
    incremental.load_new_review_files(spark, lines, root, arrived_by=cuts[2])
    incremental.load_new_review_files(spark, lines, root)
    again = incremental.load_new_review_files(spark, lines, root).collect()
    got = [tuple(r) for r in again]
    assert len(got) == len(set(got)) == len(full)
    assert set(got) == full
    assert incremental.loaded_files(spark, root).count() == lines.select("source_file").distinct().count()


def test_a_stopped_upsert_keeps_earlier_merges(spark, sf001, scratch):
    table = f"{scratch}/catalog"
    merged = sorted(map(repr, jobs.upsert_catalog(spark, sf001, table=table).collect()))
    # What a second run leaves that stopped while it wrote.
    spark.range(3).write.parquet(f"{table}/version=2/_temporary/0")
    assert sorted(map(repr, loaders.read_catalog(spark, table).collect())) == merged
    assert sorted(map(repr, jobs.upsert_catalog(spark, sf001, table=table).collect())) == merged


def test_a_job_reads_json_lines(spark, sf001, scratch):
    for name in ("book_reviews", "book_meta"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.json(f"{scratch}/{name}.json")
    want, got = (sorted(map(repr, jobs.top_authors(spark, d).collect())) for d in (sf001, scratch))
    assert got == want and got


def test_jobs_tell_indented_json_from_lines(spark, scratch):
    import os

    os.makedirs(f"{scratch}/indented")
    records = [{"asin": "b1", "overall": 4.0, "style": {"Format:": " Hardcover"}}, {"asin": "b2", "overall": 2.0}]  # made up for the test
    with open(f"{scratch}/indented/book_reviews.json", "w") as out:
        out.writelines(json.dumps(r, indent=2) + "\n" for r in records)
    got = {(r.asin, r.overall, (r.style or {}).get("Format:")) for r in reviews_in(spark, f"{scratch}/indented").collect()}
    assert got == {("b1", 4.0, " Hardcover"), ("b2", 2.0, None)}
