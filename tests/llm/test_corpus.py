"""Corpus operators against brute force, over small texts made up for the tests."""

import collections
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from folio.llm import decontaminate, licenses, lines, packing, pseudonyms, shards, toxicity, url_rules

WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "re", "sá") for b in ("ba", "de", "gi", "to", "vu", "ß")]


def _text(rng, n):
    return "".join(rng.choice(WORDS) + rng.choice([" ", " ", " ", ", ", ".\n"]) for _ in range(n))


def _altered(rng, text, share):
    return " ".join(rng.choice(WORDS) if rng.random() < share else w for w in text.split(" "))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    texts = [_text(rng, rng.choice([1, 3, 8, 40, 150, 400])) for _ in range(120)]
    texts += [_altered(rng, texts[i % 40], rng.choice([0, 0.01, 0.03, 0.06])) for i in range(80)]
    texts += [None, "", " \n\t", "word", "WORD", _text(rng, 20_000)]
    return [*enumerate(texts), (0, texts[0]), (1, "another text under the same id"), (None, texts[2])]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """Odd rows, and extra columns with names that the operators use themselves."""
    made = spark.createDataFrame(rows, "doc_id long, text string")
    for name in ("host", "word", "score", "n", "id", "_n", "sequence_id", "shard", "kept", "found", "n_lines"):
        made = made.withColumn(name, F.lit(1))
    return made.withColumn("source", F.when(F.col("doc_id") % 9 != 0, F.concat(F.lit("s"), F.col("doc_id") % 7))).withColumn("lang", F.lit(None).cast("string"))


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_url_rules(spark):
    urls = [
        "http://A.example.org/es/1", "http://example.org/en/12?x", "http://org/a", "http://x.com/de/", "http://x.com/de",
        "http://xcom/de/", "ftp://example.org#a/es/", "no scheme", "", None, "http://b.com/fr/x", "http://b.com/fr/x", "http://notexample.org/es/",
    ]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string").withColumn("host", F.lit("old"))
    found = {r.page_id: r for r in url_rules.judge_urls(pages, url_rules.rule_table(spark, url_rules.DEFAULT_RULES)).collect()}
    assert len(found) == len(urls)
    for i, url in enumerate(urls):
        m = re.match(r"[^/?#]*", url.split("://", 1)[1])[0] if url and "://" in url else ""
        path = re.match(r"[^?#]*", url.split("://", 1)[1][len(m) :])[0] if m else ""
        host = m.lower()
        fits = [(r, v) for r, v in url_rules.DEFAULT_RULES if ("." + host).endswith("." + r.split("/", 1)[0]) and path.startswith("/" + r.split("/", 1)[1])]
        rule, verdict = max(fits, key=lambda f: len(f[0]), default=(None, "allow"))
        assert (found[i].host, found[i].path, found[i].rule, found[i].verdict) == (host, path, rule, verdict)


def test_benchmark_hits(spark, docs, rows, none):
    texts = dict(rows[:200])
    items = [(0, " ".join(_words(texts[5])[2:30])), (1, " ".join(_words(texts[7])[:12]).upper()), (2, WORDS[0]), (3, None), (4, "..."), (5, "word word")]
    items += [(10 + i, " ".join(_words(t)[3:20])) for i, t in list(texts.items())[100:140]] + [(6, " ".join(_words(texts[5])[2:30]))]
    table = spark.createDataFrame(items, "item_id long, text string")
    want = collections.Counter()
    for i, text in rows:
        words, hit, found = _words(text), set(), set()
        for item, t in items:
            w = _words(t)
            for k in range(max(1, len(w) - 9) if w else 0):
                window = w[k : k + 10]
                for at in range(len(words) - len(window) + 1):
                    if words[at] == window[0] and words[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        found.add(item)
        want[i, len(words), len(hit), tuple(sorted(found))] += 1
    got = decontaminate.benchmark_hits(docs, table).collect()
    assert collections.Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in got) == want
    assert decontaminate.benchmark_hits(none, table).count() == 0
    assert decontaminate.benchmark_hits(docs, table.limit(0)).where("n_hit > 0").count() == 0


def test_shards_are_even_and_gapless(spark, docs, none):
    many = docs.unionByName(spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("the same text").alias("text")), allowMissingColumns=True)
    size = shards.text_bytes("text")
    got = shards.assign_shards(many, 8, size, F.coalesce("text", F.lit("")), F.col("doc_id")).collect()
    assert len(got) == many.count()
    slots, sums = collections.defaultdict(list), collections.Counter()
    for r in got:
        slots[r.shard].append(r.slot)
        sums[r.shard] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sums.values()) - sorted(sums.values())[0] <= max(r["size"] for r in got)
    assert shards.assign_shards(none, 8, size, F.col("text"), F.col("doc_id")).count() == 0


def test_pseudonyms_keep_format_and_links(spark):
    # All personal data here is made up.
    a = "Card 4111 1111 1111 1111, 4111111111111111; no card 4111111111111112. On 2001-02-29 and 2001-02-28."
    b = 'Write to Ana.B@mail.example.com from 10.20.30.40 or +1 (202) 555-0143, token = "0123456789abcdef".'
    made = spark.createDataFrame([(1, a), (2, b), (3, None), (4, ""), (5, "nothing 12 here"), (6, b)], "doc_id int, text string").withColumn("found", F.lit(0))
    got = {r.doc_id: r for r in pseudonyms.pseudonymise(made, "key").collect()}
    spaced, plain = re.match(r"Card ([\d ]+), (\d+); no card 4111111111111112\. On 2001-02-29 and \d{4}-\d\d-\d\d\.$", got[1].text).groups()
    assert spaced.replace(" ", "") == plain != "4111111111111111" and [len(x) for x in spaced.split()] == [4] * 4
    digits = [int(c) for c in plain][::-1]
    assert (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0
    assert not any(x in got[2].text for x in ("Ana.B@", "10.20.30.40", "555-0143", "0123456789abcdef"))
    assert got[2].text == got[6].text and {f.kind for f in got[2].found} == {"email", "ip", "phone", "secret"}
    assert got[3].text is None and got[4].text == "" and got[5].text == "nothing 12 here" and not got[5].found


def test_cards_next_to_other_numbers(spark):
    # Card numbers as issuers publish them for trials; the other personal data is made up.
    cards = ["4111 1111 1111 1111", "4111111111111111", "5500000000000004", "41 11 11 11 11 11 11 11", "3782 822463 10005"]
    forms = ["{} 12/27", "{} 123", "17 {}", "12.50-{}", "{} 5500000000000004", "{}-4111111111111111 7", "{} 10.20.30.40", "{} 123-45-6789", "{} 2001-02-28", "{} 12@example.com", "{}"]
    texts = [form.format(card) for form in forms for card in cards]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: r for r in pseudonyms.pseudonymise(made, "key").collect()}
    new = {card: got[len(texts) - len(cards) + i].text for i, card in enumerate(cards)}
    assert all(len(new[c]) == len(c) and new[c] != c for c in cards)
    for i, text in enumerate(texts):
        form, card = forms[i // len(cards)], cards[i % len(cards)]
        assert new[card] in got[i].text, text
        others = [x for x in ("5500000000000004", "4111111111111111", "10.20.30.40", "123-45-6789", "2001-02-28", "12@") if x in form]
        assert not any(x in got[i].text for x in others), text
        assert len(got[i].found) == 1 + len(others)
    assert got[0].text == new[cards[0]] + " 12/27"


def test_digits_are_permuted(spark):
    got = [r[0] for r in spark.range(1000).select(pseudonyms.permute_digits(F.lpad(F.col("id").cast("string"), 3, F.lit("0")), "key", "x")).collect()]
    assert sorted(got) == [f"{i:03}" for i in range(1000)]


def test_license_places(spark, docs, none):
    texts = ["MIT License, mit-license", "under the Apache license or CC BY 4.0", "license mit", "GNU General Public License " * 3, "gnu lesser general public license", None]
    made = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, texts[0]])], "doc_id long, text string").unionByName(docs, allowMissingColumns=True)
    got = licenses.find_notices(made).collect()
    assert len(got) == made.count()
    want = collections.Counter()
    for i, text in made.select("doc_id", "text").collect():
        w = _words(text)
        places = [(k, n) for n, notice in enumerate(licenses.NOTICES) for k in range(len(w)) if w[k : k + len(notice.phrase.split())] == notice.phrase.split()]
        want[i, len(w), tuple(sorted(places))] += 1
    assert collections.Counter((r.doc_id, r.n_words, tuple(map(tuple, r.places))) for r in got) == want
    assert licenses.find_notices(none).count() == 0


def test_shared_lines(spark, docs, none):
    long = " ".join(WORDS * 2)
    texts = [(i, f"own line {i}\nshared by all\n\n  shared by all", f"s{i % 5}") for i in range(20)]
    texts += [(30, f"a\n{long}", "s1"), (31, f"{long}\nb", "s1"), (32, None, "s1"), (33, "only here\nonly here", None)]
    got = {r.doc_id: r for r in lines.remove_shared_lines(spark.createDataFrame(texts, "doc_id long, text string, source string")).collect()}
    assert got[0].text == "own line 0\nshared by all\n" and got[7].text == "own line 7\n"
    assert got[30].text == f"a\n{long}" and got[31].text == "b"
    assert got[32].text is None and got[33].text == "only here\nonly here"
    assert lines.remove_shared_lines(docs).count() == docs.count() and lines.remove_shared_lines(none).count() == 0


def _links_and_parts(texts):
    sets = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in map(str.split, texts)]
    part = list(range(len(sets)))

    def root(i):
        while part[i] != i:
            i = part[i]
        return i

    for a, x in enumerate(sets):
        for b in range(a):
            if root(a) != root(b) and 100 * len(x & sets[b]) >= 75 * len(x | sets[b]):
                low, high = sorted((root(a), root(b)))
                part[high] = low
    return [root(i) for i in range(len(sets))]


def test_packing(docs, rows, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(path)
    got = packing.pack(packing.token_pieces(docs.select("doc_id", "text", "n"), path)).collect()
    want = collections.Counter()
    for i, text in rows:
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        want.update((i, k // 2048, ids[k : k + 2048].tobytes()) for k in range(0, len(ids), 2048))
    assert collections.Counter((r.doc_id, r.piece, bytes(r.ids)) for r in got) == want
    filled = collections.defaultdict(list)
    for r in got:
        filled[r.sequence_id].append((r.offset, r.length))
    for places in filled.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048
    fullness = sorted(sum(length for _, length in places) for places in filled.values())
    assert fullness[0] + fullness[1] > 2048
    assert packing.pack(packing.token_pieces(none.select("doc_id", "text"), path)).count() == 0


def test_each_word_is_encoded_once():
    encoder = packing.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    # Made-up texts: capitals that compose with a mark in small letters only, odd white space, contractions, special tokens.
    texts = ["Kaba, kaba. KABA!", "W\u030a w\u030a T\u0308x", "a\x1cb c\x85d\u3000e", "don't. it'S! a,'s 12.5a", "x<|endoftext|>.y", ""]
    want = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert encoder(texts) == [np.array(e.ids, "<u4").tobytes() for e in want]
    assert sum("kaba" in w.lower() for w in encoder.known) == 1


def test_toxicity_is_learnt_from_other_documents(spark):
    rng = random.Random(5)
    made = [(i, f"{_text(rng, 60)} {'you blockhead. ' if i % 4 == 0 else ''}{_text(rng, 60)}") for i in range(400)]
    docs = spark.createDataFrame([*made, (1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int").where(~toxicity.held_out())
    got = {r.doc_id: r for r in toxicity.score_texts(docs, toxicity.fit_on_sample(docs, labels)).collect()}
    held = [i for i in range(400) if zlib.crc32(str(i).encode()) % 5 == 0]
    assert sum((got[i].score >= 0.5) == (i % 4 == 0) for i in held) >= 0.95 * len(held)
    assert any("blockhead" in s for s in got[0].offending) and got[1000].score < 0.5 and got[1001].score < 0.5
    untaught = toxicity.fit_on_sample(docs, labels.limit(0))
    assert toxicity.score_texts(docs, untaught).where("score >= 0.5").count() == 0


def test_toxicity_scoring_needs_little_memory(spark, monkeypatch):
    docs = spark.createDataFrame([("",)], "text string")
    monkeypatch.setattr(type(docs), "mapInArrow", lambda self, run, schema: run)
    run = toxicity.score_texts(docs, (np.zeros(toxicity.FEATURES), -6.0))
    batch = pa.record_batch({"text": pa.array(["some plain words of a text. " * 100] * 1000)})
    tracemalloc.start()
    scored = sum(len(block) for block in run(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert scored == 1000 and peak < 60e6


def test_toxicity_training_needs_little_memory():
    rng = random.Random(7)
    made = [f"{_text(rng, 700)} {'you blockhead. ' if i % 4 == 0 else ''}" for i in range(800)]
    texts, toxic = pa.array(made, pa.large_string()), np.array([int(i % 4 == 0) for i in range(800)])
    tracemalloc.start()
    toxicity.train(texts, toxic, steps=2, least_pull=0.0)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 20 * texts.nbytes
