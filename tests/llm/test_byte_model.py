"""The byte model against a plain dictionary of contexts, and on held-out texts."""

import collections
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from folio.llm import byte_model


def _plain(text, follow, order):
    """log10 probability of a text by prediction by partial matching with exclusion."""
    data = b"\xff" * order + (text or "").encode().lower() + b"\xff"
    total = 0.0
    for i in range(order, len(data)):
        excluded = set()
        for length in range(order, -1, -1):
            seen = {s: n for s, n in follow[data[i - length : i]].items() if s not in excluded}
            if not seen:
                continue
            mass = sum(seen.values())
            if data[i] in seen:
                total += math.log10((seen[data[i]] - 0.5) / mass)
                break
            total += math.log10(0.5 * len(seen) / mass)
            excluded |= seen.keys()
        else:
            total -= math.log10(256 - len(excluded))
    return total


@pytest.mark.parametrize("order", [2, 4, 7])
def test_scores(spark, order):
    # Made-up texts, some empty, repeated or in other alphabets.
    rng = random.Random(order)
    words = ["abra", "cad", "abr", "Ábra", "x", "日本", "CAD", "dab.", "\n", "\t"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.choice([0, 1, 5, 40]))) for _ in range(60)] + [None, "", "new zzz", "🙂"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("key", F.lit(1)).withColumn("Block", F.lit(1)).repartition(3)
    found = {r.id: r for r in byte_model.score_texts(docs, F.col("doc_id") % 3 != 0, order).collect()}
    assert len(found) == len(texts)
    follow, counts = collections.defaultdict(collections.Counter), collections.Counter()
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for t in texts]
    for i, t in enumerate(texts):
        if i % 3:
            data = b"\xff" * order + (t or "").encode().lower() + b"\xff"
            for at in range(order, len(data)):
                for length in range(order + 1):
                    follow[data[at - length : at]][data[at]] += 1
            counts.update(tokens[i])
    # Shorter contexts count the longer ones that saw the byte.
    for context in sorted(follow, key=len):
        if len(context) < order:
            follow[context].clear()
    for context in sorted(follow, key=len, reverse=True):
        if context:
            for symbol in follow[context]:
                follow[context[1:]][symbol] += 1
    n, v = counts.total(), len(counts)
    for i, t in enumerate(texts):
        r = found[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens[i]), sum(counts[w] > 0 for w in tokens[i]), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in tokens[i]))
        assert r.score == pytest.approx(_plain(t, follow, order))


def test_long_texts_are_cut_between_words():
    text = "ab cd " * 50 + "x" * 40
    whole, cut = list(byte_model.chunks([text, "y"], 3)), list(byte_model.chunks([text, "y"], 3, most=16))
    assert len(cut) > 10 and sum((c.grams.tolist() for c in cut), []) == whole[0].grams.tolist()
    assert sum((c.words().hash.tolist() for c in cut), []) == whole[0].words().hash.tolist()


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "ab")], "doc_id long, text string")
    assert byte_model.score_texts(docs, F.lit(False)).first().score == pytest.approx(-3 * math.log10(256))
    assert byte_model.score_texts(docs.limit(0), F.lit(True)).collect() == []


def test_better_than_single_words_on_held_out_texts(spark, data_root):
    r = byte_model.scored_documents(spark, f"{data_root}/sf0.1").where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert r[1] < r[0] < 0
