"""Token links against a plain count over all pairs of tokens."""

import collections
import hashlib
import os

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from folio.llm import token_links

# Made-up texts: odd spacing, marks, other scripts, characters that one tokenizer can't give back.
TEXTS = [
    "the cat sat on the mat, the cat's mat", "the cat sat", "", None, " ", "\n\n", " two  spaces\tand\n\nlines \n", "línea ß 東京都の天気 🙂🙂 x",
    "a▁b is not told from a space", "<|endoftext|> and <s> are plain text", "=" * 300 + " " + "ab" * 200, "a\r\nb c d\x1ce", "the cat sat",
    "the " * 5000, "word\nnext\nWord. Next", "don't we'll 12345 3.14", "x\x00y", "Ünïcödé é ﬁ",
]


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def _groups(texts, paths):
    """Each text's groups as lists of (A ids, B ids)."""
    a = Tokenizer.from_file(paths[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=paths[1])
    values = token_links._byte_values()
    found = []
    for text in texts:
        groups = []
        if text:
            left = [(i, bytes(values[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
            right = []
            for i in b.encode(text):
                p = b.id_to_piece(i)
                right.append((i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()))
            if b"".join(x for _, x in left) == b"".join(x for _, x in right) == (" " + text).encode():
                x = y = 0
                group = ([], [])
                while left or right:
                    if x <= y:
                        i, t = left.pop(0)
                        x += len(t)
                        group[0].append(i)
                    else:
                        i, t = right.pop(0)
                        y += len(t)
                        group[1].append(i)
                    if x == y:
                        groups.append(group)
                        group = ([], [])
        found.append(groups)
    return found


def test_links_and_scores(spark, paths):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)
    for name in ("id", "block", "A", "n", "groups"):
        docs = docs.withColumn(name, F.lit("extra"))
    index = token_links.link_index(docs, *paths, keep_groups=True)
    links = [collections.Counter((a, b) for g in groups for a in g[0] for b in g[1]) for groups in _groups(TEXTS, paths)]
    n_docs = collections.Counter(pair for found in links for pair in found)
    total = sum(links, collections.Counter())
    assert {(r.a, r.b): (r.n_docs, r.n_links) for r in token_links.pair_counts(index).collect()} == {p: (n_docs[p], total[p]) for p in total}
    most = collections.Counter()
    for (a, _), n in n_docs.items():
        most[a] = max(most[a], n)
    rows = {r.id: r for r in token_links.link_scores(index).collect()}
    assert len(rows) == len(TEXTS)
    for i, groups in enumerate(_groups(TEXTS, paths)):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        r = rows[i]
        assert r.groups == text and r.groups_sha256 == (hashlib.sha256(text.encode()).hexdigest() if text else "")
        assert (r.n_a, r.n_b, r.n_groups) == (sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups))
        assert r.n_links == links[i].total()
        assert r.n_best == sum(n for p, n in links[i].items() if n_docs[p] == most[p[0]])
        assert r.count_sum == sum(n * n_docs[p] for p, n in links[i].items())


def test_many_documents_of_one_block_share_a_bitmap(spark, paths):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "a b a").otherwise("a").alias("text")).coalesce(1)
    index = token_links.link_index(docs, *paths)
    assert index.where("n > 4096").count() > 0
    found = {(r.doc_id % 3 == 0, r.n_best, r.count_sum) for r in token_links.link_scores(index).withColumnRenamed("id", "doc_id").collect()}
    assert found == {(True, 3, 2 * 6000 + 2000), (False, 1, 6000)}


def test_no_documents(spark, paths):
    index = token_links.link_index(spark.createDataFrame([], "doc_id long, text string"), *paths)
    assert token_links.link_scores(index).collect() == [] and token_links.pair_counts(index).collect() == []
