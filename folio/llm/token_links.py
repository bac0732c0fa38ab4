"""Align the tokens of two tokenizers and count which tokens stand for each other.

Every text is cut by a byte-level tokenizer (A) and by a tokenizer of pieces
(B). Where tokens of both end at the same byte, the text is cut into groups;
an A and a B token in one group are linked.

An inverted index holds, for each pair of linked tokens and each block of
documents, a compressed bitmap of the documents that hold the pair, and further
bitmaps (planes) for the binary digits of how often each one repeats it.
Counting a pair adds up the set bits of its bitmaps; bitmaps of different
blocks share no document. The counts return to the documents along the same
bitmaps.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.arrays import blocks
from folio.session import written

#: How the byte-level tokenizer cuts a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Stretches that no token of either tokenizer reaches across: they start at a
#: single space or line break between other characters.
_STRETCH = re.compile(r"(?:\A\s*|[ \n])\S+(?:(?:\s\s+|[^\S \n])\S+)*(?:\s+\Z)?|\A\s+\Z")
#: A block numbers its documents with 16 bits. Beyond so many documents, a
#: bitmap is shorter than the list of their numbers.
_SPARSE = 4096
_FIELDS = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, groups string"
_INDEX = f"block long, doc int, {_FIELDS}, a int, b int, plane int, n int, docs binary"
_tokenizers: dict[tuple[str, str], TokenPair] = {}


def _byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def _starts(sizes: np.ndarray) -> np.ndarray:
    """Where each of some runs of these sizes starts, and where the last ends."""
    return np.concatenate(([0], np.cumsum(sizes)))


def _runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of every run, one run after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


class TokenPair:
    """Both tokenizers, with the bytes of their tokens."""

    def __init__(self, byte_path: str, piece_path: str) -> None:
        import sentencepiece
        import tiktoken

        with open(byte_path, encoding="utf-8") as f:
            model = json.load(f)
        special = {t["id"] for t in model.get("added_tokens", [])}
        values = _byte_values()
        ranks = {bytes(values[c] for c in t): i for t, i in model["model"]["vocab"].items() if i not in special}
        self.a = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        self.b_bytes = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))
        ]
        self.n_a, self.n_b = max(ranks.values()) + 1, len(self.b_bytes)
        self.a_size = np.zeros(self.n_a, np.int64)
        self.a_size[list(ranks.values())] = [len(t) for t in ranks]
        self.b_size = np.array([len(t) for t in self.b_bytes], np.int64)
        # Text of a token and of what follows it: more of the group, then the next part.
        self.names = [f"{i}{mark}" for n, marks in ((self.n_a, ",|"), (self.n_b, ",;\n")) for mark in marks for i in range(n)]

    def pieces(self, stretches: list[str]) -> list[list[int]]:
        """B's tokens of each stretch, or none where their bytes differ from its own."""
        # B adds a space in front: it stands for the stretch's own, or is taken off again.
        found = self.b.encode([s[1:] if s[0] == " " else s for s in stretches], num_threads=1)
        for i, (s, ids) in enumerate(zip(stretches, found)):
            if s[0] != " ":
                ids = found[i] = ids[1:] if self.b_bytes[ids[0]] == b" " else []
            if b"".join(map(self.b_bytes.__getitem__, ids)) != s.encode():
                found[i] = []
        return found


class Stretches:
    """The groups and links of some stretches of text.

    ``sizes`` has a row for each stretch: A tokens, B tokens, groups and
    links. A stretch whose B tokens don't give its text has zeros. Its links
    are ``pair`` (A id times B's vocabulary size plus B id) and ``times`` from
    ``first`` on, ``count`` of them.
    """

    def __init__(self, tokens: TokenPair, stretches: list[str]) -> None:
        b = tokens.pieces(stretches)
        a = [ids if other else [] for ids, other in zip(map(tokens.a.encode_ordinary, stretches), b)]
        n = len(stretches)
        of, ids, ends = [], [], []
        for found, size in ((a, tokens.a_size), (b, tokens.b_size)):
            flat = np.fromiter((i for x in found for i in x), np.int64)
            of.append(np.repeat(np.arange(n), [len(x) for x in found]))
            ids.append(flat)
            ends.append(np.cumsum(size[flat]))
        cuts = np.intersect1d(*ends, assume_unique=True)
        group = [np.searchsorted(cuts, e) for e in ends]
        sizes = [np.bincount(g, minlength=len(cuts)) for g in group]
        owner = of[1][np.searchsorted(ends[1], cuts)] if len(cuts) else np.zeros(0, np.int64)
        links = np.bincount(owner, sizes[0] * sizes[1], n).astype(np.int64)
        self.sizes = np.stack([np.bincount(x, minlength=n) for x in (*of, owner)] + [links], 1)
        self.text = self._texts(tokens, ids, group, sizes, owner, n)
        self._link(tokens, ids, group, owner, n)

    def _texts(self, tokens: TokenPair, ids: list, group: list, sizes: list, owner: np.ndarray, n: int) -> list[str]:
        """The groups as text, like ``1,2|3;4|5,6``."""
        names = np.empty(len(ids[0]) + len(ids[1]), np.int64)
        last = [np.cumsum(s) - 1 for s in sizes]
        mark = [np.zeros(len(i), np.int64) for i in ids]
        mark[0][last[0]] = 1
        mark[1][last[1]] = 1
        if len(owner):
            mark[1][last[1][np.append(owner[1:] != owner[:-1], True)]] = 2
        names[np.arange(len(ids[0])) + (last[1] + 1 - sizes[1])[group[0]]] = ids[0] + mark[0] * tokens.n_a
        names[np.arange(len(ids[1])) + (last[0] + 1)[group[1]]] = ids[1] + mark[1] * tokens.n_b + 2 * tokens.n_a
        found = iter("".join(map(tokens.names.__getitem__, names.tolist())).split("\n"))
        return [next(found) if size else "" for size in self.sizes[:, 2]]

    def _link(self, tokens: TokenPair, ids: list, group: list, owner: np.ndarray, n: int) -> None:
        # Equal tokens of a group are counted first, so that only different ones are paired.
        (a_key, a_times), (b_key, b_times) = (np.unique(g * 2**20 + i, return_counts=True) for g, i in zip(group, ids))
        in_group = np.bincount(b_key >> 20, minlength=len(owner))
        partners = in_group[a_key >> 20]
        other = _runs(_starts(in_group)[a_key >> 20], partners)
        self.pair = np.repeat((a_key & (2**20 - 1)) * tokens.n_b, partners) + (b_key[other] & (2**20 - 1))
        self.times = np.repeat(a_times, partners) * b_times[other]
        self.count = np.bincount(owner[np.repeat(a_key >> 20, partners)], minlength=n)
        self.first = _starts(self.count)[:-1]


def _bitmaps(pair: np.ndarray, doc: np.ndarray, plane: int, n_b: int, block: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """A row for each pair with its documents, from rows sorted by both."""
    starts = np.flatnonzero(np.append(True, pair[1:] != pair[:-1])) if len(pair) else np.zeros(0, np.int64)
    count = np.diff(np.append(starts, len(pair)))
    for dense in (False, True):
        some = (count > _SPARSE) == dense
        if not some.any():
            continue
        if dense:
            bits = np.zeros((some.sum(), 2**16), bool)
            for row, start, n in zip(bits, starts[some], count[some]):
                row[doc[start : start + n]] = True
            held = pa.array([np.packbits(row).tobytes() for row in bits], pa.binary())
        else:
            data = doc[_runs(starts[some], count[some])].astype("<u2")
            offsets = (2 * _starts(count[some])).astype(np.int32)
            held = pa.Array.from_buffers(pa.binary(), int(some.sum()), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        found = pair[starts[some]]
        columns = {"block": np.full(len(found), block), "a": found // n_b, "b": found % n_b, "plane": np.full(len(found), plane), "n": count[some], "docs": held}
        yield _batch(columns, len(found), schema)


def _batch(columns: dict, rows: int, schema: pa.Schema) -> pa.RecordBatch:
    """A batch with nulls for the columns that are left out."""
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[f.name]).cast(f.type) if f.name in columns else pa.nulls(rows, f.type) for f in schema], schema=schema
    )


def _index_block(tokens: TokenPair, texts: list[str | None], block: int, schema: pa.Schema, keep_groups: bool) -> Iterator[pa.RecordBatch]:
    numbers: defaultdict[str, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    words = [np.fromiter(map(numbers.__getitem__, _STRETCH.findall(" " + t)), np.int64) if t else np.zeros(0, np.int64) for t in texts]
    known = Stretches(tokens, list(numbers))
    # A text with a stretch that B can't give back has no tokens.
    words = [w if known.sizes[w, 0].all() else w[:0] for w in words]
    groups = [";".join(map(known.text.__getitem__, w.tolist())) for w in words]
    sizes = np.array([known.sizes[w].sum(0) for w in words]).reshape(-1, 4)
    yield _batch(
        {
            "block": np.full(len(texts), block), "doc": np.arange(len(texts)),
            **dict(zip(("n_a", "n_b", "n_groups", "n_links"), sizes.T)),
            "groups_sha256": [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups],
        } | ({"groups": groups} if keep_groups else {}),
        len(texts), schema,
    )
    held, times = np.unique(np.repeat(np.arange(len(words)), [len(w) for w in words]) << 32 | np.concatenate(words), return_counts=True)
    doc, word = held >> 32, held & (2**32 - 1)
    links = _runs(known.first[word], known.count[word])
    key = known.pair[links] << 16 | np.repeat(doc, known.count[word])
    order = np.argsort(key)
    key = key[order]
    starts = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, np.int64)
    if not len(starts):
        return
    more = np.add.reduceat((known.times[links] * np.repeat(times, known.count[word]))[order], starts) - 1
    pair, doc = key[starts] >> 16, key[starts] & (2**16 - 1)
    yield from _bitmaps(pair, doc, -1, tokens.n_b, block, schema)
    for plane in range(int(more.max()).bit_length()):
        some = (more >> plane & 1) == 1
        yield from _bitmaps(pair[some], doc[some], plane, tokens.n_b, block, schema)


def link_index(
    docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str, id_col: str = "doc_id", text_col: str = "text", keep_groups: bool = False
) -> DataFrame:
    """Tokenize every text once and write the index of linked tokens.

    The table holds two kinds of rows, in blocks of up to 65,536 documents.
    Where ``a`` is null, a row describes a document: its id (``id``), its
    numbers of tokens, groups and links, and its groups as a hash (as text
    too, if ``keep_groups``). Other rows are the bitmaps: ``n`` documents of
    the block hold A token ``a`` linked with B token ``b``; plane -1 holds all
    of them, plane k those whose further links of the pair, written in binary,
    have digit k.

    A text that is null or empty, or that B's tokens can't give back exactly,
    has no tokens. Rows that repeat an id stay apart. Other columns are ignored.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (byte_tokenizer, piece_tokenizer)
        tokens = _tokenizers.get(paths) or _tokenizers.setdefault(paths, TokenPair(*paths))
        first = TaskContext.get().partitionId() << 32
        for i, part in enumerate(blocks(batches, most=1 << 22, rows=2**16)):
            ids = part.column("id")
            for found in _index_block(tokens, part.column("text").to_pylist(), first + i, schema, keep_groups):
                own = ids if found.column("a").null_count else pa.nulls(len(found), ids.type)
                yield pa.RecordBatch.from_arrays([own, *found.columns], names=["id", *schema.names])

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    schema = to_arrow_schema(StructType.fromDDL(_INDEX))
    return written(rows.mapInArrow(index, f"id {id_type}, {_INDEX}"), "token_links")


def pair_counts(index: DataFrame) -> DataFrame:
    """Every linked pair of tokens (a, b) with the documents that link them and the number of links."""
    links = F.col("n") * F.when(F.col("plane") < 0, 1).otherwise(F.pow(F.lit(2), F.col("plane"))).cast("long")
    return (
        index.where(F.col("a").isNotNull())
        .groupBy("a", "b")
        .agg(F.sum(F.when(F.col("plane") < 0, F.col("n"))).alias("n_docs"), F.sum(links).alias("n_links"))
    )


def _sum_block(rows: pa.Table) -> pa.Table:
    """Add each bitmap's count to its documents."""
    rows = rows.combine_chunks()
    total = np.zeros((2, 2**16), np.int64)
    n, plane, count = (rows.column(c).to_numpy() for c in ("n", "plane", "n_docs"))
    weight = np.left_shift(1, np.maximum(plane, 0).astype(np.int64))
    best = rows.column("best").to_numpy()
    dense = n > _SPARSE
    held = rows.column("docs")
    few = held.filter(pa.array(~dense))
    docs = np.frombuffer(b"".join(few.to_pylist()), "<u2")
    for add, into in ((weight * best, total[0]), (weight * count, total[1])):
        np.add.at(into, docs, np.repeat(add[~dense], n[~dense]))
        for value, bits in zip(add[dense].tolist(), held.filter(pa.array(dense)).to_pylist()):
            into += value * np.unpackbits(np.frombuffer(bits, np.uint8)).astype(np.int64)
    found = np.flatnonzero(total[1])
    block = np.full(len(found), rows.column("block")[0].as_py())
    return pa.table({"block": block, "doc": found.astype(np.int32), "n_best": total[0][found], "count_sum": total[1][found]})


def link_scores(index: DataFrame) -> DataFrame:
    """What the whole corpus says about each document's links.

    Returns the index's document rows with ``n_best``, the links whose pair is
    in as many documents as any pair of its A token, and ``count_sum``, the
    documents of each link's pair, added up.
    """
    counts = written(pair_counts(index), "token_links")
    most = counts.groupBy("a").agg(F.max("n_docs").alias("_most"))  # a row for each token of A's vocabulary at most
    judged = counts.join(F.broadcast(most), "a").select("a", "b", "n_docs", (F.col("n_docs") == F.col("_most")).cast("long").alias("best"))
    sums = (
        index.where(F.col("a").isNotNull())
        .select("block", "a", "b", "plane", "n", "docs")
        .join(judged, ["a", "b"])
        .select("block", "plane", "n", "docs", "n_docs", "best")
        .groupBy("block")
        .applyInArrow(_sum_block, "block long, doc int, n_best long, count_sum long")
    )
    docs = index.where(F.col("a").isNull()).drop("a", "b", "plane", "n", "docs")
    return docs.join(sums, ["block", "doc"], "left").fillna(0, ["n_best", "count_sum"]).drop("block", "doc")


def linked_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token links of the whole ``documents`` table between the byte-level and the piece tokenizer of a folder.

    ``tokenizers`` defaults to the environment's ``TOKENIZER_DIR``.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    index = link_index(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    return link_scores(index).select(
        F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
