"""Score texts by a language model of bytes: prediction by partial matching.

The model is a trie of contexts: after the last ``order`` bytes, which byte
came next in the training texts, and how often. A byte that never followed a
context is predicted by the next shorter one, at the price of an escape
(method D: every successor lends it half of one occurrence), where the bytes
that the longer context knows are excluded. A shorter context counts not how
often a byte followed, but in how many longer contexts it did.

Everything is counted and looked up by blocks of documents: a block names its
different byte strings once, Spark joins them with the model, and the answers
come back to the block. So the model may be far larger than a task's memory.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.arrays import SPACE, Words, blocks
from folio.session import written

_U = np.uint64
_EDGE = b"\xff"  # stands before and after a text, as no UTF-8 text holds it
_GAP = re.compile(rb"[ \t-\r]")
_SYMBOLS = 256


class Chunk:
    """Stretches of some texts: ``doc`` numbers them, ``grams`` holds every byte after its context as one number.

    ``size`` tells how many bytes each stretch has, with the end of its text.
    """

    def __init__(self, stretches: list[tuple[int, bytes, bytes, bool]], order: int) -> None:
        self.doc = np.array([doc for doc, *_ in stretches], np.int64)
        self.texts = pa.array([body for _, _, body, _ in stretches], pa.large_binary())
        self.size = np.array([len(body) + last for *_, body, last in stretches], np.int64)
        raw = np.frombuffer(b"".join(x for _, before, body, last in stretches for x in (before, body, _EDGE * last)), np.uint8)
        grams = np.zeros(max(0, len(raw) - order), _U)
        for i in range(order + 1):
            grams = grams << _U(8) | raw[i : i + len(grams)]
        # The first bytes of a stretch are only the context of the next ones.
        ends = np.cumsum(self.size + order) - order
        self.grams = grams[np.arange(self.size.sum()) + np.repeat(ends - np.cumsum(self.size), self.size)]

    def words(self) -> Words:
        return Words(self.texts, SPACE, lower=False)


def chunks(texts: list[str | None], order: int, most: int = 1 << 20) -> Iterator[Chunk]:
    """The texts with A-Z in lower case, about ``most`` bytes at a time; longer ones are cut between words."""
    held, size = [], 0
    for doc, text in enumerate(texts):
        data, at, last = (text or "").encode().lower(), 0, False
        while not last:
            gap = _GAP.search(data, at + most) if len(data) - at > most else None
            to = gap.end() if gap else len(data)
            last = to == len(data)
            held.append((doc, data[max(0, at - order) : at].rjust(order, _EDGE), data[at:to], last))
            size += to - at
            at = to
            if size >= most:
                yield Chunk(held, order)
                held, size = [], 0
    if held:
        yield Chunk(held, order)


def _count(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys, in order, with their numbers added up."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[starts], np.add.reduceat(n[order], starts) if len(keys) else n


class Tally:
    """Different keys, and how many of each are in training texts; merged whenever many have come together."""

    def __init__(self, most: int = 1 << 20) -> None:
        self.parts, self.size, self.most = [(np.zeros(0, _U), np.zeros(0, np.int64))], 0, most

    def add(self, keys: np.ndarray, train: np.ndarray) -> None:
        other = np.unique(keys[~train])
        self.parts += [np.unique(keys[train], return_counts=True), (other, np.zeros(len(other), np.int64))]
        self.size += sum(len(k) for k, _ in self.parts[-2:])
        if self.size > self.most:
            self.parts, self.size = [self.merged()], 0

    def merged(self) -> tuple[np.ndarray, np.ndarray]:
        return _count(*map(np.concatenate, zip(*self.parts)))


def context_scores(grams: np.ndarray, n: np.ndarray, order: int, pairs: np.ndarray) -> np.ndarray:
    """log10 of the probability of each gram's last byte after the others.

    ``grams`` are all those whose last two context bytes are among some, with
    their counts in training texts; ``pairs`` tells after how many pairs of bytes
    each byte followed, by the pair's second byte.
    """
    symbol, near = (grams & _U(255)).astype(np.int64), (grams >> _U(8) & _U(255)).astype(np.int64)
    score, open_ = np.zeros(len(grams)), np.ones(len(grams), bool)
    # Of the next longer context: its number, successors, and one gram for each pair of context and known successor.
    longer, known = np.zeros(len(grams), np.int64), np.zeros(len(grams), np.int64)
    example, of = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for length in range(order, -1, -1):
        if length > 1:
            context = grams >> _U(8) & _U(2 ** (8 * length) - 1)
            _, first, place = np.unique(context << _U(8) | symbol.astype(_U), return_index=True, return_inverse=True)
            each = np.bincount(place, n, len(first)).astype(np.int64)
            number = np.unique(context[first], return_inverse=True)[1]
            count, group = each[place], number[place]
            total, kinds = np.bincount(number, each)[group], np.bincount(number, each > 0)[group]
            here = first[each > 0], number[each > 0]
            # A shorter context counts in how many longer ones it saw the byte.
            n = np.zeros(len(grams))
            n[here[0]] = 1
        else:
            table = pairs if length else (pairs > 0).sum(0, keepdims=True)
            row = near * length
            count, total, kinds = table[row, symbol], table.sum(1)[row], (table > 0).sum(1)[row]
            if length:
                # All successors of the single byte, not only those in these grams, are excluded next.
                excluded_next = ((pairs > 0) * (pairs > 0).sum(0)).sum(1)[near]
        if length:
            excluded = np.bincount(of, count[example], longer.max(initial=0) + 1)[longer]
        else:
            excluded = excluded_next
        fresh = kinds - known
        mass = total - excluded
        new = open_ & (fresh > 0)
        hit = new & (count > 0)
        score[hit] += np.log10((count[hit] - 0.5) / mass[hit])
        missed = new & ~hit
        score[missed] += np.log10(0.5 * fresh[missed] / mass[missed])
        open_ &= ~hit
        known = kinds
        if length > 1:
            (example, of), longer = here, group
    return score - np.where(open_, np.log10(np.maximum(_SYMBOLS - known, 1)), 0)


class Lookup:
    """Values by key: a table of hashed places, and a search for the keys that share one."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order]
        self.shift = _U(64 - max(8, len(keys).bit_length() + 3))
        self.places = np.zeros(1 << (64 - int(self.shift)), np.int32)
        self.places[self._place(self.keys)] = np.arange(len(keys))

    def _place(self, keys: np.ndarray) -> np.ndarray:
        return keys * _U(0x9E3779B97F4A7C15) >> self.shift

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        at = self.places[self._place(keys)]
        wrong = np.flatnonzero(self.keys[at] != keys) if len(keys) else np.zeros(0, np.int64)
        at[wrong] = np.searchsorted(self.keys, keys[wrong])
        return self.values[at]


def text_blocks(docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the documents in blocks of up to 16 MB of text, each as one compressed batch, with the number of its training texts."""
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(train, F.lit(False)).alias("train"), F.col(f"`{text_col}`").alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for i, part in enumerate(blocks(batches, most=1 << 24, rows=1 << 16)):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_batch(part)
            learned = int(part.column("train").to_numpy(zero_copy_only=False).sum())
            yield pa.RecordBatch.from_pydict({"block": [first + i], "learned": [learned], "texts": [sink.getvalue().to_pybytes()]})

    return written(rows.mapInArrow(cut, "block long, learned long, texts binary"), "byte_model")


def _ask(order: int):
    """Name the different grams and words (``word``) of each block, with how often its training texts hold them."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, texts in ((r["block"], r["texts"]) for b in batches for r in b.to_pylist()):
            part = pa.ipc.open_stream(texts).read_all()
            learn = part.column("train").to_numpy()
            grams, spelled = Tally(), Tally()
            for chunk in chunks(part.column("text").to_pylist(), order):
                grams.add(chunk.grams, np.repeat(learn[chunk.doc], chunk.size))
                words = chunk.words()
                spelled.add(words.hash, learn[chunk.doc][words.doc])
            for word, tally in enumerate((grams, spelled)):
                keys, n = tally.merged()
                for at in range(0, len(keys), 100_000):
                    some = keys[at : at + 100_000].view(np.int64)
                    yield pa.RecordBatch.from_pydict(
                        {"word": np.full(len(some), bool(word)), "key": some, "n": n[at : at + 100_000], "block": np.full(len(some), block)}
                    )

    return ask


def _answer(keys: np.ndarray, values: np.ndarray, asked_by: pa.ListArray, word: bool) -> dict:
    """Pack keys and values for each block that asked, the keys as compressed steps."""
    block = asked_by.flatten().to_numpy()
    which = np.repeat(np.arange(len(keys)), asked_by.value_lengths().to_numpy())
    order = np.lexsort((keys[which], block))
    block, which = block[order], which[order]
    starts = np.flatnonzero(np.append(True, block[1:] != block[:-1])) if len(block) else np.zeros(0, np.int64)
    parts = [which[i:j] for i, j in zip(starts, np.append(starts[1:], len(block)))]
    return {
        "asked_by": pa.array(block[starts], pa.int64()), "word": pa.array([word] * len(parts), pa.bool_()), "size": pa.array(map(len, parts), pa.int64()),
        "keys": pa.array([pa.compress(np.diff(keys[x], prepend=_U(0)), "zstd", asbytes=True) for x in parts], pa.binary()),
        "values": pa.array([pa.compress(np.ascontiguousarray(values[x]), "zstd", asbytes=True) for x in parts], pa.binary()),
    }


def _unpack(told: pa.Table, word: bool) -> tuple[np.ndarray, np.ndarray]:
    """The keys and values that were packed for a block."""
    kind = np.dtype(np.int64 if word else np.float32)
    keys, values = [np.zeros(0, _U)], [np.zeros(0, kind)]
    for r in told.select(["word", "size", "keys", "values"]).to_pylist():
        if r["word"] == word:
            keys.append(np.cumsum(np.frombuffer(pa.decompress(r["keys"], 8 * r["size"], "zstd"), _U), dtype=_U))
            values.append(np.frombuffer(pa.decompress(r["values"], kind.itemsize * r["size"], "zstd"), kind))
    return np.concatenate(keys), np.concatenate(values)


def score_texts(docs: DataFrame, train: Column, order: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text by what the training texts (those where ``train`` holds) teach.

    Returns a row for each document: ``id``, ``train``, ``n_tokens`` (words and
    one end), ``n_known`` (tokens that training texts hold), ``train_tokens``,
    ``base_score`` (log10 probability by counts of single words, each raised by
    0.1) and ``score`` (log10 probability by the byte model with contexts of up
    to ``order`` bytes, 2 to 7, the text's end included). A-Z count as
    lower case. A null text is empty; without training texts all bytes are
    equally likely. Rows that repeat an id stay apart; other columns are
    ignored.

    Each key carries the list of blocks that ask for it: at most one number for
    every 16 MB of text.
    """
    if not 2 <= order <= 7:
        raise ValueError("order must be from 2 to 7")
    texts = text_blocks(docs, train, id_col, text_col)
    asked = texts.select("block", "texts").mapInArrow(_ask(order), "word boolean, key long, n long, block long")
    counts = written(asked.groupBy("word", "key").agg(F.sum("n").alias("n"), F.collect_list("block").alias("asked_by")), "byte_model")
    words, grams = counts.where("word"), counts.where(~F.col("word"))
    n, kinds = words.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    ends = texts.agg(F.coalesce(F.sum("learned"), F.lit(0))).first()[0]
    n, kinds = n + ends, kinds + (ends > 0)
    pairs = np.zeros((256, 256), np.int64)
    triples = grams.where("n > 0").select(F.col("key").bitwiseAND(0xFFFFFF).alias("triple")).distinct()
    for r in triples.groupBy(F.col("triple").bitwiseAND(0xFFFF).alias("pair")).agg(F.count(F.lit(1)).alias("n")).collect():  # 65,536 rows at most
        pairs[r.pair >> 8, r.pair & 255] = r.n

    def solve(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        key = rows.column("key").to_numpy().view(_U)
        values = context_scores(key, rows.column("n").to_numpy(), order, pairs).astype(np.float32)
        return pa.table(_answer(key, values, rows.column("asked_by").combine_chunks(), False))

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch.column("asked_by").flatten())
            if size >= 1 << 20:
                yield told(held)
                held, size = [], 0
        if held:
            yield told(held)

    def told(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held).combine_chunks()
        return pa.RecordBatch.from_pydict(
            _answer(rows.column("key").to_numpy().view(_U), rows.column("n").to_numpy(), rows.column("asked_by").combine_chunks(), True)
        )

    # A group holds different grams only, however often texts repeat them.
    near = F.shiftright("key", 8).bitwiseAND(0xFFFF).alias("near")
    answer = "asked_by long, word boolean, size long, keys binary, values binary"
    answers = (
        grams.select("key", "n", "asked_by", near).groupBy("near").applyInArrow(solve, answer)
        .unionByName(words.select("key", "n", "asked_by").mapInArrow(tell, answer))
    )

    def score(block: pa.Table, told: pa.Table) -> pa.Table:
        rows = pa.ipc.open_stream(block.column("texts")[0].as_py()).read_all()
        of_gram, of_word = Lookup(*_unpack(told, False)), Lookup(*_unpack(told, True))
        sums = np.zeros((4, len(rows)))
        for chunk in chunks(rows.column("text").to_pylist(), order):
            sums[0] += np.bincount(np.repeat(chunk.doc, chunk.size), of_gram(chunk.grams), len(rows))
            found = chunk.words()
            if len(found.hash):
                doc, count = chunk.doc[found.doc], of_word(found.hash)
                for i, add in enumerate((np.log10(count + 0.1), count > 0, np.ones(len(doc)))):
                    sums[i + 1] += np.bincount(doc, add, len(rows))
        tokens = sums[3] + 1
        base = sums[1] + np.log10(ends + 0.1) - tokens * np.log10(n + 0.1 * (kinds + 1))
        return pa.table(
            {
                "id": rows.column("id"), "train": rows.column("train"), "n_tokens": tokens.astype(np.int64), "n_known": sums[2].astype(np.int64) + (ends > 0),
                "train_tokens": np.full(len(rows), n), "base_score": base, "score": sums[0],
            }
        )

    id_type = docs.select(F.col(f"`{id_col}`")).schema[0].dataType.simpleString()
    return (
        texts.select("block", "texts")
        .groupBy("block")
        .cogroup(answers.groupBy("asked_by"))
        .applyInArrow(score, f"id {id_type}, train boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    )


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the whole ``documents`` table by a model of nine tenths of it; ids decide which tenth is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    scores = score_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), ~held_out)
    return scores.select(F.col("id").alias("doc_id"), (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
