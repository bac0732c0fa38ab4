"""Cut documents into tokens and pack them into training sequences."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.arrays import blocks
from folio.llm.words import with_fields

_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_WORD = re.compile(f"[{_LETTERS}]+")
# White space to a splitter but not to tokenizers, or a capital that may compose with the next character otherwise than its small letter.
_ODD = r"[\x1c-\x1f]|[A-Z][^\x00-\x{2ff}]"
_encoders: dict[str, WordEncoder] = {}


class WordEncoder:
    """Token ids of texts, for a tokenizer that drops white space and case and keeps letters and marks apart.

    Each different word or run of marks is encoded once and then looked up.
    Beyond ``most`` of them the memory starts afresh.
    """

    def __init__(self, path: str, most: int = 400_000) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        names = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(names.values()) + 1, bool)
        self.ends[[i for name, i in names.items() if name.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}
        self.most = most

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, fresh: list[str]) -> None:
        """Encode words by the model alone if plain, others of letters together, as each ends with a token that ends a word."""
        model = self.tokenizer.model
        words, rest = [], []
        for w in fresh:
            if w.isascii() and w.isalpha():
                self.known[w] = np.array([t.id for t in model.tokenize(w)], "<u4").tobytes()
            else:
                (words if _WORD.fullmatch(w) else rest).append(w)
        self.known.update(zip(rest, self._encode(rest)))
        for at in range(0, len(words), 10_000):
            some = words[at : at + 10_000]
            ids = np.frombuffer(self._encode([" ".join(some)])[0], "<u4")
            cuts = np.flatnonzero(self.ends[ids]) + 1
            if len(cuts) == len(some):
                found = [ids[a:b].tobytes() for a, b in zip([0, *cuts[:-1].tolist()], cuts.tolist())]
            else:
                found = self._encode(some)
            self.known.update(zip(some, found))

    def __call__(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit numbers."""
        if len(self.known) > self.most:
            self.known.clear()
        whole = pa.array(texts, pa.large_string())
        odd = pc.match_substring_regex(whole, _ODD)
        # A mark after a letter begins a token, so a space may stand between them.
        apart = pc.replace_substring_regex(pc.ascii_lower(pc.if_else(odd, "", whole)), f"([{_LETTERS}])([!-&(-/:-@])", r"\1 \2")
        split = pc.utf8_split_whitespace(apart)
        stretches = split.values.dictionary_encode()
        different = stretches.dictionary.to_pylist()
        self._learn([s for s in different if s not in self.known])

        # Each place in the texts takes the ids of its stretch.
        found = [self.known[s] for s in different]
        size = np.fromiter(map(len, found), np.int64, len(found)) // 4
        ids, begin = np.frombuffer(b"".join(found), "<u4"), np.cumsum(size) - size
        which = stretches.indices.to_numpy()
        ends = np.concatenate(([0], np.cumsum(size[which])))
        joined = ids[np.repeat(begin[which] - ends[:-1], size[which]) + np.arange(ends[-1])].tobytes()
        cuts = (4 * ends[split.offsets.to_numpy()]).tolist()
        return [self._encode([t])[0] if o else joined[a:b] for t, o, a, b in zip(texts, odd.to_pylist(), cuts, cuts[1:])]


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, text_col: str = "text", end_id: int = 0) -> DataFrame:
    """The tokens of every document, in pieces of at most ``capacity``.

    Returns the input's other columns and ``piece`` (from 0), ``start`` (the
    document's tokens before it), ``length`` and ``ids`` (little-endian
    unsigned 32-bit numbers); input columns of these names are replaced. Every
    document ends with ``end_id``; a null or empty text has only that.
    """
    kept = [c for c in docs.columns if c not in (text_col, "piece", "start", "length", "ids")]
    last = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoders.get(tokenizer) or _encoders.setdefault(tokenizer, WordEncoder(tokenizer))
        for block in blocks(batches, text_col):
            row, start, ids = [], [], []
            for i, found in enumerate(encoder([t or "" for t in block.column(text_col).to_pylist()])):
                found += last
                for at in range(0, len(found), 4 * capacity):
                    row.append(i)
                    start.append(at // 4)
                    ids.append(found[at : at + 4 * capacity])
            begin = np.array(start, np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    *(block.column(c).take(pa.array(row)) for c in kept),
                    pa.array((begin // capacity).astype(np.int32)),
                    pa.array(begin),
                    pa.array([len(x) // 4 for x in ids], pa.int64()),
                    pa.array(ids, pa.binary()),
                ],
                names=[*kept, "piece", "start", "length", "ids"],
            )

    schema = docs.select(*[F.col(f"`{c}`") for c in kept]).schema
    return docs.select(*[F.col(f"`{c}`") for c in kept], text_col).mapInArrow(cut, with_fields(schema, "piece int, start long, length long, ids binary"))


class Packing:
    """Some items in bins of one capacity, as lists of item numbers."""

    def __init__(self, sizes: list[int], capacity: int) -> None:
        self.sizes, self.capacity = sizes, capacity
        self.bins: list[list[int]] = []
        self.free: list[int] = []
        self.by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.some = 0  # bit n is set if a bin may have n free

    def _offer(self, b: int) -> None:
        free = self.free[b]
        self.by_free[free].append(b)
        self.some |= 1 << free

    def add_bin(self, items: list[int]) -> None:
        self.bins.append(items)
        self.free.append(self.capacity - sum(self.sizes[i] for i in items))
        self._offer(len(self.bins) - 1)

    def best_fit(self, items: list[int]) -> None:
        """Put each item where the least room stays."""
        for i in items:
            size = self.sizes[i]
            if fitting := self.some >> size:
                room = size + (fitting & -fitting).bit_length() - 1
                b = self.by_free[room].pop()
                if not self.by_free[room]:
                    self.some &= ~(1 << room)
                self.bins[b].append(i)
                self.free[b] -= size
                self._offer(b)
            else:
                self.add_bin([i])

    def fitness(self) -> tuple[int, int]:
        """Fewer bins first, then room gathered in few of them."""
        return -len(self.bins), sum(f * f for f in self.free)


def _cross(a: Packing, b: Packing, rng: random.Random) -> Packing:
    """Take well-filled bins from one parent, add those of the other that share no item, and best-fit the rest."""
    child, placed = Packing(a.sizes, a.capacity), bytearray(len(a.sizes))
    well = a.capacity // 200
    for parent, share in ((a, 0.7), (b, 1.0)):
        for items, free in zip(parent.bins, parent.free):
            if free <= well and rng.random() < share and not any(placed[i] for i in items):
                child.add_bin(items[:])
                for i in items:
                    placed[i] = 1
    rest = [i for i in range(len(placed)) if not placed[i]]
    # Slightly shuffled sizes give each child another order of fitting.
    rest.sort(key=lambda i: -a.sizes[i] * rng.uniform(0.9, 1.0))
    child.best_fit(rest)
    return child


def evolve(sizes: list[int], capacity: int, seeds: list[list[int]], turns: int, seed: int, population: int = 4) -> list[int]:
    """Pack items by a grouping genetic algorithm; returns each item's bin.

    ``seeds`` are packings to start from, in the same form. The search ends
    early at the least number of bins that the sizes allow.
    """
    rng = random.Random(seed)
    pool = []
    for bins in seeds:
        groups: dict[int, list[int]] = {}
        for i, b in enumerate(bins):
            groups.setdefault(b, []).append(i)
        pool.append(Packing(sizes, capacity))
        for items in groups.values():
            pool[-1].add_bin(items)
    while len(pool) < population:
        spread = 0.0 if not pool else 0.2
        pool.append(Packing(sizes, capacity))
        pool[-1].best_fit(sorted(range(len(sizes)), key=lambda i: -sizes[i] * (1 - spread * rng.random())))
    least = -(-sum(sizes) // capacity)
    for _ in range(turns):
        pool.sort(key=Packing.fitness, reverse=True)
        if len(pool[0].bins) <= least:
            break
        child = _cross(*rng.sample(pool, 2), rng)
        if child.fitness() > pool[-1].fitness():
            pool[-1] = child
    best = max(pool, key=Packing.fitness)
    found = [0] * len(sizes)
    for b, items in enumerate(best.bins):
        for i in items:
            found[i] = b
    return found


def pack(
    pieces: DataFrame,
    capacity: int = 2048,
    length_col: str = "length",
    group: int = 4096,
    islands: int = 2,
    epochs: int = 2,
    turns: int = 20,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset``: which sequence holds each piece, and where.

    Pieces (1 to ``capacity`` long) fill as few sequences as can be found;
    within a sequence they follow each other without gaps from 0. Every row
    comes back once; input columns of these names are replaced.

    Pieces are dealt at random into groups of about ``group``, so the work
    grows with their number. Each group is packed on several islands, each
    with its own population. After an epoch the best packing of each island
    moves to the others. The best of all is taken.
    """
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    rows = pieces.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("p"), F.monotonically_increasing_id().alias("_n")).checkpoint()
    groups = max(1, round(rows.count() / group))
    dealt = (
        rows.groupBy(F.pmod(F.xxhash64("_n"), F.lit(groups)).alias("group"))
        .agg(F.sort_array(F.collect_list(F.struct("_n", "p"))).alias("items"))
        .select("group", F.col("items.p").alias("p"))
        .checkpoint()
    )
    sizes = F.transform("p", lambda p: p[length_col].cast("int")).alias("sizes")
    packing = "array<int>"

    def epoch(number: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for g, island, lengths, seeds in zip(*(batch.column(c).to_pylist() for c in ("group", "island", "sizes", "seeds"))):
                    found = evolve(lengths, capacity, seeds, turns, hash((g, island, number)))
                    yield pa.record_batch({"group": pa.array([g], pa.int64()), "found": pa.array([found], pa.list_(pa.int32()))})

        return run

    bests = None
    for number in range(epochs):
        start = dealt.select("group", sizes)
        if bests is None:
            start = start.withColumn("seeds", F.array().cast(f"array<{packing}>"))
        else:
            start = start.join(bests, "group")
        each = start.withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(islands - 1)))).repartition(min(groups * islands, 10_000), "group", "island")
        bests = each.mapInArrow(epoch(number), f"group long, found {packing}").groupBy("group").agg(F.collect_list("found").alias("seeds")).checkpoint()
    # Fewest sequences first; then any.
    best = F.array_min(F.transform("seeds", lambda s: F.struct(F.array_max(s).alias("n"), s.alias("bins"))))["bins"]
    placed = dealt.join(bests.select("group", best.alias("bins")), "group").select("group", F.explode(F.arrays_zip("p", "bins")).alias("x"))
    sequence = F.col("group") * (1 << 24) + F.col("x.bins")
    per_sequence = placed.groupBy(sequence.alias("sequence_id")).agg(F.collect_list("x.p").alias("p"))
    offsets = F.transform("p", lambda p, i: F.aggregate(F.slice("p", 1, i), F.lit(0).cast("long"), lambda a, q: a + q[length_col]))
    return per_sequence.select("sequence_id", F.explode(F.arrays_zip("p", offsets.alias("offset"))).alias("x")).select("x.p.*", "sequence_id", F.col("x.offset").alias("offset"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum of each piece's ids."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    pieces = token_pieces(docs, tokenizer).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
