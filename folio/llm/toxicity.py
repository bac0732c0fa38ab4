"""Score texts for toxicity and find the sentences that offend."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.arrays import MARKS, Words, blocks, mix
from folio.llm.words import with_fields

#: Words are hashed to so many features.
FEATURES = 1 << 18
#: Besides the word itself, its beginnings of so many bytes: inflected and compound forms share them.
STEMS = (5, 7, 9)
#: Bytes of text that are worked on at once: the arrays of their words take many times as much.
BLOCK = 1 << 18
_ENDS = np.isin(np.arange(256), [ord(c) for c in ".!?\n"])


def _sentences(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words, the features of each (a row a word), and the first word of each sentence.

    Sentences end with a full stop, exclamation or question mark, or line.
    """
    words = Words(texts, MARKS, lower=True)
    ends = np.concatenate(([0], np.cumsum(_ENDS[words.bytes])))
    new = np.ones(len(words.start), bool)
    new[1:] = (ends[words.start[1:]] != ends[words.start[:-1]]) | (words.doc[1:] != words.doc[:-1])
    stems = [mix(words.hashes(words.start, np.minimum(words.start + n, words.end)), n) for n in STEMS]
    features = (np.stack([words.hash, *stems], axis=1) % np.uint64(FEATURES)).astype(np.int32)
    return words, features, np.flatnonzero(new)


def _chances(features: np.ndarray, first: np.ndarray, weights: np.ndarray, bias: float) -> np.ndarray:
    """The chance that each sentence offends."""
    sums = np.add.reduceat(weights[features].sum(axis=1), first) if len(first) else np.zeros(0)
    return 1 / (1 + np.exp(-np.clip(sums + bias, -30, 30)))


def train(texts: pa.Array, toxic: np.ndarray, steps: int = 200, rate: float = 0.3, penalty: float = 2e-4, least_docs: int = 4, least_pull: float = 1.0, toxic_cost: float = 3.0) -> tuple[np.ndarray, float]:
    """Learn word weights and a bias from texts and their labels (0 or 1).

    A text is toxic if any of its sentences is: its chance is one minus the
    product of the chances that each sentence is clean (noisy-or). Weights are
    learnt by gradient steps on that chance, with an L1 penalty that keeps most
    at 0. Features in fewer than ``least_docs`` texts are left out, and those
    about as frequent in toxic texts as in all (within ``least_pull`` standard
    deviations). Missing a toxic text costs ``toxic_cost`` times a false alarm.
    """
    batch = pa.record_batch({"text": texts, "toxic": toxic})
    held, held_toxic = np.zeros(FEATURES), np.zeros(FEATURES)
    for block in blocks(iter([batch]), most=BLOCK):
        words, features, _ = _sentences(block.column("text"))
        pairs = np.unique(words.doc.astype(np.int64)[:, None] * FEATURES + features)
        held += np.bincount(pairs % FEATURES, minlength=FEATURES)
        held_toxic += np.bincount(pairs % FEATURES, block.column("toxic").to_numpy()[pairs // FEATURES], FEATURES)
    share = toxic.mean()
    apart = np.abs(held_toxic - share * held) >= least_pull * np.sqrt(held * share * (1 - share))
    common = (held >= least_docs) & apart
    slots = np.flatnonzero(common)
    slot_of = np.cumsum(common, dtype=np.int32) - 1

    # Of each block: its first text, the text of each sentence, and the common features with the sentence of each.
    parts = []
    n_docs = 0
    for block in blocks(iter([batch]), most=BLOCK):
        words, features, first = _sentences(block.column("text"))
        sentence = np.repeat(np.arange(len(first), dtype=np.int32), np.diff(np.append(first, len(features))))
        used = common[features]
        parts.append((n_docs, len(block), words.doc[first].astype(np.int32), np.broadcast_to(sentence[:, None], features.shape)[used], slot_of[features[used]]))
        n_docs += len(block)
    weights, bias = np.zeros(len(slots)), -6.0
    square, square_bias = np.full(len(slots), 1e-8), 1e-8
    y = toxic.astype(float)
    for _ in range(steps):
        grad, total = np.zeros(len(slots)), 0.0
        # A text lies whole in one block, so only the sums of the slopes go from block to block.
        for begin, n, doc, sentence, slot in parts:
            z = np.clip(np.bincount(sentence, weights[slot], len(doc)) + bias, -30, 30)
            p = 1 / (1 + np.exp(-z))
            clean = np.exp(np.bincount(doc, np.log1p(-p), n))
            pull = np.where(y[begin : begin + n] == 1, -toxic_cost * clean / np.maximum(1 - clean, 1e-9), 1.0)
            slope = pull[doc] * p / len(y)
            grad += np.bincount(slot, slope[sentence], len(slots))
            total += slope.sum()
        square += grad**2
        step = rate / np.sqrt(square)
        weights -= step * grad
        weights = np.sign(weights) * np.maximum(np.abs(weights) - step * penalty, 0)
        square_bias += total**2
        bias -= rate * total / np.sqrt(square_bias)
    full = np.zeros(FEATURES)
    full[slots] = weights
    return full, float(bias)


def fit_on_sample(docs: DataFrame, labels: DataFrame, text_col: str = "text", most: int = 6000) -> tuple[np.ndarray, float]:
    """Train on at most about ``most`` labelled documents, chosen by a hash of the id.

    ``docs`` and ``labels`` (doc_id, toxic) meet on doc_id; rows without a
    label or text are left out. Without any row of both labels nothing is learnt, and
    every text scores near 0.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic").dropDuplicates(["doc_id"])
    count = known.count()
    luck = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1 << 30)) / float(1 << 30)
    chosen = F.broadcast(known.where(luck < most / max(count, 1)))
    rows = docs.select("doc_id", F.col(text_col).alias("text")).where(F.col("text").isNotNull()).join(chosen, "doc_id").select("text", "toxic").toArrow()
    toxic = rows.column("toxic").to_numpy()
    if len(set(toxic.tolist())) < 2:
        return np.zeros(FEATURES), -6.0
    return train(rows.column("text").cast(pa.large_string()).combine_chunks(), toxic)


def score_texts(docs: DataFrame, model: tuple[np.ndarray, float], text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """Add ``score`` and ``offending`` to every row.

    ``score``, 0 to 1, is the chance that any sentence is toxic; a null or
    empty text has 0. ``offending`` lists the sentences of which each alone
    reaches the threshold, or the worst one if only together they do; it is
    empty below the threshold. Input columns of these names are replaced.
    """
    weights, bias = model
    used = np.flatnonzero(weights)
    shared = docs.sparkSession.sparkContext.broadcast((used, weights[used], bias))
    kept = docs.drop("score", "offending")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used, some, bias = shared.value
        weights = np.zeros(FEATURES)
        weights[used] = some
        for block in blocks(batches, text_col, most=BLOCK):
            words, features, first = _sentences(block.column(text_col))
            chance = _chances(features, first, weights, bias)
            doc = words.doc[first]
            total = 1 - np.exp(np.bincount(doc, np.log1p(-chance), len(block)))
            total = np.clip(total, 0, 1)
            offending: list[list[str]] = [[] for _ in range(len(block))]
            last = np.concatenate((first[1:], [len(words.start)])) - 1 if len(first) else first
            texts = block.column(text_col)
            for i in np.flatnonzero(total >= threshold).tolist():
                of = np.arange(*np.searchsorted(doc, [i, i + 1]))
                worst = of[chance[of] >= threshold]
                raw = texts[i].as_py().encode()
                for k in worst if len(worst) else [of[np.argmax(chance[of])]]:
                    begin, end = (int(x - words.bounds[i]) for x in (words.start[first[k]], words.end[last[k]]))
                    offending[i].append(raw[begin:end].decode(errors="replace"))
            yield pa.RecordBatch.from_arrays(
                [*block.columns, pa.array(total), pa.array(offending, pa.list_(pa.string()))], names=[*block.schema.names, "score", "offending"]
            )

    return kept.mapInArrow(score, with_fields(kept.schema, "score double, offending array<string>"))


def held_out(id_col: str = "doc_id") -> Column:
    """A fifth of the documents, by their id, whose labels are never learnt."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that has not seen the held-out labels."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out())
    return score_texts(docs, fit_on_sample(docs, labels)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
