"""Set-overlap operators: co-reviewed book pairs and near-duplicate texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.llm.arrays import Texts, mix

_LOW = np.uint64((1 << 52) - 1)
_FACTORS = mix(np.arange(256, dtype=np.uint64), 8) | np.uint64(1)


def tiled_pair_counts(members: DataFrame, group: str, item: str, tile_size: int = 2000, task_pairs: int = 2_000_000) -> DataFrame:
    """Count, for every pair of items a < b, the groups containing both.

    ``members`` holds distinct (group, item) rows. A group of k items has
    k(k-1)/2 pairs, so a group that holds a large share of the rows must not
    be expanded by one task. Each group's items are split by hash into
    ceil(k / tile_size) tiles, and every pair of tiles (i <= j) becomes its
    own join key: a task then meets at most tile_size x tile_size pairs, and
    the work of a huge group spreads over many tasks. Pair counts are summed
    with map-side partial aggregation. Returns (a, b, common).

    The rows are few and small beside their pairs, so the number of tasks
    follows the pairs: each counts about ``task_pairs``, however many there are.
    """
    sizes = members.groupBy(group).agg(F.count(F.lit(1)).alias("_k"))
    total = sizes.agg(F.sum(F.col("_k") * (F.col("_k") - 1) / 2)).first()[0] or 0
    tasks = int(total // task_pairs) + 1
    tiles = F.greatest(F.lit(1), F.ceil(F.col("_k") / F.lit(tile_size))).cast("int")
    tiled = members.join(sizes, group).select(
        group, item, tiles.alias("_t"), F.pmod(F.xxhash64(item), tiles).cast("int").alias("_tile")
    )
    # Left copies pair tile i with every j >= i, right copies pair tile j with every i <= j.
    left = tiled.select(
        group,
        F.col(item).alias("_x"),
        F.col("_tile").alias("_i"),
        F.explode(F.sequence(F.col("_tile"), F.col("_t") - 1)).alias("_j"),
    )
    right = tiled.select(
        group,
        F.col(item).alias("_y"),
        F.explode(F.sequence(F.lit(0), F.col("_tile"))).alias("_i"),
        F.col("_tile").alias("_j"),
    )
    cell = [group, "_i", "_j"]
    pairs = left.repartition(tasks, *cell).join(right.repartition(tasks, *cell), cell).where(
        (F.col("_i") < F.col("_j")) | (F.col("_x") < F.col("_y"))
    ).where(F.col("_x") != F.col("_y"))
    return (
        pairs.select(F.least("_x", "_y").alias("a"), F.greatest("_x", "_y").alias("b"))
        .groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("common"))
    )


def normalized_text(c: Column) -> Column:
    """Lower-cased text with white-space runs collapsed, for comparison."""
    return F.trim(F.regexp_replace(F.lower(c), r"\s+", " "))


def shingle_sets(texts: pa.Array, k: int = 5) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of ``k`` characters of each text: set sizes, text numbers and 52-bit hashes, both sorted.

    A text shorter than ``k`` is one shingle, an empty one has none. At most 4096 texts.
    """
    whole = Texts(texts, lower=False)
    begin = np.append(np.flatnonzero((whole.bytes & 0xC0) != 0x80), len(whole.bytes))  # of each character
    bounds = np.searchsorted(begin, whole.bounds)
    length = np.diff(bounds)
    count = np.where(length > 0, np.maximum(length - k + 1, 1), 0)
    doc = np.repeat(np.arange(len(count)), count)
    first = np.arange(len(doc)) + (bounds[:-1] - np.cumsum(count) + count)[doc]
    hashes = whole.hashes(begin[first], begin[np.minimum(first + k, bounds[1:][doc])])
    both = np.unique(doc.astype(np.uint64) << np.uint64(52) | hashes & _LOW)
    doc = (both >> np.uint64(52)).astype(np.int64)
    return np.bincount(doc, minlength=len(texts)), doc, both & _LOW


def min_hashes(sizes: np.ndarray, hashes: np.ndarray, num: int) -> np.ndarray:
    """``num`` MinHash values for each set of ``shingle_sets``, none of them empty; one row per set."""
    starts = np.cumsum(sizes) - sizes
    found = np.empty((len(sizes), num), np.uint64)
    for i in range(num):
        x = (hashes + np.uint64(i)) * _FACTORS[i % len(_FACTORS)]
        x ^= x >> np.uint64(32)
        found[:, i] = np.minimum.reduceat(x * np.uint64(0xD6E8FEB86659FD93), starts)
    return found


def shared_shingles(a: pa.Array, b: pa.Array, k: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """How many shingles the texts of each row have in common, and how many in all."""
    sides = [shingle_sets(texts, k) for texts in (a, b)]
    both = np.sort(np.concatenate([doc.astype(np.uint64) << np.uint64(52) | hashes for _, doc, hashes in sides]))
    twice = both[1:][both[1:] == both[:-1]] >> np.uint64(52)
    common = np.bincount(twice.astype(np.int64), minlength=len(a))
    return common, sides[0][0] + sides[1][0] - common
