"""The trie of conversation prefixes, and what sharing them would save.

Conversations sorted by their turns are a trie in order: a conversation opens
the nodes that its predecessor lacks. Each stretch of this order (a shard) is
encoded as balanced parentheses. The closing parenthesis of a node delimits its
subtree, the pairs ``()`` in between are its leaves, and differences of running
totals are its sums.

Only nodes on the path of a shard's first or last conversation can have members
in other shards. These spines, with what hangs off them added up, are the input
of the next level, where they merge; the last level holds all that is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.words import broadcast_bounded
from folio.session import written

_WORD = r"[^\x20\x09-\x0D]+"
_MARK = 32  # characters of a turn's hash
_NONE = np.iinfo(np.int64).max
_PARTS = 5  # what a spine's node passes on: members, leaves, saved tokens, children, smallest member
_NO_ENDS = hashlib.sha256(b"").hexdigest()
_ROWS = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends_sha256 string, key string, parent_key string, path string, words array<long>, parts array<long>, ends string"
)


class Parentheses:
    """Balanced parentheses (1 opens, -1 closes) with the least excess of every block, and of blocks of blocks."""

    def __init__(self, steps: np.ndarray, block: int = 64) -> None:
        self.block = block
        self.excess = np.cumsum(steps, dtype=np.int32)
        self.levels = []
        least = self.excess
        while not self.levels or len(self.levels[-1]) > 1:
            padded = np.full(-(-len(least) // block) * block, np.iinfo(np.int32).max, np.int32)
            padded[: len(least)] = least
            self.levels.append(padded.reshape(-1, block))
            least = self.levels[-1].min(1)

    def close(self, opens: np.ndarray) -> np.ndarray:
        """Where the parentheses that open at these places close."""
        some = range(0, len(opens), 1 << 16)
        return np.concatenate([self._close(opens[i : i + (1 << 16)]) for i in some]) if len(opens) else opens

    def _close(self, opens: np.ndarray) -> np.ndarray:
        """The first place after each with a smaller excess: up to the block that holds it, then down to the place."""
        below = self.excess[opens] - 1
        found, level = opens.copy(), np.zeros(len(opens), np.int64)
        left, at = np.arange(len(opens)), opens
        for k, blocks in enumerate(self.levels):
            fits = (blocks[at // self.block] <= below[left, None]) & (np.arange(self.block) > (at % self.block)[:, None])
            has = fits.any(1)
            found[left[has]] = (at // self.block * self.block + fits.argmax(1))[has]
            level[left[has]] = k
            left, at = left[~has], (at // self.block)[~has]
        for k in range(len(self.levels) - 1, 0, -1):
            high = np.flatnonzero(level >= k)
            fits = self.levels[k - 1][found[high]] <= below[high, None]
            found[high] = found[high] * self.block + fits.argmax(1)
        return found


def _runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of every run, one run after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


class Shard:
    """The trie of some neighbouring paths; nodes are numbered in order of their opening, the root first.

    ``depth``, ``parent``, ``words``, ``size`` (nodes in the subtree) describe
    the nodes, ``end`` is the last node of each path.
    """

    def __init__(self, paths: pa.Array, words: pa.Array) -> None:
        text = "".join(paths.to_pylist()).encode()
        marks = np.frombuffer(text, f"S{_MARK}")
        self.marks = marks
        self.length = np.array([n // _MARK for n in map(len, paths.to_pylist())], np.int64)
        self.start = np.cumsum(self.length) - self.length
        shared = self._shared(marks)
        opened = self.length - shared
        self.end = np.cumsum(opened)
        new = _runs(self.start + shared, opened)
        self.words = np.append(0, np.array(words.flatten(), np.int64)[new])
        self.depth = np.append(0, _runs(shared + 1, opened))
        closed = np.append(0, self.length[:-1]) - shared
        steps = np.repeat(np.tile([-1, 1], len(opened)), np.stack([closed, opened], 1).ravel())
        steps = np.concatenate(([1], steps, np.full(self.length[-1] + 1, -1)))
        opens = np.flatnonzero(steps == 1)
        self.size = (Parentheses(steps).close(opens) - opens + 1) // 2
        self.leaf = steps[opens + 1] == -1
        self.parent = np.zeros(len(opens), np.int64)
        order = np.argsort(self.depth, kind="stable")
        self.by_depth = np.split(order, np.cumsum(np.bincount(self.depth))[:-1])
        for up, nodes in zip(self.by_depth, self.by_depth[1:]):
            self.parent[nodes] = up[np.searchsorted(up, nodes) - 1]

    def _shared(self, marks: np.ndarray) -> np.ndarray:
        """How many turns each path shares with the one before."""
        most = np.minimum(self.length[1:], self.length[:-1])
        differ = marks[_runs(self.start[1:], most)] != marks[_runs(self.start[:-1], most)]
        owner = np.repeat(np.arange(len(most)), most)[differ]
        at = _runs(np.zeros(len(most), np.int64), most)[differ]
        np.minimum.at(most, owner, at)
        return np.append(0, most)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """The values of each node's subtree, added up."""
        total = np.append(0, np.cumsum(values))
        at = np.arange(len(values))
        return total[at + self.size] - total[at]

    def least(self, values: np.ndarray) -> np.ndarray:
        """The least value of each node's subtree."""
        found = values.copy()
        for nodes in self.by_depth[:0:-1]:
            np.minimum.at(found, self.parent[nodes], found[nodes])
        return found

    def up_from(self, node: int) -> list[int]:
        """The nodes from the root to this one."""
        found = [node]
        while found[-1]:
            found.append(int(self.parent[found[-1]]))
        return found[::-1]

    def keys(self, path: int) -> list[str]:
        """A hash for every node from the root to a path's end, from its turns."""
        h = hashlib.md5()
        found = [h.hexdigest()]
        for mark in self.marks[self.start[path] : self.start[path] + self.length[path]]:
            h.update(mark)
            found.append(h.hexdigest())
        return found


def _inputs(shard: Shard, rows: pa.Table) -> np.ndarray:
    """What the paths bring to the nodes: each conversation to its last node, a spine to all of its nodes."""
    own = np.zeros((_PARTS, len(shard.depth)), np.int64)
    own[4] = _NONE
    if "conv_id" in rows.column_names:
        np.add.at(own[0], shard.end, 1)
        np.minimum.at(own[4], shard.end, rows.column("conv_id").to_numpy())
        return own
    parts = np.array(rows.column("parts").combine_chunks().flatten(), np.int64).reshape(-1, _PARTS)
    first = np.cumsum(shard.length + 1) - shard.length - 1
    node, depth = shard.end.copy(), shard.length.copy()
    left = np.arange(len(node))
    while len(left):
        given = parts[(first + depth)[left]]
        for k in range(_PARTS - 1):
            np.add.at(own[k], node[left], given[:, k])
        np.minimum.at(own[4], node[left], given[:, 4])
        left = left[depth[left] > 0]
        node[left] = shard.parent[node[left]]
        depth[left] -= 1
    return own


def _solve(rows: pa.Table, whole: bool, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The nodes that are complete within some neighbouring paths, and the spines for the next level (none if these paths are all)."""
    shard = Shard(rows.column("path").combine_chunks(), rows.column("words").combine_chunks())
    own = _inputs(shard, rows)
    children = own[3] + np.bincount(shard.parent[1:], minlength=len(shard.depth))
    n_convs = shard.sums(own[0])
    n_leaves = shard.sums(own[1] + (shard.leaf & (own[3] == 0)))
    saved = shard.sums(own[2] + (n_convs - 1) * shard.words)
    first = shard.least(own[4])
    ends = [shard.up_from(int(shard.end[i])) for i in (0, -1)]
    spine = np.zeros(len(shard.depth), bool)
    if not whole:
        spine[ends[0] + ends[1]] = True
    from_conversations = "conv_id" in rows.column_names
    key = np.full(len(shard.depth), None, object)
    for path in (0, len(shard.end) - 1) if from_conversations else range(len(shard.end)):
        key[shard.up_from(int(shard.end[path]))] = shard.keys(path)
    digest = np.full(len(shard.depth), _NO_ENDS if from_conversations else None, object)
    if from_conversations:
        ids = rows.column("conv_id").to_pylist()
        cuts = np.flatnonzero(np.append(True, shard.end[1:] != shard.end[:-1])).tolist()
        parts = []
        for a, b in zip(cuts, [*cuts[1:], len(ids)]):
            text, node = ",".join(map(str, ids[a:b])), shard.end[a]
            if spine[node]:
                parts.append((key[node], ids[a], text))
            else:
                digest[node] = hashlib.sha256(text.encode()).hexdigest()
        yield _batch(dict(zip(("key", "conv_id", "ends"), zip(*parts))) if parts else {}, len(parts), schema)
    done = np.flatnonzero(~spine)
    above = shard.parent[done]
    known = ~spine[above] & (done > 0)
    yield _batch(
        {
            "conv_id": first[done], "depth": shard.depth[done], "parent_conv_id": pa.array(first[above], mask=~known),
            "n_convs": n_convs[done], "n_children": children[done], "n_leaves": n_leaves[done], "saved_tokens": saved[done],
            "ends_sha256": digest[done], "key": key[done], "parent_key": pa.array(np.where(spine[above], key[above], None), pa.string()),
        },
        len(done), schema,
    )
    if whole:
        return
    hangs = np.flatnonzero(~spine & spine[shard.parent])
    for k, values in enumerate((n_convs, n_leaves, saved, np.ones_like(saved))):
        np.add.at(own[k], shard.parent[hangs], values[hangs])
    np.minimum.at(own[4], shard.parent[hangs], first[hangs])
    paths = rows.column("path")
    for path, nodes in zip((0, len(shard.end) - 1), ends):
        given = own[:, nodes].T
        yield _batch({"path": [paths[path].as_py()], "words": [shard.words[nodes[1:]]], "parts": [given.ravel()]}, 1, schema)
        # What both paths share is passed on once.
        own[:4, nodes] = 0
        own[4, nodes] = _NONE
        if ends[0] == ends[1]:
            return


def _batch(columns: dict, rows: int, schema: pa.Schema) -> pa.RecordBatch:
    """A batch with nulls for the columns that are left out."""
    made = [pa.array(columns[f.name]).cast(f.type) if f.name in columns else pa.nulls(rows, f.type) for f in schema]
    return pa.RecordBatch.from_arrays(made, schema=schema)


def _level(paths: DataFrame, whole: bool, most: int) -> DataFrame:
    """Solve sorted paths in shards of about ``most`` turns (in one, if ``whole``), and write what comes out."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    schema = to_arrow_schema(StructType.fromDDL(_ROWS))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, turns = [], 0
        for batch in batches:
            if not len(batch):
                continue
            held.append(batch)
            turns += len(batch.column("words").flatten()) + len(batch)
            if turns >= most and not whole:
                yield from _solve(pa.Table.from_batches(held), whole, schema)
                held, turns = [], 0
        if held:
            yield from _solve(pa.Table.from_batches(held), whole, schema)

    return written(paths.mapInArrow(solve, _ROWS), "prefix_trie")


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Each conversation as the hashes of its turns (role and text) in order, with the number of words of each turn.

    Texts stay where they are: only hashes and counts are shuffled. Turns with
    equal numbers are ordered by their hash, those without a number come first.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    mark = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    words = F.regexp_count(text, F.lit(_WORD)).cast("long")
    told = turns.select("conv_id", F.struct("turn", mark.alias("mark"), words.alias("words")).alias("t"))
    if conversations is not None:
        told = told.unionByName(conversations.select("conv_id", F.lit(None).cast(told.schema["t"].dataType).alias("t")))
    ordered = told.where(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return ordered.select("conv_id", F.array_join("t.mark", "").alias("path"), F.col("t.words").alias("words"))


def _end_digests(parts: DataFrame) -> DataFrame:
    """The hash of each spine node's own conversations, from the lists that the shards made, read one at a time."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, h = None, hashlib.sha256()
        for batch in batches:
            for at, ends in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist()):
                if at == key:
                    h.update(b"," + ends.encode())
                    continue
                if key is not None:
                    yield pa.RecordBatch.from_pylist([{"key": key, "_ends": h.hexdigest()}])
                key, h = at, hashlib.sha256(ends.encode())
        if key is not None:
            yield pa.RecordBatch.from_pylist([{"key": key, "_ends": h.hexdigest()}])

    return parts.select("key", "conv_id", "ends").repartition("key").sortWithinPartitions("key", "conv_id").mapInArrow(digest, "key string, _ends string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, most: int = 200_000) -> DataFrame:
    """A row for every distinct beginning of a conversation, from the empty one on.

    ``turns`` has ``conv_id`` (a whole number), ``turn``, ``role`` and
    ``text``; ``conversations`` may add ids of conversations without turns.
    Other columns are ignored. A null role or text counts as empty; turns
    without a conversation are left out; no conversations give no rows.

    Returns ``conv_id`` (the smallest with this beginning), ``depth`` (turns),
    ``parent_conv_id``, ``n_convs`` (conversations with this beginning),
    ``n_children``, ``n_leaves`` (beginnings below, or itself, that none
    continues), ``saved_tokens`` (words that need no second reading if this
    beginning and all below it are read once) and ``ends_sha256`` (a hash of
    the conversations that end here).

    A task holds a shard of about ``most`` turns as hashes and numbers. A
    conversation's own turns are held together in this form.
    """
    paths = written(conversation_paths(turns, conversations), "prefix_trie")
    order = ["path", "conv_id"]
    levels = [_level(paths.repartitionByRange(*order).sortWithinPartitions(*order), False, most)]
    whole = False
    while not whole:
        spines = levels[-1].where(F.col("path").isNotNull()).select("path", "words", "parts")
        rows, held = spines.agg(F.count(F.lit(1)), F.sum(F.size("words") + 1)).first()
        whole = rows <= 8 or held <= 5 * most
        spines = spines.coalesce(1) if whole else spines.repartitionByRange(ceil(held / (5 * most)), "path")
        levels.append(_level(spines.sortWithinPartitions("path"), whole, most))
    nodes = levels[0]
    for level in levels[1:]:
        nodes = nodes.unionByName(level)
    nodes = nodes.where(F.col("depth").isNotNull()).drop("path", "words", "parts", "ends")
    merged = nodes.where(F.col("ends_sha256").isNull())
    above = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("_above"))
    ends = _end_digests(levels[0].where(F.col("ends").isNotNull()))
    return (
        nodes.join(broadcast_bounded(above), "parent_key", "left")
        .join(broadcast_bounded(ends), "key", "left")
        .select(
            "conv_id", "depth", F.coalesce("parent_conv_id", "_above").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
            "saved_tokens", F.coalesce("ends_sha256", "_ends", F.lit(_NO_ENDS)).alias("ends_sha256"),
        )
    )
