"""Deal records into shards of nearly equal size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def text_bytes(text_col: str) -> Column:
    """Bytes of the UTF-8 text (0 for null) plus 16 for the record around it."""
    return F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + 16


def _range_of(key: Column, cuts: list[int]) -> Column:
    """How many of the sorted cuts are at or below the key, by binary search."""
    if not cuts:
        return F.lit(0)
    steps = [1 << b for b in reversed(range(len(cuts).bit_length()))]
    at = lambda n: F.get(F.lit(cuts), n - 1)
    return F.aggregate(F.lit(steps), F.lit(0), lambda n, step: n + F.when(at(n + step) <= key, step).otherwise(0))


def _sample_cuts(keyed: DataFrame, draws: int, ranges: int, total: int) -> list[int]:
    """Quantiles of a sample in which each record's chance grows with its size."""
    chance = F.col("size") * F.lit(draws / total)
    luck = F.pmod(F.xxhash64("_key", F.lit(11)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    at = [i / ranges for i in range(1, ranges)]
    found = keyed.where(luck < chance).agg(F.percentile_approx("_key", at, 10 * ranges)).first()[0]
    return sorted(set(found or []))


def assign_shards(
    docs: DataFrame,
    shards: int,
    size: Column,
    group: Column,
    member: Column,
    ranges_per_shard: int = 64,
    draws_per_range: int = 20,
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` to every record.

    Shards hold nearly equal sums of ``size``; ``slot`` numbers a shard's
    records from 0 without gaps. Records with the same ``group`` value get
    neighbouring keys, so a group lies in one shard or, at a shard's edge or
    when it is larger than a shard, in adjoining ones. Repeated records each
    get a slot; an empty table stays empty. Input columns named like the
    added ones are replaced.

    Splitters are quantiles of a size-weighted sample of the keys (at most
    about ``shards * ranges_per_shard * draws_per_range`` draws). They cut the
    keys into many small ranges, whose exact sizes are then summed. Ranges
    that turn out over twice their due share are cut again by a sample of
    their own until they fit or hold a single key. Whole ranges, in order,
    fill the shards, and each range is one sorted part of a shard.
    """
    kept = [c for c in docs.columns if c not in ("size", "shard", "slot")]
    # The group decides the upper 40 bits, the member the lower 24.
    key = F.shiftleft(F.shiftright(F.xxhash64(group), 24), 24) + F.pmod(F.xxhash64(member, group), F.lit(1 << 24))
    keyed = docs.select(*[F.col(f"`{c}`") for c in kept], size.alias("size"), key.alias("_key"))
    slim = keyed.select("_key", "size").checkpoint()
    total = slim.agg(F.sum("size")).first()[0] or 1
    ranges = shards * ranges_per_shard
    due = total / ranges
    cuts = _sample_cuts(slim, ranges * draws_per_range, ranges, total)
    while True:
        sums = slim.groupBy(_range_of(F.col("_key"), cuts).alias("_range")).agg(
            F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n"), F.min("_key").alias("low"), F.max("_key").alias("high")
        )
        table = sorted(sums.collect())  # one row a range
        over = [r for r in table if r.bytes > 2 * due and r.low < r.high]
        finer = set(cuts)
        if over:
            full = slim.withColumn("_range", _range_of(F.col("_key"), cuts)).where(F.col("_range").isin([r[0] for r in over]))
            parts = full.groupBy("_range").agg(F.percentile_approx("_key", [i / 8 for i in range(1, 8)], 1000).alias("at"))
            for r in parts.collect():
                finer.update(r["at"])
            # The lowest key cannot split a range that begins with it; the one after it can.
            finer.update(r.low + 1 for r in over)
        if len(finer) == len(cuts):
            break
        cuts = sorted(finer)

    placed, before, rows = [], 0, {}
    for r in table:
        shard = min(shards - 1, int((before + r.bytes / 2) * shards / total))
        placed.append((r[0], shard, rows.get(shard, 0)))
        rows[shard] = rows.get(shard, 0) + r.n
        before += r.bytes
    where = docs.sparkSession.createDataFrame(placed, "_range int, shard int, _first long")
    in_range = Window.partitionBy("_range").orderBy("_key")
    return (
        keyed.withColumn("_range", _range_of(F.col("_key"), cuts))
        .withColumn("_nth", F.row_number().over(in_range) - 1)
        .join(F.broadcast(where), "_range")
        .select(*[F.col(f"`{c}`") for c in kept], "size", "shard", (F.col("_first") + F.col("_nth")).alias("slot"))
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write one folder ``shard=N`` for each shard, its rows sorted by slot within each file."""
    assigned.repartition("shard", F.floor(F.col("slot") / 1_000_000)).sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes, equal texts side by side."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return assign_shards(docs, 40, text_bytes("text"), F.coalesce("text", F.lit("")), F.col("doc_id")).select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
