"""Co-review and near-copy analyses over the review table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.llm.arrays import blocks, mix
from folio.operators import similarity as SIM
from folio.operators.graph import connected_components
from folio.plans.reviews import RAW_REVIEW_COLUMNS
from folio.session import written


def co_reviewed_pairs(reviews: DataFrame, m: int = 3, tile_size: int = 2000) -> DataFrame:
    """Pairs of books a < b sharing at least m distinct reviewers, with the
    number shared and the Jaccard similarity of their reviewer sets.

    ``reviews`` are normalised. Every reviewer takes part, the prolific ones
    included; their book lists are expanded tile by tile (see
    ``tiled_pair_counts``), so no single task enumerates them whole.
    """
    if m < 1:
        raise ValueError("m must be at least 1")
    members = reviews.where(F.col("reviewer_id").isNotNull()).select("reviewer_id", "asin").distinct()
    sizes = members.groupBy("asin").agg(F.count(F.lit(1)).alias("n"))
    # A book with fewer reviewers is in no such pair.
    able = members.join(sizes.where(F.col("n") >= m), "asin", "left_semi")
    counts = SIM.tiled_pair_counts(able, "reviewer_id", "asin", tile_size).where(F.col("common") >= m)
    return (
        counts.join(sizes.select(F.col("asin").alias("a"), F.col("n").alias("na")), "a")
        .join(sizes.select(F.col("asin").alias("b"), F.col("n").alias("nb")), "b")
        .select(
            F.col("a").alias("asin_a"),
            F.col("b").alias("asin_b"),
            "common",
            (F.col("common") / (F.col("na") + F.col("nb") - F.col("common"))).alias("jaccard"),
        )
    )


def review_key(df: DataFrame) -> F.Column:
    """Identity of a review row: a digest of all ten raw columns (exact
    repeats share it, as they are the same review)."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in RAW_REVIEW_COLUMNS])), 256)


def _buckets(bands: int, rows: int, shingle: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """From rows (id, text): the buckets of each different text that a task meets, with a sketch of its MinHash values.

    The sketch holds the last two bits of 64 values, the first ones in ``s0`` and the others in ``s1``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for block in blocks(batches, most=1 << 17):
            fresh = []
            for x in block.column("id").to_pylist():
                fresh.append(x not in seen)
                seen.add(x)
            block = block.filter(pa.array(fresh))
            if not len(block):
                continue
            sizes, _, hashes = SIM.shingle_sets(block.column("text"), shingle)
            least = SIM.min_hashes(sizes, hashes, max(bands * rows, 64))
            planes = [np.packbits((least[:, :64] >> np.uint64(bit) & np.uint64(1)).astype(np.uint8), axis=1).view(np.int64)[:, 0] for bit in (0, 1)]
            bucket = np.repeat(np.arange(bands, dtype=np.uint64)[None], len(block), axis=0)
            for i in range(rows):
                bucket = mix(bucket + least[:, i : bands * rows : rows], i)
            of = np.repeat(np.arange(len(block)), bands)
            columns = {"bucket": bucket.view(np.int64).ravel(), "id": block.column("id").to_numpy()[of], "s0": planes[0][of], "s1": planes[1][of]}
            yield pa.record_batch({name: pa.array(column) for name, column in columns.items()})

    return run


def _similar(threshold: float, shingle: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """From rows (u, v, a, b): u and v of those whose texts a and b have similar shingle sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(iter([batch]), "a", most=1 << 19):
                common, union = SIM.shared_shingles(part.column("a"), part.column("b"), shingle)
                yield part.select(["u", "v"]).filter(pa.array(common >= threshold * union))

    return run


def near_copy_groups(
    docs: DataFrame, key: str, text: str, threshold: float = 0.8, shingle: int = 5, bands: int = 20, rows: int = 4
) -> DataFrame:
    """Groups of rows whose texts are near copies.

    Texts are lower-cased with spacing collapsed, equal ones are taken once, and
    cut into character shingles over their whole length. ``bands * rows``
    MinHash values per text, split into bands, send likely copies to common
    buckets. Every text of a bucket is compared with two of its texts, chosen
    anew by hash in each band (never all pairs of a bucket). A link needs a
    Jaccard similarity of the real shingle sets of ``threshold`` or more; two
    texts just at 0.8 share no bucket in about 3 of 100,000 cases. Groups are
    the connected components of the links.

    Most texts of a bucket are not alike. Sketches of the MinHash values travel
    with the buckets and rule such pairs out where they meet (and about 3 in a
    million that are just at the threshold), so only texts that are likely
    copies are brought together.

    Rows with the same ``key`` are one row; rows without text are in no group.
    Returns ``key``, group_key (the group's smallest key) and group_size for
    every row in a group of two or more.
    """
    docs = (
        docs.select(key, SIM.normalized_text(F.col(text)).alias("text"))
        .where(F.col("text") != "")
        .withColumn("id", F.xxhash64("text"))
    )
    texts = docs.select("id", "text")
    banded = texts.mapInArrow(_buckets(bands, rows, shingle), "bucket long, id long, s0 long, s1 long")
    text_of, drawn = F.struct("id", "s0", "s1"), F.xxhash64("bucket", "id")
    of_bucket = Window.partitionBy("bucket")
    chosen = F.array(F.min_by(text_of, drawn).over(of_bucket), F.max_by(text_of, drawn).over(of_bucket))
    # Two bits of a MinHash value differ in three quarters of the cases where the values do.
    differ = 0.75 * (1 - threshold)
    most = int(64 * differ + 5 * (64 * differ * (1 - differ)) ** 0.5)
    apart = F.bit_count(F.col("s0").bitwiseXOR(F.col("c.s0")).bitwiseOR(F.col("s1").bitwiseXOR(F.col("c.s1"))))
    pairs = written(
        banded.withColumn("chosen", chosen)
        .select("id", "s0", "s1", F.explode("chosen").alias("c"))
        .where((F.col("id") != F.col("c.id")) & (apart <= most))
        .select(F.least("id", "c.id").alias("u"), F.greatest("id", "c.id").alias("v"))
        .distinct(),
        "near_copies",
    )
    ends = lambda links: links.select(F.explode(F.array("u", "v")).alias("id")).distinct()
    wanted = written(texts.join(ends(pairs), "id", "left_semi").dropDuplicates(["id"]), "near_copies")
    side = lambda end, name: wanted.select(F.col("id").alias(end), F.col("text").alias(name))
    links = written(pairs.join(side("u", "a"), "u").join(side("v", "b"), "v").select("u", "v", "a", "b").mapInArrow(_similar(threshold, shingle), "u long, v long"), "near_copies")
    members = docs.select(key, "id").dropDuplicates([key]).join(connected_components(ends(links), links), "id", "left").select(key, F.coalesce("component", "id").alias("_group"))
    members = written(members, "near_copies")
    groups = members.groupBy("_group").agg(F.min(key).alias("group_key"), F.count(F.lit(1)).alias("group_size"))
    return members.join(groups.where(F.col("group_size") > 1), "_group").select(key, "group_key", "group_size")


def near_duplicate_reviews(reviews: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Groups of reviews whose texts are near copies, as near_copy_groups finds them.

    ``reviews`` are raw; exact repeats of a row are one review. Returns one row
    per review in a group of two or more: review_key, asin, reviewerID,
    group_key (smallest key of the group), group_size.
    """
    docs = reviews.select(review_key(reviews).alias("review_key"), "asin", "reviewerID", "reviewText")
    groups = near_copy_groups(docs, "review_key", "reviewText", threshold)
    found = docs.select("review_key", "asin", "reviewerID").join(groups, "review_key").dropDuplicates(["review_key"])
    return found.select("review_key", "asin", "reviewerID", "group_key", "group_size")


def copied_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews that copy another, with the one they copy: the earliest of their
    group (without a time last; ties go to the smallest id).

    ``reviews`` has review_id, unixReviewTime and reviewText. Returns review_id
    and original_id.
    """
    groups = near_copy_groups(reviews, "review_id", "reviewText")
    timed = groups.join(reviews.select("review_id", "unixReviewTime"), "review_id")
    order = F.struct(F.col("unixReviewTime").isNull(), "unixReviewTime", "review_id")
    originals = timed.groupBy("group_key").agg(F.min_by("review_id", order).alias("original_id"))
    return timed.join(originals, "group_key").where(F.col("review_id") != F.col("original_id")).select("review_id", "original_id")


def copied_review_impact(reviews: DataFrame, copies: DataFrame) -> DataFrame:
    """Score of every book with and without copied reviews.

    ``copies`` come from copied_reviews. Returns asin, review_count,
    copied_count, avg_rating (over all reviews) and own_rating (over those that
    are no copies); a copy counts for the book it is posted for.
    """
    marked = reviews.where(F.col("asin").isNotNull()).join(copies.select("review_id", F.lit(True).alias("_copy")), "review_id", "left")
    return marked.groupBy("asin").agg(
        F.count(F.lit(1)).alias("review_count"), F.count("_copy").alias("copied_count"),
        F.avg("overall").alias("avg_rating"), F.avg(F.when(F.col("_copy").isNull(), F.col("overall"))).alias("own_rating"),
    )
