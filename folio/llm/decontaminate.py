"""Find passages of benchmark items in documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.words import broadcast_bounded, row_key, words_of


def _shingle(words: str, at: Column, size: int) -> Column:
    """Hash of ``size`` words from position ``at`` (from 0); null beyond the end."""
    parts = [F.get(F.col(words), at + i) for i in range(size)]
    return F.when(at + size <= F.size(words), F.xxhash64(*parts, F.lit(size)))


def item_windows(items: DataFrame, id_col: str = "item_id", text_col: str = "text", window: int = 10) -> DataFrame:
    """Every run of ``window`` words of every item, as rows (item, window).

    An item with fewer words is one window; one without words has none.
    """
    return (
        items.select(F.col(id_col).alias("item"), words_of(F.col(text_col)).alias("_w"))
        .where(F.size("_w") > 0)
        .withColumn("_at", F.explode(F.sequence(F.lit(0), F.greatest(F.size("_w") - window, F.lit(0)))))
        .select("item", F.slice("_w", F.col("_at") + 1, F.lit(window)).alias("window"))
        .distinct()
    )


def benchmark_hits(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 10,
    shingle: int = 3,
) -> DataFrame:
    """Which words of each document stand inside a window of a benchmark item.

    Returns one row per input row: the id, ``n_words``, ``spans`` (sorted
    array of start and end of each occurrence, in words from 0, end excluded),
    ``n_hit`` (words inside any span) and ``items`` (sorted array of items with
    an occurring window). A null or empty text has no words and no hits.
    Repeated rows each come back.

    A window is a set of short word shingles, all of which a document must
    hold. They are ordered by how often they occur in all documents, and only
    the rarest is joined (a window with a shingle that occurs nowhere is
    dropped). Its offset gives the one place where the window can stand; if
    that place lies within the document, all of its words are compared.
    """
    windows = item_windows(items, item_id_col, item_text_col, window).checkpoint()
    distinct = windows.select("window").distinct()
    sizes = sorted({min(shingle, r[0]) for r in distinct.select(F.size("window")).distinct().collect()}) or [shingle]
    parts = (
        distinct.withColumn("_size", F.least(F.size("window"), F.lit(shingle)))
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.size("window") - F.col("_size"))))
        .withColumn("_h", F.coalesce(*[F.when(F.col("_size") == s, _shingle("window", F.col("offset"), s)) for s in sizes]))
        .select("window", "offset", "_h")
        .checkpoint()
    )
    key = [F.col(id_col).alias("_id"), *row_key(id_col, text_col)]
    # One position more than there are words: its row stands for the document itself.
    places = docs.select(*key, words_of(F.col(text_col)).alias("_w")).withColumn(
        "_at", F.explode(F.sequence(F.lit(0), F.size("_w")))
    )
    hashes = [_shingle("_w", F.col("_at"), s) for s in sizes]
    probed = places.withColumn("_h", hashes[0] if len(sizes) == 1 else F.explode(F.array(*hashes)))

    known = broadcast_bounded(parts.select("_h").distinct())
    counts = probed.select("_h").join(known, "_h").groupBy("_h").agg(F.count(F.lit(1)).alias("_n"))
    rarest = (
        parts.join(counts, "_h", "left")
        .groupBy("window")
        .agg(F.min(F.struct(F.coalesce("_n", F.lit(0)).alias("n"), "_h", "offset")).alias("_r"))
        .where(F.col("_r.n") > 0)
        .select(F.col("_r._h").alias("_h"), F.col("_r.offset").alias("offset"), "window")
    )
    start = F.col("_at") - F.col("offset")
    stands = (start >= 0) & (start + F.size("window") <= F.size("_w")) & (
        F.slice("_w", F.greatest(start, F.lit(0)) + 1, F.size("window")) == F.col("window")
    )
    itself = F.col("_at") == F.size("_w")
    found = (
        probed.join(broadcast_bounded(rarest), "_h", "left")
        .where(itself | stands)
        .select(
            "_id",
            "_k1",
            "_k2",
            F.size("_w").alias("n_words"),
            F.when(~itself, F.struct(start.alias("start"), (start + F.size("window")).alias("end"))).alias("_span"),
            F.when(~itself, F.xxhash64("window")).alias("_window"),
        )
        .checkpoint()
    )
    by = ["_id", "_k1", "_k2"]
    on = lambda a, b: a["_id"].eqNullSafe(b["_id"]) & (a["_k1"] == b["_k1"]) & (a["_k2"] == b["_k2"])
    per_window = windows.select(F.xxhash64("window").alias("_window"), "item")
    hit = found.where(F.col("_window").isNotNull())
    named = hit.select(*by, "_window").distinct().join(per_window, "_window").groupBy(*by).agg(F.array_sort(F.collect_set("item")).alias("items"))
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, s: F.struct(
            (a["n"] + F.greatest(s["end"] - F.greatest(s["start"], a["end"]), F.lit(0))).alias("n"),
            F.greatest(s["end"], a["end"]).alias("end"),
        ),
        lambda a: a["n"],
    )
    spans = hit.groupBy(*by).agg(F.array_sort(F.collect_set("_span")).alias("spans"))
    marked = spans.alias("s").join(named.alias("i"), on(spans, named)).select("s.*", "i.items", covered.alias("n_hit"))
    itself_only = found.where(F.col("_window").isNull()).select(*by, "n_words")
    width = len(sizes)
    if width > 1:  # a document's own row came once for each size
        itself_only = itself_only.groupBy(*by, "n_words").count().withColumn("_", F.explode(F.sequence(F.lit(1), (F.col("count") / width).cast("int"))))
    items_type = marked.schema["items"].dataType
    spans_type = marked.schema["spans"].dataType
    return itself_only.join(marked, on(itself_only, marked), "left").select(
        itself_only["_id"].alias(id_col),
        itself_only["n_words"].cast("long").alias("n_words"),
        F.coalesce(marked["n_hit"], F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(marked["spans"], F.array().cast(spans_type)).alias("spans"),
        F.coalesce(marked["items"], F.array().cast(items_type)).alias("items"),
        itself_only["_k1"],
        itself_only["_k2"],
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark hits of every document, with a digest of the items found."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet").select("item_id", "text")
    names = F.array_sort(F.col("items").cast("array<string>"))
    return benchmark_hits(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
