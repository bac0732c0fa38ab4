"""Find licence notices in texts."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.words import row_key, words_of


class Notice(NamedTuple):
    """A phrase that proves a licence, and whether its places are counted."""

    phrase: str
    label: str
    counted: bool = False


#: Phrases as lower-case words; the counted ones come first.
NOTICES = (
    Notice("gnu general public license", "gpl", True),
    Notice("apache license", "apache", True),
    Notice("cc by", "cc-by", True),
    Notice("mit license", "mit", True),
    Notice("gnu lesser general public license", "lgpl"),
    Notice("gnu affero general public license", "agpl"),
    Notice("mozilla public license", "mpl"),
    Notice("eclipse public license", "epl"),
    Notice("cc by sa", "cc-by-sa"),
    Notice("cc by nc", "cc-by-nc"),
    Notice("cc by nd", "cc-by-nd"),
    Notice("creative commons attribution", "cc-by"),
    Notice("permission is hereby granted free of charge to any person obtaining a copy", "mit"),
    Notice("redistribution and use in source and binary forms with or without modification", "bsd"),
    Notice("permission to use copy modify and or distribute this software for any purpose", "isc"),
    Notice("this is free and unencumbered software released into the public domain", "unlicense"),
)


def find_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Licence notices of every document.

    Returns one row per input row: the id, ``n_words``, ``places`` (sorted
    array of (start, phrase number) of verified phrases, starts in words from
    0) and ``score``, the largest share of a phrase's rare words, by weight,
    that stand in their places (1 for a verified phrase, 0 for none). A null
    or empty text has no words and no places. Repeated rows each come back.

    The index holds, for each phrase, the rarer half of its words (four at
    most) with their offsets. Rarity is measured over all documents. Each
    occurrence of such a word votes for the place where its phrase would
    start; places with votes from all the words are compared word by word
    with the phrase. Every place of a phrase is found, since it must hold the
    phrase's rare words.
    """
    spark = docs.sparkSession
    texts = [n.phrase.split() for n in notices]
    vocabulary = sorted({w for t in texts for w in t})
    words = docs.select(F.col(id_col).alias("_id"), *row_key(id_col, text_col), words_of(F.col(text_col)).alias("_w"))
    seen = words.select(F.explode(F.array_intersect("_w", F.lit(vocabulary))).alias("word"), F.lit(1).alias("n"))
    often = {r[0]: r[1] for r in seen.groupBy("word").agg(F.sum("n")).collect()}  # a row for each word of the phrases
    most = max(often.values(), default=0) + 1
    weight = {w: float(math.log(2 * most / (1 + often.get(w, 0)))) for w in vocabulary}
    index = []
    for number, text in enumerate(texts):
        rare = sorted(range(len(text)), key=lambda i: (-weight[text[i]], i))[: min(4, (len(text) + 1) // 2)]
        whole = sum(weight[text[i]] for i in rare)
        index += [(text[i], number, i, weight[text[i]] / whole, len(rare), text) for i in rare]
    postings = spark.createDataFrame(index, "word string, number int, offset int, weight double, votes int, phrase array<string>")

    # One position more than there are words: its row stands for the document itself.
    places = words.withColumn("_at", F.explode(F.sequence(F.lit(0), F.size("_w")))).withColumn("word", F.get("_w", F.col("_at")))
    start = F.col("_at") - F.col("offset")
    fits = (start >= 0) & (start + F.size("phrase") <= F.size("_w"))
    itself = F.col("_at") == F.size("_w")
    by = ["_id", "_k1", "_k2", "n_words"]
    voted = (
        places.join(F.broadcast(postings), "word", "left")
        .where(itself | fits)
        .select(
            "_id",
            "_k1",
            "_k2",
            F.size("_w").alias("n_words"),
            F.when(~itself, start).alias("start"),
            F.when(~itself, F.col("number")).alias("number"),
            F.when(~itself, F.col("offset")).alias("offset"),
            "weight",
            "votes",
            F.when(~itself, F.slice("_w", F.greatest(start, F.lit(0)) + 1, F.size("phrase")) == F.col("phrase")).alias("_same"),
        )
        .groupBy(*by, "start", "number", "offset")
        .agg(F.count(F.lit(1)).alias("_copies"), F.first("weight").alias("weight"), F.first("votes").alias("votes"), F.first("_same").alias("_same"))
        .groupBy(*by, "start", "number")
        .agg(
            F.max("_copies").alias("_copies"),
            F.sum("weight").alias("_share"),
            ((F.count("offset") == F.first("votes")) & F.first("_same")).alias("_found"),
        )
    )
    return (
        voted.groupBy(*by)
        .agg(
            F.max("_copies").alias("_copies"),
            F.array_sort(F.collect_list(F.when(F.col("_found"), F.struct("start", "number")))).alias("places"),
            F.least(F.coalesce(F.max("_share"), F.lit(0.0)), F.lit(1.0)).alias("score"),
        )
        .withColumn("_", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))))
        .select(F.col("_id").alias(id_col), F.col("n_words").cast("long").alias("n_words"), "places", "score")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels and counted phrases of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = F.lit([n.label for n in NOTICES])
    counted = F.filter("places", lambda p: p["number"] < sum(n.counted for n in NOTICES))
    joined = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: F.get(labels, p["number"])))), ",")
    return find_notices(docs).withColumn("_counted", counted).select(
        "doc_id",
        "n_words",
        F.size("_counted").cast("long").alias("n_base"),
        F.array_min(F.transform("_counted", lambda p: p["start"])).cast("long").alias("first_word"),
        F.array_max(F.transform("_counted", lambda p: p["start"])).cast("long").alias("last_word"),
        joined(F.col("_counted")).alias("base_labels"),
        joined(F.col("places")).alias("labels"),
        "score",
    )
