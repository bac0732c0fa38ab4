"""What the words of reviews tell: of shelves, and of ratings."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.functions import columns as C
from folio.operators.topk import top_k_per_group


def distinct_words(text: str) -> Column:
    """The different words of a text: runs of letters, in lower case."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(r"(\p{L}+)"), F.lit(1)), F.lower))


def shelf_keywords(reviews: DataFrame, books: DataFrame, k: int = 20, least_percent: int = 1) -> DataFrame:
    """The ``k`` words most typical of the reviews on each top-level shelf.

    Both tables are raw. A word's share is the part of the reviews holding it
    that are on the shelf; only words in at least ``least_percent`` percent of
    the shelf's reviews qualify. Returns shelf, rank, word, review_count, share.

    Words are counted per book first, so a book on several shelves is read once
    and a popular one shrinks within each task.
    """
    shelves = books.select("asin", C.shelf("category").alias("shelf")).where(F.col("shelf").isNotNull()).distinct()
    told = reviews.where(F.col("reviewText").isNotNull()).join(shelves.select("asin"), "asin", "left_semi")
    per_book = told.groupBy("asin").agg(F.count(F.lit(1)).alias("_reviews"))
    words = (
        told.select("asin", F.explode(distinct_words("reviewText")).alias("word"))
        .groupBy("asin", "word")
        .agg(F.count(F.lit(1)).alias("_n"))
        .checkpoint()
    )
    total = words.groupBy("word").agg(F.sum("_n").alias("_total"))
    size = per_book.join(shelves, "asin").groupBy("shelf").agg(F.sum("_reviews").alias("_size"))
    counted = words.join(shelves, "asin").groupBy("shelf", "word").agg(F.sum("_n").alias("review_count"))
    scored = (
        counted.join(size, "shelf")
        .where(F.col("review_count") * 100 >= F.col("_size") * least_percent)
        .join(total, "word")
        .select("shelf", "word", "review_count", (F.col("review_count") / F.col("_total")).alias("share"))
    )
    order = [F.desc("share"), F.desc("review_count"), F.asc("word")]
    return top_k_per_group(scored, ["shelf"], order, k, tie_col="word").select(
        "shelf", F.col("rank").cast("int").alias("rank"), "word", "review_count", "share"
    )


def rating_from_text(reviews: DataFrame, learn: Column, features: int = 1 << 16, penalty: float = 0.01) -> DataFrame:
    """Expected star rating of reviews, from their words alone.

    ``reviews`` has review_id, overall and reviewText. A ridge regression is
    fitted to the rows where ``learn`` holds and the rating is from 1 to 5; the
    other rows with a text are returned with ``predicted``, between 1 and 5. A
    text without words has the prediction that no word gives. Without rows to
    learn from, all predictions are 3.
    """
    worded = reviews.where(F.col("reviewText").isNotNull()).select(
        "review_id", F.col("overall").alias("label"), distinct_words("reviewText").alias("words"),
        F.coalesce(learn & F.col("overall").between(1, 5), F.lit(False)).alias("_learn"),
    )
    rows = HashingTF(numFeatures=features, binary=True, inputCol="words", outputCol="features").transform(worded)
    known, wanted = rows.where("_learn"), rows.where(~F.col("_learn"))
    if known.isEmpty():
        return wanted.select("review_id", F.lit(3.0).alias("predicted"))
    # Words differ in frequency by orders of magnitude: unscaled, rare ones stay close to zero.
    model = LinearRegression(regParam=penalty, standardization=False, predictionCol="_raw").fit(known.select("label", "features"))
    return model.transform(wanted).select("review_id", F.greatest(F.lit(1.0), F.least(F.lit(5.0), "_raw")).alias("predicted"))
