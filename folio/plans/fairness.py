"""Book ratings that allow for how generously their readers rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def fair_book_ratings(ratings: DataFrame, penalty: float = 5.0, error: float = 1e-4, max_rounds: int = 500) -> DataFrame:
    """Mean and fair rating of every book.

    ``ratings`` has reviewerID, asin and overall; only ratings from 1 to 5
    count, repeated rows each time. Every reader gets a generosity and every
    book a score above or below the overall mean, so that the squares of what
    they leave unexplained, plus ``penalty`` times the squares of both, are
    least. The fair rating is the mean plus the book's score.

    Readers and books are solved in turn. Each round brings the rest of the way
    down by about the same factor, which tells how far the solution still is;
    rounds end when that is below ``error``.
    """
    used = ratings.where(F.col("overall").between(1, 5))
    mean = used.agg(F.avg("overall")).first()[0] or 0.0
    pairs = used.groupBy("reviewerID", "asin").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("overall") - mean).alias("above")).checkpoint()

    def solved(by: str, other: str, known: DataFrame) -> DataFrame:
        """The best value for each of one side, with those of the other side given."""
        rest = pairs.join(known.select(other, F.col("value").alias("_given")), other)
        return rest.groupBy(by).agg((F.sum(F.col("above") - F.col("n") * F.col("_given")) / (F.sum("n") + penalty)).alias("value"))

    books = pairs.groupBy("asin").agg((F.sum("above") / (F.sum("n") + penalty)).alias("value")).checkpoint()
    before = None
    for _ in range(max_rounds):
        seen = Observation()
        new = solved("asin", "reviewerID", solved("reviewerID", "asin", books))
        moved = new.join(books.select("asin", F.col("value").alias("_old")), "asin")
        books = moved.observe(seen, F.max(F.abs(F.col("value") - F.col("_old"))).alias("change")).checkpoint().drop("_old")
        change = seen.get["change"] or 0.0
        factor = min(change / before, 0.999) if before else 0.999
        if change * factor / (1 - factor) < error:
            break
        before = change
    else:
        raise RuntimeError("fair ratings did not converge")
    means = used.groupBy("asin").agg(F.count(F.lit(1)).alias("rating_count"), F.avg("overall").alias("avg_rating"))
    return means.join(books, "asin").select("asin", "rating_count", "avg_rating", (F.col("value") + mean).alias("fair_rating"))
