"""The command-line runner writes a job's result where asked."""

from folio.__main__ import main


def test_runner_writes_plain_and_report_jobs(spark, sf0001, scratch):
    assert main(["top_authors", "--data", sf0001, "--out", f"{scratch}/authors", "--param", "category=Literature & Fiction"]) == 0
    assert spark.read.parquet(f"{scratch}/authors").columns == ["author", "avg_rating", "review_count"]
    assert main(["best_books_in_categories", "--data", sf0001, "--out", f"{scratch}/best", "--param", "categories=['Books']"]) == 0
    header = spark.read.text(f"{scratch}/best").first()[0]
    assert header == "title,review_count,avg_rating"
