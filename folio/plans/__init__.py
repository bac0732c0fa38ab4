"""The analyses, each a function from DataFrames to a lazy DataFrame, with
expected-result SQL for tests in ``sql/``."""
