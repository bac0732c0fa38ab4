"""Scalar column expressions: prices, dates, formats, authors, category paths."""
