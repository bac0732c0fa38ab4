"""Column expressions for words and lines of texts, shared by the operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: What separates words once A-Z are lower case: everything in ASCII but digits and letters.
NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; every other letter stays as it is. Null is empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: Column) -> Column:
    """The lower-cased words of a text, in order; empty for null."""
    return F.array_remove(F.split(lower_ascii(text), NOT_A_WORD), "")


def row_key(id_col: str, text_col: str) -> list[Column]:
    """Two hashes (96 bits) that identify a document by its id and text.

    They stand in for a row number, which a re-run task could deal out
    differently. Rows equal in both columns share the key.
    """
    return [
        F.xxhash64(id_col, text_col).alias("_k1"),
        F.hash(text_col, id_col, F.lit(7)).alias("_k2"),
    ]


def broadcast_bounded(table: DataFrame, most: int = 1_000_000) -> DataFrame:
    """The table, checkpointed, and marked for broadcast if it has at most ``most`` rows.

    Beyond that it is left to a shuffled join. Rows must be narrow.
    """
    kept = table.checkpoint()
    return F.broadcast(kept) if kept.count() <= most else kept


def with_fields(schema: StructType, more: str) -> StructType:
    """A schema with fields such as ``"score double"`` added."""
    return StructType([*schema.fields, *StructType.fromDDL(more).fields])
