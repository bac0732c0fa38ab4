"""Category predicates over the raw category list."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from folio.functions.columns import category_spellings


def in_category(col: str | Column, label: str, entities: bool = True, and_alias: bool = True) -> Column:
    """True when some element of the list equals the label in one of its
    spellings (exact, case-sensitive). Null and empty lists never match."""
    c = F.col(col) if isinstance(col, str) else col
    spellings = category_spellings(label, entities=entities, and_alias=and_alias)
    return F.coalesce(F.arrays_overlap(c, F.array(*[F.lit(s) for s in spellings])), F.lit(False))


def in_all_categories(col: str | Column, labels, entities: bool = True, and_alias: bool = True) -> Column:
    """Conjunction of in_category over several labels, in any order."""
    labels = list(labels)
    if not labels:
        raise ValueError("at least one category label is required")
    return reduce(lambda a, b: a & b, [in_category(col, l, entities, and_alias) for l in labels])
