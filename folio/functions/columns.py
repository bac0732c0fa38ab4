"""Scalar column expressions shared by every job.

Each function maps Columns to a Column built only from Spark's native
expressions, so it stays inside whole-stage code generation and never
calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full form of a review date: month and day of one or two digits, four-digit year.
REVIEW_DATE_PATTERN = r"^[0-9]{1,2} [0-9]{1,2}, [0-9]{4}\z"
# A price once '$' and ',' are gone: digits with at most two decimals.
PRICE_PATTERN = r"^[0-9]+(\.[0-9]{1,2})?\z"
# Storefront wrapper around an author name in the brand field.
AUTHOR_WRAPPER_PATTERN = r"(?s)^Visit Amazon's (.*) Page\z"
OTHER_FORMATS_LABEL = "All other formats"
PRICE_TYPE = "decimal(12,2)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: str | Column) -> Column:
    """Remove white space (spaces, tabs, line breaks) at both ends."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def parse_price(c: str | Column) -> Column:
    """Dollar text to decimal(12,2): drop every '$' and ',', accept a plain
    decimal with at most two places, anything else is null."""
    bare = F.translate(_col(c), "$,", "")
    return F.when(bare.rlike(PRICE_PATTERN), bare.try_cast(PRICE_TYPE))


def parse_price_dollar_only(c: str | Column) -> Column:
    """The lenient reading of a price: only '$' is removed and the rest is
    read as a number, so a thousands comma or empty text has no price."""
    return F.translate(_col(c), "$", "").try_cast("double")


def decode_ampersand(c: str | Column) -> Column:
    """Turn the HTML entity '&amp;' into '&' (no other entity is touched)."""
    return F.replace(_col(c), F.lit("&amp;"), F.lit("&"))


def decode_path(c: str | Column) -> Column:
    """Decode '&amp;' in every element of a category list."""
    return F.transform(_col(c), decode_ampersand)


def path_label(c: str | Column) -> Column:
    """Render a category list as '[a, b, c]'."""
    return F.concat(F.lit("["), F.array_join(_col(c), ", "), F.lit("]"))


def shelf(c: str | Column) -> Column:
    """Top-level shelf: the second element of a decoded category list."""
    return F.try_element_at(decode_path(c), F.lit(2))


def clean_author(c: str | Column) -> Column:
    """Remove a whole 'Visit Amazon's X Page' wrapper; other text is kept as is."""
    return F.regexp_replace(_col(c), AUTHOR_WRAPPER_PATTERN, "$1")


def author_term(c: str | Column) -> Column:
    """Squeeze a name into one word-cloud token by deleting its spaces."""
    return F.translate(_col(c), " ", "")


def review_date(c: str | Column) -> Column:
    """Date from review text 'MM d, yyyy'; any other text is null."""
    text = _col(c)
    return F.when(text.rlike(REVIEW_DATE_PATTERN), F.try_to_date(text, "M d, yyyy"))


def review_year(c: str | Column) -> Column:
    """Year of a review date text 'MM d, yyyy'; other text gives null."""
    return F.year(review_date(c))


def review_format(style: str | Column) -> Column:
    """Reading format from the style map: the 'Format:' value, trimmed;
    empty text and the literal 'null' mean no format."""
    raw = strip_whitespace(F.try_element_at(_col(style), F.lit("Format:")))
    return F.when((raw != "") & (raw != "null"), raw)


def round_half_up(c: str | Column, places: int = 2) -> Column:
    """Round half up, as Spark's round does on the decimal text of a double."""
    return F.round(_col(c), places)


def percent(part: str | Column, total: str | Column) -> Column:
    """Share of total in percent, rounded half up to two places."""
    return F.round(F.try_divide(F.lit(100.0) * _col(part), _col(total)), 2)


def truncate_number_text(c: str | Column) -> Column:
    """Cut a number's shortest decimal text to four characters and read it
    back, as the lenient price report does (22.29 -> 22.2, 12345.6 -> 1234)."""
    return F.substring(_col(c).cast("string"), 1, 4).try_cast("double")


truncate_price = truncate_number_text


def category_spellings(label: str, entities: bool = True, and_alias: bool = True) -> list[str]:
    """Spellings under which a category label may be stored: the label, its
    ' & ' form for ' and ', and the '&amp;' forms of both."""
    forms = [label]
    if and_alias:
        forms.append(label.replace(" and ", " & "))
    if entities:
        forms += [f.replace("&", "&amp;") for f in list(forms)]
    seen: list[str] = []
    for f in forms:
        if f not in seen:
            seen.append(f)
    return seen


def decode_array_columns(df, *cols: str):
    """Decode columns holding JSON array text into string arrays, for
    catalogs whose list fields arrive as text; other text becomes null."""
    return df.withColumns({c: F.from_json(F.col(c), "array<string>") for c in cols})
