"""Replace personal data in texts by pseudonyms of the same format."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_BYTE = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"

#: What may be personal data. Each kind's own check decides on the match.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "secret": r"(?i:\b(?:token|secret|password|api_key) ?= ?\"[^\"\s]{8,}+\")",
    "ip": rf"(?<![\d.]){_BYTE}(?:\.{_BYTE}){{3}}(?!\d|\.\d)",
    "date": r"(?<![\d-])(?:19|20)\d\d-[01]\d-[0-3]\d(?![\d-])",
    "phone": r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)",
    "ssn": r"(?<![\d-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\d-])",
}
#: A whole row of digit groups, up to where other personal data begins. Cards are looked for within it.
PATTERNS["card"] = rf"(?<!\d)(?<!\d\.)\d(?:\d|[ -](?!{'|'.join(PATTERNS[k] for k in ('email', 'ip', 'date', 'ssn'))})\d){{12,}}+"
#: Every match of the patterns holds one of these; texts without them are left at once.
HINT = r"@|= ?\"|\d[\d.()-]{2}|\d(?:[ -]?\d){12}"
_DATES_FROM, _DATES_SIDE = "1900-01-01", 270  # 270 * 270 days, up to August 2099


def _digest(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts], F.lit(key)), 256)


def feistel(left: Column, right: Column, left_size: Column | int, right_size: Column | int, key: str, use: str, rounds: int = 8) -> Column:
    """Permute the pairs (left, right) below the two sizes; returns a struct l, r.

    Each round adds a keyed hash of one half to the other, modulo its size, so
    different pairs stay different for every key and any sizes.
    """

    def turn(pair: Column, i: Column) -> Column:
        even = i % 2 == 0
        mixed = F.conv(F.substring(_digest(key, F.lit(use), i, F.when(even, pair["r"]).otherwise(pair["l"])), 1, 15), 16, 10).cast("long")
        return F.struct(
            F.when(even, F.pmod(pair["l"] + mixed, F.lit(left_size) if isinstance(left_size, int) else left_size)).otherwise(pair["l"]).alias("l"),
            F.when(even, pair["r"]).otherwise(F.pmod(pair["r"] + mixed, F.lit(right_size) if isinstance(right_size, int) else right_size)).alias("r"),
        )

    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    return F.aggregate(F.lit(list(range(rounds))), start, turn)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """Compute a value once and use it several times, also within lambdas."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def permute_digits(digits: Column, key: str, use: str) -> Column:
    """Permute the strings of as many digits (2 to 18)."""
    n = F.length(digits)
    u = F.floor(n / 2).cast("int")
    size = lambda k: F.concat(F.lit("1"), F.repeat(F.lit("0"), k)).cast("long")
    pair = feistel(F.substr(digits, F.lit(1), u), F.substr(digits, u + 1), size(u), size(n - u), key, use)
    return _with(pair, lambda p: F.concat(F.lpad(p["l"].cast("string"), u, F.lit("0")), F.lpad(p["r"].cast("string"), n - u, F.lit("0"))))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"[^0-9]", "")


def _luhn_sum(digits: Column) -> Column:
    """The Luhn sum, from the right."""
    marks = F.split(F.reverse(digits), "")
    each = F.transform(marks, lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(F.floor(c.cast("int") / 5).cast("int") + (c.cast("int") * 2) % 10))
    return F.aggregate(each, F.lit(0), lambda a, x: a + F.coalesce(x.cast("int"), F.lit(0)))


def is_card(digits: Column) -> Column:
    """A payment card number: known first digits and a right check digit."""
    return digits.rlike(r"^(?:4|5[1-5]|2[2-7]|3[47]|6[05])") & (_luhn_sum(digits) % 10 == 0)


def _card(digits: Column, key: str) -> Column:
    """Another card number of the same first two digits, with its right check digit."""
    n = F.length(digits)
    body = F.concat(F.substring(digits, 1, 2), permute_digits(F.substr(digits, F.lit(3), n - 3), key, "card"))
    return _with(body, lambda b: F.concat(b, F.pmod(-_luhn_sum(F.concat(b, F.lit("0"))), F.lit(10)).cast("string")))


def _into_format(match: Column, digits: Column) -> Column:
    """Put the digits in the places of the match's digits."""
    return _with(
        digits,
        lambda d: F.array_join(
            F.transform(F.split(match, ""), lambda c, i: F.when(c.rlike("[0-9]"), F.substr(d, F.length(_digits(F.substr(match, F.lit(1), i + 1))), F.lit(1))).otherwise(c)),
            "",
        ),
    )


def _ip(match: Column, key: str) -> Column:
    part = lambda i: F.get(F.split(match, r"\."), F.lit(i)).cast("int")
    pair = feistel(part(0) * 256 + part(1), part(2) * 256 + part(3), 65536, 65536, key, "ip")
    high, low = lambda x: F.floor(x / 256).cast("string"), lambda x: (x % 256).cast("string")
    return _with(pair, lambda p: F.concat_ws(".", high(p["l"]), low(p["l"]), high(p["r"]), low(p["r"])))


def _date(match: Column, key: str) -> Column:
    day = F.datediff(F.try_to_date(match, "yyyy-MM-dd"), F.lit(_DATES_FROM).cast("date"))
    pair = feistel(F.floor(day / _DATES_SIDE), day % _DATES_SIDE, _DATES_SIDE, _DATES_SIDE, key, "date")
    moved = _with(pair, lambda p: F.date_add(F.lit(_DATES_FROM).cast("date"), (p["l"] * _DATES_SIDE + p["r"]).cast("int")).cast("string"))
    return F.when(day < _DATES_SIDE * _DATES_SIDE, moved)


def _pseudonym(match: Column, key: str) -> Column:
    """Struct of kind and pseudonym of a match other than a card; nulls if it fails its kind's check."""
    digits = _digits(match)
    hidden = lambda text: F.translate(text, "0123456789abcdef", "ghijklmnopqrstuv")
    email = F.concat(F.substring(hidden(_digest(key, F.lit("email"), F.lower(match))), 1, 12), F.regexp_extract(match, "@.*", 0))
    secret = F.concat(F.regexp_extract(match, '^[^"]*"', 0), F.substr(_digest(key, F.lit("secret"), F.lower(F.regexp_extract(match, '"(.*)"', 1))), F.lit(1), F.length(F.regexp_extract(match, '"(.*)"', 1))), F.lit('"'))
    last = lambda k: F.concat(F.substr(digits, F.lit(1), F.length(digits) - k), permute_digits(F.substr(digits, F.length(digits) - k + 1), key, "last"))
    said = lambda kind, value: F.struct(F.when(value.isNotNull(), F.lit(kind)).alias("kind"), value.alias("value"))
    return (
        F.when(match.rlike("=.*\""), said("secret", secret))
        .when(F.contains(match, F.lit("@")), said("email", email))
        .when(F.startswith(match, F.lit("+")), said("phone", _into_format(match, last(7))))
        .when(F.length(F.regexp_replace(match, r"[^.]", "")) == 3, said("ip", _ip(match, key)))
        .when(match.rlike(r"^\d{4}-\d\d-\d\d$"), said("date", _date(match, key)))
        .when(match.rlike(r"^\d{3}-\d\d-\d{4}$"), said("ssn", _into_format(match, last(6))))
    )


def _cards(marks: Column) -> Column:
    """Where card numbers stand in a row of digit groups, as structs (from, size) in order.

    ``marks`` are the groups and the separators between them, in turn. A card
    is a run of whole groups with 13 to 19 digits. Where two would overlap, one
    of the usual length (15 digits after 34 and 37, else 16) goes first, then
    the earlier one, then the longer one.
    """
    run = lambda start, size: F.array_join(F.slice(marks, start + 1, size), "")

    def cards_from(start: Column) -> Column:
        sizes = F.sequence(F.lit(1), F.least(F.lit(37), F.size(marks) - start), F.lit(2))
        runs = F.transform(sizes, lambda size: F.struct(size.alias("size"), _digits(run(start, size)).alias("digits")))
        found = F.filter(runs, lambda r: F.length(r["digits"]).between(13, 19) & is_card(r["digits"]))
        usual = lambda d: F.length(d) == F.when(d.rlike("^3[47]"), 15).otherwise(16)
        return F.transform(found, lambda r: F.struct((~usual(r["digits"])).alias("odd"), start.alias("from"), (-r["size"]).alias("less")))

    starts = F.sequence(F.lit(0), F.size(marks) - 1, F.lit(2))
    ranked = F.array_sort(F.flatten(F.transform(starts, cards_from)))
    each = F.transform(ranked, lambda c: F.struct(c["from"].alias("from"), (-c["less"]).alias("size")))
    apart = lambda a, b: (a["from"] + a["size"] <= b["from"]) | (b["from"] + b["size"] <= a["from"])
    add = lambda taken, c: F.when(F.forall(taken, lambda t: apart(t, c)), F.concat(taken, F.array(c))).otherwise(taken)
    return F.array_sort(F.aggregate(each, F.array().cast("array<struct<from:int,size:int>>"), add))


def _parts(match: Column, key: str) -> Column:
    """A match as structs (old, new) of text and pseudonym, the latter null for text that stays."""
    part = lambda old, new: F.struct(old.alias("old"), new.cast("struct<kind:string,value:string>").alias("new"))

    def split(marks: Column, cards: Column) -> Column:
        text = lambda start, end: F.array_join(F.slice(marks, start + 1, end - start), "")
        end = lambda c: F.coalesce(c["from"] + c["size"], F.lit(0))

        def card(c: Column, i: Column) -> Column:
            new = lambda old: F.struct(F.lit("card").alias("kind"), _into_format(old, _card(_digits(old), key)).alias("value"))
            gap = text(end(F.get(cards, i - 1)), c["from"])
            return F.array(part(gap, F.lit(None)), _with(text(c["from"], end(c)), lambda old: part(old, new(old))))

        rest = text(end(F.get(cards, F.size(cards) - 1)), F.size(marks))
        return F.concat(F.flatten(F.transform(cards, card)), F.array(part(rest, F.lit(None))))

    marks = F.regexp_extract_all(match, F.lit(r"\d+|[ -]"), F.lit(0))
    return F.when(match.rlike(r"^\d(?:[ -]?\d){12,}+$"), _with(marks, lambda m: _with(_cards(m), lambda c: split(m, c)))).otherwise(
        F.array(part(match, _pseudonym(match, key)))
    )


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """Replace personal data by keyed pseudonyms of the same format.

    Returns every input row with its columns, the text replaced, plus
    ``found``: an array of (kind, value) with the pseudonyms in order
    (replaced if the input has such a column). Null stays null; a text
    without personal data stays as it is, ``found`` being empty.

    Card numbers (13 to 19 digits in whole groups, checked by first digits and
    check digit, also next to other numbers), calendar dates,
    addresses of hosts, and phone and social security numbers are permuted
    within their format by a Feistel network, so a value gets the same
    pseudonym in every document, whatever its spacing, and different values
    stay different. The last seven digits of a phone number and the last six
    of a social security number change. Names before the @ of a mail address
    and quoted secrets become keyed digests. Numbers that fail their check
    stay.
    """
    pattern = "|".join(PATTERNS.values())
    text = F.col(text_col)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    rows = docs.drop("found").withColumn("_found", F.when(text.rlike(HINT) & text.rlike(pattern), F.transform(matches, lambda m: _parts(m, key))))
    new = F.transform("_found", lambda parts: F.array_join(F.transform(parts, lambda f: F.coalesce(f["new"]["value"], f["old"])), ""))
    joined = F.array_join(F.zip_with(F.split(text, pattern), F.concat(new, F.array(F.lit(""))), lambda gap, part: F.concat(gap, part)), "")
    values = F.transform(F.filter(F.flatten("_found"), lambda f: f["new"]["value"].isNotNull()), lambda f: f["new"])
    return rows.select(
        *[F.when(F.col("_found").isNull(), text).otherwise(joined).alias(c) if c == text_col else F.col(f"`{c}`") for c in rows.columns if c != "_found"],
        F.coalesce(values, F.array().cast("array<struct<kind:string,value:string>>")).alias("found"),
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str, key: str = "change this key") -> DataFrame:
    """Every document with personal data replaced, and how often by kind."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return pseudonymise(docs, key).select(
        "doc_id",
        "text",
        F.size("found").alias("n_found"),
        F.array_sort(F.array_distinct(F.transform("found", lambda f: f["kind"]))).alias("kinds"),
    )
