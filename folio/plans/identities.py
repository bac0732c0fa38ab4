"""Which author records, spelled differently, belong to one person.

Records are compared only within blocks: those that share a part of the name
and one more detail. Every compared pair shows a pattern of agreement. How much
each kind of agreement counts is learned without any labels (expectation
maximisation after Fellegi and Sunter): from how often the patterns occur among
compared pairs, and how often among random ones.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.operators.graph import connected_components

_ACCENTED = "àáâãäåçèéêëìíîïñòóôõöøùúûüýÿłšžćčőű"
_PLAIN = "aaaaaaceeeeiiiinoooooouuuuyylszccou"
#: Kinds of agreement per field: equal, then ever weaker; the last kind of a field that may be unknown is "unknown".
LEVELS = {"surname": 3, "given": 4, "birth_year": 4, "city": 3, "publisher": 3}


def _plain_text(c: Column) -> Column:
    """Lower case without accents or extra white space; null if nothing is left."""
    text = F.trim(F.regexp_replace(F.translate(F.lower(c), _ACCENTED, _PLAIN), r"\s+", " "))
    return F.when(text != "", text)


def name_parts(name: str) -> tuple[Column, Column]:
    """Given names and surname, from any of the forms ``First Last``, ``Last, First``,
    ``F. Last`` and ``Visit Amazon's First Last Page``."""
    text = F.regexp_replace(_plain_text(F.col(name)), r"^visit amazon's (.*) page$", "$1")
    turned = F.regexp_replace(text, r"^([^,]+), *(.+)$", "$2 $1")
    words = F.split(F.trim(F.replace(turned, F.lit("."), F.lit(" "))), " +")
    given = F.array_join(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), " ")
    return F.when(given != "", given), F.element_at(words, -1)


def _block_keys(of: str = "") -> list[list[Column]]:
    """What the profiles of each kind of block have in common; ``of`` is the alias of the profiles."""
    surname, given, year, city, publisher = (F.col(of + c) for c in ("surname", "given", "birth_year", "city", "publisher"))
    initial, start = F.substring(given, 1, 1), F.substring(surname, 1, 2)
    return [
        [surname, initial, year], [surname, initial, city], [surname, initial, publisher], [surname, given],
        [given, year], [initial, start, year, city], [initial, start, city, publisher], [initial, start, year, publisher],
    ]


def _blocks() -> Column:
    """The kind and key of each block of a profile; a key with an unknown part is left out."""
    made = [
        F.struct(F.lit(i).alias("kind"), F.concat(F.lit(f"{i}"), *[x for k in key for x in (F.lit("|"), k.cast("string"))]).alias("key"))
        for i, key in enumerate(_block_keys())
    ]
    return F.filter(F.array(*made), lambda b: b["key"].isNotNull())


def _first_shared() -> Column:
    """The first kind of block that a pair (columns of ``a`` and ``b``) shares."""
    found = F.lit(None).cast("int")
    for i, sides in reversed(list(enumerate(zip(_block_keys("a."), _block_keys("b."))))):
        found = F.when(reduce(and_, (x == y for x, y in zip(*sides))), i).otherwise(found)
    return found


def _agreement() -> list[Column]:
    """The kind of agreement of a pair (columns of ``a`` and ``b``) in each field of LEVELS."""

    def near(field: str) -> Column:
        return F.coalesce(F.levenshtein(F.col(f"a.{field}"), F.col(f"b.{field}"), 2) >= 0, F.lit(False))

    def same(field: str) -> Column:
        return F.col(f"a.{field}") == F.col(f"b.{field}")

    def unknown(field: str) -> Column:
        return F.col(f"a.{field}").isNull() | F.col(f"b.{field}").isNull()

    given = F.coalesce("a.given", F.lit("")), F.coalesce("b.given", F.lit(""))
    short = (F.length(given[0]) <= 1) | (F.length(given[1]) <= 1)
    begins = F.substring(given[0], 1, 1) == F.substring(given[1], 1, 1)
    years = F.abs(F.col("a.birth_year") - F.col("b.birth_year"))
    return [
        F.when(same("surname"), 0).when(near("surname"), 1).otherwise(2).alias("surname"),
        F.when(short & begins, 1).when(given[0] == given[1], 0).when(near("given"), 2).otherwise(3).alias("given"),
        F.when(unknown("birth_year"), 3).when(years == 0, 0).when(years <= 2, 1).otherwise(2).alias("birth_year"),
        *[F.when(unknown(c), 2).when(same(c), 0).otherwise(1).alias(c) for c in ("city", "publisher")],
    ]


def learn_weights(patterns: np.ndarray, counts: np.ndarray, chance: np.ndarray, pairs: float, rounds: int = 200) -> np.ndarray:
    """The probability that compared pairs with each pattern are matches.

    ``patterns`` has a row for each pattern and a column for each field,
    ``counts`` the compared pairs that show it, ``chance`` the random pairs that
    do. ``pairs`` is the number of all pairs there are, compared or not.
    """
    sizes = list(LEVELS.values())
    by_chance = [np.bincount(patterns[:, f], chance, size) + 0.5 for f, size in enumerate(sizes)]
    # The start says only that agreement speaks for a match.
    match = np.where((patterns[:, :2] <= 1).all(1) & ((patterns[:, 2:] == 0).sum(1) >= 1), 0.9, 0.1)
    for _ in range(rounds):
        found = counts @ match + 1
        odds = np.full(len(patterns), np.log(found / max(pairs - found, 1)))
        for field, size in enumerate(sizes):
            yes, no = np.bincount(patterns[:, field], counts * match, size) + 0.5, by_chance[field]
            odds += np.log((yes / yes.sum()) / (no / no.sum()))[patterns[:, field]]
        match = 1 / (1 + np.exp(-odds))
    return match


def _random_pairs(profiles: DataFrame, n: int, salts: int = 20) -> DataFrame:
    """Pairs of profiles that a hash throws together, a few for each profile."""
    thrown = profiles.select("*", F.explode(F.sequence(F.lit(1), F.lit(salts))).alias("salt")).withColumn(
        "cell", F.pmod(F.xxhash64("id", "salt"), F.lit(max(n // 2, 1)))
    )
    return thrown.alias("a").join(
        thrown.alias("b"), (F.col("a.salt") == F.col("b.salt")) & (F.col("a.cell") == F.col("b.cell")) & (F.col("a.id") < F.col("b.id"))
    )


def author_identities(records: DataFrame, least: float = 0.9) -> DataFrame:
    """The person behind each author record.

    ``records`` has record_id, name, birth_year, city and publisher; nothing
    else is looked at. Returns record_id and author_id, the smallest record_id
    of the same person. Pairs that match with a probability of ``least`` or more
    are linked, and linked records are one person. A record without a name stays
    alone.

    Equal records are compared once, so a person with very many of them costs no
    more than one.
    """
    given, surname = name_parts("name")
    fields = [given.alias("given"), surname.alias("surname"), "birth_year", *[_plain_text(F.col(c)).alias(c) for c in ("city", "publisher")]]
    profiled = records.where(surname.isNotNull()).select("record_id", *fields)
    profile = list(LEVELS)
    profiles = profiled.groupBy(*profile).agg(F.min("record_id").alias("id")).checkpoint()
    keyed = profiles.select("*", F.explode(_blocks()).alias("block"))
    # A pair counts in the first block that it shares, so pairs need not be gathered to drop repeated ones.
    once = (F.col("a.block.key") == F.col("b.block.key")) & (F.col("a.id") < F.col("b.id")) & (_first_shared() == F.col("a.block.kind"))
    pairs = keyed.alias("a").join(keyed.alias("b"), once).select(F.col("a.id").alias("u"), F.col("b.id").alias("v"), *_agreement()).checkpoint()
    n = profiles.count()
    tallies = pairs.select(*profile, F.lit(1).alias("n"), F.lit(0).alias("by_chance")).unionByName(
        _random_pairs(profiles, n).select(*_agreement(), F.lit(0).alias("n"), F.lit(1).alias("by_chance"))
    )
    # At most one row for every combination of levels: 432.
    seen = tallies.groupBy(*profile).agg(F.sum("n").alias("n"), F.sum("by_chance").alias("by_chance")).collect()
    matches = pairs.limit(0)
    if seen:
        patterns = np.array([[r[c] for c in profile] for r in seen])
        counts, by_chance = (np.array([float(r[c]) for r in seen]) for c in ("n", "by_chance"))
        chance = learn_weights(patterns, counts, by_chance, n * (n - 1) / 2)
        good = [tuple(map(int, p)) for p, c in zip(patterns, chance) if c >= least]
        if good:
            wanted = pairs.sparkSession.createDataFrame(good, ", ".join(f"{c} int" for c in profile))
            matches = pairs.join(F.broadcast(wanted), profile, "left_semi")
    people = connected_components(profiles.select("id"), matches.select("u", "v"))
    same = [F.col(f"p.{c}").eqNullSafe(F.col(f"q.{c}")) for c in profile]
    condition = same[0]
    for s in same[1:]:
        condition = condition & s
    named = (
        profiled.alias("p").join(profiles.alias("q"), condition)
        .select("p.record_id", F.col("q.id").alias("id"))
        .join(people, "id")
        .select("record_id", F.col("component").alias("author_id"))
    )
    return named.unionByName(records.where(surname.isNull()).select("record_id", F.col("record_id").alias("author_id")))
