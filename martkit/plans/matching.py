"""Customers who were entered twice, found by names, phone and address.

Entries that share a name and either the address or the end of the phone
number are compared. How much an agreement says is learned from the compared
pairs themselves by expectation maximisation: a match and a mere coincidence
each have their own chances of agreeing in a field.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Blocks of up to so many entries are compared pair by pair; larger ones are split by a further field.
BLOCK = 50
#: Digits at the end of a phone number that entries share in spite of different prefixes.
PHONE_END = 7
#: Chance from which a pair counts as one person.
MATCH = 0.95

#: Levels of agreement, from none to full; phone and address are NULL where an entry has none.
LEVELS = {"names": 4, "phone": 3, "address": 2}
#: First guesses of each level's chance, for matches and for any two entries; they weigh as much as GUESS pairs.
MATCHES = {"names": [0.02, 0.18, 0.2, 0.6], "phone": [0.1, 0.2, 0.7], "address": [0.1, 0.9]}
ANY_NAMES = [0.8, 0.19, 0.005, 0.005]
GUESS = 20


def _plain(column: str) -> Column:
    """Without case and outer white space; NULL if nothing is left."""
    return F.nullif(F.lower(F.regexp_replace(column, r"^\s+|\s+$", "")), F.lit(""))


def _entries(customers: DataFrame) -> DataFrame:
    digits = F.nullif(F.regexp_replace("phone", "[^0-9]", ""), F.lit(""))
    return customers.select(F.struct(
        F.col("customer_code").alias("code"), _plain("first_name").alias("first"), _plain("last_name").alias("last"),
        digits.alias("phone"), _plain("address").alias("address")).alias("entry"))


def _blocks(entries: DataFrame, keys: list[Column]) -> DataFrame:
    """``key, entry, size, head`` per entry and key without NULL: the block's size and smallest code."""
    keyed = entries.select("entry", F.explode(F.array_distinct(F.array(*keys))).alias("key")).filter(
        ~F.exists("key", F.isnull))
    sizes = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("size"), F.min("entry").alias("head"))
    return keyed.join(sizes.filter("size > 1"), "key")


def _within(blocks: DataFrame) -> DataFrame:
    small = blocks.filter(F.col("size") <= BLOCK)
    return small.select("key", F.col("entry").alias("a")).join(
        small.select("key", F.col("entry").alias("b")), "key").filter("a.code < b.code").select("a", "b")


def candidate_pairs(customers: DataFrame) -> DataFrame:
    """``a, b``: entries to compare, each pair once.

    A value that very many entries share, such as a placeholder, says little,
    so those entries are compared only if they also agree in a further field.
    Where even that leaves a crowd, each is compared with its smallest code.
    """
    first, last, address = (F.col(f"entry.{c}") for c in ("first", "last", "address"))
    phone = F.when(F.length("entry.phone") >= PHONE_END, F.substring("entry.phone", -PHONE_END, PHONE_END))
    entries = _entries(customers)
    coarse = _blocks(entries, [F.array(F.lit(kind), place, name) for kind, place in (("address", address), ("phone", phone))
                               for name in (first, last)])
    crowded = coarse.filter(F.col("size") > BLOCK).select("entry").distinct()
    names = F.array_sort(F.array(first, last))
    fine = _blocks(crowded, [F.array(F.lit("address"), address, names[0], names[1]),
                             F.array(F.lit("phone"), phone, names[0], names[1]),
                             F.array(F.lit("both"), address, phone, first), F.array(F.lit("both"), address, phone, last)])
    heads = fine.filter(F.col("size") > BLOCK).select(F.col("head").alias("a"), F.col("entry").alias("b"))
    return _within(coarse).unionByName(_within(fine)).unionByName(heads.filter("a.code < b.code")).dropDuplicates()


def _compared(pairs: DataFrame) -> DataFrame:
    """``pairs`` with their level of agreement in each field."""
    same = lambda x, y: F.coalesce(F.col(x) == F.col(y), F.lit(False))
    close = lambda x, y: F.coalesce(F.levenshtein(x, y) <= 1, F.lit(False))

    def names(f: str, l: str) -> Column:
        """Agreement of a's first and last name with b's names ``f`` and ``l``."""
        one, other = same("a.first", f), same("a.last", l)
        return (F.when(one & other, 3).when((one & close("a.last", l)) | (other & close("a.first", f)), 2)
                .when(one | other, 1).otherwise(0))

    ends = F.endswith("a.phone", F.col("b.phone")) | F.endswith("b.phone", F.col("a.phone"))
    return pairs.select(
        F.col("a.code").alias("code_a"), F.col("b.code").alias("code_b"),
        F.greatest(names("b.first", "b.last"), names("b.last", "b.first")).alias("names"),
        F.when(F.col("a.phone") == F.col("b.phone"), 2).when(ends, 1).when(~ends, 0).alias("phone"),
        (F.col("a.address") == F.col("b.address")).cast("int").alias("address"))


def coincidences(customers: DataFrame, n: int) -> dict[str, np.ndarray]:
    """Each level's chance between any two of the ``n`` entries in ``customers``."""
    entries = _entries(customers)

    def alike(value: Column) -> float:
        """The chance that two entries with this value have the same one."""
        counts = entries.groupBy(value.alias("v")).count().filter("v IS NOT NULL").select(F.col("count").cast("double").alias("c"))
        pairs, rows = counts.agg(F.sum(F.col("c") * (F.col("c") - 1)), F.sum("c")).first()
        return (pairs + 1) / (rows * rows) if rows else 1.0

    # About n pairs that only a hash of their codes brings together.
    met = entries.select("entry", F.pmod(F.xxhash64("entry.code"), F.lit(n // 2 + 1)).alias("by"))
    pairs = met.select("by", F.col("entry").alias("a")).join(met.select("by", F.col("entry").alias("b")), "by")
    names = GUESS * np.array(ANY_NAMES)
    for level, count in _compared(pairs.filter("a.code < b.code")).groupBy("names").count().collect():
        names[level] += count
    phone, end = alike(F.col("entry.phone")), alike(F.substring("entry.phone", -PHONE_END, PHONE_END))
    address = alike(F.col("entry.address"))
    return {"names": names / names.sum(), "phone": np.array([1 - end, end, phone]), "address": np.array([1 - address, address])}


def match_chances(patterns: np.ndarray, counts: np.ndarray, among_any: dict[str, np.ndarray], all_pairs: float,
                  rounds: int = 100) -> np.ndarray:
    """The chance of being a match for each row of ``patterns``, which ``counts`` pairs have.

    ``patterns`` has a column for each field of ``LEVELS``, with -1 for an
    unknown level, which speaks neither for nor against a match. The other
    ones of ``all_pairs``, which weren't compared, count as no matches.
    """
    def likely(of: dict[str, np.ndarray]) -> np.ndarray:
        return np.prod([np.where(level < 0, 1.0, of[f][level]) for f, level in zip(LEVELS, patterns.T)], axis=0)

    among_matches, matches = {f: np.array(MATCHES[f]) for f in LEVELS}, counts.sum() / 2
    for _ in range(rounds):
        odds = matches * likely(among_matches) / (all_pairs * likely(among_any))
        chance = odds / (1 + odds)
        matches = chance @ counts
        for f, level in zip(LEVELS, patterns.T):
            seen = np.bincount(level[level >= 0], (chance * counts)[level >= 0], LEVELS[f]) + GUESS * np.array(MATCHES[f])
            among_matches[f] = seen / seen.sum()
    return chance


def customer_matches(customers: DataFrame) -> DataFrame:
    """``code_a, code_b, chance``: pairs of entries in ``customers`` that are one person.

    ``customers`` has one row per ``customer_code``. Names may be swapped or
    lack a letter, and phone numbers their prefix. Entries without a phone
    number and an address match no other. No customers, no matches.
    """
    pairs = _compared(candidate_pairs(customers)).checkpoint()
    # At most one row per combination of levels: 4 x 4 x 3.
    found = pairs.groupBy(*LEVELS).count().collect()
    if not found:
        return pairs.select("code_a", "code_b", F.lit(0.0).alias("chance"))
    patterns = np.array([[-1 if r[f] is None else r[f] for f in LEVELS] for r in found])
    n = customers.count()
    chances = match_chances(patterns, np.array([r["count"] for r in found], float), coincidences(customers, n), n * (n - 1) / 2)
    good = [(*map(int, p), float(c)) for p, c in zip(patterns, chances) if c >= MATCH]
    learned = customers.sparkSession.createDataFrame(good, ", ".join(f"{f} int" for f in LEVELS) + ", chance double")
    known = pairs.fillna(-1, list(LEVELS))
    return known.join(F.broadcast(learned), list(LEVELS)).select("code_a", "code_b", "chance")
