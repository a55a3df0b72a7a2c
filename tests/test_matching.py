"""Customers entered twice, among invented ones."""

from __future__ import annotations

import random

from martkit.plans.matching import BLOCK, candidate_pairs, customer_matches

COLUMNS = "customer_code string, first_name string, last_name string, phone string, address string"


def people(n: int) -> list[tuple]:
    """Invented customers with few different names, as many people share theirs."""
    rng = random.Random(3)
    names = ["".join(rng.choice("abdeiklmnorstu") for _ in range(7)) for _ in range(40)]
    return [(f"C{i:05}", rng.choice(names), rng.choice(names), f"+99{rng.randrange(10**9):09}" if i % 4 else None,
             f"Mill St. {rng.randrange(n)}") for i in range(n)]


def found(spark, rows: list[tuple]) -> set[tuple[str, str]]:
    return {tuple(r)[:2] for r in customer_matches(spark.createDataFrame(rows, COLUMNS)).collect()}


def test_second_entries_are_found_however_they_differ(spark):
    rows, planted = people(2000), set()
    for i, (code, first, last, phone, address) in enumerate(rows[:600]):
        if phone:
            again = [(first.upper(), f" {last[:-1]}\t", None, f" {address.upper()} "), (last, first, phone, None),
                     (first, "newname", phone[4:], address)][i % 3]
            rows.append((f"X{code}", *again))
            planted.add((code, f"X{code}"))
    matches = found(spark, rows)
    assert len(matches & planted) >= 0.95 * len(planted)
    assert len(matches & planted) >= 0.95 * len(matches)
    random.Random(1).shuffle(rows)
    assert found(spark, rows) == matches


def test_a_placeholder_that_a_crowd_shares_is_no_evidence(spark):
    rows = people(1000)
    crowd = [(f"K{i:05}", "anna", f"{'abcdefghij'[i % 10] * 3}{'klmnopqrst'[i // 10 % 10] * 3}{i // 100}z{i % 7}", None, "unknown")
             for i in range(8 * BLOCK)]
    twice = [("P1", "anna", "quorbin", "+99123456789", "unknown"), ("P2", "anna", "quorbin", "+99123456789", "unknown")]
    df = spark.createDataFrame(rows + crowd + twice, COLUMNS)
    assert candidate_pairs(df).count() < len(rows) + len(crowd)
    assert found(spark, rows + crowd + twice) == {("P1", "P2")} | found(spark, rows)


def test_equal_entries_of_a_crowd_are_matched_with_the_first(spark):
    same = [(f"S{i:05}", "test", "person", "+99000111222", "Office") for i in range(3 * BLOCK)]
    assert found(spark, people(1000) + same) >= {("S00000", s[0]) for s in same[1:]}


def test_missing_fields_and_no_customers(spark):
    assert found(spark, []) == set()
    assert found(spark, [("A", None, None, None, None), ("B", None, None, None, None), ("C", "x", " ", "", "")]) == set()
