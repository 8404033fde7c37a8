"""Taxpayer number (INN) checks: length, digits and check digits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Check-digit weights: organisation INN (10 digits) gives digit 10 from digits 1-9;
# a person's INN (12 digits) gives digit 11 from digits 1-10 and digit 12 from digits 1-11.
WEIGHTS_10 = [2, 4, 10, 3, 5, 9, 4, 6, 8]
WEIGHTS_11 = [7, 2, 4, 10, 3, 5, 9, 4, 6, 8]
WEIGHTS_12 = [3, 7, 2, 4, 10, 3, 5, 9, 4, 6, 8]


def _check_digit(inn: Column, weights: list[int]) -> Column:
    total = None
    for i, w in enumerate(weights):
        term = F.substring(inn, i + 1, 1).try_cast("int") * F.lit(w)
        total = term if total is None else total + term
    return (total % 11) % 10


def inn_state(inn: Column) -> Column:
    """'bad_length', 'non_digit', 'bad_checksum' or 'ok', the first that applies."""
    n = F.length(inn)
    digit = lambda pos: F.substring(inn, pos, 1).try_cast("int")
    ok10 = _check_digit(inn, WEIGHTS_10) == digit(10)
    ok12 = (_check_digit(inn, WEIGHTS_11) == digit(11)) & (_check_digit(inn, WEIGHTS_12) == digit(12))
    return (F.when(~n.isin(10, 12), "bad_length")
            .when(~inn.rlike(r"^[0-9]+\z"), "non_digit")
            .when((n == 10) & ~ok10, "bad_checksum")
            .when((n == 12) & ~ok12, "bad_checksum")
            .otherwise("ok"))


def is_well_formed(inn: Column) -> Column:
    """Exactly 10 or 12 ASCII digits."""
    return inn.rlike(r"^([0-9]{10}|[0-9]{12})\z")
