"""Checks for hyphenated ISBN-13 values, as built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISBN-13 prefixes in use (the EAN "Bookland" ranges).
ISBN13_PREFIXES = ("978", "979")


def isbn_problem(col: str) -> Column:
    """'bad_format', 'bad_check_digit', 'no_hyphens' or null for a valid hyphenated ISBN-13.

    With hyphens removed the value must be 13 ASCII digits starting with a
    Bookland prefix; the digits weighted 1, 3, 1, 3, ... from the left must sum
    to a multiple of 10; and the value must contain a hyphen.
    """
    digits = F.regexp_replace(F.col(col), "-", "")
    prefixes = "|".join(ISBN13_PREFIXES)
    well_formed = digits.rlike(f"^({prefixes})[0-9]{{10}}\\z")
    weighted = F.aggregate(
        F.sequence(F.lit(0), F.lit(12)),
        F.lit(0),
        lambda acc, i: acc
        + F.substring(digits, i + 1, 1).try_cast("int") * F.when(i % 2 == 0, 1).otherwise(3),
    )
    return (
        F.when(~well_formed, "bad_format")
        .when(weighted % 10 != 0, "bad_check_digit")
        .when(~F.col(col).contains("-"), "no_hyphens")
    )
