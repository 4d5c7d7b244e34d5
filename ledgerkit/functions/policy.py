"""Password-policy checks on a text column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerkit.functions.text import col

# Character classes of the policy, as Java regular expressions over Unicode
# categories: upper-case letter, lower-case letter, decimal digit, and
# "symbol" meaning any character in none of those three classes.
POLICY_CLASSES = [
    ("upper", r"\p{Lu}"),
    ("lower", r"\p{Ll}"),
    ("digit", r"\p{Nd}"),
    ("symbol", r"[^\p{Lu}\p{Ll}\p{Nd}]"),
]


def policy_failures(c: str | Column, min_length: int = 10) -> Column:
    """Array of failed checks: ``['length']`` alone when too short, else the
    missing character classes in policy order. Empty means valid."""
    code = col(c)
    checks = F.array_compact(F.array(*[
        F.when(~code.rlike(pattern), F.lit(name)) for name, pattern in POLICY_CLASSES]))
    return (F.when(code.isNull(), F.lit(None))
             .when(F.length(code) < min_length, F.array(F.lit("length")))
             .otherwise(checks))
