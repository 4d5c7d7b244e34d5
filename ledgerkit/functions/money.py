"""Messy money text to exact decimals."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerkit.functions.text import col

MONEY = "decimal(18,2)"

# Salaries written out in Catalan words, as they appear in the survey, and
# their values.
SALARY_PHRASES = {"mil vuit-cents": 1800, "dos mil": 2000, "tres mil": 3000}

# Marks stripped from salary text before reading the digits: the euro sign,
# the euro sign as mis-decoded UTF-8, spaces and both thousands separators.
SALARY_NOISE = ["€", "â‚¬", " ", ".", ","]

MISSING_TOKENS = ["n/d"]


def parse_salary(c: str | Column,
                 phrases: Mapping[str, int] = SALARY_PHRASES,
                 noise: list[str] = SALARY_NOISE,
                 missing: list[str] = MISSING_TOKENS,
                 max_digits: int = 9) -> Column:
    """Free-text monthly salary to ``decimal(18,2)``.

    In order: trim spaces; a missing-value token (any case) is NULL; a known
    phrase (any case) maps to its value; otherwise currency marks, the word
    ``euros`` (any case), spaces, dots and commas are removed, and 1 to
    ``max_digits`` remaining ASCII digits are the amount. Anything else is NULL.
    Both separators are dropped, so ``1.800,50`` reads as 180050: salaries are
    whole euros.
    """
    text = F.trim(col(c))
    lowered = F.lower(text)
    stripped = F.regexp_replace(text, "(?i)euros", "")
    for needle in noise:
        stripped = F.replace(stripped, F.lit(needle), F.lit(""))
    digits_ok = stripped.rlike(rf"^[0-9]{{1,{max_digits}}}\z")
    out = F.when(lowered.isin(*[m.lower() for m in missing]), F.lit(None).cast(MONEY))
    for phrase, value in phrases.items():
        out = out.when(lowered == phrase.lower(), F.lit(value).cast(MONEY))
    return out.when(digits_ok, stripped.cast(MONEY)).otherwise(F.lit(None).cast(MONEY))


def ratio_half_up(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """The quotient of two whole numbers as a decimal, rounded half up once.

    Decimal division keeps few places, so rounding its result would round
    twice. A denominator of 0 gives NULL.
    """
    top = (F.abs(numerator) * F.lit(2 * 10**places)).cast("decimal(38,0)")
    bottom = (F.abs(denominator) * 2).cast("decimal(37,0)")
    raised = (top + F.abs(denominator)).cast("decimal(38,0)")
    whole = ((raised - raised % bottom).cast("decimal(38,0)") / bottom).cast("decimal(30,0)")
    signed = F.when(F.signum(numerator) * F.signum(denominator) < 0, -whole).otherwise(whole)
    return F.when(denominator != 0, (signed / 10**places).cast(f"decimal(38,{places})"))


def mean_half_up(total: Column, count: Column) -> Column:
    """Mean of money amounts from their sum and number, rounded half up to cents."""
    return (ratio_half_up((total * 100).cast("decimal(30,0)"), count.cast("decimal(20,0)"), 0) / 100).cast(MONEY)


def parse_price(c: str | Column) -> Column:
    """List price text such as ``$1,234.00`` to ``decimal(18,2)``; unreadable is NULL."""
    cleaned = F.trim(F.replace(F.replace(col(c), F.lit("$"), F.lit("")), F.lit(","), F.lit("")))
    return cleaned.try_cast(MONEY)
