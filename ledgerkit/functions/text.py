"""Text normalisation helpers."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = " \t\r\n"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column, chars: str = WHITESPACE) -> Column:
    """Remove leading and trailing characters (spaces, tabs, CR, LF by default).

    ``F.trim`` removes spaces only, which is why the character set is explicit.
    """
    return F.btrim(col(c), F.lit(chars))


def normalize_label(c: str | Column) -> Column:
    """Trim spaces, lower-case and turn inner spaces into ``_``.

    ``' Insufficient Funds'`` and ``'insufficient_funds'`` become the same label.
    """
    return F.replace(F.lower(F.trim(col(c))), F.lit(" "), F.lit("_"))


def remove_all(c: str | Column, *needles: str) -> Column:
    """Delete every occurrence of each literal substring."""
    out = col(c)
    for needle in needles:
        out = F.replace(out, F.lit(needle), F.lit(""))
    return out



def matches_pattern(c: str | Column, pattern: str) -> Column:
    """Whether the whole text matches ``pattern``, whatever the letter case.

    ``%`` stands for any run of characters, ``_`` for exactly one; a backslash
    makes the next character literal. Unlike ``ILIKE``, any character may be escaped.
    """
    wild = {"%": ".*", "_": "."}
    parts = re.findall(r"\\.|.", pattern, re.S)
    body = "".join(wild.get(p) or re.escape(p[-1]) for p in parts)
    return col(c).rlike(rf"(?isu)\A{body}\z")
