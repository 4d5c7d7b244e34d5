"""Array helpers: token lists parsed from free text and weighted sums over them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerkit.functions.text import col


def normalize_tokens(c: str | Column, sep: str = ",") -> Column:
    """Lower-case, split on ``sep``, trim each piece, inner spaces to ``_``.

    Order and repeats are kept. ``F.split`` takes a regex, so ``sep`` is quoted.
    """
    pieces = F.split(F.lower(col(c)), _quote(sep))
    return F.transform(pieces, lambda t: F.replace(F.trim(t), F.lit(" "), F.lit("_")))


def weights_map(weights: Mapping[str, float | int]) -> Column:
    """A literal ``map<string, number>`` column from a Python mapping."""
    items = []
    for key, value in weights.items():
        items += [F.lit(key), F.lit(value)]
    return F.create_map(*items)


def weighted_token_sum(tokens: str | Column, weights: Column, zero=0) -> Column:
    """Sum the weight of each element; unknown elements weigh ``zero``; repeats count again."""
    return F.aggregate(
        col(tokens), F.lit(zero),
        lambda acc, t: acc + F.coalesce(F.try_element_at(weights, t), F.lit(zero)))


def split_list(c: str | Column, sep: str = ",") -> Column:
    """Split a delimited id list and trim spaces from every piece."""
    return F.transform(F.split(col(c), _quote(sep)), lambda t: F.trim(t))


def _quote(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
