"""Personal data in texts by weak supervision, in Spark SQL expressions throughout.

Candidates come from one pattern per kind. E-mail addresses, IP addresses,
payment cards and phone numbers that pass their own check always count. For
secrets, account numbers and other long numbers the format alone proves
little: labelers (formats, a list of telling words, the surrounding
characters) vote on every candidate, expectation-maximisation estimates how
reliable each labeler is, and a span classifier learned from the resulting
probabilities decides.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.session import cut_lineage

# Possessive and look-behind forms find the same spans as the plain patterns, in linear time.
BASE_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
ADDED_PATTERNS = {
    "account": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "number": r"(?<![A-Za-z0-9+().])[0-9](?:[\x20-]?[0-9]){8,24}(?![A-Za-z0-9@]|\.[0-9])",
    "secret": r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])(?=[0-9_+/-]*+[A-Za-z])[A-Za-z0-9_+/-]{20,}+={0,2}(?!@)",
}
PATTERNS = BASE_PATTERNS | ADDED_PATTERNS
# Words that announce personal data or credentials, in the languages of the corpus.
TELLING_WORDS = ["account", "address", "api", "card", "compte", "contact", "cuenta", "dni", "email", "iban", "key", "konto",
                 "mail", "mobile", "nif", "pass", "passport", "password", "phone", "pwd", "secret", "ssn", "tel", "telefon",
                 "token", "visa"]
CONTEXT = 24


class SpanModel(NamedTuple):
    """Log-odds of a span being personal data: a constant, and one weight a labeler and a trait."""

    constant: float
    labelers: list[float]
    traits: list[float]


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes(kind: str, value: Column) -> Column:
    """The check that makes a match of a base kind count."""
    count = F.length(digits(value))
    if kind == "ip":
        part = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])?"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return count.between(16, 19) & F.call_function("luhn_check", digits(value))
    if kind == "phone":
        return count.between(8, 15)
    return F.lit(True)


def labelers(kind: str, value: Column, before: Column, after: Column) -> list[Column]:
    """Votes on a candidate: 1 for personal data, -1 against, 0 for no opinion."""
    vote = lambda yes, no=None: F.when(yes, 1).when(F.lit(False) if no is None else no, -1).otherwise(0)
    variety = F.size(F.array_distinct(F.split(F.lower(value), "")))
    return [
        vote(passes(kind, value), ~passes(kind, value)) if kind in BASE_PATTERNS else vote(
            value.rlike("[0-9].*[A-Za-z].*[0-9]")),
        vote(F.lower(before).rlike(rf"(?:^|[^a-z])(?:{'|'.join(TELLING_WORDS)})[^a-z]*$")),
        vote(before.rlike(r"[:=]\s*[\"']?$"), before.rlike(r"[$€£#/]\s?$")),
        vote(variety >= 8, variety <= 4),
        vote(F.lit(kind in ("email", "phone", "account")), after.rlike(r"^\s?(?:%|[a-z]{1,2}\b|€|\$)")),
    ]


def traits(kind: str, value: Column) -> list[Column]:
    """Yes-or-no properties of a candidate that the span classifier weighs."""
    return [F.length(value) >= 16, F.length(value) >= 32, value.rlike("[A-Za-z]"), F.lit(kind == "number")]


def text_hash() -> Column:
    """What tells texts with the same ``doc_id`` apart; a NULL text counts as empty."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def candidates(docs: DataFrame) -> DataFrame:
    """Every match of every pattern: its place, text, votes, traits, and whether it counts by itself.

    ``start`` and ``end`` are code points. They add up from the lengths of the
    matches and of the text between them, in a window over each text's own
    matches, so a text with very many matches is no problem. ``text_hash``
    tells texts with the same ``doc_id`` apart; rows with both the same count once.
    """
    text = F.coalesce("text", F.lit(""))
    guard = {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+"))}
    numbered = docs.select("doc_id", text_hash().alias("text_hash"), text.alias("text")).filter(F.col("text").rlike("[0-9@]"))
    found = numbered.select("*", *(
        F.when(guard.get(kind, F.lit(True)), F.regexp_extract_all("text", F.lit(pattern), F.lit(0))).alias(kind)
        for kind, pattern in PATTERNS.items()))
    some = found.filter(F.greatest(*(F.size(F.coalesce(kind, F.array())) for kind in PATTERNS)) > 0)
    parts = some.select("doc_id", "text_hash", F.explode(F.array(*(
        F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("value"),
                 F.when(F.size(kind) > 0, F.split("text", pattern, -1)).alias("between"))
        for kind, pattern in PATTERNS.items()))).alias("m")).filter(F.size("m.value") > 0)
    rows = parts.select("doc_id", "text_hash", "m.kind", F.posexplode(F.arrays_zip(
        F.col("m.value").alias("value"), F.slice("m.between", 1, F.size("m.value")).alias("before"),
        F.slice("m.between", 2, F.size("m.value")).alias("after"))).alias("i", "m")).select(
            "doc_id", "text_hash", "kind", "i", "m.value", F.length("m.before").alias("gap"),
            F.right("m.before", F.lit(CONTEXT)).alias("before"), F.left("m.after", F.lit(CONTEXT)).alias("after"))
    order = Window.partitionBy("doc_id", "text_hash", "kind").orderBy("i")
    once = rows.withColumn("again", F.lag("i").over(order).eqNullSafe(F.col("i"))).filter(~F.col("again"))
    placed = once.withColumn("end", F.sum(F.col("gap") + F.length("value")).over(order)).withColumn("start", F.col("end") - F.length("value"))
    by_kind = lambda make: F.coalesce(*(F.when(F.col("kind") == k, make(k)) for k in PATTERNS))
    return placed.select(
        "doc_id", "text_hash", "kind", "start", "end", "value",
        by_kind(lambda k: F.array(*labelers(k, F.col("value"), F.col("before"), F.col("after")))).alias("votes"),
        by_kind(lambda k: F.array(*traits(k, F.col("value")))).alias("traits"),
        by_kind(lambda k: passes(k, F.col("value")) if k in BASE_PATTERNS else F.lit(False)).alias("certain"))


def fit_span_model(spans: DataFrame, rounds: int = 12) -> SpanModel:
    """Estimate the labelers' reliabilities and train the span classifier.

    Spans are first counted by votes and traits, of which there are few
    combinations, so each round is one small aggregate. Without spans every
    weight is that of the starting guess.
    """
    seen = cut_lineage(spans.groupBy("votes", "traits").agg(F.count("*").alias("n")))
    names, kinds = range(len(labelers("card", *[F.lit("")] * 3))), range(len(traits("card", F.lit(""))))
    prior, right = 0.5, [0.8] * len(names)
    log_odds = lambda p: math.log(p / (1 - p))
    for _ in range(rounds):
        belief = 1 / (1 + F.exp(-(log_odds(prior) + sum(log_odds(r) * F.col("votes")[j] for j, r in enumerate(right)))))
        mass = lambda x: F.coalesce(F.sum(F.col("n") * x), F.lit(0.0))
        vote = lambda j, v: (F.col("votes")[j] == v).cast("double")
        row = seen.withColumn("p", belief).agg(
            mass(F.lit(1.0)).alias("all"), mass(F.col("p")).alias("yes"),
            *(mass(F.col("p") * vote(j, 1) + (1 - F.col("p")) * vote(j, -1)).alias(f"right{j}") for j in names),
            *(mass(F.abs(F.col("votes")[j])).alias(f"voted{j}") for j in names),
            *(mass(F.col("p") * F.col("traits")[k].cast("double")).alias(f"yes{k}") for k in kinds),
            *(mass(F.col("traits")[k].cast("double")).alias(f"has{k}") for k in kinds)).first()
        # A few made-up observations keep every estimate away from 0 and 1.
        prior = (row["yes"] + 5) / (row["all"] + 10)
        right = [min(0.99, max(0.5, (row[f"right{j}"] + 8) / (row[f"voted{j}"] + 10))) for j in names]
    no = row["all"] - row["yes"]
    weights = [math.log((row[f"yes{k}"] + 5) / (row["yes"] + 10)) - math.log((row[f"has{k}"] - row[f"yes{k}"] + 5) / (no + 10))
               for k in kinds]
    return SpanModel(log_odds(prior), [log_odds(r) for r in right], [max(-2.0, min(2.0, w)) for w in weights])


def accepted(model: SpanModel, votes: Column, held: Column) -> Column:
    """Whether the classifier takes a candidate for personal data."""
    odds = F.lit(model.constant)
    for j, weight in enumerate(model.labelers):
        odds += weight * votes[j]
    for k, weight in enumerate(model.traits):
        odds += weight * held[k].cast("double")
    return odds > 0


def find_spans(docs: DataFrame) -> DataFrame:
    """Personal data of every text: ``doc_id``, ``text_hash``, ``kind``, ``start``, ``end`` (exclusive), ``value``, ``certain``.

    NULL and empty texts have none. Rows that repeat a ``doc_id`` with its text
    share one list of spans; other texts of that ``doc_id`` have their own, told
    apart by ``text_hash()``. Spans of the added kinds that overlap a
    span of a base kind are left out.
    """
    spans = cut_lineage(candidates(docs))
    chosen = spans.filter(F.col("certain") | (
        F.col("kind").isin(*ADDED_PATTERNS) & accepted(fit_span_model(spans), F.col("votes"), F.col("traits"))))
    order = Window.partitionBy("doc_id", "text_hash").orderBy("start", F.desc("certain"), F.desc("end"))
    reach = F.max(F.when(F.col("certain"), F.col("end"))).over(order.rowsBetween(Window.unboundedPreceding, -1))
    ahead = F.min(F.when(F.col("certain"), F.col("start"))).over(order.rowsBetween(1, Window.unboundedFollowing))
    return (chosen.withColumn("overlaps", (F.coalesce(reach, F.lit(0)) > F.col("start")) | F.coalesce(ahead < F.col("end"), F.lit(False)))
            .filter(F.col("certain") | ~F.col("overlaps"))
            .select("doc_id", "text_hash", "kind", "start", "end", "value", "certain"))


def replace_matches(docs: DataFrame, pattern: str, guard: Column, shown) -> DataFrame:
    """``docs`` with every match of ``pattern`` in ``text`` replaced by ``shown(match, number, between)``, where ``guard`` holds.

    ``between`` are the pieces of text around the matches.
    """
    taken = max(map(len, docs.columns)) * "_"  # longer than any column's name, so none is lost
    found, between = taken + "found", taken + "between"
    split = (docs.withColumn(found, F.when(guard, F.regexp_extract_all("text", F.lit(pattern), F.lit(0))))
             .withColumn(between, F.when(F.size(found) > 0, F.split("text", pattern, -1))))
    joined = F.array_join(F.flatten(F.zip_with(
        between, F.transform(found, lambda value, i: shown(value, i, F.col(between))),
        lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    return split.withColumn("text", F.when(F.size(found) > 0, joined).otherwise(F.col("text"))).drop(found, between)


def redact(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """``docs``, all columns, with personal data in ``text`` replaced by its kind, such as ``[EMAIL]``.

    Works row by row, without moving texts. Where patterns of several kinds
    begin at the same place, the first of them in ``order`` decides. A match
    that fails its check may hide others, so each base kind is then searched
    again by itself. NULL texts stay NULL.
    """
    model = model or fit_span_model(candidates(docs))
    order = ("email", "phone", "ip", "account", "secret", "card")
    pattern = "|".join(f"(?:{PATTERNS[kind]})" for kind in order)

    def masked(value: Column, i: Column, between: Column) -> Column:
        """A match's kind if it is personal data, else the match itself."""
        before = F.right(F.element_at(between, (i + 1).cast("int")), F.lit(CONTEXT))
        after = F.left(F.element_at(between, (i + 2).cast("int")), F.lit(CONTEXT))
        certain = {"email": F.contains(value, F.lit("@")), "phone": F.startswith(value, F.lit("+")) & passes("phone", value),
                   "ip": F.contains(value, F.lit(".")) & passes("ip", value), "card": passes("card", value)}
        likely = {"account": value.rlike("^[A-Z]{2}[0-9]{2}"), "secret": value.rlike("[A-Za-z]"),
                  "number": value.rlike("^[0-9]") & (F.length(digits(value)) >= 9)}
        shown = F
        for kind, holds in certain.items():
            shown = shown.when(holds, f"[{kind.upper()}]")
        for kind, holds in likely.items():
            shown = shown.when(holds & accepted(model, F.array(*labelers(kind, value, before, after)),
                                                F.array(*traits(kind, value))), f"[{kind.upper()}]")
        return shown.otherwise(value)

    docs = replace_matches(docs, pattern, F.col("text").rlike("[0-9@]"), masked)
    # Phone numbers come last: one that ran into an address passes its check once the address is gone.
    for kind in ("email", "ip", "card", "phone"):
        guard = F.contains("text", F.lit({"email": "@", "ip": ".", "phone": "+"}.get(kind, "")))
        docs = replace_matches(docs, PATTERNS[kind], guard, lambda value, i, between: F.when(
            passes(kind, value), f"[{kind.upper()}]").otherwise(value))
    return docs
