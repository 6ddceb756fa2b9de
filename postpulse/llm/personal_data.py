"""Find personal data: patterns propose spans, checksums confirm them and nearby words adjust their score.

Everything is a column expression.  A pattern's matches come from one pass over the text and their places from the
lengths of what lies between them, so a text is never cut at a fixed size and its cost grows with its length.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters before a span in which a context word counts.
CONTEXT = 40
#: Match lengths summed at once, which keeps the cost of many matches in one text low.
_BLOCK = 256


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def has_digits(least: int, most: int) -> Callable[[Column], Column]:
    return lambda match: F.length(digits(match)).between(least, most)


def passes_luhn(match: Column) -> Column:
    """Whether the last digit is the check digit of the others, as on payment cards."""
    backwards = F.reverse(digits(match))

    def value(i: Column) -> Column:
        digit = F.substring(backwards, i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    total = F.aggregate(F.sequence(F.lit(1), F.length(backwards)), F.lit(0), lambda total, i: total + value(i))
    return total % 10 == 0


def is_card(match: Column) -> Column:
    return F.when(has_digits(13, 19)(match), passes_luhn(match)).otherwise(False)


def is_address(match: Column) -> Column:
    """Four numbers of at most 255, whatever zeros lead them."""
    small = r"0*+(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
    return match.rlike(rf"\A{small}(?:\.{small}){{3}}\z")


def passes_mod_97(match: Column) -> Column:
    """Whether an account number, its first four characters moved to the end and letters read as 10 to 35, is 1 modulo 97."""
    plain = F.translate(match, " ", "")
    moved = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))

    def step(rest: Column, i: Column) -> Column:
        code = F.ascii(F.substring(moved, i, F.lit(1)))
        return F.when(code < 65, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(moved)), F.lit(0), step) == 1


class Kind(NamedTuple):
    """What one kind of personal data looks like.

    ``pattern`` proposes and ``confirm`` decides.  A confirmed span has ``score``, and ``raised`` more if one of the
    ``context`` words stands just before it.
    """

    name: str
    pattern: str
    confirm: Callable[[Column], Column] | None
    score: float
    raised: float
    context: str


# Repetitions give nothing back (``++``) where nothing that follows could use it.  A search for an address starts only where a
# run of its characters does, or where the last match ended; so long runs are read once.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", None, 0.9, 0.1, "mail|contact|write"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", is_address, 0.6, 0.3, r"\bip\b|address|host|server"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9]){12,}+", is_card, 0.8, 0.2, "card|visa|credit|pay"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", has_digits(9, 15), 0.7, 0.3, "phone|call|tel|mobile|fax"),
    Kind("account", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])", passes_mod_97, 0.9, 0.1, "iban|account|bank"),
    Kind("insurance", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", None, 0.3, 0.5, "social|security|insurance|ssn"),
)

SPANS = "array<struct<kind: string, start: bigint, end: bigint, score: double>>"


def _sums_before(steps: Column) -> Column:
    """For each number of an array, the sum of those before it."""
    def total(first: Column, count: Column | int) -> Column:
        return F.aggregate(F.slice(steps, first + 1, count), F.lit(0).cast("long"), lambda a, b: a + b)

    blocks = F.sequence(F.lit(0), F.floor((F.size(steps) - 1) / _BLOCK).cast("int"))
    bases = F.aggregate(
        F.transform(blocks, lambda b: total(b * _BLOCK, F.lit(_BLOCK))), F.array(F.lit(0).cast("long")),
        lambda found, block: F.concat(found, F.array(F.element_at(found, -1) + block)),
    )
    # The array around ``bases`` makes it a value that is computed once for all steps.
    placed = F.transform(F.array(bases), lambda sums: F.transform(
        steps, lambda _, i: F.get(sums, F.floor(i / _BLOCK).cast("int")) + total(i - i % _BLOCK, i % _BLOCK)))
    return F.get(placed, F.lit(0))


def _spans(kind: Kind, matches: Column, between: Column, before: Column) -> Column:
    """The confirmed matches of a kind, with their places in code points."""
    def span(match: Column, i: Column) -> Column:
        start = F.get(before, i) + F.length(F.get(between, i))
        near = F.lower(F.substring(F.get(between, i), -CONTEXT, CONTEXT)).rlike(kind.context)
        return F.struct(
            F.lit(kind.name).alias("kind"), start.alias("start"), (start + F.length(match)).alias("end"),
            (F.lit(kind.score) + F.when(near, kind.raised).otherwise(0.0)).alias("score"),
            (kind.confirm(match) if kind.confirm else F.lit(True)).alias("valid"),
        )

    return F.filter(F.transform(matches, span), lambda s: s["valid"])


def scan(docs: DataFrame, kinds: tuple[Kind, ...] = KINDS, least_score: float = 0.5) -> DataFrame:
    """``doc_id, spans`` for every row of ``docs``: the personal data in its whole text.

    A span has ``kind, start, end, score``, in code points and with the end exclusive; spans are ordered by kind as
    listed and then by start.  Matches of one kind don't overlap, those of different kinds may.  Spans below ``least_score``
    are left out.  A null or empty text has none; repeated rows each get theirs.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", text.alias("text")).select(
        "doc_id", "text", *[F.regexp_extract_all("text", F.lit(k.pattern), F.lit(0)).alias(f"m{i}") for i, k in enumerate(kinds)])
    pieces = found.select("doc_id", *[f"m{i}" for i in range(len(kinds))], *[
        F.when(F.size(f"m{i}") > 0, F.split("text", k.pattern, -1)).alias(f"p{i}") for i, k in enumerate(kinds)])
    placed = pieces.select("*", *[
        F.when(F.size(f"m{i}") > 0, _sums_before(F.zip_with(f"m{i}", F.slice(f"p{i}", F.lit(1), F.size(f"m{i}")), lambda m, p: (F.length(m) + F.length(p)).cast("long")))).alias(f"s{i}")
        for i in range(len(kinds))])
    spans = F.concat(*[
        F.when(F.size(f"m{i}") > 0, _spans(k, F.col(f"m{i}"), F.col(f"p{i}"), F.col(f"s{i}"))).otherwise(F.array().cast(SPANS.replace(">>", ", valid: boolean>>")))
        for i, k in enumerate(kinds)])
    kept = F.filter(spans, lambda s: s["score"] >= least_score)
    return placed.select("doc_id", F.transform(kept, lambda s: F.struct(*[s[c].alias(c) for c in ("kind", "start", "end", "score")])).alias("spans"))
