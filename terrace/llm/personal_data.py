"""Personal data: patterns propose, checksums confirm, context words decide the rest.

Each kind has a pattern that proposes spans from left to right without
overlap.  E-mail addresses, IP addresses, card numbers and international phone
numbers stand once their validator (value ranges, Luhn, digit count) agrees.
Bank accounts need a valid mod-97 remainder, and national phone numbers need a
context word such as "tel" shortly before them.  Everything runs as built-in
expressions on one row.

The patterns take a whole run of letters or digits at once where a shorter
start could not match either, so the time stays in proportion to the text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.llm.columns import bind, total

SPAN = "array<struct<kind:string,start:int,end:int,score:double>>"
BYTE = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
#: Letters before a span that are searched for context words.
REACH = 40


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def luhn(found: Column) -> Column:
    """True if the digits pass the Luhn check."""
    def weigh(d: Column, i: Column) -> Column:
        x = d.cast("int") * F.when(i % 2 == 1, 2).otherwise(1)
        return F.when(x > 9, x - 9).otherwise(x)

    return total(F.transform(F.split(F.reverse(_digits(found)), ""), weigh)) % 10 == 0


def mod97(found: Column) -> Column:
    """True if an account number leaves remainder 1 after moving its first four signs to the end."""
    plain = F.translate(found, " ", "")
    turned = F.split(F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4))), "")

    def step(rest: Column, sign: Column) -> Column:
        letter = F.ascii(sign) >= 65
        return F.when(letter, (rest * 100 + F.ascii(sign) - 55) % 97).otherwise((rest * 10 + F.ascii(sign) - 48) % 97)

    return F.aggregate(turned, F.lit(0), step) == 1


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    ``proposes`` cheaply tells texts that can hold one, ``confirms`` is the
    validator, ``score`` is the confidence without context, and ``context``
    lists words that add 0.4 when they stand shortly before the span.
    """

    name: str
    proposes: str
    pattern: str
    confirms: Callable[[Column], Column]
    score: float
    context: str


def _between(found: Column, least: int, most: int) -> Column:
    return F.length(_digits(found)).between(least, most)


#: The first four stand on their validator alone.
KINDS = (
    Kind("email", "@", "[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\\.[A-Za-z0-9-]++)++)?+",
         lambda m: F.contains(m, F.lit("@")), 0.9, "mail|contact|write"),
    Kind("ip", "[0-9]\\.[0-9]", "[0-9]++(?:\\.[0-9]++\\.[0-9]++\\.[0-9]++)?+",
         lambda m: m.rlike(f"^{BYTE}\\.{BYTE}\\.{BYTE}\\.{BYTE}$"), 0.6, "ip|address|host|server"),
    Kind("card", "[0-9](?:[ -]?[0-9]){12}", "[0-9]++(?:[ -][0-9]++)*+",
         lambda m: F.when(_between(m, 13, 19), luhn(m)).otherwise(False), 0.6, "card|visa|credit|payment"),
    Kind("phone", "\\+[0-9]", "\\+[0-9][ ().0-9-]+[0-9]",
         lambda m: _between(m, 9, 15), 0.7, "tel|phone|call|mobile|fax"),
    Kind("iban", "[A-Z]{2}[0-9]{2}", "\\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\\b",
         lambda m: F.when(F.length(F.translate(m, " ", "")).between(15, 34), mod97(m)).otherwise(False), 0.8, "iban|account|konto"),
    Kind("national_phone", "\\([0-9]{3}\\)|[0-9]{3}[ .-][0-9]{3}[ .-][0-9]{4}",
         "(?<![0-9+] ?)(?:\\([0-9]{3}\\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
         lambda m: F.lit(True), 0.2, "tel|phone|call|mobile|fax"),
)


def spans_of(text: Column, kind: Kind, least_score: float) -> Column:
    """The confirmed spans of one kind, as code points with an exclusive end."""
    none = F.array().cast(SPAN)

    def walk(gaps: Column, found: Column) -> Column:
        def step(state: Column, part: Column) -> Column:
            start = state["at"] + F.length(part["gap"])
            end = start + F.length(part["hit"])
            nearby = F.substr(text, F.greatest(start - REACH, F.lit(0)) + 1, F.least(start, F.lit(REACH)))
            score = F.lit(kind.score) + F.when(nearby.rlike(f"(?i)\\b(?:{kind.context})"), 0.4).otherwise(0.0)
            span = F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"), F.least(score, F.lit(1.0)).alias("score"))
            added = F.when(kind.confirms(part["hit"]), F.filter(F.array(span), lambda s: s["score"] >= least_score)).otherwise(none)
            return F.struct(end.alias("at"), F.when(F.size(added) > 0, F.concat(state["spans"], added)).otherwise(state["spans"]).alias("spans"))

        parts = F.transform(found, lambda m, i: F.struct(F.get(gaps, i).alias("gap"), m.alias("hit")))
        return F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda s: s["spans"])

    pattern = F.lit(kind.pattern)
    spans = bind(F.struct(F.split(text, kind.pattern, -1).alias("gaps"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("found")),
                 lambda p: walk(p["gaps"], p["found"]))
    possible = F.contains(text, F.lit("@")) if kind.proposes == "@" else text.rlike(kind.proposes)
    return F.when(possible, spans).otherwise(none)


def find_personal_data(docs: DataFrame, least_score: float = 0.5) -> DataFrame:
    """Add ``spans``: kind, start, end and score of everything found in the whole text.

    Spans are ordered by kind as in ``KINDS``, then by start.  Spans scoring
    below ``least_score`` are left out; validators alone lift the first four
    kinds above 0.5.  A NULL or empty text has no spans.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.withColumn("spans", F.concat(*[spans_of(text, kind, least_score) for kind in KINDS]))
