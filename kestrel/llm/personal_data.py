"""Personal data in texts, found and masked with Spark SQL expressions alone.

Patterns propose spans, checks such as Luhn's and the IBAN's modulo 97 confirm them, and words
just before a span adjust its score. Email and IP addresses, card and phone numbers in common
formats count as they stand. Other kinds need a score of ``MIN_SCORE``.

The patterns use possessive repeats and begin only where a run of their characters begins, so
their time is in proportion to the text, and no long text can exhaust the stack.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.expressions import let, running_sums

MIN_SCORE = 0.5
CONTEXT_CHARACTERS = 40
_SPAN = "array<struct<start: int, rank: int, end: int, kind: string, text: string, score: double>>"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the Luhn sum of a string of digits is a multiple of 10."""

    def add(so_far: Column, place: Column) -> Column:
        digit = F.ascii(F.substring(digits, F.length(digits) - place, F.lit(1))) - 48
        doubled = 2 * digit - F.when(digit > 4, 9).otherwise(0)
        return so_far + F.when(place % 2 == 1, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def passes_iban(text: Column) -> Column:
    """Whether an IBAN, its first four characters moved to the end and letters as 10 to 35, leaves 1 modulo 97."""

    def add(so_far: Column, place: Column) -> Column:
        code = F.ascii(F.substring(moved, place, F.lit(1)))
        return F.when(code < 65, so_far * 10 + code - 48).otherwise(so_far * 100 + code - 55) % 97

    plain = F.regexp_replace(text, " ", "")
    moved = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))
    return F.aggregate(F.sequence(F.lit(1), F.length(plain)), F.lit(0), add) == 1


def _is_ip(text: Column) -> Column:
    part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
    return text.rlike(rf"^{part}(?:\.{part}){{3}}$")


def _is_card(text: Column) -> Column:
    return let(_digits(text), lambda d: F.when(F.length(d).between(14, 19), passes_luhn(d)).otherwise(False))


@dataclass(frozen=True)
class Kind:
    """A pattern, what a text must hold to be searched, a check, and the score with and without context."""

    name: str
    pattern: str
    needs: str
    check: object
    score: float = 1.0
    context: str | None = None
    context_score: float = 1.0


# Characters of an IBAN by country.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}


def _iban_pattern() -> str:
    """An IBAN of its country's length, so that it ends before a following word; else one of any length."""

    def of_length(length: int, countries: str) -> str:
        groups, rest = divmod(length - 4, 4)
        end = rf"\x20?[A-Z0-9]{{{rest}}}" if rest else ""
        return rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{groups}}}{end}"

    known = "|".join(of_length(*item) for item in IBAN_LENGTHS.items())
    other = r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?"
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{known}|{other})(?![A-Za-z0-9])"


# These spans always count.
COMMON_KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", lambda t: F.lit(True)),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", ".", _is_ip),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", "", _is_card),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", lambda t: F.length(_digits(t)).between(10, 15)),
)
# These count by their score. A card number here is one unbroken or evenly grouped number, so
# it is found beside other numbers too.
SCORED_KINDS = (
    Kind("card", r"(?<![0-9])(?:[0-9]{14,19}|[0-9]{4}(?:[\x20-][0-9]{4}){3})(?![0-9])", "", _is_card, 0.6, r"card|visa|credit|karte|carte|tarjeta", 0.9),
    Kind("iban", _iban_pattern(), "", passes_iban, 0.8, r"iban|account|konto|compte|cuenta", 1.0),
    Kind("phone", r"(?<![0-9+.-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9])", "", lambda t: F.lit(True), 0.3, r"phone|tel|call|fax|mobile|handy|móvil", 0.8),
    Kind("secret", r"(?<![A-Za-z0-9_/+-])[A-Za-z0-9_/+-]{20,}+", "", lambda t: t.rlike("[0-9]"), 0.1, r"token|secret|password|passwd|api.?key|kennwort|contraseña", 0.9),
)


def _matches(text: Column, kind: Kind, rank: int) -> Column:
    """All matches of a kind's pattern with their places in characters, from the gaps between them."""

    def spans(matches: Column) -> Column:
        lengths = F.zip_with(F.slice(gaps, F.lit(1), F.size(matches)), matches, lambda gap, match: (gap + F.length(match)).cast("long"))
        return F.zip_with(running_sums(lengths), matches, span)

    def span(end: Column, match: Column) -> Column:
        return F.struct(
            (end - F.length(match)).cast("int").alias("start"), F.lit(rank).alias("rank"), end.cast("int").alias("end"),
            F.lit(kind.name).alias("kind"), match.alias("text"), F.lit(kind.score).cast("double").alias("score"),
        )

    gaps = F.transform(F.split(text, kind.pattern, -1), F.length)
    found = let(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), spans)
    none = F.from_json(F.lit("[]"), _SPAN)
    needed = F.contains(text, F.lit(kind.needs)) if kind.needs else F.lit(True)
    return F.when(needed & text.rlike(kind.pattern), found).otherwise(none)


def _scored(text: Column, spans: Column, kind: Kind) -> Column:
    """Raise the score of spans that have one of the kind's context words just before them."""

    def score(span: Column) -> Column:
        first = F.greatest(span["start"] - CONTEXT_CHARACTERS, F.lit(0))
        before = F.lower(F.substring(text, first + 1, span["start"] - first))
        return span.withField("score", F.when(before.rlike(kind.context), F.lit(kind.context_score)).otherwise(span["score"]))

    return F.transform(spans, score)


def find_personal_data(texts: DataFrame, text_column: str = "text", into: str = "personal_data") -> DataFrame:
    """Add an array of spans: ``start`` and ``end`` in characters, ``kind``, ``text``, ``score``, in order of start.

    Spans of the common kinds come from leftmost matches that do not overlap within their kind.
    ``rank`` numbers the kinds: 0 to 3 for the common ones. Scored spans that overlap one of
    these are left out. A null or empty text has none.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    with_digits = text.rlike("[0-9]")
    none = F.from_json(F.lit("[]"), _SPAN)

    def common(k: int, kind: Kind) -> Column:
        found = F.filter(_matches(text, kind, k), lambda span: kind.check(span["text"]))
        return found if kind.name == "email" else F.when(with_digits, found).otherwise(none)

    def scored(k: int, kind: Kind, taken: Column) -> Column:
        free = F.filter(
            _matches(text, kind, len(COMMON_KINDS) + k),
            lambda span: ~F.exists(taken, lambda t: (t["start"] < span["end"]) & (span["start"] < t["end"])) & kind.check(span["text"]),
        )
        return F.filter(_scored(text, free, kind), lambda span: span["score"] >= MIN_SCORE)

    first = F.concat(*[common(k, kind) for k, kind in enumerate(COMMON_KINDS)])
    both = let(first, lambda taken: F.when(with_digits, F.concat(taken, *[scored(k, kind, taken) for k, kind in enumerate(SCORED_KINDS)])).otherwise(taken))
    return texts.withColumn(into, F.sort_array(both))


def mask_personal_data(found: DataFrame, text_column: str = "text", spans_column: str = "personal_data") -> DataFrame:
    """Replace each span in the text by its kind in brackets; texts without spans stay as they are."""
    text, spans = F.col(text_column), F.col(spans_column)

    def step(state: Column, span: Column) -> Column:
        before = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        parts = F.concat(state["parts"], F.array(before, F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))))
        hidden = F.struct(span["end"].alias("at"), parts.alias("parts"))
        longer = F.struct(F.greatest(state["at"], span["end"]).alias("at"), state["parts"].alias("parts"))
        return F.when(span["start"] >= state["at"], hidden).otherwise(longer)

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    masked = F.aggregate(
        spans, start, step,
        lambda state: F.concat(F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.length(text))),
    )
    return found.withColumn(text_column, F.when(F.size(spans) > 0, masked).otherwise(text))


def _told(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and list the personal data of every document."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(documents)
    common = F.filter("personal_data", lambda s: s["rank"] < len(COMMON_KINDS))
    ranks = F.transform("personal_data", lambda s: s["rank"])
    n = F.size("personal_data")
    counts = [(n - F.size(F.array_remove(ranks, k))).cast("long").alias(f"n_{kind.name}") for k, kind in enumerate(COMMON_KINDS)]
    return found.select("doc_id", *counts, F.sha2(_told(common), 256).alias("base_sha256"), _told(F.col("personal_data")).alias("spans"))
