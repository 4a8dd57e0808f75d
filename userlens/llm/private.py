"""Personal data in documents.

Per kind of data, a regular expression proposes spans, a validator confirms
them (Luhn for cards, mod-97 for bank accounts, value ranges for the rest),
and words just before a span raise its score.  Kinds that stand on their own
start above the reporting threshold; weaker ones need such a word.  In a list,
the words before its first span count for all.

Offsets come from splitting a text by the same expression that extracts the
matches: pieces and matches alternate, so adding up their lengths gives each
match's place.  Expressions start where a run of their characters starts, or
where the last match ended, and never give characters back, so matching takes
time in proportion to the text.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from userlens.llm.tables import read

# Characters before a span that are searched for context words.
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3
# What stands between two spans of different lists: more characters than these, or the end of a sentence.
_LIST_ENDS = rf"(?s)^.{{{CONTEXT_CHARS + 1}}}|(?:^|[^0-9\s])[.!?]\s"
REPORTED_FROM = 0.5


@dataclass(frozen=True)
class Kind:
    """One kind of personal data: its name, pattern, validator, score without context, and context words."""

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str
    needs: str  # a text without a match for this cheap pattern is skipped


def digits_of(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """From the right, every second digit counts double (less 9 if over 9); the sum is a multiple of 10."""
    places = F.sequence(F.lit(1), F.length(digits))
    digit = lambda i: F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
    counted = lambda i: F.when(i % 2 == 0, digit(i) * 2 - F.when(digit(i) > 4, 9).otherwise(0)).otherwise(digit(i))
    return F.aggregate(places, F.lit(0), lambda total, i: total + counted(i)) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """The first four characters moved to the end and A to Z read as 10 to 35, the number leaves 1 when divided by 97."""
    plain = F.regexp_replace(account, " ", "")
    moved = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))
    value = lambda c: F.ascii(c) - F.when(F.ascii(c) >= 65, 55).otherwise(48)
    return F.aggregate(F.split(moved, ""), F.lit(0), lambda rest, c: (
        rest * F.when(value(c) >= 10, 100).otherwise(10) + value(c)) % 97) == 1


def _count_between(match: Column, low: int, high: int) -> Column:
    return F.length(digits_of(match)).between(low, high)


_BYTE = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
BASE_KINDS = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda m: F.lit(True), 0.7, "mail|contact|write", "@"),
    Kind("ip", r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda m: m.rlike(rf"^{_BYTE}\.{_BYTE}\.{_BYTE}\.{_BYTE}$"), 0.6, r"\bip\b|address|host|server", r"[0-9]\.[0-9]"),
    Kind("card", r"[0-9](?:[ -]?[0-9])++",
         lambda m: F.when(_count_between(m, 16, 19), passes_luhn(digits_of(m))).otherwise(False),
         0.7, "card|visa|credit|payment", "[0-9][ -]?[0-9]"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda m: _count_between(m, 8, 15), 0.6, "phone|tel|call|fax|mobile", r"\+[0-9]"),
)
# Bank accounts have one length per country, so that a match ends where the number does and not in the next word.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}
_ACCOUNT = "|".join(f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
                    for length, countries in ACCOUNT_LENGTHS.items())
MORE_KINDS = (
    Kind("iban", f"(?<![A-Za-z0-9])(?:{_ACCOUNT})(?![A-Za-z0-9])", passes_mod_97, 0.7,
         "iban|account|bank", "[A-Z]{2}[0-9]{2}"),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
         lambda m: ~m.rlike("^(000|666|9)|-00-|-0000$"), 0.3, r"\bssn\b|social security", "[0-9]-[0-9]{2}-[0-9]"),
)
_SPANS = "array<struct<start:int,end:int,score:double>>"
# Matches are judged in blocks of so many: each step copies what its block has found, not all that the text has.
_BLOCK = 256


def _spans(kind: Kind, parts: Column) -> Column:
    """The confirmed spans of one kind, in order, from a text's alternating pieces and matches."""
    def step(so_far: Column, part: Column) -> Column:
        start = so_far["at"] + F.length(part["piece"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        # Earlier matches are blanked out: an address that holds "mail" says nothing about the next one.
        before = F.right(F.concat(so_far["before"], part["piece"]), F.lit(CONTEXT_CHARS))
        named = F.lower(before).rlike(kind.context) | (so_far["named"] & ~part["piece"].rlike(_LIST_ENDS))
        score = F.lit(kind.score) + F.when(named, CONTEXT_BONUS).otherwise(0.0)
        span = F.array(F.struct(start.alias("start"), end.alias("end"), score.alias("score")))
        good = part["match"].isNotNull() & F.when(part["match"].isNotNull(), kind.valid(part["match"])) & (
            score >= REPORTED_FROM)
        blank = F.repeat(F.lit(" "), F.least(end - start, F.lit(CONTEXT_CHARS)))
        return state(end, F.concat(before, blank), named, F.when(good, F.concat(so_far["found"], span)).otherwise(so_far["found"]))

    def state(at: Column, before: Column, named: Column, found: Column) -> Column:
        return F.struct(at.alias("at"), before.alias("before"), named.alias("named"), found.alias("found"))

    def block(so_far: Column, number: Column) -> Column:
        return F.aggregate(F.slice(parts, number * _BLOCK + 1, F.lit(_BLOCK)), state(so_far["at"], so_far["before"], so_far["named"], none), step,
                           lambda done: state(done["at"], done["before"], done["named"], F.concat(so_far["found"], done["found"])))

    none = F.array().cast(_SPANS)
    blocks = F.sequence(F.lit(0), F.floor((F.size(parts) - 1) / _BLOCK).cast("int"))
    found = F.aggregate(blocks, state(F.lit(0), F.lit(""), F.lit(False), none), block, lambda done: done["found"])
    # A text without a match is one piece.
    return F.when(F.size(parts) > 1, found).otherwise(none)


def find_private_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      kinds: Sequence[Kind] = BASE_KINDS + MORE_KINDS) -> DataFrame:
    """(id_col, one column per kind), one row per row of ``docs``.

    A kind's column lists its spans in order as (start, end, score): code
    points, end exclusive, score up to 1.  A null text counts as empty and
    has none.  Other columns are ignored, repeated rows are searched each
    for itself, and an empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    parts = lambda k: F.arrays_zip(F.split("text", k.pattern, -1).alias("piece"),
                                   F.regexp_extract_all("text", F.lit(k.pattern), F.lit(0)).alias("match"))
    rows = rows.select("id", *[F.when(F.col("text").rlike(k.needs), parts(k)).alias(f"parts_{k.name}") for k in kinds])
    return rows.select(F.col("id").alias(id_col), *[_spans(k, F.col(f"parts_{k.name}")).alias(k.name) for k in kinds])


def document_private_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in all documents: counts per kind, and all spans as ``kind:start:end`` with their scores."""
    found = find_private_data(read(spark, base_dir, "documents"))

    def named(kind: Kind) -> Column:
        return F.transform(kind.name, lambda s: F.concat_ws(":", F.lit(kind.name), s["start"], s["end"]))

    every = BASE_KINDS + MORE_KINDS
    return found.select(
        "doc_id", *[F.size(k.name).cast("long").alias(f"n_{k.name}") for k in BASE_KINDS],
        F.sha2(F.array_join(F.concat(*map(named, BASE_KINDS)), ","), 256).alias("base_sha256"),
        F.array_join(F.concat(*map(named, every)), ",").alias("spans"),
        F.array_join(F.concat(*[F.transform(k.name, lambda s: F.format_number(s["score"], 1)) for k in every]), ",")
        .alias("scores"))
