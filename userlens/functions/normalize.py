"""Field standardization rules for profiles and events.

Each rule maps a raw column to its canonical form so that values meant to
be equal compare equal.  All rules are idempotent: applying one to its own
output changes nothing.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Characters stripped by "trimmed of white space".
WHITESPACE = " \t\n\r\f\v"

# Accepted values of the change feed's op column after trimming and lower-casing.
VALID_OPS = ("upsert", "delete")

# Country placeholder used by the feed for "unknown" that is not a real code.
UNKNOWN_COUNTRY_CODE = "ZZ"

# Birth dates on or before the floor, or on or after the ceiling, are implausible.
BIRTH_DATE_FLOOR = "1900-01-01"
BIRTH_DATE_CEILING = "2025-07-01"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    return F.trim(_col(c), F.lit(WHITESPACE))


def token(c: Column | str) -> Column:
    """Trimmed and lower-cased: the canonical form of op, kind and tags."""
    return F.lower(trimmed(c))


def email(c: Column | str) -> Column:
    """Trimmed, lower-cased e-mail; null unless it is ``local@domain`` with one '@'."""
    value = token(c)
    return F.when(value.rlike("^[^@]+@[^@]+$"), value)


def country(c: Column | str) -> Column:
    """Trimmed, upper-cased ISO 3166 alpha-2 code; null unless two letters A-Z, not ZZ."""
    value = F.upper(trimmed(c))
    return F.when(value.rlike("^[A-Z]{2}$") & (value != F.lit(UNKNOWN_COUNTRY_CODE)), value)


def birth_date(c: Column | str) -> Column:
    """The date when plausible, else null."""
    value = _col(c)
    return F.when((value > F.lit(BIRTH_DATE_FLOOR).cast("date"))
                  & (value < F.lit(BIRTH_DATE_CEILING).cast("date")), value)


def tags(c: Column | str) -> Column:
    """Tags trimmed and lower-cased, empty ones and repeats dropped, sorted; never null."""
    cleaned = F.transform(F.coalesce(_col(c), F.array().cast("array<string>")), token)
    kept = F.filter(cleaned, lambda t: t.isNotNull() & (t != F.lit("")))
    return F.array_sort(F.array_distinct(kept))


@F.pandas_udf(StringType())
def nfc(values: pd.Series) -> pd.Series:
    """Unicode NFC form, so composed and decomposed spellings compare equal."""
    return values.str.normalize("NFC")


def nfc_form(c: Column | str) -> Column:
    """Unicode NFC form of a string column.

    Pure ASCII text is already in NFC, so only the other values cross to
    Python (the rest are sent as nulls, which Arrow carries almost free).
    """
    value = _col(c)
    needs_python = ~value.rlike(r"^[\x00-\x7F]*$")
    return F.coalesce(nfc(F.when(needs_python, value)), value)


def display_name(c: Column | str) -> Column:
    """NFC form, trimmed, case kept; null when empty."""
    value = trimmed(nfc_form(c))
    return F.when(value != F.lit(""), value)


def path_without_query(c: Column | str) -> Column:
    """The page path up to its first '?'."""
    return F.split(_col(c), r"\?", 2).getItem(0)


def section(c: Column | str) -> Column:
    """First segment of a page path, query string ignored ('/cart/17?x' is 'cart')."""
    return F.regexp_extract(_col(c), r"^/*([^/?]*)", 1)
