"""Scalar cleaning rules as Spark column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.schemas import GENDER_ALIASES, MONEY, PLACEHOLDER_TOKENS

# Whole-text patterns; \A and \z anchor at the true ends, so a trailing newline never matches.
ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
SIGNED_INT_PATTERN = r"\A[+-]?[0-9]+\z"
TAG_PATTERN = r"<[^>]*>"
NON_PRINTABLE_PATTERN = r"[^ -~]"
NOT_PRICE_CHAR_PATTERN = r"[^0-9.]"


def to_column(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(c: str | Column) -> Column:
    """A date only when the text is exactly ``yyyy-MM-dd`` and a real calendar day, else NULL."""
    c = to_column(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def lenient_int(c: str | Column) -> Column:
    """Integer when the space-trimmed text is an optional sign and digits, else NULL."""
    t = F.trim(to_column(c))
    return F.when(t.rlike(SIGNED_INT_PATTERN), t.try_cast("int"))


def clean_price(c: str | Column, dtype=MONEY) -> Column:
    """Keep only digits and dots, then read a decimal rounded half up.

    Currency marks, words and the minus sign are deleted, so ``-12.5`` reads
    as 12.50.  Text left empty or not a number, such as two dots, gives NULL.
    """
    kept = F.regexp_replace(to_column(c), NOT_PRICE_CHAR_PATTERN, "")
    return kept.try_cast(dtype)


def map_values(c: str | Column, mapping: Mapping[str, str], default: Column | None = None) -> Column:
    """Replace exact matches by ``mapping``; other values become ``default`` (the value itself if None)."""
    c = to_column(c)
    out = c if default is None else default
    for source in sorted(mapping, reverse=True):
        out = F.when(c == F.lit(source), F.lit(mapping[source])).otherwise(out)
    return out


def tidy(c: str | Column, tokens: Iterable[str] = PLACEHOLDER_TOKENS) -> Column:
    """Scrub a display label.

    Deletes ``<...>`` tags, then every character outside printable ASCII
    (space to ``~``), trims spaces, and returns NULL when the rest is a
    placeholder token in any case.
    """
    text = F.regexp_replace(to_column(c), TAG_PATTERN, "")
    text = F.regexp_replace(text, NON_PRINTABLE_PATTERN, "")
    text = F.trim(text)
    return F.when(~F.lower(text).isin(list(tokens)), text)


def gender_label(c: str | Column, aliases: Mapping[str, str] = GENDER_ALIASES) -> Column:
    """``Male``, ``Female`` or ``Other`` from the scrubbed, upper-cased text; NULL otherwise."""
    return map_values(F.upper(tidy(c)), aliases, default=F.lit(None).cast("string"))


def title_words(c: str | Column) -> Column:
    """Each space-separated word with its first letter upper case and the rest lower case."""
    return F.initcap(to_column(c))


def full_name(first: str | Column, last: str | Column) -> Column:
    """Scrubbed first and last names joined by one space; NULL when both are missing."""
    return F.nullif(F.concat_ws(" ", tidy(first), tidy(last)), F.lit(""))


def utc_date(c: str | Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(to_column(c)) / 86400).cast("int"))


def utc_month(c: str | Column) -> Column:
    """The first day of a timestamp's UTC month."""
    return F.trunc(utc_date(c), "month")
