"""Fault injection: make clean retail rows dirty in the ways real feeds are.

Every draw is a hash of the seed and the row's own values, mapped to a
uniform number in [0, 1).  The same seed and input give the same output
whatever the partitioning or row order, and no state or driver-side random
generator is involved, so the operators run as plain projections.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import iso_date
from starmart.operators.quality import explode_counts
from starmart.operators.spread import deal_rows

_MANTISSA = (1 << 53) - 1

# Placeholder tokens that missing values arrive as in the raw feeds.
MISSING_TOKENS = ("NULL", "N/A", "", "Unknown", "-")
# Words that stand for a date in the raw order feed.
DATE_WORDS = ("Yesterday", "Tomorrow")
# Replacement domain of a misspelt email address.
MISSPELT_DOMAIN = "@exmaple.com"
# The two emoji appended to brand names, phone then laptop.
BRAND_EMOJI = "\U0001F4F1\U0001F4BB"

PLAIN_DECIMAL_PATTERN = r"\A(?=.*[0-9])[0-9]*\.?[0-9]*\z"
DIGITS_PATTERN = r"\A[0-9]+\z"


def uniform(seed: int, salt: str, columns: Sequence[str | Column]) -> Column:
    """A number in [0, 1) that depends only on ``seed``, ``salt`` and the given values."""
    cols = [F.col(f"`{c}`") if isinstance(c, str) else c for c in columns]
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), *cols)
    return (h.bitwiseAND(F.lit(_MANTISSA)).cast("double") / F.lit(float(1 << 53)))


def pick(u: Column, choices: Sequence[Column]) -> Column:
    """One of ``choices``, uniformly by ``u`` in [0, 1)."""
    i = F.least(F.floor(u * F.lit(len(choices))), F.lit(len(choices) - 1)).cast("int")
    out = choices[-1]
    for k in range(len(choices) - 2, -1, -1):
        out = F.when(i == F.lit(k), choices[k]).otherwise(out)
    return out


def _row_draws(df: DataFrame, seed: int, name: str):
    cols = df.columns
    return uniform(seed, f"{name}:hit", cols), uniform(seed, f"{name}:kind", cols)


def inject_missing(df: DataFrame, column: str = "FirstName", rate: float = 0.03, seed: int = 42,
                   keys: Sequence[str] = ("CustomerID", "_ingested_at")) -> DataFrame:
    """Replace a ``rate`` share of ``column`` with a placeholder token."""
    hit, kind = _row_draws(df, seed, "missing")
    token = pick(kind, [F.lit(t) for t in MISSING_TOKENS])
    value = F.when(hit < F.lit(rate), token).otherwise(F.col(column))
    return df.select(*keys, F.col(column).alias("value_before"), value.alias("value"))


def corrupt_dates(df: DataFrame, column: str = "OrderDate", rate: float = 0.05, seed: int = 42,
                  keys: Sequence[str] = ("OrderID", "_ingested_at")) -> DataFrame:
    """Rewrite a ``rate`` share of ISO dates in another layout, as a word or as a number."""
    clean = df.where(iso_date(column).isNotNull())
    hit, kind = _row_draws(clean, seed, "dates")
    number = F.floor(uniform(seed, "dates:number", clean.columns) * F.lit(1_000_000_000)).cast("bigint")
    d = iso_date(column)
    variant = pick(kind, [
        F.date_format(d, "dd/MM/yyyy"), F.date_format(d, "MM-dd-yyyy"), F.date_format(d, "yyyyMMdd"),
        F.lit(DATE_WORDS[0]), F.lit(DATE_WORDS[1]), number.cast("string"),
    ])
    text = F.when(hit < F.lit(rate), variant).otherwise(F.date_format(d, "yyyy-MM-dd"))
    return clean.select(*keys, d.alias("date_before"), text.alias("order_date_text"))


def corrupt_emails(df: DataFrame, column: str = "Email", rate: float = 0.02, seed: int = 42,
                   keys: Sequence[str] = ("CustomerID", "_ingested_at")) -> DataFrame:
    """Damage a ``rate`` share of addresses: '.con', '@@', a misspelt domain or the text 'NULL'."""
    e = F.col(column)
    one_at = df.where(F.size(F.split(e, "@", -1)) == F.lit(2))
    hit, kind = _row_draws(one_at, seed, "emails")
    variant = pick(kind, [
        F.replace(e, F.lit(".com"), F.lit(".con")),
        F.replace(e, F.lit("@"), F.lit("@@")),
        F.concat(F.substring_index(e, "@", 1), F.lit(MISSPELT_DOMAIN)),
        F.lit("NULL"),
    ])
    return one_at.select(*keys, e.alias("email_before"),
                         F.when(hit < F.lit(rate), variant).otherwise(e).alias("email"))


def corrupt_prices(df: DataFrame, column: str = "CostPrice", rate: float = 0.005, seed: int = 42,
                   keys: Sequence[str] = ("ProductID", "_ingested_at")) -> DataFrame:
    """Rewrite a ``rate`` share of plain decimal prices with currency text, words, a sign or 'N/A'."""
    p = F.col(column)
    plain = df.where(p.rlike(PLAIN_DECIMAL_PATTERN))
    hit, kind = _row_draws(plain, seed, "prices")
    variant = pick(kind, [
        F.concat(F.lit("£"), p), F.concat(p, F.lit(" GBP")), F.lit("One Hundred"),
        F.concat(F.lit("-"), p), F.lit("N/A"),
    ])
    return plain.select(*keys, p.alias("price_before"),
                        F.when(hit < F.lit(rate), variant).otherwise(p).alias("price"))


def inject_markup(df: DataFrame, column: str = "Brand", rate: float = 0.01, seed: int = 42,
                  keys: Sequence[str] = ("ProductID", "_ingested_at")) -> DataFrame:
    """Wrap a ``rate`` share of values in ``<b>...</b>``; NULL counts as empty text."""
    hit, _ = _row_draws(df, seed, "markup")
    b = F.col(column)
    wrapped = F.concat(F.lit("<b>"), F.coalesce(b, F.lit("")), F.lit("</b>"))
    return df.select(*keys, b.alias("brand_before"),
                     F.when(hit < F.lit(rate), wrapped).otherwise(b).alias("brand"))


def inject_emoji(df: DataFrame, column: str = "Brand", rate: float = 0.01, seed: int = 42,
                 keys: Sequence[str] = ("ProductID", "_ingested_at")) -> DataFrame:
    """Append two emoji to a ``rate`` share of values; NULL counts as empty text."""
    hit, _ = _row_draws(df, seed, "emoji")
    b = F.col(column)
    decorated = F.concat(F.coalesce(b, F.lit("")), F.lit(BRAND_EMOJI))
    return df.select(*keys, b.alias("brand_before"),
                     F.when(hit < F.lit(rate), decorated).otherwise(b).alias("brand"))


def negate_quantities(df: DataFrame, column: str = "Quantity", rate: float = 0.01, seed: int = 42,
                      keys: Sequence[str] = ("OrderID", "_ingested_at")) -> DataFrame:
    """Flip the sign of a ``rate`` share of digit-only quantities."""
    q = F.col(column)
    digits = df.where(q.rlike(DIGITS_PATTERN) & q.try_cast("int").isNotNull())
    hit, _ = _row_draws(digits, seed, "negate")
    value = q.cast("int")
    return digits.select(*keys, value.alias("quantity_before"),
                         F.when(hit < F.lit(rate), -value).otherwise(value).alias("quantity"))


def inject_duplicates(df: DataFrame, rate: float = 0.04, seed: int = 42) -> DataFrame:
    """Every row, plus one exact copy of each row the draw picks.

    Identical rows are drawn separately by occurrence number.  Rows are dealt
    out by their values to be counted, so a task holds a bounded number of
    them.  Where there are very large groups of identical rows, both the
    counting and the occurrences are spread over many tasks.
    """
    cols = df.columns
    dealt, large = deal_rows(df, cols, F.xxhash64(*[F.col(f"`{c}`") for c in cols]))
    groups = dealt.groupBy(*[F.col(f"`{c}`") for c in cols]).agg(F.count(F.lit(1)).alias("_n"))
    numbered = explode_counts(groups, F.col("_n"), with_index="_occ", spread=large)
    picked = numbered.where(uniform(seed, "dup", [*cols, "_occ"]) < F.lit(rate))
    return df.unionByName(picked.select(*[F.col(f"`{c}`") for c in cols]))
