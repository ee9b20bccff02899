"""Strict value parsing, rounding and key normalisation as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as Python's str.isspace() sees it: Java's Unicode White_Space plus the
# four ASCII separator controls that Python also counts as space.
UNICODE_SPACE_RUN = r"(?U)[\s\x1c-\x1f]+"

_ASCII_DIGITS = r"\A[0-9]+\z"
_PLAIN_DECIMAL = r"\A(?=[^0-9]*[0-9])[0-9]*\.?[0-9]*\z"
_ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def strict_bigint(text: Column) -> Column:
    """ASCII digits that fit a signed 64-bit integer, else 0.

    Signs, padding, fractions, exponents and non-ASCII digits all give 0.
    """
    return F.coalesce(F.when(text.rlike(_ASCII_DIGITS), text.try_cast("bigint")), F.lit(0).cast("bigint"))


def strict_decimal(text: Column) -> Column:
    """ASCII digits with at most one '.', at least one digit, as a double; else 0.0."""
    return F.coalesce(F.when(text.rlike(_PLAIN_DECIMAL), text.try_cast("double")), F.lit(0.0))


def strict_date(text: Column) -> Column:
    """A date only when the text is exactly YYYY-MM-DD and names a real day; else null."""
    return F.when(text.rlike(_ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def round2(x: Column) -> Column:
    """Round a double to 2 decimals from its exact binary value, exact ties to even.

    ``round`` and ``bround`` work on the shortest decimal form of the double and so
    disagree with correct rounding in a few cases; the formatter rounds the exact value.
    """
    return F.regexp_replace(F.format_number(x, 2), ",", "").cast("double")


def norm_ticker(t: Column) -> Column:
    """Join key of a ticker: surrounding whitespace removed, upper-cased."""
    return F.upper(F.regexp_replace(t, r"\A\s++|(?<!\s)\s++\z", ""))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_day_of_epoch_ms(ms: Column) -> Column:
    """UTC calendar date of an epoch-milliseconds value."""
    return F.date_from_unix_date(F.floor(ms / F.lit(86_400_000)).cast("int"))


def collapse_space(text: Column) -> Column:
    """Replace every run of Unicode whitespace with one space."""
    return F.regexp_replace(text, UNICODE_SPACE_RUN, " ")


def evaluate_once(df, **columns: Column):
    """Add costly columns so that they are computed exactly once per row.

    The optimizer pushes a filter below the projection that defines the columns it
    tests and substitutes their definitions, so a filter on a parsed document would
    parse it again.  Producing the columns from a one-row generator (``inline`` of a
    one-element array) keeps them as plain references: filters on them stay above.
    """
    one = F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))
    return df.select("*", F.inline(one))
