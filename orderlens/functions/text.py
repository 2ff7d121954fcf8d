"""Text cleaning: missing-value spellings, unit suffixes, id lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings that stand for a missing value in the raw text columns.
MISSING_SPELLINGS = ("", "null")

# Cancellation reasons that mean an order was not delivered; matched exactly.
CANCEL_REASONS = ("Restaurant Cancellation", "Customer Cancellation")

# Plain decimal number (after unit and white space are removed).
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Timestamp text as the delivery reports write it.
_TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
_WHOLE_NUMBER = r"^[0-9]+$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sentinel_to_null(c: Column | str, sentinels=MISSING_SPELLINGS) -> Column:
    """NULL where the value is exactly one of ``sentinels`` (no trimming, case counts)."""
    c = col_of(c)
    return F.when(~c.isin(*sentinels), c)


def sentinel_to_value(c: Column | str, value, sentinels=MISSING_SPELLINGS) -> Column:
    """Replace the sentinel spellings by ``value``; NULL stays NULL."""
    c = col_of(c)
    return F.when(c.isin(*sentinels), F.lit(value)).otherwise(c)


def is_delivered(cancellation: Column | str, cancel_reasons=CANCEL_REASONS) -> Column:
    """True unless the raw cancellation text is exactly one of ``cancel_reasons``."""
    c = col_of(cancellation)
    return c.isNull() | ~c.isin(*cancel_reasons)


# White-space characters trimmed around values (those of the regex class \s).
WHITE_SPACE = " \t\n\x0b\f\r"


def trim_space(c: Column) -> Column:
    """Remove leading and trailing white space (space, tab, line feed, vertical tab, form feed, return)."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def strip_unit(c: Column | str) -> Column:
    """Remove the first run of lower-case ASCII letters, e.g. ``'20 km'`` -> ``'20 '``."""
    return F.regexp_replace(col_of(c), r"^([^a-z]*)[a-z]+", "$1")


def parse_measure(c: Column | str, precision: int = 12, scale: int = 2) -> Column:
    """Read a measurement with a unit suffix as ``decimal(precision, scale)``.

    Only the text ``'null'`` means missing.  The first run of lower-case letters
    (the unit) is removed and surrounding white space ignored; the rest must be
    a plain decimal number, rounded half up to ``scale`` places.  Anything else
    (``''``, ``'5KM'``) gives NULL; :func:`measure_fails` tells these apart.
    """
    text = trim_space(strip_unit(sentinel_to_null(c, ("null",))))
    return F.when(text.rlike(_DECIMAL_TEXT), text.try_cast(f"decimal({precision},{scale})"))


def measure_fails(c: Column | str, parsed: Column) -> Column:
    """True where a non-missing measurement could not be read."""
    c = col_of(c)
    return c.isNotNull() & (c != F.lit("null")) & parsed.isNull()


def parse_timestamp_text(c: Column | str) -> Column:
    """Read ``yyyy-MM-dd HH:mm:ss`` text as ``timestamp_ntz``; sentinels and bad text give NULL."""
    c = sentinel_to_null(c)
    return F.when(c.rlike(_TIMESTAMP_TEXT), c.try_cast("timestamp_ntz"))


def timestamp_fails(c: Column | str, parsed: Column) -> Column:
    """True where timestamp text that is not a sentinel could not be read."""
    c = col_of(c)
    return c.isNotNull() & ~c.isin(*MISSING_SPELLINGS) & parsed.isNull()


def id_list(c: Column | str) -> Column:
    """Distinct whole-number ids of a comma-separated list as ``array<bigint>``.

    White space around each piece is ignored; empty pieces and pieces that are
    not whole numbers are dropped, so NULL, ``''`` and ``'null'`` give an empty
    array.
    """
    pieces = F.transform(F.split(F.coalesce(col_of(c), F.lit("")), ","), trim_space)
    ids = F.transform(
        F.filter(pieces, lambda p: p.rlike(_WHOLE_NUMBER)),
        lambda p: p.try_cast("bigint"),
    )
    return F.array_distinct(F.filter(ids, lambda i: i.isNotNull()))
