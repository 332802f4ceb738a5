"""Column expressions that turn landed text into typed values.

Everything here is a plain ``Column -> Column`` function built from Spark
built-ins, so it stays inside whole-stage code generation and can be used
in any ``select``.  Numeric text is validated with a pattern before it is
cast: Spark happily casts ``'NaN'`` or ``'1d'`` to a double, and those must
count as unparseable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder texts that mean "no value" in landed price files.
PRICE_NULL_TOKENS = ["NULL", "null", "N/A", "n/a", "NaN", "NA", ".", ""]

# Placeholder texts nulled while loading price CSV files by position.
CSV_NULL_TOKENS = ["NULL", "null", "N/A", "n/a", "NaN", ""]

# Placeholder texts that mean "no value" in macro indicator files.
INDICATOR_NULL_TOKENS = [".", "NA", "N/A", "null", "NULL", ""]

# A plain numeral: optional sign, digits, optional fraction.
PLAIN_NUMERAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"

# A plain numeral followed by an optional thousand / million / billion suffix.
SUFFIXED_NUMERAL = r"^([+-]?[0-9]+(\.[0-9]+)?)([KkMmBb]?)$"

# Accepted trade-date layouts, tried in this order; the first real date wins.
# Day and month may have one or two digits.
DATE_LAYOUTS = [
    (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "yyyy-M-d"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "d/M/yyyy"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy"),
]

ISO_DATE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens(c: Column | str, tokens: list[str] = PRICE_NULL_TOKENS) -> Column:
    """Trimmed text, or null when it is one of the placeholder tokens."""
    t = F.trim(_col(c))
    return F.when(~t.isin(tokens), t)


def is_missing(c: Column | str, tokens: list[str] = PRICE_NULL_TOKENS) -> Column:
    """True when the text is null or a placeholder token after trimming."""
    t = F.trim(_col(c))
    return t.isNull() | t.isin(tokens)


def is_plain_numeral(c: Column | str) -> Column:
    """True when the trimmed text is a plain numeral (null for null text)."""
    return F.trim(_col(c)).rlike(PLAIN_NUMERAL)


def plain_double(c: Column | str) -> Column:
    """The trimmed text as a double when it is a plain numeral, else null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(PLAIN_NUMERAL), t.try_cast("double"))


def plain_decimal(c: Column | str, precision: int = 38, scale: int = 10) -> Column:
    """The trimmed text as a decimal when it is a plain numeral, else null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(PLAIN_NUMERAL), t.try_cast(f"decimal({precision},{scale})"))


def whole_number(c: Column | str) -> Column:
    """Comma-free plain numeral rounded half up to a whole number, else null."""
    t = F.regexp_replace(F.trim(_col(c)), ",", "")
    return F.when(
        t.rlike(PLAIN_NUMERAL),
        F.round(t.try_cast("decimal(38,10)"), 0).try_cast("bigint"),
    )


def parse_trade_date(c: Column | str, layouts=DATE_LAYOUTS) -> Column:
    """First layout in ``layouts`` giving a real calendar date, else null."""
    t = F.trim(_col(c))
    return F.coalesce(*[F.when(t.rlike(p), F.try_to_date(t, f)) for p, f in layouts])


def parse_iso_date(c: Column | str) -> Column:
    """ISO ``yyyy-MM-dd`` text as a date; anything else is null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(ISO_DATE), F.try_to_date(t, "yyyy-M-d"))


def volume_decimal(c: Column | str) -> Column:
    """Volume text with separators and K/M/B suffixes (any case) as a decimal.

    Commas are removed first; ``-``, blanks and junk such as ``12x`` are null.
    """
    t = F.regexp_replace(F.trim(_col(c)), ",", "")
    number = F.regexp_extract(t, SUFFIXED_NUMERAL, 1).try_cast("decimal(28,10)")
    suffix = F.upper(F.regexp_extract(t, SUFFIXED_NUMERAL, 3))
    scale = (
        F.when(suffix == "K", F.lit(1000))
        .when(suffix == "M", F.lit(1000000))
        .when(suffix == "B", F.lit(1000000000))
        .otherwise(F.lit(1))
        .cast("decimal(10,0)")
    )
    return F.when(t.rlike(SUFFIXED_NUMERAL), number * scale)


def volume_number(c: Column | str) -> Column:
    """Volume text as a double, see :func:`volume_decimal`."""
    return volume_decimal(c).cast("double")


def volume_whole(c: Column | str) -> Column:
    """Volume text rounded half up to a whole number, see :func:`volume_decimal`."""
    return F.round(volume_decimal(c), 0).try_cast("bigint")


def price_decimal(c: Column | str) -> Column:
    """Comma-free plain numeral rounded half up to ``decimal(14,4)``, else null."""
    t = F.regexp_replace(F.trim(_col(c)), ",", "")
    return F.when(
        t.rlike(PLAIN_NUMERAL),
        F.round(t.try_cast("decimal(38,10)"), 4).try_cast("decimal(14,4)"),
    )
