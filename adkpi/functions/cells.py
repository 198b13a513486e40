"""Parsing of sheet cells typed by hand.

All functions return Spark Columns built from built-in expressions, so they
stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any Unicode white space: tab, line breaks, U+0085 and every Z category
# character (U+0020, U+00A0, U+3000, ...), as a regex class.
WHITESPACE = r"[\t\n\x0B\f\r\x{85}\p{Z}]"

# The same characters listed one by one, in code point order: the five
# ASCII controls tab to carriage return, U+0020, U+0085, U+00A0, U+1680,
# U+2000 to U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Characters a readable number can contain besides inf / infinity.
_NUMBER_CHARS = "0123456789+-.eE"
_INFINITIES = ["inf", "+inf", "-inf", "infinity", "+infinity", "-infinity"]

# A readable number: optional sign, ASCII digits with an optional point and
# exponent, or inf / infinity in any case.  Text Spark would also accept,
# such as '1d' or 'NaN', is deliberately not readable.
READABLE = r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity))$"

ROAS_MULTIPLE_MAX = 10.0


def strip_ws(c: Column) -> Column:
    """Remove outer white space of any kind (``trim`` only removes U+0020).

    ``btrim`` works on code points, without a regex or a Java string per cell.
    """
    return F.btrim(c, F.lit(WHITESPACE_CHARS))


def _number_of_trimmed(t: Column) -> Column:
    """The value of trimmed text that ``READABLE`` accepts, else null.

    Without a regex: text made only of sign, digit, point and exponent
    characters is readable exactly when Spark's double cast accepts it (its
    grammar for those characters is the pattern); other text only as inf or
    infinity.  The cast runs once and lower-casing only for non-numeric text.
    """
    v = t.try_cast("double")
    return F.when(F.translate(t, _NUMBER_CHARS, "") == "", v).when(F.lower(t).isin(_INFINITIES), v)


def is_readable(text: Column) -> Column:
    """True when the trimmed text is a readable number (null stays null)."""
    t = strip_ws(text)
    return F.when(t.isNotNull(), _number_of_trimmed(t).isNotNull())


def read_number(text: Column) -> Column:
    """The double a readable cell holds, else null."""
    return _number_of_trimmed(strip_ws(text))


def measure(text: Column) -> Column:
    """A measure cell: its value when readable, else 0.

    Only ROAS has separators removed; in any other measure '1,234' and '12%'
    are unreadable and silently become 0.
    """
    return F.coalesce(read_number(text), F.lit(0.0))


def roas_text(text: Column) -> Column:
    """ROAS cell with every '%' and ',' removed."""
    return F.regexp_replace(text, "[%,]", "")


def roas(text: Column) -> Column:
    """ROAS in percent.  A value in (0, 10] is read as a multiple and scaled
    by 100, so '3.5' and '5%' give 350 and 500; other values are kept."""
    x = F.coalesce(read_number(roas_text(text)), F.lit(0.0))
    return F.when((x > 0) & (x <= ROAS_MULTIPLE_MAX), x * 100).otherwise(x)


def roas_rule(text: Column) -> Column:
    """How a non-null ROAS cell was read: 'unreadable', 'scaled' or 'kept'."""
    x = read_number(roas_text(text))
    return (
        F.when(x.isNull(), F.lit("unreadable"))
        .when((x > 0) & (x <= ROAS_MULTIPLE_MAX), F.lit("scaled"))
        .otherwise(F.lit("kept"))
    )


def key_text(text: Column) -> Column:
    """Month or service label: outer white space removed, null becomes ''."""
    return F.coalesce(strip_ws(text), F.lit(""))


def year_label(text: Column) -> Column:
    """Year label: trimmed, then one trailing '.0' removed ('2025.0' -> '2025')."""
    t = key_text(text)
    return F.when(t.endswith(".0"), t.substr(F.lit(1), F.length(t) - 2)).otherwise(t)


def month_ordinal(month: Column) -> Column:
    """First run of ASCII digits in a month label as an integer, else 0.

    '3월' and '03월' give 3, 'Mar' and '' give 0, '2025-03' gives 2025.
    """
    return F.coalesce(F.regexp_extract(month, r"([0-9]+)", 1).try_cast("int"), F.lit(0))


def is_calendar_year(year: Column) -> Column:
    """True for exactly four ASCII digits."""
    return year.rlike(r"^[0-9]{4}$")


def is_finite(x: Column) -> Column:
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def channel_cpa(entered: Column, spend: Column, signups: Column) -> Column:
    """Channel CPA as the sheet keeps it: a hand-typed value above 0 wins,
    else spend / sign-ups when sign-ups > 0, else 0; non-finite gives 0."""
    v = (
        F.when(entered > 0, entered)
        .when(signups > 0, spend / signups)
        .otherwise(F.lit(0.0))
    )
    return F.when(is_finite(v), v).otherwise(F.lit(0.0))
