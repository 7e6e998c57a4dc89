"""Column expressions for converting and normalising loaded values.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed run of digits, with optional surrounding spaces.
INTEGER_TEXT = r"^ *[+-]?[0-9]+ *$"
# An optionally signed decimal number without exponent: 7, 007, 7.5, .5, 7.
DECIMAL_TEXT = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$"
# A number that may also carry an exponent: 1e3, 2.5E-2.
NUMBER_TEXT = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_to_bigint(c) -> Column:
    """The integer a text field holds, trimmed of spaces; null when it holds none.

    Leading zeros are allowed ('007' is 7); a fraction or an out-of-range value
    gives null.
    """
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), F.trim(c).try_cast("bigint"))


def text_to_double(c, allow_exponent: bool = False) -> Column:
    """The decimal number a text field holds, trimmed of spaces; else null."""
    c = _col(c)
    pattern = NUMBER_TEXT if allow_exponent else DECIMAL_TEXT
    return F.when(c.rlike(pattern), F.trim(c).try_cast("double"))


def is_integer_text(c) -> Column:
    """True when the text, trimmed of spaces, is an optionally signed integer."""
    return _col(c).rlike(INTEGER_TEXT)


def is_decimal_text(c, allow_exponent: bool = False) -> Column:
    """True when the text, trimmed of spaces, is a decimal number (exponent optional)."""
    return _col(c).rlike(NUMBER_TEXT if allow_exponent else DECIMAL_TEXT)


def to_cents(amount) -> Column:
    """An amount in units as whole cents: amount x 100 rounded half away from zero."""
    return F.round(_col(amount) * 100, 0).cast("bigint")


def strip_whitespace(c) -> Column:
    """Text without leading and trailing whitespace, Unicode spaces included
    (as Python's ``str.strip`` removes them)."""
    ws = r"[\t\n\x0b\f\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
    return F.regexp_replace(_col(c), f"^{ws}+|{ws}+$", "")


def region_key(region) -> Column:
    """A region as a grouping key: stripped of surrounding whitespace and upper-cased."""
    return F.upper(strip_whitespace(region))


def nan_to_null(c) -> Column:
    """NaN becomes null; every other value, null included, passes through."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def real_number(c) -> Column:
    """True for a value that is neither null nor NaN."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c)
