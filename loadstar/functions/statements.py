"""Column rules that judge logged SQL statements.

A statement looks string-built when no bind values were supplied, it is not
DDL or a session statement, and it holds either a leftover ``{}`` /
``{name}`` placeholder or a quoted literal right after a comparison, LIKE,
ILIKE or IN. All rules are Java regular expressions run by Spark, in Unicode
mode so that words and spaces mean what they mean in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# First words of DDL and session statements, which are never checked.
DDL_WORDS = (
    "create", "alter", "drop", "truncate", "pragma", "begin", "commit",
    "rollback", "grant", "revoke", "attach", "detach", "vacuum", "analyze", "set",
)
# First words of statements that return rows.
ROW_RETURNING_WORDS = ("select", "with", "show", "describe", "desc", "explain", "pragma", "values")

# Whitespace as Python's str.split() sees it, spelled out so the regex engine
# needs no Unicode class lookups: ASCII spaces and controls \t-\r, \x1c-\x1f,
# and the Unicode space separators.
_WS_CHARS = r"\t\n\x0b\f\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
_WS = "[" + _WS_CHARS + "]"
# Braces that text formatting should have filled in: the statement was built, not bound.
FORMAT_BRACES = r"(?U)\{[\p{L}\p{N}_]*\}"
# A value in quotes right behind something that compares. Every comparison sign
# ends in one of = < >, so these three stand for all; the words must be whole.
_WORD_CHAR = r"[\p{L}\p{N}_]"
INTERPOLATED_LITERAL = (
    r"(?i)(?:[=<>]|(?<!" + _WORD_CHAR + r")(?:LIKE|ILIKE|IN)(?!" + _WORD_CHAR + r"))"
    + _WS + r"*\(?" + _WS + r"*'[^']*'"
)
SNIPPET_LIMIT = 160


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_word(sql) -> Column:
    """The first whitespace-separated word, lower-cased; '' for a blank statement."""
    return F.lower(F.regexp_extract(_col(sql), "^" + _WS + "*([^" + _WS_CHARS + "]+)", 1))


def is_blank(sql) -> Column:
    """True for an empty or all-whitespace statement."""
    return _col(sql).rlike("^" + _WS + "*$")


def returns_rows(sql=None, word=None) -> Column:
    """True when the first word is one that returns rows (select, with, show, ...)."""
    word = first_word(sql) if word is None else _col(word)
    return word.isin(*ROW_RETURNING_WORDS)


def unsafe_reason(sql, n_params, word=None) -> Column:
    """'braces', 'literal' or null (also null for unchecked statements).

    ``word`` may pass the statement's first word when it is already computed.
    """
    sql = _col(sql)
    word = first_word(sql) if word is None else _col(word)
    # A blank statement has no first word.
    unchecked = (F.coalesce(_col(n_params), F.lit(0)) > 0) | (word == "") | word.isin(*DDL_WORDS)
    return (
        F.when(unchecked, F.lit(None).cast("string"))
        .when((F.instr(sql, "{") > 0) & sql.rlike(FORMAT_BRACES), F.lit("braces"))
        .when((F.instr(sql, "'") > 0) & sql.rlike(INTERPOLATED_LITERAL), F.lit("literal"))
    )


def snippet(sql, limit: int = SNIPPET_LIMIT) -> Column:
    """One line: whitespace runs collapsed, ends trimmed, cut to ``limit`` with '...'."""
    # Runs of two or more, and single whitespace other than a space, become
    # one space; the ends then hold at most one space each.
    flat = F.trim(F.regexp_replace(_col(sql), _WS + "{2,}|[" + _WS_CHARS + "&&[^ ]]", " "))
    return F.when(
        F.char_length(flat) > limit, F.concat(F.substring(flat, 1, limit - 3), F.lit("..."))
    ).otherwise(flat)


# A quoted literal, in which two quotes stand for one, or a number that isn't part
# of a name. A quote that nothing closes begins no literal.
_VALUE = r"'[^']*+(?:''[^']*+)*+'|(?<![\p{L}\p{N}_])\p{Nd}++(?![\p{L}\p{N}_])"


def template(sql) -> Column:
    """The statement with ``?`` for each quoted literal and number, in lower case, on one line."""
    return F.lower(F.trim(F.regexp_replace(F.regexp_replace(_col(sql), _VALUE, "?"), _WS + "+", " ")))
