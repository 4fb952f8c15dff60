"""Multi-value fields: the array-literal text the raw table stores
('{Office,"Light Industry"}') and the tokens read back from it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_array_syntax(c: Column | str) -> Column:
    """Delete every double quote and curly brace."""
    return F.translate(_col(c), '"{}', "")


def split_tokens(c: Column | str) -> Column:
    """Array of trimmed tokens of an array-literal text.

    Quotes and braces are deleted, then the text is split on every comma
    (also commas that were inside quotes) and each piece is trimmed of
    spaces.  NULL or empty text gives an empty array; empty pieces stay ''.
    """
    bare = strip_array_syntax(c)
    return F.when(bare.isNull() | (bare == ""), F.array().cast("array<string>")).otherwise(
        F.transform(F.split(bare, ",", -1), lambda t: F.trim(t))
    )


# An element is double-quoted when it is empty, spells NULL in any case, or
# holds a space, comma, double quote, curly brace or backslash.
_NEEDS_QUOTES = r'\A\z|[ ,"{}\\]|\A(?i:null)\z'


def array_to_literal(c: Column | str) -> Column:
    """Encode array<string> as array-literal text: '{' + elements joined by
    ',' + '}'.  An element is double-quoted when empty, equal to NULL in any
    case, or holding whitespace, comma, quote, brace or backslash; inside
    quotes, quote and backslash are backslash-escaped.  A NULL element is
    written NULL; a NULL array stays NULL."""

    def encode(e: Column) -> Column:
        escaped = F.regexp_replace(e, r'(["\\])', r"\\$1")
        quoted = F.concat(F.lit('"'), escaped, F.lit('"'))
        return F.when(e.isNull(), F.lit("NULL")).when(e.rlike(_NEEDS_QUOTES), quoted).otherwise(e)

    arr = _col(c)
    return F.when(arr.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.lit("{"), F.array_join(F.transform(arr, encode), ","), F.lit("}"))
    )


def sorted_list_sql(column_name: str) -> str:
    """SQL text of an aggregate: join a group's texts with ', ', ordered by lower-cased text
    with lower case before upper case on ties ('a, b, Z'); '' sorts first.
    NULL for a group without values."""
    q = f"`{column_name}`"
    return f"listagg({q}, ', ') within group (order by lower({q}), {q} desc)"


def sorted_list_text(column_name: str) -> Column:
    """The aggregate of sorted_list_sql as a column."""
    return F.expr(sorted_list_sql(column_name))


# One element of an array literal: a double-quoted string (with backslash
# escapes) or an unquoted run, each preceded by '{' or ','.
_ELEMENT = r'(?<=[{,]) *("(?:[^"\\]|\\.)*"|[^,{}"]*)'


def literal_elements(c: Column | str) -> Column:
    """Elements of an array-literal text, read the way it was written:
    quoted elements keep their commas and lose their quotes and escapes,
    unquoted elements are trimmed, an unquoted NULL is NULL.  '{}' and NULL
    give an empty array."""
    text = _col(c)
    parts = F.regexp_extract_all(text, F.lit(_ELEMENT), 1)

    def element(e: Column) -> Column:
        quoted = F.regexp_replace(F.substring(e, 2, 1 << 30), r'"$', "")
        return (
            F.when(e.startswith('"'), F.regexp_replace(quoted, r"\\(.)", "$1"))
            .when(F.upper(F.trim(e)) == "NULL", F.lit(None).cast("string"))
            .otherwise(F.trim(e))
        )

    empty = text.isNull() | (F.regexp_replace(text, " ", "") == "{}")
    return F.when(empty, F.array().cast("array<string>")).otherwise(F.transform(parts, element))
