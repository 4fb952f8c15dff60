"""Text cleaning expressions for labels and party names.

All functions return Column expressions evaluated inside the JVM; none needs
a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"

# Alternating runs of letters/digits and of everything else.  Title-casing
# treats every alphanumeric run as a word, so "o'brien-SMITH" becomes
# "O'Brien-Smith" (Spark's initcap only starts words after a space).
_RUNS = r"([\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_case(c: Column | str) -> Column:
    """Upper-case the first character of each run of letters and digits and
    lower-case the rest; other characters are kept.  NULL stays NULL."""
    runs = F.regexp_extract_all(_col(c), F.lit(_RUNS), 1)
    return F.array_join(
        F.transform(runs, lambda r: F.concat(F.upper(F.left(r, F.lit(1))), F.lower(F.substring(r, 2, 1 << 30)))),
        "",
    )


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing space characters only (not tabs or newlines)."""
    return F.trim(_col(c))


def clean_label(c: Column | str) -> Column:
    """trim(title_case(c)); NULL stays NULL and '' stays ''."""
    return trim_spaces(title_case(c))


def default_blank(c: Column | str, default: str = UNKNOWN) -> Column:
    """NULL or '' becomes the default."""
    c = _col(c)
    return F.when(c.isNull() | (c == ""), F.lit(default)).otherwise(c)


def default_null(c: Column | str, default: str = UNKNOWN) -> Column:
    """NULL becomes the default; '' is kept."""
    return F.coalesce(_col(c), F.lit(default))


def dimension_label(c: Column | str) -> Column:
    """Label stored in a label dimension: cleaned, NULL or '' as 'Unknown'."""
    return default_blank(clean_label(c))


def lookup_label(c: Column | str) -> Column:
    """Label the fact looks up: cleaned, NULL as 'Unknown', '' kept (so a blank
    raw label finds no dimension row)."""
    return default_null(clean_label(c))


def clean_party_name(c: Column | str) -> Column:
    """Applicant name key: title-case, trim, drop everything but ASCII letters,
    digits and spaces, trim again.  Inner double spaces stay and accented
    letters vanish ('José' gives 'Jos').  NULL stays NULL."""
    return trim_spaces(F.regexp_replace(trim_spaces(title_case(c)), r"[^a-zA-Z0-9 ]", ""))


def is_blank(c: Column | str) -> Column:
    """True for '' or text made only of spaces; NULL for NULL."""
    return trim_spaces(c) == ""
