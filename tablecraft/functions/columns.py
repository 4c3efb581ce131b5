"""Column expressions shared by the jobs. All are JVM-side built-ins."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators of the word tokenizer: the single ASCII white-space characters
# space, tab, line feed, carriage return, vertical tab and form feed.
WHITESPACE_CLASS = "[ \\t\\n\\r\\x0B\\f]"

# Decimal numbers as people write them: no hexadecimal, type suffixes or words such as NaN.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

STRICT_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """Text without the white space around it, tabs and line ends included."""
    return F.btrim(col_of(c), F.lit(" \t\n\r\x0B\f"))


def numeric_text(c: Column | str) -> Column:
    """Numeric text as double: surrounding white space trimmed, non-numbers null."""
    t = trimmed(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def whole_number_text(c: Column | str, to: str = "int") -> Column:
    """Whole-number text as an integer type; '12.5' and 'n/a' give null."""
    return F.trim(col_of(c)).try_cast(to)


def strict_date_text(c: Column | str, pattern: str = "yyyy-MM-dd") -> Column:
    """A yyyy-MM-dd date, null for any other text (no lenient cast rules)."""
    t = trimmed(c)
    return F.when(t.rlike(STRICT_DATE_PATTERN), F.try_to_date(t, pattern))


def integer_text_is_even(c: Column | str) -> Column:
    """True when the text read as an integer is even; null when it is no integer."""
    return F.pmod(F.trim(col_of(c)).try_cast("decimal(38,0)"), F.lit(2)) == 0


def first_tag(tags: Column | str) -> Column:
    """First name between angle brackets in a '<a><b>' tag string, or null."""
    t = F.regexp_extract(col_of(tags), r"<([^>]*)>", 1)
    return F.when(col_of(tags).rlike(r"<[^>]*>"), t)


def tag_array(tags: Column | str) -> Column:
    """All non-empty names between '<' and the next '>', in order, repeats kept."""
    return F.regexp_extract_all(col_of(tags), F.lit(r"<([^>]+)>"), F.lit(1))


def clean_name(name: str) -> str:
    """Column-name hygiene: trim; '- / ( ) .' to space; collapse; space to '_'; lower."""
    s = name.strip()
    s = re.sub(r"[-/().]", " ", s)
    s = re.sub(r"\s+", " ", s)
    return s.replace(" ", "_").lower()


SIZE_UNITS = ["B", "kB", "MB", "GB", "TB", "PB"]


def human_bytes(n: Column | str) -> Column:
    """Bytes in base 1024 with three decimals and a unit; '0 B' for n <= 0."""
    n = col_of(n).cast("double")
    expr = None
    for g in range(len(SIZE_UNITS) - 1, -1, -1):
        text = F.format_string("%.3f %s", n / F.lit(float(1024 ** g)), F.lit(SIZE_UNITS[g]))
        cond = n >= F.lit(float(1024 ** g))
        expr = F.when(cond, text) if expr is None else expr.when(cond, text)
    return expr.when(n > 0, F.format_string("%.3f B", n)).otherwise(F.lit("0 B"))


def parent_folder(path: Column | str) -> Column:
    """Everything before the last '/', or '' for a top-level entry."""
    p = col_of(path)
    return F.regexp_extract(p, r"^(.*)/[^/]*$", 1)


def last_segment(path: Column | str) -> Column:
    return F.regexp_extract(col_of(path), r"([^/]*)$", 1)
