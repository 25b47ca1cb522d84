"""Date checks on text taken from file names and configuration.

Patterns are Spark datetime patterns (``yyyyMMdd``, ``yyyy-MM-dd``,
``ddMMyyyy``, ``yyyyMMddHHmmss``, ``yyyyMM``).  A text is a valid date in a
pattern when it has exactly the pattern's layout -- one digit per pattern
letter, every other character literal -- and Spark's strict parser accepts it
as a real calendar date and time with a year of at least 1.  The layout test
rejects the lenient forms Spark would otherwise accept (``2024-1-5``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def layout_regex(pattern: Column) -> Column:
    """A regex matching texts with exactly the layout of a datetime pattern.

    Each ASCII letter of the pattern stands for one digit; any other character
    must appear as itself.
    """
    # Quote the literal characters, then turn each pattern letter into a digit class.
    quoted = F.regexp_replace(pattern, r"([^A-Za-z0-9])", r"\\$1")
    return F.concat(F.lit("^"), F.regexp_replace(quoted, "[A-Za-z]", r"[0-9]"), F.lit("$"))


def parse_strict(text: Column, pattern: Column) -> Column:
    """The text read as a timestamp without zone, or null unless it is a valid date."""
    parsed = F.try_to_timestamp(text, pattern)
    ok = F.regexp_like(text, layout_regex(pattern)) & parsed.isNotNull() & (F.year(parsed) >= 1)
    return F.when(ok, F.to_timestamp_ntz(text, pattern))


def is_valid_date(text: Column, pattern: Column) -> Column:
    """True when ``text`` is a real date or time in ``pattern``; false otherwise (never null)."""
    parsed = F.try_to_timestamp(text, pattern)
    return F.coalesce(
        F.regexp_like(text, layout_regex(pattern)) & parsed.isNotNull() & (F.year(parsed) >= 1),
        F.lit(False),
    )


def pattern_width(pattern: Column, as_of: Column) -> Column:
    """Length of the text that ``pattern`` produces (fixed-width patterns only)."""
    return F.length(F.call_function("date_format", as_of, pattern))
