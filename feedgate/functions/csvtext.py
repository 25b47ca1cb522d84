"""Column expressions for reading CSV text that arrives one physical line per row.

A delivered CSV file is stored as rows of ``(object_key, line_no, line)``.  The
expressions here clean a physical line, classify how it moves the CSV quote
state, and split an assembled record into its text fields.  They are all
built-in Spark expressions (JVM-side regular expressions and higher-order
functions), so they stay inside whole-stage code generation.

Quoting rules: a field starting with ``"`` is quoted; inside it ``""`` is a
literal quote and commas and line breaks are data.  A quote in the middle of an
unquoted field is an ordinary character.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "﻿"

# Regular-expression building blocks.  Possessive quantifiers keep the Java
# regex engine from backtracking (and from deep recursion on long notes).
_QUOTED_BODY = '(?:[^"]++|"")*+'
_FIELD = f'(?:"{_QUOTED_BODY}"[^,]*+|[^,"][^,]*+|)'

# Starting at a record start, the line ends inside an open quoted field.
_OPENS_FROM_START = f'^(?:{_FIELD},)*+"{_QUOTED_BODY}\\z'
# Starting inside a quoted field, the line ends inside a quoted field: either
# the field never closes, or it closes and a later field opens without closing.
_OPENS_FROM_QUOTE = (
    f'^{_QUOTED_BODY}\\z|^{_QUOTED_BODY}"[^,]*+,(?:{_FIELD},)*+"{_QUOTED_BODY}\\z'
)

# One field per match, each led by its comma (the text gets a leading comma),
# so no match is empty: a quoted field (possibly left open at the end of the
# text) or an unquoted one.
_FIELD_MATCH = f',("{_QUOTED_BODY}(?:"[^,]*+|\\z)|[^,]*+)'

WHITESPACE_ONLY = "^\\s*\\z"


def clean_line(line: Column, line_no: Column) -> Column:
    """Drop one trailing carriage return, and a leading byte-order mark on line 1."""
    no_cr = F.when(F.endswith(line, F.lit("\r")), F.left(line, F.length(line) - 1)).otherwise(line)
    return F.when(line_no == 1, F.regexp_replace(no_cr, f"^{BOM}", "")).otherwise(no_cr)


def is_blank(line: Column) -> Column:
    """True for an empty or white-space-only line."""
    return line.rlike(WHITESPACE_ONLY)


def quote_transition(line: Column) -> tuple[Column, Column]:
    """End-of-line quote state for both possible start states.

    Returns ``(from_start, from_quote)``: each is 1 when the line ends inside an
    open quoted field, given that it began at a record start (``from_start``) or
    inside a quoted field (``from_quote``).  A line without any quote keeps the
    state unchanged, which is the common case and skips the regex.
    """
    has_quote = F.instr(line, '"') > 0
    from_start = F.when(has_quote & line.rlike(_OPENS_FROM_START), F.lit(1)).otherwise(F.lit(0))
    from_quote = F.when(~has_quote, F.lit(1)).otherwise(
        F.when(line.rlike(_OPENS_FROM_QUOTE), F.lit(1)).otherwise(F.lit(0))
    )
    return from_start, from_quote


def split_fields(text: Column) -> Column:
    """Split one CSV record's text into an array of unquoted text fields.

    Records without any quote, the common case, take a plain split on commas;
    only quoted records pay for the field regular expression.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD_MATCH), 1)
    return F.when(F.instr(text, '"') == 0, F.split(text, ",", -1)).otherwise(F.transform(raw, _unquote))


def _unquote(field: Column) -> Column:
    body = F.regexp_extract(field, f'^"({_QUOTED_BODY})', 1)
    # Text after the closing quote (if any) is kept as written.
    rest = F.substring(field, F.length(body) + 3, 1 << 30)
    return F.when(
        field.startswith('"'), F.concat(F.replace(body, F.lit('""'), F.lit('"')), rest)
    ).otherwise(field)


def header_text(line1: Column) -> Column:
    """The header of a file: line 1 split as CSV, names joined by ``|``."""
    return F.array_join(split_fields(line1), "|")
