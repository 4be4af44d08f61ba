"""Date parsing with a feed's pattern, strict or lenient.

Patterns use Spark's letters: ``yyyy`` is a four-digit year, ``M`` and ``d``
take one or two digits. Spark's parser alone is looser than that (it accepts
``2023-001-05``), so the whole text is first matched against a regular
expression built from the same pattern.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.text import is_null_token_sql, sql_ident, sql_string

_FIELDS = {"yyyy": r"\d{4}", "MM": r"\d{1,2}", "dd": r"\d{1,2}", "M": r"\d{1,2}", "d": r"\d{1,2}"}


def pattern_regex(pattern: str) -> str:
    """Anchored regular expression that a text must match to be read with ``pattern``."""
    out, i = [], 0
    while i < len(pattern):
        for field in ("yyyy", "MM", "dd", "M", "d"):
            if pattern.startswith(field, i):
                out.append(_FIELDS[field])
                i += len(field)
                break
        else:
            out.append(re.escape(pattern[i]))
            i += 1
    return "^" + "".join(out) + "$"


def parse_date_lenient_sql(expr: str, pattern: str) -> str:
    return f"CASE WHEN {expr} RLIKE {sql_string(pattern_regex(pattern))} THEN try_to_date({expr}, {sql_string(pattern)}) END"


def parse_date_strict_sql(expr: str, pattern: str, what: str = "date") -> str:
    parsed = parse_date_lenient_sql(expr, pattern)
    message = sql_string(f"malformed {what} for pattern {pattern}: '")
    return (
        f"CASE WHEN {expr} IS NULL OR {is_null_token_sql(expr)} THEN CAST(NULL AS DATE) "
        f"WHEN ({parsed}) IS NOT NULL THEN ({parsed}) "
        f"ELSE CAST(raise_error(concat({message}, {expr}, '''')) AS DATE) END"
    )


def parse_date_sql(expr: str, pattern: str, lenient: bool, what: str = "date") -> str:
    """Strict or lenient parse, as a feed spec asks."""
    return parse_date_lenient_sql(expr, pattern) if lenient else parse_date_strict_sql(expr, pattern, what)


def parse_date_lenient(col: Column | str, pattern: str) -> Column:
    """The text read whole with ``pattern`` as a real calendar day, else NULL. Never fails."""
    if isinstance(col, str):
        return F.expr(parse_date_lenient_sql(sql_ident(col), pattern))
    return F.when(col.rlike(pattern_regex(pattern)), F.try_to_date(col, pattern))


def parse_date_strict(col: str, pattern: str, what: str = "date") -> Column:
    """The named text column read whole with ``pattern``; NULL or a missing-value token gives NULL.

    Any other value that is not a real calendar day of that layout stops the
    job with an error naming the value.
    """
    return F.expr(parse_date_strict_sql(sql_ident(col), pattern, what))
