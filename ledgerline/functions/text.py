"""Text cleaning expressions: missing-value tokens, title case, padding.

Expressions are written as Spark SQL text and parsed once on the JVM side,
which keeps building wide projections cheap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.schema import NULL_TOKENS


def sql_string(value: str) -> str:
    """A Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


TOKENS_SQL = "(" + ", ".join(sql_string(t) for t in NULL_TOKENS) + ")"


def is_null_token_sql(expr: str) -> str:
    return f"({expr} IN {TOKENS_SQL})"


def null_if_token_sql(expr: str) -> str:
    return f"CASE WHEN {expr} IN {TOKENS_SQL} THEN CAST(NULL AS STRING) ELSE {expr} END"


def title_case_sql(expr: str) -> str:
    r"""Title-case every run of letters, leaving everything else as it is.

    A letter at the start of the text or after any non-letter (hyphen,
    apostrophe, digit, blank) becomes upper case, every other letter lower
    case, so ``north-east`` gives ``North-East`` and ``a1b`` gives ``A1B``.
    Letters are Unicode letters (``\p{L}``). Spark's ``initcap`` only splits
    on blanks, hence the split into letter and non-letter runs.
    """
    runs = f"regexp_extract_all({expr}, {sql_string(r'(\p{L}+|\P{L}+)')}, 1)"
    cased = (
        f"transform({runs}, r -> CASE WHEN r RLIKE {sql_string(r'^\p{L}')} "
        "THEN concat(upper(substr(r, 1, 1)), lower(substr(r, 2))) ELSE r END)"
    )
    return f"CASE WHEN {expr} IS NULL THEN CAST(NULL AS STRING) ELSE array_join({cased}, '') END"


def is_null_token(col: Column) -> Column:
    """True when the text equals one of the missing-value tokens exactly (case and blanks count)."""
    return col.isin(NULL_TOKENS)


def null_if_token(col: Column) -> Column:
    """The text, or NULL when it is a missing-value token."""
    return F.when(is_null_token(col), F.lit(None).cast("string")).otherwise(col)


def null_if_nan_sql(expr: str) -> str:
    return f"CASE WHEN isnan({expr}) THEN CAST(NULL AS DOUBLE) ELSE {expr} END"


def null_if_nan(col: Column) -> Column:
    """A floating value with NaN turned into NULL."""
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)


def title_case(col: Column | str) -> Column:
    """Column form of ``title_case_sql``, for a column name or any Column."""
    if isinstance(col, str):
        return F.expr(title_case_sql(sql_ident(col)))
    runs = F.regexp_extract_all(col, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"), F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30)))
        ).otherwise(r),
    )
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(cased, ""))


def is_padded(col: Column) -> Column:
    """True when the text starts or ends with white space (Unicode white space counts)."""
    return col.rlike(r"(?U)^\s|\s$")
