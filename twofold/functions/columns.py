"""Expression helpers that are safe to use with arbitrary column names.

Every ``Column`` operation takes several JVM round trips, which adds up to seconds on a wide
table. Per-column expressions are therefore built as SQL strings and sent in a single call.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nanvl, trunc
from pyspark.sql.types import DoubleType, FloatType


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def text_sql(text: str) -> str:
    """Return a SQL string literal. Non-identifiers are hex-encoded so parser settings cannot alter them."""
    return f"'{text}'" if text.isidentifier() else f"string(X'{text.encode().hex()}')"


def double_sql(value: float | None) -> str:
    """Return an exact SQL double literal. Supports infinity, NaN and null."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def number_sql(name: str) -> str:
    """Return SQL that casts a numeric or boolean column to double."""
    return f"double({quoted(name)})"


def is_missing_sql(df: DataFrame, name: str) -> str:
    """Return a SQL predicate for null or NaN. Empty strings and the string ``NaN`` are not missing."""
    if isinstance(df.schema[name].dataType, (FloatType, DoubleType)):
        return f"({quoted(name)} IS NULL OR isnan({quoted(name)}))"
    return f"({quoted(name)} IS NULL)"


def array_sql(elements: Iterable[str], element_type: str) -> str:
    """Return SQL for an array that has the given element type even when empty."""
    return f"CAST(array({', '.join(elements)}) AS array<{element_type}>)"


def sum_sql(terms: Sequence[str]) -> str:
    """Return SQL that sums the terms as a balanced tree to limit expression depth."""
    middle = len(terms) // 2
    return (
        f"({sum_sql(terms[:middle])} + {sum_sql(terms[middle:])})"
        if middle
        else terms[0]
    )


def struct_array_sql(records: Iterable[Mapping[str, str]]) -> str:
    """Return SQL for an array of structs. Each record maps field names to SQL expressions."""
    structs = (
        ", ".join(f"{expr} AS {quoted(name)}" for name, expr in record.items())
        for record in records
    )
    return "array(" + ", ".join(f"struct({fields})" for fields in structs) + ")"


def column(name: str) -> Column:
    """Return the top-level column with this exact name."""
    return F.expr(quoted(name))


def columns(names: Iterable[str]) -> list[Column]:
    """Return the top-level columns with these exact names."""
    return [column(name) for name in names]


def any_missing(df: DataFrame, names: Iterable[str]) -> Column:
    """Return a predicate that is true when any of the columns is null or NaN."""
    return F.expr(" OR ".join(is_missing_sql(df, name) for name in names) or "false")


def all_missing(df: DataFrame, names: Iterable[str]) -> Column:
    """Return a predicate that is true when all of the columns are null or NaN."""
    return F.expr(" AND ".join(is_missing_sql(df, name) for name in names) or "true")


def concat_matching_names(conditions: Mapping[str, str]) -> Column:
    """Return a comma-separated string of the names whose SQL condition is true, in input order."""
    args_sql = "".join(
        f", if({condition}, {text_sql(name)}, NULL)"
        for name, condition in conditions.items()
    )
    return F.expr(f"concat_ws(','{args_sql})")


def explode_records(records: Iterable[Mapping[str, str]]) -> Column:
    """Explode each row into one row per record. Each record maps output columns to SQL expressions."""
    return F.expr(f"inline({struct_array_sql(records)})")


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null so that aggregates skip it."""
    return nanvl(value, lit(None))


def month_start(date_column: str) -> Column:
    """Truncate a date or timestamp column to the first day of the month."""
    return trunc(column(date_column).cast("date"), "month")
