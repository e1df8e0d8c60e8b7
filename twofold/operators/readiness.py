"""Pre-training data quality checks for issues that would block feature encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from twofold.functions.columns import is_missing_sql, quoted
from twofold.operators.profiling import column_counts
from twofold.operators.roles import CATEGORICAL, IGNORED, infer_role

MAX_CATEGORIES = 100


def encoding_readiness(
    df: DataFrame, id_column: str, target: str, max_categories: int = MAX_CATEGORIES
) -> DataFrame:
    """Return ``column_name, n_missing, n_values, verdict`` for every column except the ID.

    ``n_values`` is the distinct count, reported for string columns and the target. The verdict is the
    first match among ``unsupported_type``, ``all_missing``, ``not_binary`` (target only),
    ``one_value`` and ``too_many_values`` (strings only), and ``has_missing``; otherwise it is ``ok``.
    """
    roles = {
        field.name: infer_role(field.dataType)
        for field in df.schema
        if field.name != id_column
    }
    string_cols = [name for name, role in roles.items() if role == CATEGORICAL]
    unsupported_cols = [name for name, role in roles.items() if role == IGNORED]

    # Only the target and string columns need their values shuffled; the others just need missing counts.
    value_exprs = {
        name: quoted(name) if name in (target, *string_cols) else "true"
        for name in roles
    }
    projected_df = df.selectExpr(
        *[
            f"if({is_missing_sql(df, name)}, NULL, {value_exprs[name]}) AS {quoted(name)}"
            for name in roles
        ]
    )

    name = col("column_name")
    n_missing = col("missing_no_obs")
    n_values = col("unique_no_obs") - (n_missing > 0).cast("int")
    verdict = (
        when(name.isin(unsupported_cols), "unsupported_type")
        .when(n_values == 0, "all_missing")
        .when((name == target) & (n_values != 2), "not_binary")
        .when(name.isin(string_cols) & (n_values == 1), "one_value")
        .when(name.isin(string_cols) & (n_values > max_categories), "too_many_values")
        .when(n_missing > 0, "has_missing")
        .otherwise("ok")
    )
    return column_counts(projected_df).select(
        "column_name",
        n_missing.alias("n_missing"),
        when(name.isin(target, *string_cols), n_values).alias("n_values"),
        verdict.alias("verdict"),
    )
