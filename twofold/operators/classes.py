"""Reports by target class: class counts, response rates, predictor means and crosstabs.

Any number of classes is supported. Wide reports (one column per class) include an ``other`` column
that aggregates all unlisted classes, including null. Long reports (one row per class) include
every class, regardless of cardinality.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    log,
    row_number,
    try_divide,
    when,
)

from twofold.functions.columns import column
from twofold.operators.ordering import SortedGroups
from twofold.operators.profiling import percentile_bands
from twofold.operators.reshaping import (
    aggregate_numeric_columns,
    unpivot_categorical,
    add_placeholder_rows,
)
from twofold.operators.roles import ColumnRoles
from twofold.runtime import broadcast_if_small, materialize_checkpoint, fits_broadcast

# Unless the caller lists the classes, this many of the most frequent get a column; the rest go into ``other``.
DEFAULT_CLASS_COLUMNS = 100

_CLASS = "_class"


def target_classes(df: DataFrame, target: str) -> DataFrame:
    """Return the distinct values of the target, including null."""
    return df.select(column(target)).distinct()


def list_classes(
    df: DataFrame, target: str, max_classes: int = DEFAULT_CLASS_COLUMNS
) -> list:
    """Return the most frequent classes sorted by ascending value, with ``None`` last if present."""
    counts_df = df.groupBy(column(target).alias(_CLASS)).count()
    top_classes_df = counts_df.orderBy(desc("count"), _CLASS).limit(max_classes)
    return [
        row[_CLASS]
        for row in top_classes_df.orderBy(col(_CLASS).asc_nulls_last()).collect()
    ]


def class_counts(df: DataFrame, target: str) -> DataFrame:
    """Return the row ``count`` per class, sorted by class in descending order."""
    return df.groupBy(column(target)).count().orderBy(column(target).desc())


def target_rate(df: DataFrame, target: str, id_column: str) -> DataFrame:
    """Return each class's rank by descending value (``position``), its ``count`` and its response rate.

    ``count_pct`` is the count divided by the number of rows with a non-null id, so null ids
    make the rates sum to more than 1.
    """
    counts_df = materialize_checkpoint(
        df.groupBy(lit(target).alias("column_name"), column(target).alias(_CLASS)).agg(
            count("*").alias("count"),
            count(column(id_column)).alias("ids"),
            lit(1).alias("classes"),
        )
    )
    if fits_broadcast(counts_df):
        window = Window.partitionBy("column_name")
        ranks = row_number().over(window.orderBy(desc(_CLASS)))
        ranked_df = counts_df.withColumns(
            {"classes_through": ranks, "ids_total": F.sum("ids").over(window)}
        )
    else:
        ranked_df = SortedGroups(
            counts_df, ["column_name"], [desc(_CLASS)]
        ).with_running_totals(["classes", "ids"])
    return ranked_df.select(
        col("classes_through").cast("int").alias("position"),
        col(_CLASS).alias(target),
        "count",
        try_divide("count", "ids_total").alias("count_pct"),
    )


def class_means(df: DataFrame, target: str, continuous: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` (the class size), ``total_obs`` and ``average`` per class and ``column_name``.

    Nulls are ignored. A NaN counts as an observation and makes the average for its class NaN.
    """

    def build_agg_exprs(value_expr: str) -> dict[str, str]:
        return {
            "n_rows": "count(*)",
            "total_obs": f"count({value_expr})",
            "average": f"avg({value_expr})",
        }

    return aggregate_numeric_columns(df, continuous, build_agg_exprs, by=[target])


def class_means_report(
    df: DataFrame,
    target: str,
    continuous: Sequence[str],
    classes: Sequence | None = None,
) -> DataFrame:
    """Return one row per ``column_name`` with ``mean_<class>`` for each class, by default the most frequent ones."""
    classes = list_classes(df, target) if classes is None else classes
    conditions = _class_conditions(column(target), classes)
    class_name = coalesce(
        *[when(condition, lit(name)) for name, condition in conditions.items()]
    )
    means_df = class_means(df.withColumn(_CLASS, class_name), _CLASS, continuous)
    pivot_exprs = [
        F.max(when(col(_CLASS) == name, col("average"))).alias(f"mean_{name}")
        for name in conditions
    ]
    return (
        add_placeholder_rows(means_df, continuous)
        .groupBy("column_name")
        .agg(*pivot_exprs)
    )


def crosstab(
    df: DataFrame, target: str, category: str, classes: Sequence | None = None
) -> DataFrame:
    """Return one row per value of ``category``, including null, with ``n_<class>`` for each class.

    Only the classes are pivoted into columns, so ``category`` can have any cardinality.
    """
    classes = list_classes(df, target) if classes is None else classes
    return df.groupBy(column(category)).agg(
        *class_count_aggregates(column(target), classes)
    )


def categorical_profile(
    df: DataFrame,
    target: str,
    categorical: Sequence[str],
    classes: Sequence | None = None,
) -> DataFrame:
    """Compute the crosstabs of all given columns in one pass, with one row per ``column_name`` and ``value``."""
    classes = list_classes(df, target) if classes is None else classes
    long_df = unpivot_categorical(df, categorical, keep=[column(target).alias(_CLASS)])
    return long_df.groupBy("column_name", "value").agg(
        *class_count_aggregates(col(_CLASS), classes)
    )


def category_counts(
    df: DataFrame, target: str, categorical: Sequence[str]
) -> DataFrame:
    """:func:`categorical_profile` with the classes as rows: ``column_name, value, class, count``, zeros included."""
    long_df = unpivot_categorical(df, categorical, keep=[column(target).alias(_CLASS)])
    counts_df = materialize_checkpoint(
        long_df.groupBy("column_name", "value", col(_CLASS).alias("class")).count()
    )
    classes_df = broadcast_if_small(counts_df.select("column_name", "class").distinct())
    zeros_df = (
        counts_df.select("column_name", "value")
        .distinct()
        .join(classes_df, "column_name")
        .withColumn("count", lit(0))
    )
    return (
        counts_df.unionByName(zeros_df)
        .groupBy("column_name", "value", "class")
        .agg(F.sum("count").alias("count"))
    )


def information_value(
    df: DataFrame, roles: ColumnRoles, classes: Sequence
) -> DataFrame:
    """Measure how well each predictor alone separates two classes: ``column_name, n_groups, information_value``.

    Rows are grouped by category or percentile band, with missing values in their own group. Information
    value is the sum of ``(p - q) * ln(p / q)``, where p and q are a group's shares of the two classes.
    Counts are smoothed by adding 0.5, so the result stays finite when a group contains only one class.
    """
    first_class, second_class = classes
    binary_df = df.filter(
        column(roles.target).isin(first_class, second_class)
    ).withColumn(_CLASS, column(roles.target) == second_class)
    conditions = {"n_first": ~col(_CLASS), "n_second": col(_CLASS)}
    categories_df = (
        unpivot_categorical(binary_df, roles.categorical, keep=[_CLASS])
        .groupBy("column_name", "value")
        .agg(
            *[count_if(condition).alias(name) for name, condition in conditions.items()]
        )
    )
    groups_df = categories_df.unionByName(
        percentile_bands(binary_df, roles.continuous, conditions),
        allowMissingColumns=True,
    )

    # The class totals only shift the logarithm by a constant that cancels out, so one aggregation is enough.
    p, q = (col(name) + 0.5 for name in conditions)
    log_odds = log(p / q)
    iv = F.sum(p * log_odds) / F.sum(p) - F.sum(q * log_odds) / F.sum(q)
    return groups_df.groupBy("column_name").agg(
        count("*").alias("n_groups"), iv.alias("information_value")
    )


def class_count_aggregates(target: Column, classes: Sequence) -> list[Column]:
    """Build the ``n_<class>`` and ``n_other`` aggregate expressions."""
    conditions = _class_conditions(target, classes)
    return [
        count_if(condition).alias(f"n_{name}") for name, condition in conditions.items()
    ]


def _class_conditions(target: Column, classes: Sequence) -> dict[str, Column]:
    """Map the name of each non-null class, plus ``other``, to the condition that matches its rows.

    Spark column names are case-insensitive, so underscores are appended to names that would collide.
    """
    listed_conditions = [
        (str(value), target.eqNullSafe(lit(value)))
        for value in classes
        if value is not None
    ]
    is_other = ~reduce(
        operator.or_, (condition for _, condition in listed_conditions), lit(False)
    )
    conditions: dict[str, Column] = {}
    for name, condition in [*listed_conditions, ("other", is_other)]:
        while name.lower() in map(str.lower, conditions):
            name += "_"
        conditions[name] = condition
    return conditions
