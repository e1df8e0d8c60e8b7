"""Exploratory data analysis: clean a raw table and profile it against its target."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from twofold.functions.columns import explode_records, text_sql
from twofold.operators.classes import (
    categorical_profile,
    category_counts,
    class_means,
    class_means_report,
    list_classes,
    target_rate,
)
from twofold.operators.cleaning import clean_with_audit
from twofold.operators.profiling import PROFILE_STATS, numeric_profile
from twofold.operators.roles import ColumnRoles, assign_roles, schema_report
from twofold.runtime import run_concurrently, union_all

log = logging.getLogger(__name__)

_RATE_METRIC_COLUMNS = ("count", "count_pct")


@dataclass(frozen=True)
class Exploration:
    """A cleaned table with its column roles and reports. Each report is built lazily on first access.

    Attributes:
        cleaned: the deduplicated, non-empty rows.
        audit: the row counts before and after cleaning.
    """

    roles: ColumnRoles
    cleaned: DataFrame
    audit: DataFrame

    @cached_property
    def classes(self) -> list:
        """The classes pivoted into report columns, in ascending order with ``None`` last."""
        return list_classes(self.cleaned, self.roles.target)

    @cached_property
    def schema(self) -> DataFrame:
        """Each column's type and role."""
        return schema_report(self.cleaned, self.roles)

    @cached_property
    def numeric_profile(self) -> DataFrame:
        """Counts, range, mean and exact percentiles of each continuous predictor."""
        return numeric_profile(self.cleaned, self.roles.continuous)

    @cached_property
    def class_means_report(self) -> DataFrame:
        """The mean of each continuous predictor in each class."""
        return class_means_report(
            self.cleaned, self.roles.target, self.roles.continuous, self.classes
        )

    @cached_property
    def categorical_profile(self) -> DataFrame:
        """Row counts by category and class."""
        return categorical_profile(
            self.cleaned, self.roles.target, self.roles.categorical, self.classes
        )

    @cached_property
    def target_rate(self) -> DataFrame:
        """The size and response rate of each class."""
        return target_rate(self.cleaned, self.roles.target, self.roles.id)

    def reports(self) -> dict[str, DataFrame]:
        """Return the schema, the audit and the four profile reports, keyed by name."""
        names = (
            "schema",
            "audit",
            "numeric_profile",
            "class_means_report",
            "categorical_profile",
            "target_rate",
        )
        return dict(
            zip(
                names,
                run_concurrently(
                    self.cleaned.sparkSession, lambda name: getattr(self, name), names
                ),
            )
        )

    def figures(self) -> DataFrame:
        """Return the audit and the four profile reports as one long-format table, one row per metric value.

        The columns are ``report, column_name, value``, the target, ``statistic`` and ``figure``.
        Classes are not pivoted into columns, so any number of classes is supported.
        """
        df, roles = self.cleaned, self.roles

        def build_class_means() -> DataFrame:
            means_df = class_means(df, roles.target, roles.continuous)
            return means_df.toDF("class", *means_df.columns[1:])

        report_specs = {
            "audit": (lambda: self.audit, self.audit.columns),
            "numeric": (lambda: self.numeric_profile, PROFILE_STATS),
            "class_means": (build_class_means, ["average"]),
            "categorical": (
                lambda: category_counts(df, roles.target, roles.categorical),
                ["count"],
            ),
            "target_rate": (
                lambda: self.target_rate.toDF(
                    "position", "class", *_RATE_METRIC_COLUMNS
                ),
                _RATE_METRIC_COLUMNS,
            ),
        }

        def unpivot_report(name: str) -> DataFrame:
            build_report, statistics = report_specs[name]
            return self._stack(name, build_report(), statistics)

        return union_all(
            run_concurrently(df.sparkSession, unpivot_report, report_specs)
        ).withColumnRenamed("class", roles.target)

    def _stack(
        self, report_name: str, wide_df: DataFrame, statistics: Sequence[str]
    ) -> DataFrame:
        """Unpivot a report's statistic columns into rows, filling absent key columns with nulls."""
        class_type = self.cleaned.schema[self.roles.target].dataType
        key_types = {"column_name": "string", "value": "string", "class": class_type}
        keys = [
            key if key in wide_df.columns else lit(None).cast(dtype).alias(key)
            for key, dtype in key_types.items()
        ]
        exploded_stats = explode_records(
            {"statistic": text_sql(name), "figure": f"double({name})"}
            for name in statistics
        )
        return wide_df.select(lit(report_name).alias("report"), *keys, exploded_stats)


def explore(
    df: DataFrame,
    id_column: str,
    target: str,
    role_overrides: Mapping[str, str] | None = None,
) -> Exploration:
    """Assign roles and clean the table. The source is read once; all reports use the materialized result."""
    roles = assign_roles(df.schema, id_column, target, role_overrides)
    log.info(
        "The table has the schema %s and the roles %s", df.schema.simpleString(), roles
    )
    cleaning_result = clean_with_audit(df)
    return Exploration(roles, cleaning_result.rows, cleaning_result.audit)
