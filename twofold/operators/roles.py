"""Column role assignment: ID, target, categorical, continuous or ignored."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    AtomicType,
    BooleanType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from twofold.runtime import create_small_df

CATEGORICAL = "categorical"
CONTINUOUS = "continuous"
IGNORED = "ignored"


@dataclass(frozen=True)
class ColumnRoles:
    """The ID, target, and categorical and continuous predictor columns of a modelling table."""

    id: str
    target: str
    categorical: tuple[str, ...] = ()
    continuous: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        object.__setattr__(self, "categorical", tuple(self.categorical))
        object.__setattr__(self, "continuous", tuple(self.continuous))
        col_names = [self.id, *self.required]
        if len(set(col_names)) < len(col_names):
            raise ValueError(f"A column can have only one role, but got {col_names}.")

    @property
    def predictors(self) -> tuple[str, ...]:
        """The predictor columns, in feature vector order."""
        return (*self.categorical, *self.continuous)

    @property
    def required(self) -> tuple[str, ...]:
        """The columns that must be populated in every training row."""
        return (*self.predictors, self.target)

    def role_of(self, name: str) -> str:
        """Return the column's role: ``id``, ``target``, ``categorical``, ``continuous`` or ``ignored``."""
        cols_by_role = {
            "id": (self.id,),
            "target": (self.target,),
            CATEGORICAL: self.categorical,
            CONTINUOUS: self.continuous,
        }
        return next(
            (role for role, col_names in cols_by_role.items() if name in col_names),
            IGNORED,
        )


def infer_role(data_type: DataType) -> str:
    """Infer a role from a type: strings are categorical, numerics and booleans continuous, and the rest ignored."""
    if isinstance(data_type, StringType):
        return CATEGORICAL
    return CONTINUOUS if isinstance(data_type, (NumericType, BooleanType)) else IGNORED


def assign_roles(
    schema: StructType,
    id_column: str,
    target: str,
    overrides: Mapping[str, str] | None = None,
) -> ColumnRoles:
    """Assign each column a role based on its data type, preserving schema order.

    ``overrides`` maps a column to ``categorical`` (e.g. an integer code), ``continuous`` or
    ``ignored`` (e.g. free text).
    """
    overrides = overrides or {}
    missing_cols = [
        name for name in (id_column, target, *overrides) if name not in schema.names
    ]
    if missing_cols:
        raise ValueError(f"The table has no column named {', '.join(missing_cols)}.")
    for name, role in overrides.items():
        if name in (id_column, target) or not _is_role_compatible(
            role, schema[name].dataType
        ):
            raise ValueError(f"Column {name} cannot be given the role {role!r}.")

    roles = {
        field.name: overrides.get(field.name, infer_role(field.dataType))
        for field in schema
        if field.name not in (id_column, target)
    }
    return ColumnRoles(
        id_column,
        target,
        categorical=tuple(name for name, role in roles.items() if role == CATEGORICAL),
        continuous=tuple(name for name, role in roles.items() if role == CONTINUOUS),
    )


def schema_report(df: DataFrame, roles: ColumnRoles | None = None) -> DataFrame:
    """Return ``position, column_name, data_type, nullable`` per column, plus ``role`` if ``roles`` is given."""
    report_schema = (
        "position int, column_name string, data_type string, nullable boolean"
    )
    rows = [
        (position, field.name, field.dataType.simpleString(), field.nullable)
        for position, field in enumerate(df.schema, start=1)
    ]
    if roles is None:
        return create_small_df(df.sparkSession, rows, report_schema)
    rows_with_roles = [
        (*row, roles.role_of(name)) for row, name in zip(rows, df.columns)
    ]
    return create_small_df(
        df.sparkSession, rows_with_roles, f"{report_schema}, role string"
    )


def _is_role_compatible(role: str, data_type: DataType) -> bool:
    if role == CATEGORICAL:
        return isinstance(data_type, AtomicType)
    return role in (IGNORED, infer_role(data_type))
