"""Strict validation of CSV lines and fields.

Spark's CSV reader tolerates stray quotes, padding and suffixes such as ``1d``. That is fine for
ingestion, but an audit of hand-edited files must detect them, so these expressions reject them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    trim,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    StringType,
)

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long lines.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|[^",]*+)'
_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_FIELD_TEXT = rf',"?+((?<="){_QUOTED_TEXT}|[^",]*+)"?+'

_INTEGER = r"\A[+-]?[0-9]++\z"
_NUMBER = r"\A(?:[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|NaN)\z"
_BOOLEAN = r"(?i)\A(?:true|false)\z"

# One bit flag per inferable type, narrowest first.
_TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "boolean": 8}


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces."""
    return trim(line) == ""


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed.

    A field must either contain no double quotes or be fully quoted with its inner quotes doubled.
    """
    fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD_TEXT), 1)
    unescaped = transform(fields, lambda field: replace(field, lit('""'), lit('"')))
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_LINE), unescaped
    )


def parse_field(field: Column, data_type: DataType) -> Column:
    """Parse a field as the given type, returning null if it is empty or invalid."""
    if isinstance(data_type, StringType):
        return when(field != "", field)
    for type_cls, pattern in (
        (IntegralType, _INTEGER),
        (FractionalType, _NUMBER),
        (BooleanType, _BOOLEAN),
    ):
        if isinstance(data_type, type_cls):
            return when(field.rlike(pattern), field.try_cast(data_type))
    return field.try_cast(data_type)


def compatible_type_mask(field: Column) -> Column:
    """Return a bitmask of the types a field can be parsed as, or null for an empty field.

    Aggregating the masks with ``bit_and`` gives the types compatible with every field.
    """
    double_mask = _TYPE_BITS["double"]
    bigint_mask = _TYPE_BITS["bigint"] | double_mask
    bigint_value = field.try_cast("bigint")
    integral_mask = (
        when(bigint_value.between(-(2**31), 2**31 - 1), _TYPE_BITS["int"] | bigint_mask)
        .when(bigint_value.isNotNull(), bigint_mask)
        .otherwise(double_mask)
    )
    return (
        when(
            field.rlike(_NUMBER),
            when(field.rlike(_INTEGER), integral_mask).otherwise(double_mask),
        )
        .when(field.rlike(_BOOLEAN), _TYPE_BITS["boolean"])
        .when(field != "", 0)
    )


def narrowest_type(type_mask: Column) -> Column:
    """Return the name of the narrowest type in a :func:`compatible_type_mask`, defaulting to ``string``."""
    candidates = [
        when(type_mask.bitwiseAND(bit) != 0, lit(name))
        for name, bit in _TYPE_BITS.items()
    ]
    return coalesce(*candidates, lit("string"))
