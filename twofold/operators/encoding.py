"""Feature encoding: converts a table to a model frame with an id, a label and a feature vector per row."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import accumulate, pairwise

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    lit,
    raise_error,
    when,
)

from twofold.functions.columns import (
    any_missing,
    array_sql,
    column,
    columns,
    number_sql,
)
from twofold.operators.reshaping import aggregate_numeric_columns
from twofold.operators.roles import ColumnRoles
from twofold.operators.vocabulary import (
    ENTRY_SCHEMA,
    MAX_COMMON_VALUES,
    Vocabulary,
    fit_vocabularies,
    nominal_metadata,
    add_one_hot_vectors,
)
from twofold.runtime import create_small_df, union_all
from twofold.settings import DEFAULT_MAX_CATEGORIES, InvalidSettingsError
from twofold.sources import filesystem

STATUS = "_status"

# Feature vectors with more one-hot indicators than this are stored as sparse vectors.
MAX_DENSE_INDICATORS = 64

# Bytes per model frame row, excluding features: the id, the label, the split assignment and the headers.
_ROW_OVERHEAD = 150

_SPEC_FILE = "encoding.json"


class NotBinaryError(ValueError):
    """The target does not have exactly two classes."""


@dataclass(frozen=True)
class Encoding:
    """Fitted vocabularies and the feature vector layout they define.

    The vector starts with a one-hot block for each categorical predictor, with the least frequent
    category dropped. The continuous predictors follow unscaled. The label is the index of the
    target value, so label 0 is the majority class even if the target is already 0/1.
    """

    roles: ColumnRoles
    vocabularies: Mapping[str, Vocabulary]

    @classmethod
    def fit(
        cls, df: DataFrame, roles: ColumnRoles, max_common: int = MAX_COMMON_VALUES
    ) -> Encoding:
        """Fit vocabularies for the categorical predictors and the target."""
        return cls(
            roles, fit_vocabularies(df, [*roles.categorical, roles.target], max_common)
        )

    @classmethod
    def fit_binary(
        cls,
        df: DataFrame,
        roles: ColumnRoles,
        max_categories: int = DEFAULT_MAX_CATEGORIES,
    ) -> Encoding:
        """Run :meth:`fit` for training, and raise unless the target has exactly two classes.

        Also rejects high-cardinality predictors such as free text, which would give a model one weight per row.
        """
        encoding = cls.fit(df, roles)
        encoding.binary_classes()
        high_cardinality = [
            name
            for name in roles.categorical
            if encoding.vocabularies[name].size > max_categories
        ]
        if high_cardinality:
            hint = "raise max_categories or use the role 'ignored'"
            raise InvalidSettingsError(
                f"{', '.join(high_cardinality)}: over {max_categories} categories; {hint}."
            )
        return encoding

    @property
    def slot_ranges(self) -> dict[str, range]:
        """The index range of each predictor in the feature vector."""
        widths = [self.vocabularies[name].n_slots for name in self.roles.categorical]
        offsets = accumulate(widths + [1] * len(self.roles.continuous), initial=0)
        return {
            name: range(*bounds)
            for name, bounds in zip(self.roles.predictors, pairwise(offsets))
        }

    @property
    def row_bytes(self) -> int:
        """The estimated size in bytes of a model frame row, in memory or in a checkpoint."""
        n_indicators = sum(
            self.vocabularies[name].n_slots for name in self.roles.categorical
        )
        if n_indicators > MAX_DENSE_INDICATORS:
            return _ROW_OVERHEAD + 12 * len(self.roles.predictors)
        return _ROW_OVERHEAD + 8 * (n_indicators + len(self.roles.continuous))

    def binary_classes(self) -> tuple[str, str]:
        """Return the target values for labels 0 and 1 as strings. Raises unless there are exactly two."""
        classes = self.vocabularies[self.roles.target]
        if classes.size == 0:
            raise NotBinaryError(
                f"The target {self.roles.target} has 0 classes. Is a predictor missing in every row?"
            )
        if classes.size != 2:
            raise NotBinaryError(
                f"The target {self.roles.target} must have two classes, but has {classes.size}."
            )
        majority_class, minority_class = classes.common
        return majority_class, minority_class

    def vectorize(
        self, df: DataFrame, keep: Sequence[str] = (), as_array: bool = False
    ) -> DataFrame:
        """Return the ``keep`` columns, :data:`STATUS` and ``features`` for every row. No target is required.

        The status is ``missing`` if a predictor is null or NaN, else ``unseen`` if a category is
        out of vocabulary, else ``ok``. Every row gets features regardless: missing and unseen categories
        encode as all zeros, like the dropped category, and missing numeric values as NaN. The features are
        a ``pyspark.ml`` vector, or with ``as_array`` a plain array for other consumers.
        """
        index_cols = {
            name: f"_index_{position}"
            for position, name in enumerate(self.roles.categorical)
        }
        indexed_df = df.select(columns(dict.fromkeys([*keep, *self.roles.predictors])))
        for name, index_col in index_cols.items():
            indexed_df = self.vocabularies[name].with_index(indexed_df, name, index_col)

        status = (
            when(any_missing(df, self.roles.predictors), "missing")
            .when(any_missing(indexed_df, index_cols.values()), "unseen")
            .otherwise("ok")
        )
        widths = {
            index_col: self.vocabularies[name].n_slots
            for name, index_col in index_cols.items()
        }
        numeric_exprs = [
            f"coalesce({number_sql(name)}, double('NaN'))"
            for name in self.roles.continuous
        ]
        assemble = (
            _dense_features
            if sum(widths.values()) <= MAX_DENSE_INDICATORS
            else _sparse_features
        )
        indexed_df, features = assemble(indexed_df, widths, numeric_exprs, as_array)
        return indexed_df.select(*columns(keep), status.alias(STATUS), features)

    def encode(
        self, df: DataFrame, keep: Sequence[str] = (), as_array: bool = False
    ) -> DataFrame:
        """Return the ``keep`` columns, ``status`` and ``features``, which is null unless the status is ``ok``."""
        vectors_df = self.vectorize(df, keep, as_array)
        features = when(col(STATUS) == "ok", col("features"))
        return vectors_df.select(
            *columns(keep),
            col(STATUS).alias("status"),
            features.alias("features", metadata=vectors_df.schema["features"].metadata),
        )

    def model_frame(
        self,
        df: DataFrame,
        keep: Sequence[str] = (),
        on_invalid: str = "error",
        as_array: bool = False,
    ) -> DataFrame:
        """Return the id, ``label``, ``features`` and the ``keep`` columns for every row.

        No values are imputed. A row with a missing or unseen value fails the job that evaluates it,
        or is dropped if ``on_invalid`` is ``"skip"``.
        """
        if on_invalid not in ("error", "skip"):
            raise ValueError('on_invalid must be "error" or "skip".')
        classes = self.vocabularies[self.roles.target]
        labelled_df = classes.with_index(df, self.roles.target, "_label")
        vectors_df = self.vectorize(
            labelled_df, [self.roles.id, "_label", *keep], as_array
        )
        is_valid = F.expr(f"{STATUS} = 'ok' AND _label IS NOT NULL")
        if on_invalid == "skip":
            vectors_df = vectors_df.filter(is_valid)

        def require_valid(name: str) -> Column:
            message = lit(
                "A predictor or the target is missing or unseen in the row with the id"
            )
            error = raise_error(
                concat_ws(" ", message, column(self.roles.id).cast("string"))
            )
            return when(is_valid, col(name)).otherwise(error)

        return vectors_df.select(
            column(self.roles.id),
            require_valid("_label").alias(
                "label", metadata=nominal_metadata(classes.size)
            ),
            require_valid("features").alias(
                "features", metadata=vectors_df.schema["features"].metadata
            ),
            *columns(keep),
        )

    def slots(self, spark: SparkSession) -> DataFrame:
        """Return ``slot, column_name, category`` for each feature vector index, with the category's ``n_rows``."""
        ranges = self.slot_ranges
        numeric_slots = [
            (ranges[name].start, name, None, None) for name in self.roles.continuous
        ]
        dfs = [
            create_small_df(
                spark,
                numeric_slots,
                "slot int, column_name string, category string, n_rows bigint",
            )
        ]
        for name in self.roles.categorical:
            entries_df = (
                self.vocabularies[name]
                .entries(spark)
                .filter(col("category_index") < len(ranges[name]))
            )
            slot = (
                (col("category_index") + ranges[name].start).cast("int").alias("slot")
            )
            dfs.append(
                entries_df.select(
                    slot,
                    lit(name).alias("column_name"),
                    col("value").alias("category"),
                    "n_rows",
                )
            )
        return union_all(dfs)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the encoding to a new folder. The specification is written last and acts as the commit marker."""
        entries = []
        for position, (name, vocabulary) in enumerate(self.vocabularies.items()):
            entry = {
                "column": name,
                "size": vocabulary.size,
                "common": list(vocabulary.common.items()),
            }
            if vocabulary.rare is not None:
                entry["rare"] = f"rare-values-{position}"
                vocabulary.rare.write.parquet(f"{folder}/{entry['rare']}")
            entries.append(entry)
        specification = {"roles": asdict(self.roles), "vocabularies": entries}
        filesystem.write_text(
            spark, f"{folder}/{_SPEC_FILE}", json.dumps(specification)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Encoding:
        """Read an encoding written by :meth:`save`."""
        specification = json.loads(
            filesystem.read_text(spark, f"{folder}/{_SPEC_FILE}")
        )
        vocabularies = {}
        for entry in specification["vocabularies"]:
            rare_df = (
                spark.read.schema(ENTRY_SCHEMA).parquet(f"{folder}/{entry['rare']}")
                if "rare" in entry
                else None
            )
            vocabularies[entry["column"]] = Vocabulary(
                entry["size"], dict(entry["common"]), rare_df
            )
        return cls(ColumnRoles(**specification["roles"]), vocabularies)


def add_label_index(df: DataFrame, target: str, output: str = "label") -> DataFrame:
    """Add a label column holding the target value's frequency rank, or null if the target is missing."""
    return fit_vocabularies(df, [target])[target].with_index(df, target, output)


def slot_usage(df: DataFrame, encoding: Encoding) -> DataFrame:
    """Return the slots of an encoding fitted on ``df``, each with its non-zero row count, ``n_nonzero``."""
    column_counts_df = aggregate_numeric_columns(
        df,
        encoding.roles.continuous,
        lambda expr: {"n_nonzero": f"count_if({expr} != 0)"},
    )
    return (
        encoding.slots(df.sparkSession)
        .join(broadcast(column_counts_df), "column_name", "left")
        .select(
            "slot",
            "column_name",
            "category",
            coalesce("n_nonzero", "n_rows").alias("n_nonzero"),
        )
    )


def _dense_features(
    rows: DataFrame, widths: Mapping[str, int], numbers: Sequence[str], as_array: bool
) -> tuple[DataFrame, Column]:
    """Assemble dense vectors in a single array expression, which is much faster for short vectors."""
    indicators = [
        f"double({index_col} <=> {slot}D)"
        for index_col, width in widths.items()
        for slot in range(width)
    ]
    values = F.expr(array_sql([*indicators, *numbers], "double"))
    if as_array:
        return rows, values.alias("features")
    ml_attrs = {"num_attrs": len(indicators) + len(numbers)}
    if indicators:
        ml_attrs["attrs"] = {
            "binary": [{"idx": slot} for slot in range(len(indicators))]
        }
    return rows, array_to_vector(values).alias(
        "features", metadata={"ml_attr": ml_attrs}
    )


def _sparse_features(
    rows: DataFrame, widths: Mapping[str, int], numbers: Sequence[str], as_array: bool
) -> tuple[DataFrame, Column]:
    """Assemble sparse vectors, whose cost does not grow with vocabulary size."""
    sizes = {index_col: width + 1 for index_col, width in widths.items() if width}
    numeric_cols = {
        f"_number_{position}": F.expr(expr) for position, expr in enumerate(numbers)
    }
    input_cols = [*(f"{index_col}_vector" for index_col in sizes), *numeric_cols]
    assembler = VectorAssembler(
        inputCols=input_cols, outputCol="_features", handleInvalid="keep"
    )
    assembled_df = assembler.transform(
        add_one_hot_vectors(rows.withColumns(numeric_cols), sizes, "_vector")
    )
    vector = col("_features")
    return assembled_df, (vector_to_array(vector) if as_array else vector).alias(
        "features"
    )
