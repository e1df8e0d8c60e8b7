"""Scoring and reason codes for linear models stored as a table of weights."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    xxhash64,
)

from twofold.functions.columns import (
    array_sql,
    column,
    columns,
    nan_to_null,
    number_sql,
    quoted,
    struct_array_sql,
    sum_sql,
    text_sql,
)
from twofold.functions.metrics import sigmoid
from twofold.operators.roles import ColumnRoles
from twofold.operators.skew import SkewSafeLookup
from twofold.runtime import run_concurrently

# Effects at or below this threshold are rounding error and are not reported as reasons.
MIN_EFFECT = 1e-9

_MODELS_PER_BLOCK = 64

# Spark map lookups are linear scans, so larger sets of category weights always use a join.
_MAX_MAPPED_WEIGHTS = 128


@dataclass(frozen=True)
class Scorecards:
    """Any number of manually specified linear models, each with any number of terms.

    The weights stay in DataFrames and are joined to the input, so the query plan depends only on the
    predictors. Scoring does not aggregate across rows, so it supports both streaming and batch input.

    Attributes:
        models: one row per model with its intercept and continuous weights, hashed into one of ``n_blocks`` blocks.
        categories: a lookup per categorical predictor, with one weight per model and category.
        category_weights: the same weights in a single DataFrame, with the predictor's ``column_name``.
    """

    roles: ColumnRoles
    n_blocks: int
    models: SkewSafeLookup
    categories: Mapping[str, SkewSafeLookup]
    category_weights: DataFrame

    @classmethod
    def from_table(cls, df: DataFrame, roles: ColumnRoles) -> Scorecards:
        """Load models from ``model_name, column_name, category, weight``; a null ``column_name`` is the intercept."""

        def sum_weights_sql(condition: str) -> str:
            return f"sum(double(weight)) FILTER (WHERE {condition})"

        slopes_sql = array_sql(
            (
                sum_weights_sql(f"column_name = {text_sql(name)}")
                for name in roles.continuous
            ),
            "double",
        )
        n_blocks = df.select("model_name").distinct().count() // _MODELS_PER_BLOCK + 1
        models = df.groupBy("model_name").agg(
            pmod(F.hash("model_name"), lit(n_blocks)).alias("_block"),
            expr(
                f"coalesce({sum_weights_sql('column_name IS NULL')}, 0D) AS _intercept"
            ),
            expr(f"{slopes_sql} AS _slopes"),
        )
        categorical_df = df.filter(
            col("category").isNotNull() & col("column_name").isin(*roles.categorical)
        )
        weights = categorical_df.groupBy("column_name", "model_name", "category").agg(
            F.sum("weight").alias("weight")
        )
        models, weights = run_concurrently(
            df.sparkSession, SkewSafeLookup.of, [models, weights]
        )
        categories = {
            name: SkewSafeLookup(
                weights.table.filter(col("column_name") == name)
                .drop("column_name")
                .toDF("model_name", "_category", f"_weight_{i}"),
                weights.n_salts,
            )
            for i, name in enumerate(roles.categorical)
        }
        return cls(roles, n_blocks, models, categories, weights.table)

    def score(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return the ``keep`` columns and ``model_name, probability, prediction`` for each row and model.

        Scores are null if a continuous predictor used by the model is missing. Null or unknown
        categories contribute 0, as do terms whose column is not a predictor.
        """
        return self._with_parts(df, keep).select(
            *columns(keep), "model_name", "probability", "prediction"
        )

    def reasons(
        self,
        df: DataFrame,
        baseline_df: DataFrame,
        keep: Sequence[str] = (),
        n_reasons: int = 3,
    ) -> DataFrame:
        """Return the predictors that increase the margin most, for each row and model that predicts 1.

        A predictor's ``effect`` is its contribution to the margin minus its mean contribution over
        ``baseline_df`` (0 if that is empty). Returns the ``keep`` columns, ``model_name``, the 1-based
        ``position``, ``probability``, ``column_name`` and ``effect``. Ties are broken by predictor name.
        """
        predictors = self.roles.predictors
        means_sql = array_sql(
            (f"coalesce(avg(_parts[{i}]), 0D)" for i in range(len(predictors))),
            "double",
        )
        grouped_by_model = self._with_parts(baseline_df, ()).groupBy("model_name")
        baselines = SkewSafeLookup.of(
            grouped_by_model.agg(expr(f"{means_sql} AS _baselines"))
        )
        positive_df = self._with_parts(self._candidates(df), keep).filter(
            col("prediction") == 1
        )

        negated_effects_sql = struct_array_sql(
            {
                "shortfall": f"coalesce(_baselines[{i}], 0D) - _parts[{i}]",
                "name": text_sql(name),
            }
            for i, name in enumerate(predictors)
        )
        candidate_reasons = F.filter(
            expr(negated_effects_sql), lambda entry: entry["shortfall"] < -MIN_EFFECT
        )
        reasons_df = baselines.joined_to(
            positive_df, ["model_name"], col("_scatter")
        ).select(
            "*",
            posexplode(F.slice(sort_array(candidate_reasons), 1, n_reasons)).alias(
                "_offset", "_reason"
            ),
        )
        return reasons_df.select(
            *columns(keep),
            "model_name",
            (col("_offset") + 1).alias("position"),
            "probability",
            col("_reason.name").alias("column_name"),
            (-col("_reason.shortfall")).alias("effect"),
        )

    def _candidates(self, df: DataFrame) -> DataFrame:
        """Filter to rows that any model predicts as 1; keep all rows if the models are too many or large to check cheaply.

        Unlike the chain of joins in :meth:`_with_parts`, a single broadcast semi join can be pushed
        down below a pending cleaning step on ``df``, so rows that need no reasons are never shuffled.
        """
        if (
            self.n_blocks > 1
            or self.models.n_salts > 1
            or self.category_weights.count() > _MAX_MAPPED_WEIGHTS
        ):
            return df
        categorical_cols = self.roles.categorical
        entries_sql = "collect_list(struct(category, weight))"
        map_exprs = (
            f"map_from_entries({entries_sql} FILTER (WHERE column_name = {text_sql(name)}))"
            for name in categorical_cols
        )
        weight_maps_df = self.category_weights.groupBy("model_name").agg(
            expr(f"{array_sql(map_exprs, 'map<string, double>')} AS _weights")
        )
        models_df = self.models.table.join(
            broadcast(weight_maps_df), "model_name", "left"
        )
        contributions = self._parts(
            f"_weights[{i}][string({quoted(name)})]"
            for i, name in enumerate(categorical_cols)
        )
        # Spark only pushes down a join that has a join key. With a single block, this key matches every row to every model.
        block_matches = pmod(
            F.hash(*columns(self.roles.predictors)), lit(self.n_blocks)
        ) == col("_block")
        return df.join(
            broadcast(models_df),
            block_matches & (_margin(contributions) > 0),
            "left_semi",
        )

    def _with_parts(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Score each row with every model, storing each predictor's contribution to the margin in ``_parts``."""
        roles, row_hash = self.roles, col("_scatter")
        scoring_df = df.select(
            *columns(dict.fromkeys([*keep, *roles.predictors])),
            xxhash64(lit(0), *columns(roles.predictors)).alias("_scatter"),
            explode(sequence(lit(0), lit(self.n_blocks - 1))).alias("_block"),
        )
        scoring_df = self.models.joined_to(scoring_df, ["_block"], row_hash, "inner")
        for name, weights in self.categories.items():
            keyed_df = scoring_df.withColumn("_category", column(name).cast("string"))
            scoring_df = weights.joined_to(
                keyed_df, ["model_name", "_category"], row_hash
            )

        contributions = self._parts(
            f"_weight_{i}" for i in range(len(roles.categorical))
        )
        margin = _margin(contributions)
        return scoring_df.withColumns(
            {
                "_parts": expr(array_sql(contributions, "double")),
                "probability": sigmoid(margin),
                "prediction": (margin > 0).cast("double"),
            }
        )

    def _parts(self, weight_exprs: Iterable[str]) -> list[str]:
        """Build SQL for each predictor's contribution to the margin, given SQL for the row's category weights."""
        return [f"coalesce({weight}, 0D)" for weight in weight_exprs] + [
            f"if(_slopes[{i}] IS NULL, 0D, _slopes[{i}] * {number_sql(name)})"
            for i, name in enumerate(self.roles.continuous)
        ]


def _margin(contributions: Sequence[str]) -> Column:
    return nan_to_null(expr(sum_sql(["_intercept", *contributions])))
