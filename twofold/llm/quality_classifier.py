"""An interpretable quality classifier: a sparse, weighted rule ensemble over text statistics.

Candidate rules are extracted from a random forest of shallow trees, one per root-to-node path.
A lasso logistic regression fits their weights and sets most to zero (Friedman and Popescu,
"Predictive learning via rule ensembles", 2008). The remaining rules are compiled into one Spark
expression.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, col, count, count_if, exp, expr, lit, xxhash64

from twofold.functions.columns import column, double_sql, sum_sql
from twofold.llm.frames import unique_column_name
from twofold.llm.text_statistics import STATISTICS, text_statistics
from twofold.runtime import (
    broadcast_if_small,
    cached,
    new_work_folder,
    materialize_parquet,
    temporary_tables,
)

# Use a fixed partition count for the training sample so the model does not depend on the cluster.
_TRAINING_TASKS = 4
_THRESHOLDS_PER_STATISTIC = 1024


@dataclass(frozen=True)
class RuleSettings:
    """Hyperparameters for fitting a :class:`RuleEnsemble`.

    Attributes:
        max_training_rows: maximum number of labelled rows to train on. Larger inputs are sampled by id hash.
        n_trees: number of trees used to generate candidate rules.
        max_conditions: maximum tree depth, and therefore the maximum number of conditions per rule.
        penalty: L1 regularization strength. Higher values leave fewer rules.
    """

    max_training_rows: int = 50_000
    n_trees: int = 24
    max_conditions: int = 4
    penalty: float = 2e-4
    seed: int = 1234


@dataclass(frozen=True, order=True)
class Rule:
    """A conjunction of conditions, each with a statistic, an operator (``<=`` or ``>``) and a threshold."""

    conditions: tuple[tuple[str, str, float], ...] = ()

    def narrowed(self, statistic: str, comparison: str, threshold: float) -> Rule:
        """Return a copy with the condition added, replacing any with the same statistic and operator.

        The new threshold is assumed to be tighter, as it comes from a deeper split in the tree.
        """
        others = [
            condition
            for condition in self.conditions
            if condition[:2] != (statistic, comparison)
        ]
        return Rule(tuple(sorted([*others, (statistic, comparison, threshold)])))

    def sql(self, stats_column: str) -> str:
        """Return the rule as a SQL predicate on a struct column of statistics."""
        return " AND ".join(
            f"{stats_column}.{name} {op} {double_sql(bound)}"
            for name, op, bound in self.conditions
        )

    def __str__(self) -> str:
        return " and ".join(
            f"{name} {op} {bound:.4g}" for name, op, bound in self.conditions
        )


@dataclass(frozen=True)
class RuleEnsemble:
    """Model the log odds that a text is high quality as ``intercept`` plus the ``weights`` of its matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: RuleSettings = RuleSettings(),
        *,
        id_column: str = "doc_id",
        text_column: str = "text",
        label_column: str = "quality",
    ) -> RuleEnsemble:
        """Fit on documents labelled 1 (high quality) or 0 (low quality), using only text features.

        Null ids and other label values are ignored. Rows are deduplicated; an id with both labels
        counts once per label. With fewer than two classes, the model has no rules and scores
        every text with the smoothed positive rate, which is 0.5 if there are no labels.
        """
        valid_labels = labels.select(
            column(id_column).alias("id"),
            column(label_column).cast("double").alias("label"),
        )
        valid_labels = valid_labels.filter(
            col("id").isNotNull() & col("label").isin(0, 1)
        ).distinct()
        texts = docs.select(
            column(id_column).alias("id"), column(text_column).alias("text")
        )

        def sample(df: DataFrame) -> DataFrame:
            return df.orderBy(xxhash64("id", lit(settings.seed)), *df.columns).limit(
                settings.max_training_rows
            )

        with temporary_tables(docs.sparkSession):
            sampled_labels = broadcast_if_small(
                sample(valid_labels.join(texts.select("id").distinct(), "id", "semi"))
            )
            features = materialize_parquet(
                texts.join(sampled_labels, "id").select(
                    "id", "label", text_statistics("text").alias("stats")
                )
            )
            with cached(
                sample(features.distinct()).repartition(_TRAINING_TASKS)
            ) as examples:
                n_rows, n_positive = examples.agg(
                    count("*"), count_if(col("label") == 1)
                ).first()
                rules = (
                    _extract_candidate_rules(examples, settings)
                    if 0 < n_positive < n_rows
                    else []
                )
                if not rules:
                    return cls(
                        math.log((n_positive + 1) / (n_rows - n_positive + 1)), {}
                    )
                return cls(*_fit_lasso(examples, rules, settings.penalty))

    def log_odds(self, stats_column: str) -> Column:
        """Return the log odds as a single expression over a :func:`text_statistics` struct column."""
        terms = (
            f"if({rule.sql(stats_column)}, {double_sql(weight)}, 0D)"
            for rule, weight in self.weights.items()
        )
        return expr(sum_sql([double_sql(self.intercept), *terms]))

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add or replace ``score`` (probability of high quality) and ``predicted`` (1 if ``score >= 0.5``).

        Each row is scored independently on its full text. Null text is treated as empty.
        """
        stats_column = unique_column_name(docs, "_statistics")
        scored = docs.withColumn(stats_column, text_statistics(text_column))
        scored = scored.withColumn(
            "score", 1 / (1 + exp(-self.log_odds(stats_column)))
        ).drop(stats_column)
        return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        return "\n".join(
            [
                f"{self.intercept:+.2f} always",
                *(f"{weight:+.2f} if {rule}" for rule, weight in ranked),
            ]
        )


def _extract_candidate_rules(examples: DataFrame, settings: RuleSettings) -> list[Rule]:
    """Fit a random forest and extract its distinct decision paths as rules from the saved model."""
    features = array_to_vector(array(*(col("stats")[name] for name in STATISTICS)))
    forest = RandomForestClassifier(
        numTrees=settings.n_trees,
        maxDepth=settings.max_conditions,
        maxBins=_THRESHOLDS_PER_STATISTIC,
        seed=settings.seed,
    ).fit(examples.select("label", features.alias("features")))
    model_dir = new_work_folder(examples.sparkSession, "forest")
    forest.save(model_dir)
    node_data = examples.sparkSession.read.parquet(f"{model_dir}/data").select(
        "treeID", "nodeData.*"
    )
    nodes = {(node.treeID, node.id): node for node in node_data.collect()}

    def iter_rules(node: Row, parent_rule: Rule) -> Iterator[Rule]:
        for child_id, comparison in ((node.leftChild, "<="), (node.rightChild, ">")):
            if child_id >= 0:
                (threshold,) = node.split.leftCategoriesOrThreshold
                rule = parent_rule.narrowed(
                    STATISTICS[node.split.featureIndex], comparison, threshold
                )
                yield rule
                yield from iter_rules(nodes[node.treeID, child_id], rule)

    return sorted(
        {
            rule
            for tree_id in range(settings.n_trees)
            for rule in iter_rules(nodes[tree_id, 0], Rule())
        }
    )


def _fit_lasso(
    examples: DataFrame, rules: list[Rule], penalty: float
) -> tuple[float, dict[Rule, float]]:
    """Fit a lasso logistic regression and return the intercept and nonzero rule weights.

    Examples with the same label and matching rules are aggregated into one weighted row.
    """
    rule_matches = expr(f"array({', '.join(rule.sql('stats') for rule in rules)})")
    patterns = (
        materialize_parquet(examples.select("label", rule_matches.alias("met")))
        .groupBy("label", "met")
        .count()
    )
    weighted = patterns.select(
        "label",
        "count",
        array_to_vector(col("met").cast("array<double>")).alias("features"),
    )
    model = LogisticRegression(
        regParam=penalty,
        elasticNetParam=1.0,
        standardization=False,
        tol=1e-5,
        weightCol="count",
    ).fit(materialize_parquet(weighted))
    weights = zip(rules, model.coefficients.toArray().tolist())
    return model.intercept, {rule: weight for rule, weight in weights if weight}
