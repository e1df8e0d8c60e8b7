"""DuckDB SQL fragments shared by the jobs' ``..._SQL`` statements."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from twofold.operators.profiling import PERCENTILES, percentile_name
from twofold.plans.tables import CHURN, LINE_ID, SUBSCRIBER_COLUMNS

NUMERIC_COLUMNS = [
    name for name, dtype in SUBSCRIBER_COLUMNS.items() if dtype != "string"
]
CATEGORICAL_COLUMNS = [
    name
    for name in SUBSCRIBER_COLUMNS
    if name not in (*NUMERIC_COLUMNS, LINE_ID, CHURN)
]
REQUIRED_COLUMNS = [name for name in SUBSCRIBER_COLUMNS if name != LINE_ID]

USAGE_NUMERIC_COLUMNS = [
    f"{measure}_m{month:02d}"
    for month in range(1, 25)
    for measure in ("minutes", "calls", "texts", "data_gb", "bill")
]

OFFER_STRING_COLUMNS = ["channel", "dealer_code", "currency", "agent_note"]
OFFER_NUMERIC_COLUMNS = [
    "offer_code",
    "discount_pct",
    "offer_value",
    "prior_offers",
    "autopay",
    "sim_serial",
    "legacy_rating",
]
OFFER_OTHER_COLUMNS = ["contract_end", "offered_at", "addons", "handset"]


def expand_template(template: str, values: Iterable[str], separator: str = ", ") -> str:
    """Substitute each value for ``@`` in the template and join the results with ``separator``."""
    return separator.join(template.replace("@", value) for value in values)


def union_template(template: str, values: Iterable[str]) -> str:
    """Expand a query template for each value and combine the results into a ``UNION ALL`` subquery."""
    return "(" + expand_template(template, values, " UNION ALL ") + ")"


def missing(name: str) -> str:
    """Build a predicate that is true when the column is null or NaN."""
    is_numeric = name in (
        *NUMERIC_COLUMNS,
        *USAGE_NUMERIC_COLUMNS,
        *OFFER_NUMERIC_COLUMNS,
    )
    return (
        f"coalesce(isnan({name}::DOUBLE), true)" if is_numeric else f"({name} IS NULL)"
    )


def any_present(columns: Iterable[str]) -> str:
    """Build a predicate that is true when at least one column is neither null nor NaN."""
    return "NOT (" + " AND ".join(map(missing, columns)) + ")"


def all_present(columns: Iterable[str]) -> str:
    """Build a predicate that is true when none of the columns is null or NaN."""
    return "NOT (" + " OR ".join(map(missing, columns)) + ")"


def unpivot_numeric(table: str, columns: Iterable[str], keep: str = "") -> str:
    """Unpivot to ``column_name``, ``x`` (double) and ``digits`` (string). A non-empty ``keep`` must end with a comma."""
    return union_template(
        f"SELECT {keep} '@' AS column_name, @::DOUBLE AS x, @::VARCHAR AS digits FROM {table}",
        columns,
    )


def unpivot_categorical(table: str, columns: Iterable[str], keep: str = "") -> str:
    """Unpivot to ``column_name`` and ``value`` (string). A non-empty ``keep`` must end with a comma."""
    return union_template(
        f"SELECT {keep} '@' AS column_name, @::VARCHAR AS value FROM {table}", columns
    )


def percentile(p: int | str) -> str:
    """Build a nearest-rank percentile aggregate: the value of ``x`` at rank ``ceil(p * n / 100)``."""
    non_missing_filter = "FILTER (WHERE NOT isnan(x))"
    return f"(list(x ORDER BY x) {non_missing_filter})[({p} * count(*) {non_missing_filter} + 99) // 100]"


def _percentiles(percentiles: Iterable[int]) -> str:
    return ", ".join(f"{percentile(p)} AS {percentile_name(p)}" for p in percentiles)


PROFILE_AGGREGATES = f"""
    count(x) AS total_obs, count(DISTINCT [digits]) AS unique_no_obs,
    count(*) FILTER (WHERE x IS NULL OR isnan(x)) AS missing_no_obs,
    min(x) AS min, {_percentiles(p for p in PERCENTILES if p <= 50)}, avg(x) AS average,
    {_percentiles(p for p in PERCENTILES if p > 50)}, max(x) AS max
"""

CHURN_COUNTS = """
    count(*) FILTER (WHERE churn = 'no') AS n_no, count(*) FILTER (WHERE churn = 'yes') AS n_yes,
    count(*) FILTER (WHERE churn IS NULL OR churn NOT IN ('no', 'yes')) AS n_other
"""

CLEANED_CTE = f"cleaned AS (SELECT DISTINCT * FROM subscribers WHERE {any_present(SUBSCRIBER_COLUMNS)})"
USABLE_CTE = f"usable AS (SELECT DISTINCT * FROM subscribers WHERE {all_present(REQUIRED_COLUMNS)})"
RECORDS_CTE = "records AS (SELECT DISTINCT * FROM subscriber_feed)"
OFFERS_CTE = "offers AS (SELECT DISTINCT * FROM retention_offers)"

LATEST_RECORDS = """
    SELECT * FROM subscriber_feed WHERE phone_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY phone_number ORDER BY observed_at DESC NULLS LAST, record_id DESC) = 1
"""


def vocabulary_cte(table: str, columns: Iterable[str]) -> str:
    """Build the ``vocabulary`` CTE: each value's ``n_rows``, frequency ``rank`` and column cardinality (``size``)."""
    return f"""
        vocabulary AS (
            SELECT column_name, value, count(*) AS n_rows, count(*) OVER (PARTITION BY column_name) AS size,
                   row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) - 1 AS rank
            FROM {unpivot_categorical(table, columns)} WHERE value IS NOT NULL GROUP BY column_name, value)
    """


def rank(name: str) -> str:
    """Build a scalar subquery that looks up the rank of the column's value in ``vocabulary``."""
    return f"(SELECT rank FROM vocabulary WHERE column_name = '{name}' AND value = {name}::VARCHAR)"


def features(categorical_cols: Sequence[str], numeric_cols: Sequence[str]) -> str:
    """Build a list expression for a row's feature vector, one-hot encoding categories with ``vocabulary``."""
    one_hot_template = """(SELECT coalesce(list((value = @::VARCHAR)::DOUBLE ORDER BY rank), [])
                FROM vocabulary WHERE column_name = '@' AND rank < size - 1)"""
    return f"{expand_template(one_hot_template, categorical_cols, ' || ')} || [{expand_template('@::DOUBLE', numeric_cols)}]"


def csv_fields(line: str) -> str:
    """Build an expression that parses a CSV line into unquoted fields, or null if its quoting is malformed."""
    field_pattern = '(?:"(?:[^"]|"")*"|[^",]*)'
    return f"""
        CASE WHEN regexp_full_match({line}, '{field_pattern}(,{field_pattern})*') THEN list_transform(
            regexp_extract_all(',' || {line}, ',({field_pattern})', 1),
            lambda field: CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END) END
    """


EXTRACTED_CTE = f"""
    extracted AS (
        SELECT file_name, {", ".join(
            f"nullif(fields[{position}], '')::{dtype} AS {name}"
            for position, (name, dtype) in enumerate(SUBSCRIBER_COLUMNS.items(), start=1)
        )}
        FROM (SELECT file_name, {csv_fields("line_text")} AS fields
              FROM extract_lines WHERE line_no > 0 AND trim(line_text, ' ') <> ''))
"""

VALID_PREDICTIONS_CTE = "decided AS (SELECT * FROM scored_cases WHERE label IN (0, 1) AND prediction IN (0, 1))"
VALID_SCORES_CTE = (
    "ranked AS (SELECT * FROM scored_cases WHERE label IN (0, 1) AND NOT isnan(score))"
)

CONFUSION_COUNTS = """
    count(*) FILTER (WHERE label IN (0, 1) AND prediction IN (0, 1)) AS n_rows,
    count(*) FILTER (WHERE label = 0 AND prediction = 0) AS n00,
    count(*) FILTER (WHERE label = 0 AND prediction = 1) AS n01,
    count(*) FILTER (WHERE label = 1 AND prediction = 0) AS n10,
    count(*) FILTER (WHERE label = 1 AND prediction = 1) AS n11
"""

METRICS = """
    100 * (n00 + n11) / nullif(n_rows, 0) AS accuracy,
    50 * (n00 / nullif(n00 + n01, 0) + n11 / nullif(n10 + n11, 0)) AS auc,
    100 * n00 / nullif(n00 + n10, 0) AS "precision",
    100 * n00 / nullif(n00 + n01, 0) AS recall
"""


def scorecard_scores(table: str, keep: str) -> str:
    """Build a query returning the ``keep`` columns, probability and prediction for each row and scorecard."""
    feature_expr = f"""
        CASE WHEN term.column_name IS NULL THEN 1
             {expand_template("WHEN term.column_name = '@' THEN coalesce(@::DOUBLE, 'NaN')", NUMERIC_COLUMNS, " ")}
             {expand_template("WHEN term.column_name = '@' THEN coalesce(@ = term.category, false)::INT", CATEGORICAL_COLUMNS, " ")}
             ELSE 0 END
    """
    return f"""
        SELECT {keep}, model_name, 1 / (1 + exp(-margin)) AS probability, (margin > 0)::DOUBLE AS prediction
        FROM (SELECT *, terms[1].model_name AS model_name,
                     nullif(list_sum(list_transform(terms, lambda term: term.weight * {feature_expr})), 'NaN') AS margin
              FROM (SELECT *, unnest((SELECT list(terms) FROM (
                        SELECT list(scorecards) AS terms FROM scorecards GROUP BY model_name))) AS terms
                    FROM {table}))
    """
