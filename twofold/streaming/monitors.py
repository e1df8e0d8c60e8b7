"""Data profiles and model metrics that are updated incrementally from a stream.

Each job keeps additive counts as state and upserts only those changed by a micro-batch. Derived
metrics, such as rates and sliding-window totals, are computed at read time, so they all reflect
late-arriving records.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    desc,
    explode,
    expr,
    get,
    lit,
    sequence,
    try_divide,
    when,
)

from twofold.functions.columns import array_sql, column, columns, text_sql
from twofold.functions.metrics import CONFUSION_CELLS
from twofold.operators.classes import class_count_aggregates
from twofold.operators.evaluation import (
    confusion_counts,
    filter_valid_predictions,
    with_metrics,
)
from twofold.operators.ordering import top_per_group
from twofold.operators.reshaping import aggregate_numeric_columns, unpivot_categorical
from twofold.operators.roles import ColumnRoles
from twofold.operators.vocabulary import MAX_COMMON_VALUES
from twofold.runtime import materialize_checkpoint
from twofold.streaming.sinks import LiveTable, build_upsert_table
from twofold.streaming.sources import deduplicate_records


def build_numeric_monitor(
    stream_df: DataFrame, record_id: str, roles: ColumnRoles, folder: str
) -> LiveTable:
    """Track counts, min, max and mean of each continuous predictor per class, as in the numeric profile."""

    def build_aggregates(value_sql: str) -> dict[str, str]:
        return {
            "total_obs": f"count({value_sql})",
            "missing_no_obs": f"count_if({value_sql} IS NULL OR isnan({value_sql}))",
            "min": f"min({value_sql})",
            "average": f"avg({value_sql})",
            "max": f"max({value_sql})",
        }

    deduped_df = _select_unique_records(
        stream_df, record_id, [roles.target, *roles.continuous]
    )
    stats_df = aggregate_numeric_columns(
        deduped_df, roles.continuous, build_aggregates, by=[roles.target]
    )
    return build_upsert_table(stats_df, folder, [roles.target, "column_name"])


def build_category_monitor(
    stream_df: DataFrame,
    record_id: str,
    roles: ColumnRoles,
    classes: Sequence,
    sent_at: str,
    train_df: DataFrame,
    folder: str,
) -> LiveTable:
    """Track the crosstab of each categorical predictor and the earliest send time of each value.

    ``is_unseen`` flags values that do not occur in the same column of ``train_df``.
    ``train_df`` is read once, when the job is set up.
    """
    keys = ["column_name", "value"]
    vocab_df = materialize_checkpoint(
        unpivot_categorical(train_df, roles.categorical)
        .groupBy(keys)
        .agg(count("*").alias("_n_known"))
    )
    dictionaries = {
        roles.target: [str(value) for value in classes],
        **_get_most_frequent_values(vocab_df),
    }
    deduped_df = _deduplicate_with_dictionary_encoding(
        stream_df, record_id, [roles.target, sent_at, *roles.categorical], dictionaries
    )
    unpivoted_df = unpivot_categorical(
        deduped_df,
        roles.categorical,
        [column(roles.target).alias("_class"), column(sent_at).alias("_sent")],
    )
    running_counts_df = unpivoted_df.groupBy(keys).agg(
        *class_count_aggregates(col("_class"), classes),
        F.min("_sent").alias(f"first_{sent_at}"),
    )

    def flag_unseen(counts_df: DataFrame) -> DataFrame:
        is_unseen = col("value").isNotNull() & col("_n_known").isNull()
        return (
            counts_df.join(vocab_df, keys, "left")
            .withColumn("is_unseen", is_unseen)
            .drop("_n_known")
        )

    return build_upsert_table(running_counts_df, folder, keys).view(flag_unseen)


def build_daily_target_rate_monitor(
    stream_df: DataFrame,
    record_id: str,
    roles: ColumnRoles,
    observed_at: str,
    sent_at: str,
    folder: str,
    late_threshold: timedelta = timedelta(hours=24),
) -> LiveTable:
    """Track ``count``, ``n_late`` and ``count_pct`` per ``observed_day`` and class.

    As in the target rate report, ``count_pct`` is a fraction of the day's records with a non-null ID.
    """
    # Derive these before deduplication to shuffle a date and two flags instead of the ID and timestamps.
    derived_columns = {
        "observed_day": column(observed_at).cast("date"),
        "_is_late": column(sent_at) > column(observed_at) + lit(late_threshold),
        "_has_id": column(roles.id).isNotNull(),
    }
    deduped_df = _select_unique_records(
        stream_df.withColumns(derived_columns),
        record_id,
        [roles.target, *derived_columns],
    )
    running_counts_df = deduped_df.groupBy("observed_day", column(roles.target)).agg(
        count("*").alias("count"),
        count_if("_is_late").alias("n_late"),
        count_if("_has_id").alias("n_with_id"),
    )

    def add_rates(counts_df: DataFrame) -> DataFrame:
        day_window = Window.partitionBy("observed_day")
        rate = try_divide("count", F.sum("n_with_id").over(day_window))
        return counts_df.withColumn("count_pct", rate).drop("n_with_id")

    return build_upsert_table(
        running_counts_df, folder, ["observed_day", roles.target]
    ).view(add_rates)


def build_model_monitor(
    predictions_df: DataFrame,
    by: Sequence[str],
    scored_at: str,
    folder: str,
    window_days: int = 7,
) -> LiveTable:
    """Track confusion matrix counts and metrics for logged predictions over a window that slides by one day.

    The state counts each row once, in its daily aggregate; windows are rolled up from the daily counts.
    """
    daily_df = confusion_counts(
        filter_valid_predictions(predictions_df).withColumn(
            "day", column(scored_at).cast("date")
        ),
        [*by, "day"],
    )

    def aggregate_windows(counts_df: DataFrame) -> DataFrame:
        window_starts = explode(sequence(date_sub("day", window_days - 1), col("day")))
        windows = counts_df.withColumn("window_start", window_starts).groupBy(
            *columns(by), "window_start"
        )
        return with_metrics(
            windows.agg(
                *[F.sum(name).alias(name) for name in ("n_rows", *CONFUSION_CELLS)]
            )
        )

    return build_upsert_table(daily_df, folder, [*by, "day"]).view(aggregate_windows)


def _select_unique_records(
    stream_df: DataFrame, record_id: str, required_columns: Sequence[str]
) -> DataFrame:
    return deduplicate_records(
        stream_df.select(columns(dict.fromkeys([record_id, *required_columns]))),
        record_id,
    )


def _deduplicate_with_dictionary_encoding(
    stream_df: DataFrame,
    record_id: str,
    required_columns: Sequence[str],
    dictionaries: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Apply :func:`_select_unique_records`, dictionary-encoding string columns for the shuffle.

    Values not in ``dictionaries`` are shuffled as is. Codes are never persisted, so the
    dictionaries may change between runs.
    """
    string_columns = [
        name
        for name, dtype in stream_df.dtypes
        if dtype == "string" and name in dictionaries and name != record_id
    ]
    codes, unencoded, decoded = {}, {}, {}
    for index, name in enumerate(string_columns):
        dictionary = expr(array_sql(map(text_sql, dictionaries[name]), "string"))
        code = array_position(dictionary, column(name)).cast("int") - 1
        codes[f"_code_{index}"] = code
        unencoded[name] = when(code < 0, column(name))
        decoded[name] = coalesce(column(name), get(dictionary, f"_code_{index}"))
    deduped_df = _select_unique_records(
        stream_df.withColumns(codes | unencoded), record_id, [*required_columns, *codes]
    )
    return deduped_df.withColumns(decoded).drop(*codes)


def _get_most_frequent_values(vocab_df: DataFrame) -> dict[str, list[str]]:
    """Return each column's most frequent non-null values, in descending order of frequency."""
    non_null_df = vocab_df.filter(col("value").isNotNull())
    top_df = top_per_group(
        non_null_df,
        ["column_name"],
        [desc("_n_known"), asc("value")],
        MAX_COMMON_VALUES,
    )
    values_by_column: dict[str, list[str]] = {}
    for entry in sorted(top_df.collect(), key=lambda row: row.position):
        values_by_column.setdefault(entry.column_name, []).append(entry.value)
    return values_by_column
