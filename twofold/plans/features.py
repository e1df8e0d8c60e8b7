"""Feature encoding and train/test split jobs for subscribers, the feed and retention offers."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, get, size, unwrap_udt

from twofold.functions.columns import explode_records, text_sql
from twofold.operators import encoding, vocabulary
from twofold.operators.cleaning import drop_incomplete_rows
from twofold.operators.encoding import Encoding
from twofold.operators.imputation import FillValues
from twofold.operators.roles import CATEGORICAL, assign_roles
from twofold.operators.splitting import Split, split_rows
from twofold.plans import sql
from twofold.plans.tables import (
    ACCEPTED,
    CHURN,
    LINE_ID,
    OFFER_ID,
    RECORD_ID,
    SUBSCRIBER_COLUMNS,
    read_cleaned_subscribers,
    read_feed_records,
    read_offers,
    subscriber_roles,
    read_usable_subscribers,
)
from twofold.runtime import new_work_folder, materialize_parquet
from twofold.settings import SplitSettings
from twofold.sources.files import publish

log = logging.getLogger(__name__)

OFFER_CATEGORICAL_COLUMNS = ("channel", "dealer_code", "currency")
MIXED_CATEGORICAL_COLUMNS = ("channel", "offer_code", "currency")
MIXED_NUMERIC_COLUMNS = ("discount_pct", "offer_value", "prior_offers", "autopay")


def feature_engineering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model frame (phone number, label and features) from the usable subscribers."""
    subscribers = materialize_parquet(read_usable_subscribers(spark, data_dir))
    model_df = Encoding.fit(subscribers, subscriber_roles()).model_frame(
        subscribers, as_array=True
    )
    log.info("The model frame's schema is %s", model_df.schema.simpleString())
    return model_df


_SUBSCRIBER_VOCABULARY_CTES = f"{sql.USABLE_CTE}, {sql.vocabulary_cte('usable', [*sql.CATEGORICAL_COLUMNS, CHURN])}"

FEATURE_ENGINEERING_SQL = f"""
    WITH {_SUBSCRIBER_VOCABULARY_CTES}
    SELECT phone_number, {sql.rank(CHURN)}::DOUBLE AS label, {sql.features(sql.CATEGORICAL_COLUMNS, sql.NUMERIC_COLUMNS)} AS features
    FROM usable
"""


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the offers' channels, dealers and currencies by descending frequency."""
    return vocabulary.category_index(
        read_offers(spark, data_dir, *OFFER_CATEGORICAL_COLUMNS),
        OFFER_CATEGORICAL_COLUMNS,
    )


CATEGORY_INDEX_SQL = f"""
    WITH {sql.OFFERS_CTE}, {sql.vocabulary_cte("offers", OFFER_CATEGORICAL_COLUMNS)}
    SELECT column_name, value, n_rows, rank::DOUBLE AS category_index FROM vocabulary
"""


def one_hot_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each offer's categories and return each sparse vector's size and active index."""
    offers = materialize_parquet(
        read_offers(spark, data_dir, *OFFER_CATEGORICAL_COLUMNS)
    )
    encoded_df = vocabulary.one_hot(
        offers, vocabulary.fit_vocabularies(offers, OFFER_CATEGORICAL_COLUMNS)
    )
    vectors = explode_records(
        {"column_name": text_sql(name), "vector": f"{name}_vector"}
        for name in OFFER_CATEGORICAL_COLUMNS
    )
    return (
        encoded_df.select(OFFER_ID, vectors)
        .filter("vector IS NOT NULL")
        .withColumn("parts", unwrap_udt("vector"))
        .select(
            OFFER_ID,
            "column_name",
            coalesce("parts.size", size("parts.values")).alias("vector_size"),
            get("parts.indices", 0).alias("hot_slot"),
        )
    )


ONE_HOT_ENCODING_SQL = f"""
    WITH {sql.OFFERS_CTE}, {sql.vocabulary_cte("offers", OFFER_CATEGORICAL_COLUMNS)}
    SELECT offer_id, column_name, (size - 1)::INT AS vector_size, nullif(rank, size - 1)::INT AS hot_slot
    FROM {sql.unpivot_categorical("offers", OFFER_CATEGORICAL_COLUMNS, keep="offer_id,")} JOIN vocabulary USING (column_name, value)
"""


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a label index to offers with a known outcome, starting at 0 for the most frequent outcome."""
    return encoding.add_label_index(
        materialize_parquet(
            drop_incomplete_rows(read_offers(spark, data_dir, ACCEPTED), [ACCEPTED])
        ),
        ACCEPTED,
    )


LABEL_INDEX_SQL = f"""
    WITH {sql.OFFERS_CTE}, {sql.vocabulary_cte("offers", [ACCEPTED])}
    SELECT offer_id, accepted, {sql.rank(ACCEPTED)}::DOUBLE AS label FROM offers WHERE accepted IS NOT NULL
"""


def feature_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each slot of the subscriber feature vector with its column, category and nonzero row count."""
    subscribers = materialize_parquet(read_usable_subscribers(spark, data_dir))
    return encoding.slot_usage(
        subscribers, Encoding.fit(subscribers, subscriber_roles())
    )


FEATURE_SLOTS_SQL = f"""
    WITH {sql.USABLE_CTE}, {sql.vocabulary_cte("usable", sql.CATEGORICAL_COLUMNS)},
    slots AS (
        SELECT column_name, value AS category, n_rows AS n_nonzero, rank FROM vocabulary WHERE rank < size - 1
        UNION ALL {sql.union_template("SELECT '@', NULL, count(*) FILTER (WHERE @ <> 0), 0 FROM usable", sql.NUMERIC_COLUMNS)})
    SELECT (row_number() OVER (ORDER BY list_position({sql.CATEGORICAL_COLUMNS + sql.NUMERIC_COLUMNS}, column_name), rank) - 1)::INT AS slot,
           column_name, category, n_nonzero
    FROM slots
"""


def mixed_type_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the offers' model frame from decimals, floats, booleans and an integer code treated as categorical."""
    offers = read_offers(
        spark, data_dir, *MIXED_CATEGORICAL_COLUMNS, *MIXED_NUMERIC_COLUMNS, ACCEPTED
    )
    roles = assign_roles(
        offers.schema, OFFER_ID, ACCEPTED, overrides={"offer_code": CATEGORICAL}
    )
    complete_offers = materialize_parquet(drop_incomplete_rows(offers, roles.required))
    return Encoding.fit(complete_offers, roles).model_frame(
        complete_offers, as_array=True
    )


MIXED_TYPE_FEATURES_SQL = f"""
    WITH {sql.OFFERS_CTE}, usable AS (FROM offers WHERE {sql.all_present([*MIXED_CATEGORICAL_COLUMNS, *MIXED_NUMERIC_COLUMNS, ACCEPTED])}),
    {sql.vocabulary_cte("usable", [*MIXED_CATEGORICAL_COLUMNS, ACCEPTED])}
    SELECT offer_id, {sql.rank(ACCEPTED)}::DOUBLE AS label, {sql.features(MIXED_CATEGORICAL_COLUMNS, MIXED_NUMERIC_COLUMNS)} AS features
    FROM usable
"""


def encode_new_rows(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Save and reload the subscriber encoding, then apply it to each feed record without refitting."""
    encoding_dir = f"{work_dir or new_work_folder(spark, 'release')}/encoding"
    Encoding.fit(read_usable_subscribers(spark, data_dir), subscriber_roles()).save(
        spark, encoding_dir
    )
    loaded_encoding = Encoding.load(spark, encoding_dir)
    return loaded_encoding.encode(
        read_feed_records(spark, data_dir, *loaded_encoding.roles.predictors),
        [RECORD_ID],
        as_array=True,
    )


ENCODE_NEW_ROWS_SQL = f"""
    WITH {_SUBSCRIBER_VOCABULARY_CTES}, {sql.RECORDS_CTE}
    SELECT record_id, status, CASE WHEN status = 'ok' THEN {sql.features(sql.CATEGORICAL_COLUMNS, sql.NUMERIC_COLUMNS)} END AS features
    FROM (SELECT *, CASE WHEN NOT {sql.all_present(sql.CATEGORICAL_COLUMNS + sql.NUMERIC_COLUMNS)} THEN 'missing'
                         WHEN ({" + ".join(map(sql.rank, sql.CATEGORICAL_COLUMNS))}) IS NULL THEN 'unseen' ELSE 'ok' END AS status
          FROM records)
"""


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    settings: SplitSettings = SplitSettings(),
    work_dir: str | None = None,
) -> DataFrame:
    """Assign each usable subscriber to the training or test set and write a summary of the split sizes."""
    split = split_rows(
        materialize_parquet(read_usable_subscribers(spark, data_dir)), settings, LINE_ID
    )
    publish(
        split.summary(CHURN),
        f"{work_dir or new_work_folder(spark, 'reports')}/split_summary",
    )
    return split.rows


def split_summary(
    spark: SparkSession, data_dir: str, settings: SplitSettings = SplitSettings()
) -> DataFrame:
    """Count the rows in each split of :func:`train_test_split`, per label and overall."""
    split_df = split_rows(
        read_usable_subscribers(spark, data_dir), settings, LINE_ID
    ).rows.select("split", CHURN)
    return Split(
        encoding.add_label_index(materialize_parquet(split_df), CHURN)
    ).summary("label")


def stable_id_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the feed by phone number, so each number's records stay in the same split as the feed grows."""
    return split_rows(
        read_feed_records(spark, data_dir, LINE_ID), SplitSettings(method="id"), LINE_ID
    ).rows


STABLE_ID_SPLIT_SQL = """
    SELECT DISTINCT record_id, phone_number,
           CASE WHEN md5('1234:' || coalesce(phone_number, ''))[1:8] < 'cccccccc' THEN 'train' ELSE 'test' END AS split
    FROM subscriber_feed
"""


def missing_value_imputation(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Save the subscriber medians and modes, then reload them to impute missing subscriber and feed values."""
    path = f"{work_dir or new_work_folder(spark, 'imputation')}/fill_values.json"
    subscribers = materialize_parquet(read_cleaned_subscribers(spark, data_dir))
    FillValues.fit(subscribers, subscriber_roles()).save(spark, path)

    records = read_feed_records(spark, data_dir, *SUBSCRIBER_COLUMNS).selectExpr(
        "'subscriber_feed' AS table_name", "*"
    )
    combined_df = records.unionByName(
        subscribers.selectExpr("'subscribers' AS table_name", "*"),
        allowMissingColumns=True,
    )
    return FillValues.load(spark, path).apply(combined_df, record_in="missing_columns")


def _impute_sql(name: str) -> str:
    if name in sql.NUMERIC_COLUMNS:
        fill_value_sql = f"SELECT list({name} ORDER BY {name})[(count(*) + 1) // 2] FROM cleaned WHERE NOT {sql.missing(name)}"
    else:
        fill_value_sql = f"SELECT {name} FROM cleaned WHERE {name} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1"
    return f"CASE WHEN {sql.missing(name)} THEN ({fill_value_sql}) ELSE {name} END AS {name}"


_PREDICTORS = [name for name in sql.REQUIRED_COLUMNS if name != CHURN]

MISSING_VALUE_IMPUTATION_SQL = f"""
    WITH {sql.CLEANED_CTE}, {sql.RECORDS_CTE}
    SELECT * REPLACE ({", ".join(map(_impute_sql, _PREDICTORS))})
    FROM (SELECT *, concat_ws(',', {", ".join(f"if({sql.missing(name)}, '{name}', NULL)" for name in _PREDICTORS)})
                    AS missing_columns
          FROM (SELECT 'subscribers' AS table_name, NULL::BIGINT AS record_id, * FROM cleaned
                UNION ALL SELECT 'subscriber_feed', * EXCLUDE (observed_at, sent_at) FROM records))
"""
