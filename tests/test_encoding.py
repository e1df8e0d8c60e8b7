"""Tests for vocabularies, one-hot encoding and feature assembly."""

import pytest
from pyspark.errors import PySparkException
from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import SparseVector
from pyspark.sql.functions import col, count, spark_partition_id

from tests.support import NAN, assert_same_rows, get_physical_plan
from twofold import ColumnRoles, Encoding, NotBinaryError
from twofold.operators import encoding as encoding_module
from twofold.operators.cleaning import filter_usable_rows
from twofold.operators.vocabulary import fit_vocabularies, one_hot
from twofold.plans.tables import subscriber_roles


def with_features_as_array(df):
    return df.withColumn("features", vector_to_array(col("features")))


@pytest.fixture(params=["dense", "sparse"])
def either_storage(request, monkeypatch):
    if request.param == "sparse":
        monkeypatch.setattr(encoding_module, "MAX_DENSE_INDICATORS", 0)


def test_model_frame_matches_mllib_pipeline(subscribers, either_storage):
    roles = subscriber_roles()
    # Spark's OneHotEncoder does not accept the empty string as a category.
    df = subscribers.filter("payment_method != ''")
    index_cols, vector_cols = (
        [name + suffix for name in roles.categorical]
        for suffix in ("_index", "_vector")
    )
    stages = [
        StringIndexer(
            inputCols=[*roles.categorical, roles.target],
            outputCols=[*index_cols, "label"],
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=vector_cols),
        VectorAssembler(
            inputCols=[*vector_cols, *roles.continuous], outputCol="features"
        ),
    ]
    expected_df = (
        Pipeline(stages=stages)
        .fit(df)
        .transform(df)
        .select(roles.id, "label", "features")
    )
    actual_df = Encoding.fit(df, roles).model_frame(df)
    assert_same_rows(
        with_features_as_array(actual_df), with_features_as_array(expected_df)
    )
    assert "Exchange" not in get_physical_plan(actual_df)

    def get_binary_feature_indices(encoded_df):
        return [
            attr["idx"]
            for attr in encoded_df.schema["features"].metadata["ml_attr"]["attrs"][
                "binary"
            ]
        ]

    assert get_binary_feature_indices(actual_df) == get_binary_feature_indices(
        expected_df
    )


def test_vocabulary_breaks_ties_by_code_point_and_sorts_integers_as_strings(spark):
    df = spark.createDataFrame(
        [("\U0001f600", 9), ("～", 100), ("", None), ("z", None), ("z", None)],
        "t string, i int",
    )
    vocabularies = fit_vocabularies(df, ["t", "i"])
    assert list(vocabularies["t"].common) == ["z", "", "～", "\U0001f600"]
    assert list(vocabularies["i"].common) == ["100", "9"]


def test_categories_are_not_interpreted_as_sql(spark):
    values = ["it's", "back\\slash", "${env:HOME}", "');--", "a\nb", "\x00", "NULL"]
    df = spark.createDataFrame([(value,) for value in values], "t string")
    indexed_df = fit_vocabularies(df, ["t"])["t"].with_index(df, "t", "index")
    assert_same_rows(
        indexed_df,
        [(value, float(index)) for index, value in enumerate(sorted(values))],
    )


def test_invalid_rows_raise_unless_skipped(accounts, account_roles):
    encoding = Encoding.fit(filter_usable_rows(accounts, account_roles), account_roles)
    with pytest.raises(
        PySparkException, match="missing or unseen in the row with the id a5"
    ):
        encoding.model_frame(accounts.filter("id = 'a5'")).collect()
    assert encoding.model_frame(accounts, on_invalid="skip").count() == 6


def test_encode_flags_unseen_and_missing_values_without_dropping_rows(
    spark, accounts, account_roles, either_storage
):
    encoding = Encoding.fit(filter_usable_rows(accounts, account_roles), account_roles)
    rows = [
        (1, "basic", 1.0, 2),
        (2, "plus", 1.0, 2),
        (3, "new", 1.0, 2),
        (4, "new", NAN, 2),
        (5, None, 1.0, None),
    ]
    new_df = spark.createDataFrame(rows, "n int, plan string, mins double, calls int")
    assert_same_rows(
        encoding.encode(new_df, ["n"], as_array=True),
        [
            (1, "ok", [1, 1, 2]),
            (2, "ok", [0, 1, 2]),
            (3, "unseen", None),
            (4, "missing", None),
            (5, "missing", None),
        ],
    )


@pytest.mark.parametrize("n_classes", [0, 1, 3])
def test_fit_binary_requires_exactly_two_classes(spark, n_classes):
    df = spark.range(n_classes).selectExpr("id", "id AS x", "id AS y")
    with pytest.raises(NotBinaryError, match=f"has {n_classes}"):
        Encoding.fit_binary(df, ColumnRoles("id", "y", continuous=["x"]))


def test_fit_binary_error_names_high_cardinality_column(spark):
    df = spark.range(9).selectExpr("id", "string(id) AS note", "id % 2 AS y")
    with pytest.raises(ValueError, match="note: over 8 categories"):
        Encoding.fit_binary(df, ColumnRoles("id", "y", ["note"]), max_categories=8)


def test_handles_dotted_and_reserved_column_names_and_boolean_target(
    spark, either_storage
):
    rows = [
        (1, "u", "same", 2.5, True),
        (2, "u", "same", 3.5, True),
        (3, "v", "same", 0.0, False),
    ]
    df = spark.createDataFrame(
        rows,
        "`the.id` int, `a.b` string, status string, features double, label boolean",
    )
    encoding = Encoding.fit_binary(
        df, ColumnRoles("the.id", "label", ["a.b", "status"], ["features"])
    )
    assert encoding.binary_classes() == ("true", "false")
    assert_same_rows(
        with_features_as_array(encoding.model_frame(df)),
        [(1, 0.0, [1, 2.5]), (2, 0.0, [1, 3.5]), (3, 1.0, [0, 0])],
    )


def test_large_vocabulary_encoding_matches_default_after_save_and_load(
    spark, subscribers, as_on_a_cluster, tmp_path
):
    roles = ColumnRoles(
        "phone_number",
        "churn",
        ["market", "roaming_plan", "payment_method"],
        ["day_minutes"],
    )
    default_encoding = Encoding.fit(subscribers, roles)
    Encoding.fit(subscribers, roles, max_common=2).save(spark, str(tmp_path))
    loaded_encoding = Encoding.load(spark, str(tmp_path))
    assert (
        loaded_encoding.roles == roles
        and loaded_encoding.vocabularies["market"].rare is not None
    )
    assert_same_rows(loaded_encoding.slots(spark), default_encoding.slots(spark))
    assert_same_rows(
        loaded_encoding.model_frame(subscribers, as_array=True),
        default_encoding.model_frame(subscribers, as_array=True),
    )


def test_hot_key_does_not_skew_vocabulary_join(spark, as_on_a_cluster):
    df = spark.range(6000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 'big' WHEN 1 THEN string(id) END AS dealer"
    )
    encoded_df = one_hot(df, fit_vocabularies(df, ["dealer"]))
    rows = encoded_df.withColumn("task", spark_partition_id()).collect()
    assert "Broadcast" not in get_physical_plan(encoded_df)
    assert (
        max(sum(row.task == partition_id for row in rows) for partition_id in range(8))
        < 1200
    )

    encoded_by_dealer = {
        row.dealer: (row.dealer_index, row.dealer_vector) for row in rows
    }
    assert encoded_by_dealer[None] == (None, None)
    assert encoded_by_dealer["big"] == (0, SparseVector(2000, {0: 1}))
    assert encoded_by_dealer["997"] == (2000, SparseVector(2000, {}))


def test_duplicate_rows_do_not_skew_vocabulary_join(spark, as_on_a_cluster):
    df = spark.range(6400, numPartitions=64).selectExpr(
        "if(id % 2 = 0, 'big', string(id)) AS dealer"
    )
    indexed_df = fit_vocabularies(df, ["dealer"])["dealer"].with_index(
        df, "dealer", "index"
    )
    partition_counts = (
        indexed_df.groupBy(spark_partition_id()).agg(count("index")).collect()
    )
    assert (
        sum(row[1] for row in partition_counts) == 6400
        and max(row[1] for row in partition_counts) < 1600
    )
