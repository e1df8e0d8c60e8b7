"""Synthetic data large enough to trigger level-wise tree training."""

from pyspark.sql.functions import expr

from twofold import ColumnRoles, prepare

ROLES = ColumnRoles("id", "y", ["plan"], ["a", "b", "rare", "constant", "noise"])


def create_large_df(spark):
    return (
        spark.range(0, 70_000, 1, 3)
        .selectExpr(
            "id",
            "string(int(4 * rand(1) * rand(20))) AS plan",
            "randn(30) AS a",
            "randn(40) AS b",
            "if(rand(50) < 0.05, 1 + id % 301, 0) AS rare",
            "7 AS constant",
            "rand(60) AS noise",
        )
        .withColumn("y", expr("a + if(plan = '1', -b, b) + 2 * sign(rare) > randn(70)"))
    )


def create_large_training_data(spark):
    return prepare(create_large_df(spark), ROLES)


def refuse(*_):
    raise AssertionError("A long table was left to MLlib's row-by-row passes.")
