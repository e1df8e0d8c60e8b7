"""Lookup joins for skewed data, where a single join key may account for a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    expr,
    lit,
    log2,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from twofold.functions.columns import column, quoted
from twofold.runtime import materialize_checkpoint, fits_broadcast

MIN_ROWS_PER_SALT = 500
LOOKUP_SALTS = 64


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    count_col: str,
    how: str = "inner",
    rows_per_salt: int | None = None,
    scatter: Column | None = None,
) -> DataFrame:
    """Perform a salted inner or left join to a lookup with one row per key and the key's row count in ``count_col``.

    Each key gets one salt per ``rows_per_salt`` rows, and its lookup row is replicated once per salt,
    so only hot keys incur overhead. ``rows_per_salt`` defaults to half the average rows per task, so
    there are at most two hot keys per shuffle partition. Their hashes are inlined in the query plan.

    Null keys never match but are also salted. Salts are derived from the numeric ``scatter`` expression,
    which defaults to the partition ID. ``lookup_df`` is read several times, so it should be materialized.
    """
    if rows_per_salt is None:
        n_partitions = int(
            lookup_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        total_rows = lookup_df.agg(F.sum(column(count_col))).first()[0] or 0
        rows_per_salt = max(total_rows // (2 * n_partitions), MIN_ROWS_PER_SALT)
    n_salts = _salts_per_key(lookup_df, key, column(count_col) / rows_per_salt)
    salt_source = col("_origin")
    salt = when(column(key).isNull(), salt_source).otherwise(pmod(salt_source, n_salts))
    salted_df = df.withColumn(
        "_origin", spark_partition_id() if scatter is None else scatter
    )
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return (
        salted_df.withColumn("_salt", salt)
        .join(replicated_df, [key, "_salt"], how)
        .drop("_origin", "_salt")
    )


def _salts_per_key(lookup_df: DataFrame, key: str, required_salts: Column) -> Column:
    """Build an expression for each key's salt count, rounded up to a power of two to limit the number of IN checks."""
    hash_sql = f"xxhash64(CAST({quoted(key)} AS {lookup_df.schema[key].dataType.simpleString()}))"
    hot_keys = (
        lookup_df.filter(required_salts > 1)
        .select(ceil(log2(required_salts)), expr(hash_sql))
        .collect()
    )
    when_clauses = [
        f"WHEN {hash_sql} IN ({', '.join(f'{key_hash}L' for _, key_hash in group)}) THEN {2**exponent}"
        for exponent, group in groupby(sorted(hot_keys), key=itemgetter(0))
    ]
    return expr(f"CASE {' '.join(when_clauses)} ELSE 1 END") if when_clauses else lit(1)


@dataclass(frozen=True)
class SkewSafeLookup:
    """A materialized lookup table for joins whose hot keys are not known in advance, as in streaming.

    The table is broadcast if its measured size allows. Otherwise it is replicated ``n_salts`` times,
    and the input rows for every key, including null, are salted across the replicas.
    """

    table: DataFrame
    n_salts: int

    @classmethod
    def of(cls, table: DataFrame, n_salts: int = LOOKUP_SALTS) -> SkewSafeLookup:
        """Materialize the table and choose broadcasting or salting based on its size."""
        table = materialize_checkpoint(table)
        return (
            cls(broadcast(table), 1) if fits_broadcast(table) else cls(table, n_salts)
        )

    def joined_to(
        self, df: DataFrame, keys: Sequence[str], scatter: Column, how: str = "left"
    ) -> DataFrame:
        """Inner or left join ``df`` to the lookup. The salt comes from ``scatter``, a hash that varies by row."""
        if self.n_salts == 1:
            return df.join(self.table, list(keys), how)
        salted_df = df.withColumn("_salt", pmod(scatter, lit(self.n_salts)).cast("int"))
        replicated_df = self.table.withColumn(
            "_salt", explode(sequence(lit(0), lit(self.n_salts - 1)))
        )
        return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")
