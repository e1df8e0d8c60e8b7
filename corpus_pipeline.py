"""Convert raw documents to training tokens: quality filtering, line and document deduplication, mixing and encoding.

Each stage takes a SparkSession, the previous stage's output and the input table directory.
Every stage except the last preserves its input columns. Stages handle nulls, empty texts
and duplicate rows the same way as the underlying operators.

When run as a script, takes the input table directory and a new output directory for the tokens.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from twofold.functions.columns import columns
from twofold.llm.frames import working_tables
from twofold.llm.line_dedup import dedup_lines
from twofold.llm.mixing import mix_sources
from twofold.llm.queries import fit_quality_model, build_ramp_schedules, with_tokens
from twofold.llm.simhash import drop_near_duplicates
from twofold.plans.tables import read_table
from twofold.session import build_session

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a rule ensemble trained on the labels."""
    scored = fit_quality_model(spark, docs, sf_dir).score(_nest_other_columns(docs))
    return _unnest_other_columns(scored.filter(col("predicted") == 1), docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines. Documents left empty are still passed to the next stage."""
    cleaned = dedup_lines(_nest_other_columns(docs))
    is_unchanged = size("removed_lines") == 0
    if "n_chars" in docs.columns:
        n_chars = when(is_unchanged, col("rest.n_chars")).otherwise(length("text"))
        cleaned = cleaned.withColumn("rest", col("rest").withField("n_chars", n_chars))
    return _unnest_other_columns(cleaned, docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each connected component of SimHash fingerprints within Hamming distance 3."""
    return drop_near_duplicates(docs)


def mix_by_schedule(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight and sort the documents into training order."""
    return _unnest_other_columns(
        mix_sources(_nest_other_columns(docs, "source"), build_ramp_schedules(docs)),
        docs,
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its packed token ids and SHA-256 digests of the ids and the decoded text."""
    # Limit the Arrow batch size: each task's encoder and decoder share executor memory with the JVM heap.
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, "4m")
    encoded = with_tokens(spark, docs)
    return encoded.select(
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "lang",
        "source",
        "token_ids",
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_by_schedule),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *earlier_stages, last_stage = (stage for _, stage in STAGES)
    with working_tables(spark) as materialize_output:
        for stage in earlier_stages:
            with working_tables(spark) as materialize_stage:
                docs = materialize_stage(stage(spark, docs, sf_dir))
        return materialize_output(last_stage(spark, docs, sf_dir))


def _nest_other_columns(docs: DataFrame, *required_columns: str) -> DataFrame:
    """Nest all columns except ``text`` in a ``rest`` struct so operator outputs cannot overwrite them."""
    return docs.select(
        "doc_id",
        "text",
        *required_columns,
        struct(*columns(docs.drop("text").columns)).alias("rest"),
    )


def _unnest_other_columns(result: DataFrame, docs: DataFrame) -> DataFrame:
    return result.select("text", "rest.*").select(columns(docs.columns))


if __name__ == "__main__":
    tables, output = sys.argv[1:]
    run(build_session("corpus pipeline"), tables).write.parquet(output)
