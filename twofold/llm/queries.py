"""Predefined corpus jobs. Each takes a SparkSession and a data directory, and returns a DataFrame.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), their ``labels`` (doc_id,
quality), web ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding). Where a result
can be expressed in SQL, a DuckDB reference query follows the job, and the tests compare the two.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    crc32,
    floor,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from twofold.llm.bpe import PACKED_ID, BytePairTokenizer
from twofold.llm.frames import with_derived_columns
from twofold.llm.language_id import TrigramModel, identify_languages
from twofold.llm.line_dedup import dedup_lines
from twofold.llm.mixing import mix_sources
from twofold.llm.quality_classifier import RuleEnsemble
from twofold.llm.quality_rules import apply_quality_rules, build_language_profiles
from twofold.llm.sharding import shard_documents
from twofold.llm.simhash import find_near_duplicate_groups
from twofold.llm.vector_search import ApproximationFile
from twofold.operators.ordering import SortedGroups
from twofold.plans.tables import read_table

N_SHARDS = 24
N_NEIGHBOURS = 5
QUERY_SPACING = 50
VECTOR_SCALE = 256
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    return dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def is_held_out() -> Column:
    """Return whether a document is in the one-third holdout set used to evaluate the quality model."""
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))


def fit_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> RuleEnsemble:
    """Fit a rule ensemble on the documents' labels, excluding the holdout set."""
    return RuleEnsemble.fit(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with rules learned from two thirds of the labels."""
    docs = read_table(spark, data_dir, "documents")
    scored = fit_quality_model(spark, docs, data_dir).score(docs)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by SimHash of three-word shingles, linking fingerprints within Hamming distance 3."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each document as kept or rejected based on length, repetition and distance from its language profile."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return apply_quality_rules(docs, build_language_profiles(docs)).drop("text", "lang")


BASE_QUALITY_COUNTS_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS text FROM documents
), split AS MATERIALIZED (
    SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(text, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM texts
), placed AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT row_no, place,
           list(word) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM placed
), repeated AS (
    SELECT row_no, place FROM windows WHERE len(five) = 5 QUALIFY count(*) OVER (PARTITION BY row_no, five) > 1
), covered AS (
    SELECT row_no, count(DISTINCT place + step) AS n FROM repeated, range(5) AS steps(step) GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN covered USING (row_no)
"""


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards of similar byte size, co-locating identical texts."""
    docs = read_table(spark, data_dir, "documents")
    docs = docs.select(
        "doc_id", "text", crc32(coalesce("text", lit(""))).alias("text_crc32")
    )
    return shard_documents(docs, N_SHARDS, keep_text=False).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "n_tokens",
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each web page's language from its text, markup and URL, using a trigram model fit on the documents."""
    model = TrigramModel.fit(read_table(spark, data_dir, "documents"))
    return identify_languages(read_table(spark, data_dir, "pages"), model)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by inner product for every fiftieth embedding, quantized to steps of 1/256."""

    def quantize(component: Column) -> Column:
        scaled = component.cast("double") * VECTOR_SCALE
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", transform("embedding", quantize).alias("embedding")
    )
    return ApproximationFile.build(vectors).search(
        vectors.filter(col("vec_id") % QUERY_SPACING == 0), N_NEIGHBOURS
    )


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS steps
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT asked.vec_id AS query_id, vectors.vec_id, list_dot_product(asked.steps, vectors.steps)::BIGINT AS score
    FROM (SELECT DISTINCT * FROM vectors WHERE vec_id % 50 = 0) AS asked JOIN vectors ON asked.vec_id <> vectors.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""


def build_ramp_schedules(docs: DataFrame) -> DataFrame:
    """Build linear mixing schedules that start at equal weights and average to 1, 2, 3, 1, ... overall.

    Weights are assigned in order of source name, sorted by code point with nulls last.
    """
    sources = docs.select("source").distinct().withColumn("corpus", lit(0))
    ranked = SortedGroups(
        sources, ["corpus"], [col("source").asc_nulls_last()]
    ).with_positions()
    mean_weight = (col("position") - 1) % 3 + 1.0
    start_weight = lit(2.0)
    return ranked.select(
        "source", array(start_weight, 2 * mean_weight - start_weight).alias("schedule")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources by their schedules and return each document's contributed word count and positions."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    mixed = mix_sources(
        docs, build_ramp_schedules(docs), keep_text=False, keep_unused=True
    )
    per_document = mixed.groupBy(
        "doc_id", "size", "source_size", "target", "source", "turn"
    ).agg(sort_array(collect_list("position")).alias("positions"))
    n_sampled_words = (col("size") * size("positions")).alias("taken")
    return per_document.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        n_sampled_words,
        "source",
        "positions",
    )


def with_tokens(
    spark: SparkSession, docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Add each text's packed ``token_ids``, token count, and SHA-256 digests of the ids and the decoded text.

    The vocabulary is read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer = BytePairTokenizer.load(
        spark, Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )

    def build_token_columns(round_trip: Column) -> dict[str, Column]:
        return {
            "token_ids": round_trip["ids"],
            "n_tokens": (length(round_trip["ids"]) / PACKED_ID.itemsize).cast("bigint"),
            "ids_sha256": sha2(round_trip["ids"], 256),
            "decoded_sha256": sha2(round_trip["decoded"], 256),
        }

    return with_derived_columns(docs, tokenizer.round_trip("text"), build_token_columns)


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return its token count and the digests of both results."""
    encoded = with_tokens(
        spark, read_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


TEXT_DIGESTS_SQL = (
    "SELECT doc_id, sha256(coalesce(text, '')) AS decoded_sha256 FROM documents"
)
