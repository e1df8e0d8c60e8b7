"""Test that each corpus pipeline stage correctly transforms the previous stage's output."""

import hashlib
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, words
from tests.llm.test_line_dedup import brute_force_dedup_lines as lines_by_brute_force
from tests.llm.test_simhash import brute_force_duplicate_groups as groups_by_brute_force
from tests.support import assert_same_rows
from twofold.plans.tables import read_table
from twofold.runtime import materialize_parquet

FULL_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def collect_stage_outputs(spark, docs, sf_dir: str) -> list[list]:
    """Return the input rows followed by the output rows of each stage."""
    results = [docs.collect()]
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize_parquet(stage(spark, docs, sf_dir))
        results.append(docs.collect())
    return results


@pytest.fixture(scope="module")
def results(spark, small_tables):
    return collect_stage_outputs(
        spark, read_table(spark, small_tables, "documents"), small_tables
    )


def test_quality_filter_drops_low_quality_and_preserves_clean_documents(
    spark, small_tables, results
):
    quality = dict(
        read_table(spark, small_tables, "labels").select("doc_id", "quality").collect()
    )
    retained_counts = Counter(quality.get(row.doc_id) for row in results[1])
    assert set(results[1]) < set(results[0])
    assert (
        retained_counts[1] >= 0.97 * Counter(quality.values())[1]
        and retained_counts[0] <= 2
    )


def test_line_dedup_removes_duplicate_lines(results):
    cleaned = lines_by_brute_force([row[:2] for row in results[1]])
    expected = [(doc_id, text, len(text)) for doc_id, (text, _, _) in cleaned.items()]
    assert_same_rows(
        [(row.doc_id, row.text, row.n_chars) for row in results[2]], expected
    )


def test_near_dedup_keeps_one_document_per_group(results):
    canonical_ids = {
        canonical_id
        for _, _, canonical_id, _ in groups_by_brute_force(
            [row[:2] for row in results[2]]
        )
    }
    assert_same_rows(
        results[3], [row for row in results[2] if row.doc_id in canonical_ids]
    )
    assert len(results[3]) < len(results[2])


def test_mixing_downsamples_and_upsamples_whole_documents(results):
    sample_counts = Counter(results[4])
    assert set(sample_counts) < set(results[3]) and 1 < max(sample_counts.values()) <= 3


def test_encodes_every_sampled_row_and_matches_end_to_end_run(
    spark, small_tables, results
):
    expected = [
        (row.doc_id, hashlib.sha256(row.text.encode()).hexdigest())
        for row in results[4]
    ]
    assert_same_rows([(row.doc_id, row.decoded_sha256) for row in results[5]], expected)
    assert_same_rows(corpus_pipeline.run(spark, small_tables), results[5])


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS * 2], ids=["empty", "odd"])
def test_handles_unlabelled_edge_case_rows_and_column_collisions(
    spark, tmp_path, texts
):
    create_documents_df(spark, [], "doc_id bigint, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    rows = [
        (i % 11 or None, text, None, None, None, "a", "b", "c")
        for i, text in enumerate(texts)
    ]
    docs = create_documents_df(
        spark, rows, f"{FULL_SCHEMA}, score string, size string, rest string"
    )
    *_, mixed, encoded = collect_stage_outputs(spark, docs, str(tmp_path))
    assert {row[-3:] for row in mixed} <= {("a", "b", "c")}
    assert len(encoded) == len({text for text in texts if words(text)})
