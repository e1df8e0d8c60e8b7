"""Test that line deduplication exactly matches a brute-force comparison of each line with all earlier lines."""

import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    generate_text,
    words,
)
from tests.support import assert_same_rows
from twofold.llm import batches, queries
from twofold.llm.line_dedup import dedup_lines
from twofold.llm.set_join import JaccardThreshold
from twofold.plans.tables import read_table


def brute_force_dedup_lines(rows, threshold="0.8"):
    """Map each document id to its deduplicated text, removed line numbers and all matching document ids."""
    seen_lines, results = [], {}
    numerator, denominator = Fraction(threshold).as_integer_ratio()
    for doc_id, text in sorted(rows):
        retained_lines = []
        removed_lines = []
        matched_ids = set()
        for line_no, line in enumerate((text or "").split("\n")):
            tokens = set(words(line.lower()))
            matches = {
                seen_id
                for seen_id, seen_tokens in seen_lines
                if len(tokens & seen_tokens) * denominator
                >= len(tokens | seen_tokens) * numerator
            }
            removed_lines.append(line_no) if matches else retained_lines.append(line)
            matched_ids |= matches
            seen_lines += [(doc_id, tokens)] if tokens else []
        results[doc_id] = (
            ("\n".join(retained_lines) if removed_lines else text),
            removed_lines,
            matched_ids,
        )
    return results


def assert_matches_brute_force(result, rows, threshold="0.8"):
    expected = brute_force_dedup_lines(rows, threshold)
    actual = result.collect()
    assert len(actual) == len(rows)
    for row in actual:
        text, removed_lines, matched_ids = expected[row.doc_id]
        assert (row.removed_lines, row.text) == (removed_lines, text)
        assert set(row.matched_ids) <= matched_ids and bool(row.matched_ids) == bool(
            matched_ids
        )


@pytest.mark.parametrize(
    ("threshold", "block_size"), [("0.8", 20_000), ("0.8", 8), ("0.5", 40)]
)
def test_matches_brute_force_across_thresholds_and_block_sizes(
    spark, as_on_a_cluster, threshold, block_size
):
    rng = random.Random(1)
    originals = [
        generate_text(rng, rng.choice([3, 5, 10, 20, 40, 400]), 300) for _ in range(40)
    ]
    originals += [generate_text(rng, 30)] * 20
    lines = [
        apply_random_edits(rng, rng.choice(originals), rng.randrange(5))
        for _ in range(800)
    ]
    rows = [(doc_id, "\n".join(lines[doc_id::200])) for doc_id in range(200)]
    result = dedup_lines(
        create_documents_df(spark, rows),
        float(threshold),
        counter_bits=12,
        block_size=block_size,
    )
    assert_matches_brute_force(result, rows, threshold)


def test_matches_brute_force_on_typical_documents(spark, small_tables):
    rows = (
        read_table(spark, small_tables, "documents").select("doc_id", "text").collect()
    )
    assert_matches_brute_force(
        queries.deduplicated_lines(spark, small_tables), list(map(tuple, rows))
    )


def test_handles_edge_case_texts_and_threshold_boundary(spark):
    boundary_texts = [
        "a b c d",
        "A b c d e",
        "p q r",
        "p q r s",
        "b c d e",
        "\nsame\n\nSAME\n",
    ]
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                EDGE_CASE_TEXTS[-1] + " more",
                *boundary_texts,
            ]
        )
    )
    assert_matches_brute_force(
        dedup_lines(create_documents_df(spark, rows), counter_bits=12), rows
    )


def test_handles_null_ids_duplicate_rows_and_column_collisions(spark):
    rows = [
        (None, "a b\nc", 1, 2),
        (5, "a b\nd", 3, 4),
        (5, "a b\nd", 3, 4),
        (7, "d\ne", 5, 6),
        (7, "f\nf", 7, 8),
    ]
    docs = create_documents_df(
        spark, rows, "doc_id bigint, text string, _removal int, Removed_Lines int"
    )
    assert_same_rows(
        dedup_lines(docs, counter_bits=12),
        [
            (None, "c", 1, [0], [5]),
            *[(5, "a b\nd", 3, [], [])] * 2,
            (7, "e", 5, [0], [5]),
            (7, "f", 7, [1], [7]),
        ],
    )


def test_handles_empty_input_with_custom_column_names(spark):
    docs = create_documents_df(spark, [], "`the.id` string, body string")
    result = dedup_lines(docs, id_column="the.id", text_column="body", counter_bits=12)
    assert (
        result.columns == ["the.id", "body", "removed_lines", "matched_ids"]
        and result.isEmpty()
    )


@given(
    st.sets(st.integers(0, 14), min_size=1),
    st.sets(st.integers(0, 14), min_size=1),
    st.integers(1, 10),
)
def test_candidate_filters_have_no_false_negatives(left, right, threshold_tenths):
    jaccard = JaccardThreshold.at_least(threshold_tenths / 10)
    if jaccard.holds(left, right):
        position = sorted(left).index(min(left & right))
        assert position < jaccard.prefix_length(len(left))
        assert (
            jaccard.least_partner(len(left))
            <= len(right)
            <= jaccard.greatest_partner(len(left), position)
        )
        assert len(left ^ right) <= jaccard.greatest_difference(len(left) + len(right))


def test_rebatching_never_splits_a_group(monkeypatch):
    monkeypatch.setattr(batches, "CHUNK_ROWS", 10)
    keys = np.repeat(np.arange(30), np.random.default_rng(1).integers(1, 20, 30))
    chunks = [
        chunk["key"].to_pylist()
        for chunk in batches.rebatch_by_group(
            pa.table({"key": keys}).to_batches(7), "key"
        )
    ]
    assert (
        sum(chunks, []) == keys.tolist()
        and sum(len(set(chunk)) for chunk in chunks) == 30
        and len(chunks) > 10
    )
