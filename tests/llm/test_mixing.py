"""Test that source mixing meets each source's target size and follows its schedule over training."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, generate_text, words
from tests.support import assert_same_rows, session_settings
from twofold.llm import queries
from twofold.llm.mixing import mix_sources
from twofold.plans.tables import read_table
from twofold.runtime import create_small_df

DOCUMENT_WITH_SOURCE_SCHEMA = "doc_id bigint, text string, source string"


def create_schedules_df(spark, rows):
    return create_small_df(spark, rows, "source string, schedule array<double>")


def compute_expected_targets(sizes: dict) -> dict:
    """Compute targets for cyclic weights 1, 2, 3, capping each source at three epochs and redistributing the excess."""
    weights = {
        name: i % 3 + 1
        for i, name in enumerate(sorted(sizes, key=lambda name: (name is None, name)))
    }
    capped = {}
    while True:
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[name] for name in sizes if name not in capped
        )
        newly_capped = {
            name: 3 * size
            for name, size in sizes.items()
            if name not in capped and weights[name] * scale > 3 * size
        }
        if not newly_capped:
            return {name: capped.get(name, weights[name] * scale) for name in sizes}
        capped |= newly_capped


def assert_meets_targets(spark, sf_dir: str) -> None:
    rows = (
        read_table(spark, sf_dir, "documents")
        .select("doc_id", "text", "source")
        .collect()
    )
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(words(text))
    targets = compute_expected_targets(sizes)
    mix = queries.source_mix(spark, sf_dir).collect()
    expected = [
        (doc_id, len(words(text)), sizes[source], float(targets[source]))
        for doc_id, text, source in rows
    ]
    assert_same_rows([row[:4] for row in mix], expected)
    for source, target in targets.items():
        source_rows = [row for row in mix if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        sample_counts = {row.taken / row.size for row in source_rows if row.size}
        assert (
            sample_counts <= {0, 1, 2, 3}
            and max(sample_counts, default=0) - min(sample_counts, default=0) <= 1
        )


def test_meets_targets_on_typical_documents(spark, medium_tables):
    assert_meets_targets(spark, medium_tables)


def test_meets_targets_with_skew_capped_sources_and_edge_case_rows(
    spark, as_on_a_cluster, tmp_path
):
    rng = random.Random(7)
    sources = ["hot"] * 30 + ["a", "B", "～", "\U0001f600", "", None]
    rows = [
        (doc_id, generate_text(rng, rng.randrange(200)), rng.choice(sources))
        for doc_id in range(600)
    ]
    rows += (
        [(None, text, "hot") for text in EDGE_CASE_TEXTS]
        + rows[:20]
        + [(1, None, "wordless")]
    )
    create_documents_df(spark, rows, DOCUMENT_WITH_SOURCE_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_meets_targets(spark, str(tmp_path))


def test_positions_follow_inverse_cdf_of_each_schedule(spark):
    schedules = {"falling": [2.0, 0.0], "flat": [1.0], "late": [0.0, 0.0, 1.0, 4.0]}
    docs = create_documents_df(
        spark,
        [(doc_id, "a b c", list(schedules)[doc_id % 3]) for doc_id in range(600)],
        DOCUMENT_WITH_SOURCE_SCHEMA,
    )
    sequence = mix_sources(
        docs, create_schedules_df(spark, schedules.items()), budget_share=2
    ).collect()
    assert [row.position for row in sequence] == sorted(
        row.position for row in sequence
    )
    grid = np.linspace(0, 1, 100_001)
    for source, schedule in schedules.items():
        source_rows = [row for row in sequence if row.source == source]
        assert [(row.epoch, row.turn) for row in source_rows] == [
            divmod(i, 200) for i in range(400)
        ]
        cumulative_weight = np.cumsum(
            np.interp(grid, np.linspace(0, 1, len(schedule)), schedule)
        )
        cdf_values = np.interp(
            [row.position for row in source_rows],
            grid,
            cumulative_weight / cumulative_weight[-1],
        )
        assert cdf_values == pytest.approx((np.arange(400) + 0.5) / 400, abs=1e-4)

    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            mix_sources(
                docs.repartition(5),
                create_schedules_df(spark, schedules.items()),
                budget_share=2,
            ).collect()
            == sequence
        )


@pytest.mark.parametrize("seed", range(2))
def test_skips_oversized_document_at_cutoff_for_one_within_budget(spark, seed):
    docs = create_documents_df(
        spark,
        [
            (doc_id, "word " * size, "only")
            for doc_id, size in enumerate([10, *[330] * 3])
        ],
        DOCUMENT_WITH_SOURCE_SCHEMA,
    )
    mix = mix_sources(
        docs,
        create_schedules_df(spark, [("only", [1.0])]),
        budget_share=0.01,
        seed=seed,
    )
    assert_same_rows(mix.select("size", "position"), [(10, 0.5)])


def test_invalid_schedules_get_zero_weight_and_colliding_columns_are_replaced(spark):
    schedules = [
        ("good", [1.0, None]),
        ("bad", [-1.0, math.nan, math.inf]),
        ("none", None),
        ("empty", []),
        ("gone", [9.0]),
    ]
    rows = [
        (1, "a b", source, "old", "mine")
        for source in ("good", "bad", "none", "empty", "unlisted")
    ]
    mix = mix_sources(
        create_documents_df(
            spark, rows, f"{DOCUMENT_WITH_SOURCE_SCHEMA}, Size string, slice string"
        ),
        create_schedules_df(spark, schedules),
    )
    expected = [("good", "mine", 2, 6, epoch) for epoch in range(3)]
    assert_same_rows(mix.select("source", "slice", "size", "target", "epoch"), expected)


def test_handles_empty_input(spark):
    docs = create_documents_df(spark, [], DOCUMENT_WITH_SOURCE_SCHEMA)
    assert mix_sources(docs, queries.build_ramp_schedules(docs)).isEmpty()
