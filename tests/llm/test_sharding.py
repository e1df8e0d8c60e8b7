"""Tests that shards balance bytes, tokens and rows, colocate groups, and have contiguous slot numbers."""

import math
import random
import zlib

import numpy as np

from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, generate_text, words
from tests.support import assert_same_rows
from twofold.llm import queries
from twofold.llm.sharding import PackingSettings, place_by_dot_product, shard_documents
from twofold.plans.tables import read_table


def assert_contiguous_slots(sharded_pdf) -> None:
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in sharded_pdf.groupby("shard").slot
    )


def compute_shard_skew(sharded_pdf, n_shards: int) -> list[float]:
    """Return the maximum relative deviation from the mean shard load for bytes, tokens and rows."""
    loads = (
        sharded_pdf.assign(n_rows=1)
        .groupby("shard")[["size", "n_tokens", "n_rows"]]
        .sum()
    )
    assert list(loads.index) == list(range(n_shards))
    return (loads / loads.mean() - 1).abs().max().tolist()


def test_manifest_has_expected_metadata_and_balanced_shards(spark, medium_tables):
    manifest_df = queries.shard_manifest(spark, medium_tables)
    rows = (
        read_table(spark, medium_tables, "documents").select("doc_id", "text").collect()
    )
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text in rows
    ]
    assert_same_rows(
        manifest_df.select("doc_id", "size", "text_crc32", "law", "grown_shard"),
        expected,
    )
    manifest_pdf = manifest_df.toPandas()
    assert_contiguous_slots(manifest_pdf)
    assert (
        max(compute_shard_skew(manifest_pdf, 24)) < 0.03
        and manifest_pdf.groupby("text_crc32").shard.nunique().max() == 1
    )


def test_balances_multiple_batches_and_splits_only_oversized_group(
    spark, as_on_a_cluster
):
    rng = random.Random(6)
    generate_prose = lambda: generate_text(rng, rng.randrange(1, 90))
    generate_hex = lambda: "%x" % rng.getrandbits(999)
    rows = list(
        enumerate(
            [
                *(generate_prose() for _ in range(1500)),
                *(generate_hex() for _ in range(500)),
                *["hot text " * 9] * 1000,
            ]
        )
    )
    docs_df = create_documents_df(spark, rows)
    settings = PackingSettings(groups_per_lot=300)
    sharded_df = shard_documents(docs_df, 8, settings)
    sharded_pdf = sharded_df.toPandas()
    assert_contiguous_slots(sharded_pdf)
    assert max(compute_shard_skew(sharded_pdf, 8)) < 0.03
    assert list(
        sharded_pdf.groupby("text").shard.nunique().loc[lambda count: count > 1].index
    ) == ["hot text " * 9]
    assert_same_rows(shard_documents(docs_df.repartition(7), 8, settings), sharded_df)

    unsplit_pdf = shard_documents(
        docs_df, 8, PackingSettings(max_fill=math.inf)
    ).toPandas()
    assert unsplit_pdf.groupby("text").shard.nunique().max() == 1


def test_handles_edge_cases_and_column_name_collisions(spark):
    rows = [
        (i % 4 or None, text, "old", "mine") for i, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2
    sharded_df = shard_documents(
        create_documents_df(
            spark, rows, "doc_id bigint, text string, Shard string, group string"
        ),
        24,
    )
    assert sharded_df.columns == [
        "doc_id",
        "text",
        "group",
        "size",
        "n_tokens",
        "shard",
        "slot",
    ]
    expected = [
        (doc_id, text, "mine", len((text or "").encode()) + 8, len(words(text)))
        for doc_id, text, *_ in rows
    ]
    assert_same_rows(sharded_df.drop("shard", "slot"), expected)
    assert_contiguous_slots(sharded_df.toPandas())
    assert sharded_df.select("text", "shard").distinct().count() == len(EDGE_CASE_TEXTS)


def test_supports_custom_group_and_token_columns(spark):
    rows = [(i, "text", f"site {i % 6}", i or None) for i in range(18)]
    docs_df = create_documents_df(
        spark, rows, "doc_id bigint, text string, site string, tokens int"
    )
    sharded_pdf = shard_documents(
        docs_df, 3, group_column="site", tokens_column="tokens", keep_text=False
    ).toPandas()
    assert sharded_pdf.groupby(
        "site"
    ).shard.nunique().max() == 1 and compute_shard_skew(sharded_pdf, 3) == [0, 0, 0]


def test_handles_empty_input(spark):
    assert shard_documents(create_documents_df(spark, []), 4).isEmpty()


def test_packs_complementary_demands_into_same_bin():
    demands = np.array([[0.9, 0.1], [0.8, 0.1], [0.1, 0.7], [0.1, 0.6]])
    capacity = np.ones((2, 2))
    assert place_by_dot_product(demands, capacity, (1, 1)).tolist() == [0, 1, 1, 0]
