"""Tests for SimHash fingerprints, edges and duplicate groups against a brute-force Python reference."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    generate_text,
)
from tests.support import assert_same_rows
from twofold.llm import queries
from twofold.llm.components import connected_components
from twofold.llm.simhash import (
    RingSettings,
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
)
from twofold.plans.tables import read_table
from twofold.runtime import create_small_df


def reference_simhash(text: str | None) -> int:
    tokens = (text or "").encode().lower().split()
    shingles = (
        [tokens[start : start + 3] for start in range(max(len(tokens) - 2, 1))]
        if tokens
        else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_duplicate_groups(rows):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    groups = reference_connected_components(
        fingerprints,
        (
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
        ),
    )
    return [
        (doc_id, f"{fingerprints[doc_id]:016x}", min(group), len(group))
        for doc_id, group in groups.items()
    ]


def test_groups_match_brute_force_for_near_duplicates_and_edge_cases(
    spark, as_on_a_cluster
):
    rng = random.Random(2)
    originals = [generate_text(rng, 400) for _ in range(4)]
    texts = [
        apply_random_edits(rng, rng.choice(originals), rng.randrange(5))
        for _ in range(120)
    ]
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, "ONE", "two  WORDS", "àéî"]))
    assert_same_rows(
        find_near_duplicate_groups(create_documents_df(spark, rows)),
        brute_force_duplicate_groups(rows),
    )


def test_simhash_groups_query_matches_brute_force(spark, small_tables):
    rows = (
        read_table(spark, small_tables, "documents").select("doc_id", "text").collect()
    )
    assert_same_rows(
        queries.simhash_groups(spark, small_tables), brute_force_duplicate_groups(rows)
    )


@pytest.mark.parametrize(
    "ring",
    [
        RingSettings(),
        RingSettings(3, 4, 1),
        RingSettings(3, 7, 4),
        RingSettings(3, 8, 8),
        RingSettings(2, 6, 3),
    ],
    ids=str,
)
def test_candidate_filter_has_no_false_negatives_within_max_distance(ring):
    flipped_bits = [
        bits
        for count in range(ring.max_distance + 1)
        for bits in combinations(range(64), count)
    ]
    differences = np.array(
        [sum(1 << bit for bit in bits) for bits in flipped_bits], np.uint64
    )
    is_covered = np.zeros(len(differences), bool)
    for start, key_mask in ring.keys():
        is_candidate = differences & np.uint64(key_mask) == 0
        for masks, threshold in ring.chains():
            is_candidate &= np.bitwise_count(differences & masks[start]) <= threshold
        is_covered |= is_candidate
    assert is_covered.all()


def test_splitting_hot_keys_into_blocks_preserves_components(spark, as_on_a_cluster):
    rng = random.Random(3)
    fingerprints = {
        sum(1 << bit for bit in rng.sample(range(26), 6)) - 2**63 for _ in range(600)
    }
    groups = reference_connected_components(
        fingerprints,
        (
            pair
            for pair in combinations(fingerprints, 2)
            if (pair[0] ^ pair[1]).bit_count() <= 3
        ),
    )
    edges_df = link_fingerprints(
        create_small_df(spark, zip(fingerprints), "fingerprint bigint"),
        RingSettings(),
        block_size=100,
    )
    expected = [
        (node, min(group)) for node, group in groups.items() if node != min(group)
    ]
    assert len(expected) > 50
    assert_same_rows(connected_components(edges_df), expected)


def test_connected_components_handles_long_path_star_and_self_loop(spark):
    path = random.Random(4).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((leaf, 300) for leaf in range(200, 300)),
        (400, 400),
        (path[1], path[0]),
    ]
    expected = [(node, 0) for node in range(1, 100)] + [
        (node, 200) for node in range(201, 301)
    ]
    assert_same_rows(
        connected_components(create_small_df(spark, edges, "a int, b int")), expected
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    rows = [
        (2, "a b c", "x"),
        (2, "a b c", "x"),
        (3, "A B C", "y"),
        (None, "a b c", "z"),
        (None, "d", None),
    ]
    rows += [(2, "same id, other text", "w"), (8, None, "n"), (9, "", "e")]
    docs_df = create_documents_df(
        spark, rows, "doc_id bigint, text string, _document string"
    )
    assert_same_rows(drop_near_duplicates(docs_df), [rows[0], *rows[4:7]])
    assert_same_rows(
        find_near_duplicate_groups(docs_df).drop("fingerprint"),
        [
            (2, 2, 4),
            (2, 2, 4),
            (3, 2, 4),
            (None, 2, 4),
            (None, None, 1),
            (2, 2, 1),
            (8, 8, 2),
            (9, 8, 2),
        ],
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).isEmpty()
