"""Test that the backtracking BPE encoder matches tiktoken and that decoding restores the original text."""

import base64
import hashlib
import os
import random
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df
from tests.support import assert_matches_sql, assert_same_rows, get_physical_plan
from twofold.llm import queries
from twofold.llm.bpe import SPLIT_PATTERN, BacktrackingEncoder, BytePairTokenizer
from twofold.plans.tables import read_table
from twofold.runtime import create_small_df


def get_rank_file_path(name: str = queries.VOCABULARY_FILE) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def load_tiktoken_encoder(path: Path):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def reference_bpe_encode(piece: str, ranks: dict[str, int]) -> list[int]:
    parts = [piece] if piece in ranks else list(piece)
    while merges := [
        (ranks[a + b], i)
        for i, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        i = min(merges)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[part] for part in parts]


@pytest.fixture(scope="module")
def tokenizer(spark):
    return BytePairTokenizer.load(spark, get_rank_file_path())


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    st.text("abc", min_size=1, max_size=40),
)
def test_encoder_matches_reference_bpe_for_any_vocabulary(tokens, piece):
    ranks = {token: rank for rank, token in enumerate([*"abc", *tokens])}
    assert BacktrackingEncoder(ranks).encode(piece) == reference_bpe_encode(
        piece, ranks
    )


@pytest.mark.parametrize(
    "name", [queries.VOCABULARY_FILE, "byte_bpe_multi_50k.tiktoken"]
)
def test_edge_case_texts_match_tiktoken_and_round_trip(spark, name):
    rng = random.Random(8)
    alphabets = [
        "ab ",
        "=-_*. \n",
        "0123456789",
        "é漢字\U0001f600'sll \t\x85 ",
        list(map(chr, range(0x2000))),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        " " * 5000,
        *("".join(rng.choices(alphabet, k=3000)) for alphabet in alphabets),
    ] * 2
    tokenizer = BytePairTokenizer.load(spark, get_rank_file_path(name))
    encode = load_tiktoken_encoder(get_rank_file_path(name))
    encoded = create_documents_df(spark, [(None, text) for text in texts]).withColumn(
        "doc_id", tokenizer.encode("text")
    )
    assert_same_rows(
        encoded.select("doc_id", tokenizer.decode("doc_id").cast("string")),
        [(encode(text or ""), text or "") for text in texts],
    )


def test_token_digests_match_reference_without_shuffle(spark, small_tables):
    digests = queries.token_digests(spark, small_tables)
    encode = load_tiktoken_encoder(get_rank_file_path())
    ids_by_doc = {
        row.doc_id: encode(row.text)
        for row in read_table(spark, small_tables, "documents").collect()
    }
    expected = [
        (doc_id, len(ids), hashlib.sha256(np.array(ids, "<u4")).hexdigest())
        for doc_id, ids in ids_by_doc.items()
    ]
    assert_same_rows(digests.drop("decoded_sha256"), expected)
    assert_matches_sql(
        digests.select("doc_id", "decoded_sha256"),
        small_tables,
        queries.TEXT_DIGESTS_SQL,
    )
    assert "Exchange" not in get_physical_plan(digests)


def test_round_trip_encodes_and_decodes_in_single_udf(spark, tokenizer):
    docs = create_documents_df(spark, list(enumerate(EDGE_CASE_TEXTS)))
    round_tripped = docs.select(
        "doc_id", tokenizer.round_trip("text").alias("trip")
    ).select("doc_id", "trip.*")
    encoded = docs.select("doc_id", tokenizer.encode("text", packed=True).alias("ids"))
    assert sorted(round_tripped.collect()) == sorted(
        encoded.withColumn("decoded", tokenizer.decode("ids")).collect()
    )
    assert (
        get_physical_plan(queries.with_tokens(spark, docs)).count("ArrowEvalPython")
        == 1
    )
    assert queries.with_tokens(spark, create_documents_df(spark, [])).collect() == []


def test_invalid_token_ids_decode_to_null(spark, tokenizer):
    unpacked = create_small_df(
        spark, zip([None, [], [64], [64, None], [-1], [50_256]]), "ids array<int>"
    )
    assert [row[0] for row in unpacked.select(tokenizer.decode("ids")).collect()] == [
        None,
        b"",
        b"a",
        None,
        None,
        None,
    ]
    packed = create_small_df(
        spark, zip([None, b"", b"@\0\0\0", b"@\0\0", b"\xff" * 4]), "ids binary"
    )
    assert [row[0] for row in packed.select(tokenizer.decode("ids")).collect()] == [
        None,
        b"",
        b"a",
        None,
        None,
    ]


def test_handles_invalid_utf8_and_empty_input(spark, tokenizer):
    # The middle byte is intentionally invalid UTF-8.
    malformed = spark.sql("SELECT string(X'61FF62') AS text").withColumn(
        "ids", tokenizer.encode("text", packed=True)
    )
    assert malformed.select(tokenizer.decode("ids").cast("string")).first()[0] == "a�b"
    assert (
        create_documents_df(spark, []).select(tokenizer.encode("text")).collect() == []
    )


def test_vocabulary_must_cover_every_byte(spark):
    with pytest.raises(ValueError, match="every byte"):
        BytePairTokenizer.from_ranks(spark, {b"a": 0})
