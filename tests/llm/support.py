"""Helpers for building small test corpora. All texts are synthetic, and the edge cases are intentional."""

from __future__ import annotations

import random
import re

from twofold.runtime import create_small_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two words",
    "  edges and\ttabs\r\nand line ends \n\n",
    "no break spaces\x1cor\x85separators split words here",
    "ÀÉÎ Straße İstanbul 漢字かな \U0001f600\U0001f600 é",
    "nul\x00byte <|endoftext|> it's #1 $5 & 50% | *",
    "x" * 70_000,
    " ".join(f"long{i % 9973}" for i in range(40_000)),
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, n_words: int, vocab_size: int = 2000) -> str:
    """Generate random text with a Zipf-like word frequency distribution."""
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    parts = text.split(" ")
    for _ in range(n_edits):
        parts[rng.randrange(len(parts))] = f"edit{rng.randrange(10**6)}"
    return " ".join(parts)


def create_documents_df(spark, rows, schema: str = DOCUMENT_SCHEMA):
    return create_small_df(spark, rows, schema).repartition(3)
