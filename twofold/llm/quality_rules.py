"""Unsupervised quality rules that compare each text with other texts in the same language.

Each language has a profile of two histograms: character classes and most frequent words. A text is
rejected if the Jensen-Shannon distance between its histograms and the profile exceeds a threshold.
Short texts have more sampling noise, so the thresholds are widened to account for it, and a
histogram check is skipped entirely below a minimum length.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc

from twofold.llm.batches import make_batch_udf, split_batches, struct_array
from twofold.llm.frames import clean_text, with_derived_columns, working_tables
from twofold.llm.texts import (
    CHARACTER_CLASSES,
    TextSegments,
    character_counts,
    split_lines,
    split_words,
)
from twofold.operators.ordering import top_per_group
from twofold.runtime import materialize_parquet

SYMBOLS = "[#*$%&|<>]"

_RESULT_TYPES = {
    "n_words": "bigint",
    "word_chars": "bigint",
    "n_symbols": "bigint",
    "n_dup_lines": "bigint",
    "n_repeat_words": "bigint",
    "base_failed": "boolean",
    "kept": "boolean",
    "character_distance": "double",
    "word_distance": "double",
}

# Characters trimmed from both ends of a word before lookup.
_WORD_TRIM_CHARS = string.punctuation + "«»‹›„“”‘’¡¿…"

# Fixed-point weight (votes) of each text in its language profile. Integer sums are order-independent.
_VOTE_SCALE = 1 << 24

# Tolerance added to a threshold, as a multiple of the text's expected sampling divergence.
_SAMPLING_NOISE_FACTOR = 2


@dataclass(frozen=True)
class QualityLimits:
    """Thresholds for rejecting a text.

    Attributes:
        min_words: minimum word count (base rule).
        max_repeat_percent: maximum percentage of words in repeated n-grams (base rule).
        window_words: length of those n-grams, in words.
        max_character_distance: maximum character-class distance for a long text, from 0 to 1.
        max_word_distance: maximum common-word distance for a long text, from 0 to 1.
        character_guard: minimum character count for the character-class check to apply.
        word_guard: minimum word count for the common-word check to apply.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    window_words: int = 5
    max_character_distance: float = 0.25
    max_word_distance: float = 0.28
    character_guard: int = 300
    word_guard: int = 20


@dataclass(frozen=True)
class LanguageProfile:
    """Average character-class and word distributions for a language.

    Attributes:
        character_shares: relative frequency of each of ``CHARACTER_CLASSES``.
        words: the most frequent words, lowercased and stripped of surrounding punctuation. The first
            is always the empty string, which represents punctuation-only words.
        word_shares: relative frequency of each of ``words``, plus a final bin for all other words.
    """

    character_shares: np.ndarray
    words: list[str]
    word_shares: np.ndarray


def build_language_profiles(
    docs: DataFrame,
    limits: QualityLimits = QualityLimits(),
    *,
    text_column: str = "text",
    language_column: str = "lang",
    n_common_words: int = 16,
    min_documents: int = 5,
    max_languages: int = 1000,
) -> dict[str, LanguageProfile]:
    """Build a profile per language from all texts that pass the base rules, weighted equally.

    A curated or deduplicated corpus gives the most accurate profiles, but a raw one works if it is
    mostly prose. Only the ``max_languages`` largest languages with at least ``min_documents``
    passing texts are profiled.
    """
    texts = docs.select(
        clean_text(language_column).alias("language"),
        clean_text(text_column).alias("text"),
    )
    votes = texts.where(col("language") != "").mapInArrow(
        partial(_count_profile_votes, limits=limits),
        "language string, kind string, item string, votes bigint",
    )
    with working_tables(docs.sparkSession):
        totals = votes.groupBy("language", "kind", "item").agg(
            F.sum("votes").alias("votes")
        )
        top_n = max(n_common_words, len(CHARACTER_CLASSES))
        top_items = materialize_parquet(
            top_per_group(
                totals, ["language", "kind"], [desc("votes"), col("item")], top_n
            )
        )
        language_totals = top_items.where(
            (col("kind") == "all") & (col("votes") >= min_documents * _VOTE_SCALE)
        )
        top_languages = language_totals.orderBy(desc("votes"), "language").limit(
            max_languages
        )
        top_languages = broadcast(
            top_languages.select("language", col("votes").alias("all_votes"))
        )
        rows = top_items.join(top_languages, "language").collect()

    frequencies: dict[str, dict[str, dict[str, float]]] = {}
    for row in sorted(rows, key=lambda row: (row.language, row.position)):
        frequencies.setdefault(row.language, {}).setdefault(row.kind, {})[row.item] = (
            row.votes / row.all_votes
        )
    return {
        language: _build_profile(by_kind, n_common_words)
        for language, by_kind in frequencies.items()
    }


def apply_quality_rules(
    docs: DataFrame,
    profiles: Mapping[str, LanguageProfile],
    limits: QualityLimits = QualityLimits(),
    *,
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """Evaluate the quality rules on each row's full text, and add or replace these columns:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (matches of ``SYMBOLS``);
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: number of words in n-grams that occur more than once in the text;
    - ``base_failed``: whether the text has too few words or too many repeated words;
    - ``kept``: whether the text passes the base rules and both distance checks;
    - ``character_distance`` and ``word_distance``: null below their minimum text lengths.

    Null text is treated as empty and fails the base rules. If the language is null or has no
    profile, the best-matching profile is used. If there are no profiles, only the base rules apply.
    """
    quality_udf = make_batch_udf(
        partial(_evaluate_rules, profiles=dict(profiles), limits=limits),
        f"struct<{', '.join(f'{name} {dtype}' for name, dtype in _RESULT_TYPES.items())}>",
    )
    result = quality_udf(clean_text(text_column), clean_text(language_column))
    return with_derived_columns(
        docs, result, lambda fields: {name: fields[name] for name in _RESULT_TYPES}
    )


def jensen_shannon_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the Jensen-Shannon distance (0 to 1) between each row of counts and a reference distribution."""

    def entropy(distribution: np.ndarray) -> np.ndarray:
        return -(
            distribution * np.log2(np.where(distribution > 0, distribution, 1))
        ).sum(axis=-1)

    observed = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.sqrt(
        np.clip(
            entropy((observed + reference) / 2)
            - (entropy(observed) + entropy(reference)) / 2,
            0,
            1,
        )
    )


def _build_profile(
    frequencies: Mapping[str, Mapping[str, float]], n_common_words: int
) -> LanguageProfile:
    char_freqs = np.array([frequencies["class"][name] for name in CHARACTER_CLASSES])
    words = list(frequencies.get("word", {}))[:n_common_words]
    word_freqs = [
        frequencies["bare"]["punctuation"],
        *(frequencies["word"][word] for word in words),
    ]
    return LanguageProfile(
        char_freqs / char_freqs.sum(),
        ["", *words],
        np.array([*word_freqs, max(1 - sum(word_freqs), 0)]),
    )


def _fails_base_rules(
    n_words: np.ndarray, n_repeat_words: np.ndarray, limits: QualityLimits
) -> np.ndarray:
    return (n_words < limits.min_words) | (
        100 * n_repeat_words > limits.max_repeat_percent * n_words
    )


def _normalize_words(words: TextSegments) -> pa.Array:
    return pc.utf8_trim(pc.utf8_lower(words.distinct), _WORD_TRIM_CHARS)


def _count_profile_votes(
    batches: Iterator[pa.RecordBatch], limits: QualityLimits
) -> Iterator[pa.RecordBatch]:
    """Yield partial vote sums per batch slice and language: total, punctuation-only, per character class and per word."""
    for batch in split_batches(batches, "text"):
        words, char_counts = split_words(batch["text"]), character_counts(batch["text"])
        n_words = words.per_text()
        failed = _fails_base_rules(
            n_words, words.in_repeated_windows(limits.window_words), limits
        )
        votes = np.where(failed | (n_words == 0), 0, _VOTE_SCALE)
        languages, terms = (
            batch["language"].dictionary_encode(),
            _normalize_words(words).dictionary_encode(),
        )
        language_ids = languages.indices.to_numpy()

        def sum_votes(
            kind: str,
            items: pa.Array,
            texts: np.ndarray,
            item_ids: np.ndarray,
            item_votes: np.ndarray,
        ):
            vote_table = pa.table(
                {"language": language_ids[texts], "item": item_ids, "votes": item_votes}
            )
            sums = vote_table.group_by(
                ["language", "item"], use_threads=False
            ).aggregate([("votes", "sum")])
            decoded_columns = {
                "language": languages.dictionary.take(sums["language"]),
                "kind": pa.repeat(kind, len(sums)),
                "item": items.take(sums["item"]),
                "votes": sums["votes_sum"],
            }
            return pa.table(decoded_columns).filter(pc.field("item") != "").to_batches()

        row_ids, class_ids = (index.ravel() for index in np.indices(char_counts.shape))
        class_votes = (
            votes[:, None]
            * char_counts
            // np.maximum(char_counts.sum(axis=1, keepdims=True), 1)
        )
        word_votes = (votes // np.maximum(n_words, 1))[words.owners]
        term_ids = terms.indices.to_numpy()[words.ids]
        punctuation_votes = words.per_text(
            word_votes * (term_ids == pc.index(terms.dictionary, "").as_py())
        )
        per_text_indices = np.arange(len(votes)), np.zeros_like(votes)
        yield from sum_votes("all", pa.array(["texts"]), *per_text_indices, votes)
        yield from sum_votes(
            "bare", pa.array(["punctuation"]), *per_text_indices, punctuation_votes
        )
        yield from sum_votes(
            "class",
            pa.array(CHARACTER_CLASSES),
            row_ids,
            class_ids,
            class_votes.ravel(),
        )
        yield from sum_votes(
            "word", terms.dictionary, words.owners, term_ids, word_votes
        )


def _evaluate_rules(
    texts: pa.Array,
    languages: pa.Array,
    profiles: Mapping[str, LanguageProfile],
    limits: QualityLimits,
) -> pa.StructArray:
    words = split_words(texts)
    char_counts = character_counts(texts)
    n_words = words.per_text()
    n_repeat_words = words.in_repeated_windows(limits.window_words)
    terms = _normalize_words(words)
    profile_ids = (
        pc.index_in(languages, pa.array(list(profiles), languages.type))
        .fill_null(-1)
        .to_numpy()
    )

    # A text's ratio for a profile is the larger of its two distance-to-threshold ratios.
    best_ratio = np.full(len(texts), np.inf if profiles else 0.0)
    distances = np.full((2, len(texts)), np.nan)
    for profile_id, profile in enumerate(profiles.values()):
        text_mask = (profile_ids == profile_id) | (profile_ids < 0)
        if not text_mask.any():
            continue
        n_bins = len(profile.word_shares)
        bins = (
            pc.index_in(terms, pa.array(profile.words, terms.type))
            .fill_null(n_bins - 1)
            .to_numpy()
        )
        word_mask = text_mask[words.owners]
        flat_bins = words.owners[word_mask] * n_bins + bins[words.ids[word_mask]]
        word_counts = np.bincount(flat_bins, minlength=len(texts) * n_bins).reshape(
            -1, n_bins
        )
        profile_distances, ratios = zip(
            _distance_and_limit_ratio(
                char_counts,
                profile.character_shares,
                limits.max_character_distance,
                limits.character_guard,
            ),
            _distance_and_limit_ratio(
                word_counts,
                profile.word_shares,
                limits.max_word_distance,
                limits.word_guard,
            ),
        )
        ratio = np.maximum(*ratios)
        is_better = text_mask & (ratio < best_ratio)
        best_ratio[is_better], distances[:, is_better] = (
            ratio[is_better],
            np.array(profile_distances)[:, is_better],
        )

    base_failed = _fails_base_rules(n_words, n_repeat_words, limits)
    return struct_array(
        {
            "n_words": n_words,
            "word_chars": words.per_text(
                pc.utf8_length(words.distinct).to_numpy()[words.ids]
            ),
            "n_symbols": pc.count_substring_regex(texts, SYMBOLS).cast(pa.int64()),
            "n_dup_lines": split_lines(texts).repeats(),
            "n_repeat_words": n_repeat_words,
            "base_failed": base_failed,
            "kept": ~base_failed & (best_ratio <= 1),
            "character_distance": pa.array(distances[0], from_pandas=True),
            "word_distance": pa.array(distances[1], from_pandas=True),
        }
    )


def _distance_and_limit_ratio(
    counts: np.ndarray, reference: np.ndarray, limit: float, min_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's distance and its ratio to the noise-adjusted limit, or NaN and 0 below ``min_count``."""
    n_items = counts.sum(axis=1)
    distance = jensen_shannon_distance(counts, reference)
    # Expected divergence of n samples drawn from the reference distribution (chi-square approximation).
    sampling_noise = (len(reference) - 1) / (8 * math.log(2) * np.maximum(n_items, 1))
    ratio = distance / np.sqrt(limit**2 + _SAMPLING_NOISE_FACTOR * sampling_noise)
    return np.where(n_items >= min_count, distance, np.nan), np.where(
        n_items >= min_count, ratio, 0
    )
