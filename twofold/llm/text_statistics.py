"""Language-agnostic text statistics for quality scoring."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from twofold.llm.batches import make_batch_udf, run_start_mask, struct_array
from twofold.llm.frames import clean_text
from twofold.llm.texts import (
    CHARACTER_CLASSES,
    character_counts,
    split_lines,
    split_words,
)

_SHARED_CLASSES = ("upper", "digit", "space", "punctuation", "symbol", "control")

STATISTICS = (
    "n_words",
    "words_per_line",
    "mean_word_length",
    "short_word_share",
    "long_word_share",
    "letterless_word_share",
    "distinct_word_share",
    "top_word_repeat_share",
    "stutter_share",
    "repeated_window_share",
    "repeated_line_share",
    "sentence_line_share",
    *(f"{name}_share" for name in _SHARED_CLASSES),
)

_SHORT_WORD, _LONG_WORD, _WINDOW_WORDS = 3, 20, 5
_SENTENCE_END = r"""[.!?。！？]["')»”]?\s*$"""


def text_statistics(text_column: str) -> Column:
    """Compute ``STATISTICS`` over the full text as a struct of doubles. Null is treated as empty text."""
    schema = ", ".join(f"{name} double" for name in STATISTICS)
    return make_batch_udf(_compute_statistics, f"struct<{schema}>")(
        clean_text(text_column)
    )


def _compute_statistics(texts: pa.Array) -> pa.StructArray:
    words = split_words(texts)
    lines = split_lines(texts)
    char_counts = character_counts(texts)
    n_words = words.per_text()
    per_word = 1 / np.maximum(n_words, 1)
    per_line = 1 / np.maximum(lines.per_text(), 1)
    class_shares = dict(
        zip(CHARACTER_CLASSES, char_counts.T / np.maximum(char_counts.sum(axis=1), 1))
    )

    word_lengths = pc.utf8_length(words.distinct).to_numpy()[words.ids]
    has_letter = pc.match_substring_regex(words.distinct, r"\pL").to_numpy(
        zero_copy_only=False
    )[words.ids]
    is_sentence = pc.match_substring_regex(lines.distinct, _SENTENCE_END).to_numpy(
        zero_copy_only=False
    )[lines.ids]
    text_indices, term_counts = words.tallies()
    top_word_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_repeats, text_indices, term_counts - 1)

    return struct_array(
        {
            "n_words": n_words.astype(float),
            "words_per_line": n_words * per_line,
            "mean_word_length": words.per_text(word_lengths) * per_word,
            "short_word_share": words.per_text(word_lengths <= _SHORT_WORD) * per_word,
            "long_word_share": words.per_text(word_lengths >= _LONG_WORD) * per_word,
            "letterless_word_share": words.per_text(~has_letter) * per_word,
            "distinct_word_share": np.bincount(text_indices, minlength=len(texts))
            * per_word,
            "top_word_repeat_share": top_word_repeats * per_word,
            "stutter_share": words.per_text(
                ~run_start_mask(words.owners << 32 | words.ids)
            )
            * per_word,
            "repeated_window_share": words.in_repeated_windows(_WINDOW_WORDS)
            * per_word,
            "repeated_line_share": lines.repeats() * per_line,
            "sentence_line_share": lines.per_text(is_sentence) * per_line,
            **{f"{name}_share": class_shares[name] for name in _SHARED_CLASSES},
        }
    )
