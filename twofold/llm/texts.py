"""Vectorized word splitting, line splitting and character counting for batches of non-null texts."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHARACTER_CLASSES = (
    "vowel",
    "consonant",
    "accented",
    "other_script",
    "upper",
    "digit",
    "space",
    "punctuation",
    "symbol",
    "control",
)

# Unicode classifies these as punctuation, but they are more typical of markup and code than of prose.
_MARKUP_SIGNS = "#%&*/@[\\]_{}"


@dataclass(frozen=True)
class TextSegments:
    """The dictionary-encoded segments (words or lines) of a batch of texts, in order.

    Attributes:
        owners: the index of each segment's source text.
        ids: the index of each segment in ``distinct``.
        distinct: the dictionary of unique segments.
    """

    n_texts: int
    owners: np.ndarray
    ids: np.ndarray
    distinct: pa.Array

    def per_text(self, weights: np.ndarray | None = None) -> np.ndarray:
        """Count the segments in each text, or sum their integer ``weights`` if given."""
        return np.bincount(self.owners, weights, self.n_texts).astype(np.int64)

    def tallies(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and occurrence count of each distinct (text, segment) pair."""
        pairs, counts = np.unique(self.owners << 32 | self.ids, return_counts=True)
        return pairs >> 32, counts

    def repeats(self) -> np.ndarray:
        """Count the duplicate segments in each text, excluding first occurrences."""
        return self.per_text() - np.bincount(self.tallies()[0], minlength=self.n_texts)

    def in_repeated_windows(self, window_size: int) -> np.ndarray:
        """Count the segments in each text covered by an n-gram of ``window_size`` that repeats in that text.

        N-grams are extended one segment at a time, pruning those that no longer repeat.
        """
        ends = np.cumsum(self.per_text())[self.owners]
        starts = np.flatnonzero(np.arange(len(self.ids)) + window_size <= ends)
        ngram_ids = self.owners[starts]
        for offset in range(window_size):
            ngram_keys = ngram_ids << 32 | self.ids[starts + offset]
            _, ngram_ids, counts = np.unique(
                ngram_keys, return_inverse=True, return_counts=True
            )
            is_repeated = counts[ngram_ids] > 1
            starts = starts[is_repeated]
            ngram_ids = ngram_ids[is_repeated]
        is_covered = np.zeros(len(self.ids), bool)
        is_covered[starts[:, None] + np.arange(window_size)] = True
        return self.per_text(is_covered)


def split_words(texts: pa.Array) -> TextSegments:
    """Split texts into words on ASCII whitespace."""
    return _non_blank_segments(pc.ascii_split_whitespace(texts))


def split_lines(texts: pa.Array) -> TextSegments:
    """Split texts on line feeds, dropping blank lines."""
    return _non_blank_segments(pc.split_pattern(texts, "\n"))


def _non_blank_segments(segments: pa.ListArray) -> TextSegments:
    encoded = segments.flatten().dictionary_encode()
    is_blank = pc.or_(
        pc.equal(encoded.dictionary, ""), pc.ascii_is_space(encoded.dictionary)
    )
    ids = encoded.indices.to_numpy()
    non_blank = ~is_blank.to_numpy(zero_copy_only=False)[ids]
    return TextSegments(
        len(segments),
        pc.list_parent_indices(segments).to_numpy()[non_blank],
        ids[non_blank],
        encoded.dictionary,
    )


def joined_bytes(values: pa.Array) -> memoryview:
    """Return a zero-copy view of the concatenated bytes of a string or binary array."""
    binary = values.cast(pa.large_binary())
    _, offset_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)
    return memoryview(data_buffer or b"")[
        offsets[binary.offset] : offsets[binary.offset + len(binary)]
    ]


def character_counts(texts: pa.Array) -> np.ndarray:
    """Return character counts with one row per text and one column per class in ``CHARACTER_CLASSES``."""
    code_points = np.frombuffer(
        str(joined_bytes(texts), "utf-8").encode("utf-32-le"), np.int32
    )
    occurrences = np.bincount(code_points)
    class_lookup = np.zeros(len(occurrences), np.uint8)
    for code_point in np.flatnonzero(occurrences).tolist():
        class_lookup[code_point] = CHARACTER_CLASSES.index(
            character_class(chr(code_point))
        )
    n_classes = len(CHARACTER_CLASSES)
    flat_indices = np.repeat(
        np.arange(len(texts)) * n_classes, pc.utf8_length(texts).to_numpy()
    )
    flat_indices += class_lookup[code_points]
    return np.bincount(flat_indices, minlength=len(texts) * n_classes).reshape(
        -1, n_classes
    )


def character_class(character: str) -> str:
    """Classify a character as one of ``CHARACTER_CLASSES``."""
    category = unicodedata.category(character)
    if character.isspace():
        return "space"
    if category in ("Lu", "Lt"):
        return "upper"
    if category[0] in "LM":
        if character.isascii():
            return "vowel" if character in "aeiou" else "consonant"
        return (
            "accented"
            if unicodedata.name(character, "").startswith(("LATIN", "COMBINING"))
            else "other_script"
        )
    if character in _MARKUP_SIGNS:
        return "symbol"
    return {"N": "digit", "P": "punctuation", "S": "symbol"}.get(category[0], "control")
