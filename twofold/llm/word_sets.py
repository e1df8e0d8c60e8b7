"""Represent lines as sets of lowercase words, ordered by ascending corpus frequency.

Words are tokenized and hashed to 64 bits directly on a batch's bytes, avoiding a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from twofold.llm.batches import (
    binary_array,
    list_array,
    concat_ranges,
    run_start_mask,
    split_batches,
)
from twofold.llm.set_join import SUMMARY, JaccardThreshold
from twofold.llm.texts import joined_bytes

SET_SCHEMA = "line_no int, summary binary, rare binary, common array<int>"

# Process text in slices small enough for the intermediate arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 19

_PAGE_BITS = 10
_PAGE_SCHEMA = "page int, counts binary"
_SHORT_HASH_MASK = (1 << 31) - 1
_BYTE_PREFIX_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)


def word_frequencies(texts: DataFrame, counter_bits: int) -> np.ndarray:
    """Return the :func:`frequency_level` of the words in the ``text`` column, indexed by their low hash bits.

    Every word is counted into a fixed number of hash buckets, so the result takes ``2 ** counter_bits``
    bytes regardless of corpus size. Hash collisions overestimate frequencies. This weakens pruning
    but never loses a match, since prefix filtering is exact under any word ordering.
    """
    if not _PAGE_BITS <= counter_bits <= 31:
        raise ValueError(
            f"counter_bits lies between {_PAGE_BITS} and 31, but got {counter_bits}."
        )
    n_counters = 1 << counter_bits

    def serialize_pages(counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        pages = counts.reshape(-1, 1 << _PAGE_BITS)
        nonzero_page_ids = np.flatnonzero(pages.any(axis=1)).astype(np.int32)
        for start in range(0, len(nonzero_page_ids), 256):
            page_ids = nonzero_page_ids[start : start + 256]
            yield pa.record_batch(
                {
                    "page": page_ids,
                    "counts": [page.tobytes() for page in pages[page_ids]],
                }
            )

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_counters, np.int64)
        for batch in split_batches(batches, "text", SLICE_BYTES):
            _, hashes = _hash_words(_to_line_buffer(batch["text"])[0])
            np.add.at(counts, hashes.view(np.int64) & (n_counters - 1), 1)
        return serialize_pages(
            np.minimum(counts, np.iinfo(np.uint32).max).astype(np.uint32)
        )

    def sum_pages(
        batches: Iterator[pa.RecordBatch], input_dtype: type, sum_dtype: type
    ) -> np.ndarray:
        pages = np.zeros((n_counters >> _PAGE_BITS, 1 << _PAGE_BITS), sum_dtype)
        for batch in filter(len, batches):
            batch_pages = np.frombuffer(
                joined_bytes(batch["counts"]), input_dtype
            ).reshape(len(batch), -1)
            for page_id, page in zip(batch["page"].to_pylist(), batch_pages):
                pages[page_id] += page
        return pages.ravel()

    def compute_levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return serialize_pages(frequency_level(sum_pages(batches, np.uint32, np.int64)))

    levels = (
        texts.mapInArrow(count_words, _PAGE_SCHEMA)
        .repartition("page")
        .mapInArrow(compute_levels, _PAGE_SCHEMA)
    )
    return sum_pages(levels.toArrow().to_batches(), np.uint8, np.uint8)


def frequency_level(counts: np.ndarray) -> np.ndarray:
    """Quantize counts to one byte on a log scale with four levels per doubling."""
    return np.ceil(4 * np.log2(counts + 1, dtype=np.float32)).astype(np.uint8)


def summarize_word_sets(
    texts: pa.Array,
    frequencies: np.ndarray,
    jaccard: JaccardThreshold,
    rare_threshold: int,
) -> tuple[np.ndarray, dict[str, np.ndarray | pa.Array]]:
    """Return the source text index and the ``SET_SCHEMA`` columns for each non-blank line.

    ``summary`` is a :data:`twofold.llm.set_join.SUMMARY`. The prefix holds 31-bit hashes of the line's
    rarest words, rarest first. Those known to occur fewer than ``rare_threshold`` times in the corpus
    are packed into ``rare``, and the rest go in ``common``.
    """
    buffer, text_starts = _to_line_buffer(texts)
    word_starts, hashes = _hash_words(buffer)
    line_starts = np.flatnonzero(buffer == ord("\n"))
    n_words = np.diff(np.searchsorted(word_starts, line_starts))
    lines = np.flatnonzero(n_words)
    text_indices = np.searchsorted(text_starts, line_starts[lines], "right") - 1

    # Pack each word's line index, frequency level and short hash into a single sort key.
    short_hashes = hashes.view(np.int64) & _SHORT_HASH_MASK
    levels = frequencies[short_hashes & (len(frequencies) - 1)]
    keys, hashes = _deduplicate_pairs(
        (np.repeat(np.arange(len(lines)) << 8, n_words[lines]) | levels) << 31
        | short_hashes,
        hashes,
    )
    starts = np.searchsorted(keys, np.arange(len(lines)) << 39)
    sizes = np.diff(starts, append=len(keys))

    summaries = np.empty(len(lines), SUMMARY)
    sketch_bits = np.uint64(1) << (hashes >> 58)
    summaries["digest"], summaries["size"] = np.add.reduceat(hashes, starts), sizes
    summaries["sketch_high"] = np.bitwise_xor.reduceat(
        sketch_bits * (hashes >> 57 & 1), starts
    )
    summaries["sketch_low"] = (
        np.bitwise_xor.reduceat(sketch_bits, starts) ^ summaries["sketch_high"]
    )

    prefix_lengths = jaccard.prefix_length(sizes)
    prefix_keys = keys[concat_ranges(starts, prefix_lengths)]
    is_rare = (prefix_keys >> 31 & 0xFF) < frequency_level(np.array(rare_threshold))
    n_rare = np.add.reduceat(
        is_rare, np.cumsum(prefix_lengths) - prefix_lengths, dtype=np.int64
    )
    prefix_hashes = (prefix_keys & _SHORT_HASH_MASK).astype("<i4")
    return text_indices, {
        "line_no": (
            lines - np.searchsorted(line_starts, text_starts)[text_indices]
        ).astype(np.int32),
        "summary": binary_array(summaries),
        "rare": binary_array(prefix_hashes[is_rare], n_rare),
        "common": list_array(prefix_hashes[~is_rare], prefix_lengths - n_rare),
    }


def _to_line_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte buffer of the lowercased texts, with line feeds around every line, and each text's offset."""
    terminated = pc.binary_join_element_wise(
        pc.utf8_lower(texts).cast(pa.binary()), b"", b"\n"
    )
    lengths = pc.binary_length(terminated).to_numpy()
    return (
        np.frombuffer(b"".join([b"\n", joined_bytes(terminated), b" " * 8]), np.uint8),
        np.cumsum(lengths) - lengths,
    )


def _hash_words(buffer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the offset and hash of each word in a :func:`_to_line_buffer` buffer, hashing in 8-byte chunks."""
    is_space = (buffer == ord(" ")) | (buffer - ord("\t") <= ord("\r") - ord("\t"))
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    starts = boundaries[::2] + 1
    lengths = boundaries[1::2] - boundaries[::2]
    uint64_view = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=1)

    def hash_chunks(offsets: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
        """Hash up to 8 bytes at each offset, where ``n_remaining`` is the number of bytes left in the word."""
        return _mix_bits(
            _mix_bits(
                uint64_view[offsets] & _BYTE_PREFIX_MASKS[np.minimum(n_remaining, 8)]
            )
            + n_remaining.view(np.uint64)
        )

    hashes = hash_chunks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_words] - 1) >> 3
    word_indices = np.repeat(long_words, n_extra_chunks)
    chunk_offsets = concat_ranges(np.ones_like(long_words), n_extra_chunks) << 3
    np.add.at(
        hashes,
        word_indices,
        hash_chunks(
            starts[word_indices] + chunk_offsets, lengths[word_indices] - chunk_offsets
        ),
    )
    hashes[long_words] = _mix_bits(hashes[long_words])
    return starts, hashes


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit mixing function, in place."""
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def _deduplicate_pairs(
    keys: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate (key, hash) pairs. The secondary sort by hash only runs on a rare key collision."""
    order = np.argsort(keys)
    keys, hashes = keys[order], hashes[order]
    is_first = run_start_mask(keys)
    if (run_start_mask(hashes) & ~is_first).any():
        hashes = hashes[np.lexsort((hashes, keys))]
        is_first |= run_start_mask(hashes)
    return keys[is_first], hashes[is_first]
