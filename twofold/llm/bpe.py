"""Linear-time byte-level BPE that produces exactly the same tokens as merging by rank.

Two tokens are *compatible* if BPE on their concatenated bytes yields the same two tokens. The encoding
of a piece (pre-token) is the unique segmentation in which all adjacent tokens are compatible (Berglund
and van der Merwe, "Formalizing BPE tokenization", 2023). The encoder therefore takes the longest match
at each position and backtracks to shorter matches, or to the previous token, until adjacent tokens are
compatible. No position is reached twice. An Aho-Corasick automaton finds the longest matches; it
operates on strings, so bytes are represented as Latin-1 characters throughout.

Encoding and decoding are column functions and require no shuffle. Only the vocabulary is
broadcast, so the vocabulary file does not need to exist on the executors.
"""

from __future__ import annotations

import base64
import math
import struct
from collections.abc import Callable, Hashable
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession

from twofold.functions.columns import column
from twofold.llm.batches import make_batch_udf, list_array, struct_array
from twofold.llm.frames import clean_text
from twofold.llm.texts import joined_bytes

# Standard byte-level pre-tokenization pattern: contractions, letters, digits, other symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Packed ids are little-endian uint32, the format that training jobs memory-map from disk.
PACKED_ID = np.dtype("<u4")

_MAX_CACHE_ENTRIES = 1 << 19
_MAX_CACHE_KEY_LENGTH = 64


@dataclass(frozen=True)
class BytePairTokenizer:
    """A byte-level BPE tokenizer defined by a vocabulary and a pre-tokenization pattern.

    Attributes:
        ranks: each token's merge rank, which is also its id.
        pattern: regex matching the pieces to encode independently. Must have no capturing groups.
    """

    ranks: Broadcast[dict[str, int]]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(
        cls, spark: SparkSession, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> BytePairTokenizer:
        """Load a local rank file with one Base64-encoded token and its rank per line."""
        entries = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls.from_ranks(
            spark,
            {base64.b64decode(token): int(rank) for token, rank in entries},
            pattern,
        )

    @classmethod
    def from_ranks(
        cls, spark: SparkSession, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> BytePairTokenizer:
        """Create a tokenizer from a vocabulary, which must have all 256 single-byte tokens and unique ranks."""
        if any(bytes([byte]) not in ranks for byte in range(256)) or len(
            set(ranks.values())
        ) < len(ranks):
            raise ValueError(
                "A byte-level vocabulary has a token for every byte, and one token per rank."
            )
        latin1_ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        return cls(spark.sparkContext.broadcast(latin1_ranks), pattern)

    def encode(self, text_column: str, packed: bool = False) -> Column:
        """Encode each full text as token ids: an int array, or a binary of ``PACKED_ID`` values if ``packed``.

        Null and empty strings produce no ids. Special tokens are not recognized and are encoded as plain text.
        Each row is encoded independently, and no other column is read.
        """
        codec = _TaskCodec(self.ranks, self.pattern)
        if packed:
            return make_batch_udf(codec.encode, "binary")(clean_text(text_column))
        return make_batch_udf(
            lambda texts: _unpack_ids(codec.encode(texts)), "array<int>"
        )(clean_text(text_column))

    def decode(self, ids_column: str) -> Column:
        """Decode packed or unpacked token ids to bytes. Cast the result to string to get the text.

        Returns null if the input is null or truncated, or if any id is null or out of vocabulary.
        """
        return make_batch_udf(_TaskCodec(self.ranks, self.pattern).decode, "binary")(
            column(ids_column)
        )

    def round_trip(self, text_column: str) -> Column:
        """Return a struct of each text's packed ``ids`` and their ``decoded`` bytes; both are empty for null.

        Chaining :meth:`encode` and :meth:`decode` would require a second Python worker per task.
        """
        codec = _TaskCodec(self.ranks, self.pattern)
        return make_batch_udf(codec.round_trip, "struct<ids: binary, decoded: binary>")(
            clean_text(text_column)
        )


class BacktrackingEncoder:
    """BPE encoder for individual pieces. Pieces and tokens are bytes represented as Latin-1 strings."""

    def __init__(self, ranks: dict[str, int]) -> None:
        self._ranks = ranks
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for token in ranks:
            self._automaton.add_word(token)
        self._automaton.make_automaton()
        self._shorter = _BoundedCache(self._longest_proper_prefix)
        self._histories = _BoundedCache(self._merge_history)
        self._compatible = _BoundedCache(self._stay_apart)

    def encode(self, piece: str) -> list[int]:
        """Return a piece's token ids. A piece in the vocabulary is one token, even if no merge produces it."""
        ranks = self._ranks
        is_compatible = self._compatible
        longest_prefix = self._shorter
        if piece in ranks:
            return [ranks[piece]]
        match_lengths = [0] * (len(piece) + 1)
        for end_index, length in self._automaton.iter(piece):
            match_lengths[end_index + 1 - length] = length

        tokens, pos = [""], 0
        while token := piece[pos : pos + match_lengths[pos]]:
            while not is_compatible[tokens[-1], token]:
                while len(token) == 1:
                    token = tokens.pop()
                    pos -= len(token)
                token = longest_prefix[token]
            tokens.append(token)
            pos += len(token)
        return [ranks[token] for token in tokens[1:]]

    def _longest_proper_prefix(self, token: str) -> str:
        return next(
            token[:length]
            for length in range(len(token) - 1, 0, -1)
            if token[:length] in self._ranks
        )

    def _merge_history(self, token: str) -> list[tuple[str, str, float]]:
        """Return (first part, last part, next merge rank) before each merge in a token and after the last."""
        parts, history = list(token), []
        while True:
            merges = [
                (self._ranks.get(parts[i] + parts[i + 1], math.inf), i)
                for i in range(len(parts) - 1)
            ]
            rank, i = min(merges, default=(math.inf, 0))
            history.append((parts[0], parts[-1], rank))
            if rank == math.inf:
                return history
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        """Check that no merge crosses the token boundary, replaying merges lowest rank and leftmost first."""
        left, right = pair
        right_history = self._histories[right]
        if right_history[-1][0] != right or not left:
            return right_history[-1][0] == right
        left_history = self._histories[left]
        left_step = 0
        right_step = 0
        while True:
            (_, suffix, left_rank), (prefix, _, right_rank) = (
                left_history[left_step],
                right_history[right_step],
            )
            boundary_rank = self._ranks.get(suffix + prefix, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == math.inf:
                return True
            if left_rank <= right_rank:
                left_step += 1
            else:
                right_step += 1


class _BoundedCache(dict):
    """Memoization cache for a single-argument function. Skips long keys and is cleared when full."""

    def __init__(self, function: Callable[[Hashable], object]) -> None:
        super().__init__()
        self._function = function

    def __missing__(self, key):
        value = self._function(key)
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        if len(key) <= _MAX_CACHE_KEY_LENGTH:
            self[key] = value
        return value


class _TaskCodec:
    """Per-task batch encoder and decoder. Lookup tables are built lazily on the executor."""

    def __init__(self, ranks: Broadcast[dict[str, int]], pattern: str) -> None:
        self._ranks = ranks
        self._pattern = regex.compile(pattern)

    @cached_property
    def _ids_by_piece(self) -> _BoundedCache:
        encode = BacktrackingEncoder(self._ranks.value).encode
        return _BoundedCache(
            lambda piece: _pack_ids(encode(piece.encode().decode("latin-1")))
        )

    @cached_property
    def _bytes_by_id(self) -> pa.Array:
        tokens = {
            rank: token.encode("latin-1") for token, rank in self._ranks.value.items()
        }
        return pa.array(
            [tokens.get(rank) for rank in range(max(tokens) + 1)], pa.binary()
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        encode_piece = self._ids_by_piece.__getitem__
        pretokenize = self._pattern.findall
        packed = [
            b"".join(map(encode_piece, pretokenize(text, concurrent=False)))
            for text in texts.to_pylist()
        ]
        return pa.array(packed, pa.binary())

    def decode(self, ids: pa.Array) -> pa.Array:
        if not pa.types.is_list(ids.type):
            aligned = pc.equal(
                pc.bit_wise_and(pc.binary_length(ids), PACKED_ID.itemsize - 1), 0
            )
            return pc.if_else(
                aligned,
                self.decode(
                    _unpack_ids(pc.if_else(aligned.fill_null(False), ids, b""))
                ),
                None,
            )
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._bytes_by_id))
        )
        tokens = self._bytes_by_id.take(pc.if_else(in_range, flat_ids, None))
        decoded = pc.binary_join(
            list_array(tokens, pc.list_value_length(ids).fill_null(0).to_numpy()), b""
        )
        return pc.if_else(ids.is_valid(), decoded, None)

    def round_trip(self, texts: pa.Array) -> pa.Array:
        ids = self.encode(texts)
        return struct_array({"ids": ids, "decoded": self.decode(ids)})


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _unpack_ids(packed: pa.Array) -> pa.ListArray:
    ids = np.frombuffer(joined_bytes(packed), PACKED_ID).astype(np.int32)
    return list_array(ids, pc.binary_length(packed).to_numpy() // PACKED_ID.itemsize)
