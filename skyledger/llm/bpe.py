"""Byte-level byte-pair encoding (BPE) and decoding, using a bucket queue of merge ranks.

The distinct pre-tokens in a chunk of texts are concatenated into one linked list of bytes. Each adjacent pair that
forms a token is queued in the bucket for that token's rank. A hierarchical bitmap finds the lowest non-empty bucket,
and all its positions are merged in one vectorized operation. A merge enqueues at most two new pairs and stale entries
are discarded lazily, so the runtime is roughly linear in the number of bytes regardless of pre-token length.
"""

import itertools
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, sha2, size

from skyledger.llm.batches import (
    add_batch_columns,
    to_list_array,
    release_unused_memory,
)
from skyledger.llm.vocabulary import SPLIT_PATTERN, to_tiktoken_compatible_pattern
from skyledger.llm.words import run_starts, to_strings, to_utf8_bytes

# Larger chunks have more duplicate pre-tokens and fuller buckets, but use about 20 times their size in memory.
CHUNK_BYTES = 6 << 20

_NO_RANK = 2**31 - 1
_MAX_CELLS_PER_BATCH = 1 << 17


def encode(
    documents_df: DataFrame, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add ``token_ids`` for the full ``text``, encoding each match of ``pattern`` separately, without special tokens.

    Pairs of equal rank are merged leftmost first. Null or empty text yields no ids. Returns one row per input row,
    including duplicates, with other columns unchanged and no shuffle.
    """
    codec = BpeCodec(ranks, pattern)
    return add_batch_columns(
        documents_df,
        "text",
        lambda texts: [codec.encode(texts)],
        "token_ids array<int>",
        CHUNK_BYTES,
    )


def decode(encoded_df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, null if the list is null or any id is null or unknown."""
    codec = BpeCodec(ranks)
    return add_batch_columns(
        encoded_df, "token_ids", lambda ids: [codec.decode(ids)], "decoded binary"
    )


def encode_and_decode(
    documents_df: DataFrame, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Apply :func:`encode` followed by :func:`decode` in a single Python UDF."""
    codec = BpeCodec(ranks, pattern)

    def round_trip(texts: pa.Array) -> list[pa.Array]:
        ids = codec.encode(texts)
        return [ids, codec.decode(ids)]

    return add_batch_columns(
        documents_df,
        "text",
        round_trip,
        "token_ids array<int>, decoded binary",
        CHUNK_BYTES,
    )


def round_trip_digests() -> list[Column]:
    """Summarize :func:`encode_and_decode` output: token count and SHA-256 of the space-separated ids and of the bytes."""
    return [
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


class RankQueue:
    """A bucket queue of positions keyed by rank.

    The bottom bitmap level flags non-empty buckets, and each higher level flags non-zero words in the level below.
    """

    def __init__(self, num_ranks: int):
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels = [[0] * (num_ranks // 64 + 1)]
        while len(self._levels[-1]) > 1:
            self._levels.append([0] * (len(self._levels[-1]) // 64 + 1))

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        order = ranks.argsort()
        ranks, positions = ranks[order], positions[order]
        group_starts = run_starts(ranks).nonzero()[0]
        for rank, (start, stop) in zip(
            ranks[group_starts].tolist(),
            itertools.pairwise([*group_starts.tolist(), len(ranks)]),
        ):
            if rank not in self._buckets:
                self._open(rank)
            self._buckets[rank].append(positions[start:stop])

    def _open(self, rank: int) -> None:
        self._buckets[rank] = []
        for level in self._levels:
            rank, bit = divmod(rank, 64)
            level[rank] |= 1 << bit

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove the lowest bucket and return its rank and positions, using one find-first-set per level."""
        rank = 0
        for level in reversed(self._levels):
            rank = 64 * rank + (level[rank] & -level[rank]).bit_length() - 1
        word = rank
        for level in self._levels:
            word, bit = divmod(word, 64)
            level[word] ^= 1 << bit
            if level[word]:
                break
        return rank, np.concatenate(self._buckets.pop(rank))


class BpeCodec:
    """An array-backed BPE encoder and decoder. A token's rank is also its id, and every single byte must be a token."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self._ranks = dict(ranks)
        self._pattern = to_tiktoken_compatible_pattern(pattern)
        self._is_standard = pattern == SPLIT_PATTERN
        self._gap = max(ranks.values()) + 1
        token_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(token_by_rank.get, range(self._gap + 1)), pa.binary()
        )
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        merges = [
            (ranks[token[:i]], ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        left, right, merged = np.array(
            [*sorted(merges), (self._gap, self._gap, _NO_RANK)]
        ).T
        self._pairs = left << 32 | right
        self._pair_ranks = merged.astype(np.int32)
        self._part_of_lower = {
            *left[merged < left].tolist(),
            *right[merged < right].tolist(),
        }

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if not self._is_standard:
            return self._split_and_encode(texts)
        segments, offsets = _split_segments(texts)
        distinct = segments.dictionary_encode()
        return _concat_lists(
            self._split_and_encode(distinct.dictionary).take(distinct.indices), offsets
        )

    def _split_and_encode(self, texts: pa.Array) -> pa.ListArray:
        """Pre-tokenize and encode the texts.

        Memory is released between steps because Python, Arrow and NumPy cannot reuse each other's freed memory.
        """
        release_unused_memory()
        pattern = regex.compile(self._pattern)
        pretokenize = (
            pattern.findall
            if not pattern.groups
            else lambda text: [match[0] for match in pattern.finditer(text)]
        )
        pieces = pa.array(
            map(pretokenize, to_strings(texts)),
            pa.list_(pa.large_binary()),
            size=len(texts),
        )
        distinct = pieces.values.dictionary_encode()
        return _concat_lists(
            self._encode_pieces(distinct.dictionary).take(distinct.indices),
            pieces.offsets,
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(self._gap).to_numpy()
        tokens = self._tokens.take(
            np.where((flat_ids < 0) | (flat_ids > self._gap), self._gap, flat_ids)
        )
        decoded = pc.binary_join(
            to_list_array(tokens, pc.list_value_length(ids).fill_null(0).to_numpy()),
            b"",
        )
        return pc.if_else(ids.is_valid(), decoded, None)

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        cells, gap_positions = self._lay_out(to_utf8_bytes(pieces))
        release_unused_memory()
        self._merge(cells, gap_positions)
        release_unused_memory()
        token_positions = np.flatnonzero(cells != self._gap)
        return to_list_array(
            cells[token_positions].astype(np.int32),
            np.diff(np.searchsorted(token_positions, gap_positions)),
        )

    def _lay_out(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Flatten the pieces into an array of token ids delimited by gap sentinels, and return it with the gap positions.

        A piece that is already a token takes one cell; any other takes one cell per byte.
        """
        piece_ranks = np.array(
            [self._ranks.get(piece, _NO_RANK) for piece in pieces], np.int64
        )
        piece_bytes = [
            b"?" if rank != _NO_RANK else piece
            for piece, rank in zip(pieces, piece_ranks.tolist())
        ]
        gap_positions = np.cumsum([0, *[len(piece) + 1 for piece in piece_bytes]])
        cells = self._byte_ids[
            np.frombuffer(b"?".join([b"", *piece_bytes, b""]), np.uint8)
        ]
        cells[gap_positions] = self._gap
        cells[gap_positions[1:][piece_ranks != _NO_RANK] - 1] = piece_ranks[
            piece_ranks != _NO_RANK
        ]
        return cells, gap_positions

    def _rank_of(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        pairs = left << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(
            self._pairs[indices] == pairs, self._pair_ranks[indices], _NO_RANK
        )

    def _merge(self, cells: np.ndarray, gap_positions: np.ndarray) -> None:
        """Merge in place until no adjacent pair forms a token. The right cell of each merged pair becomes a gap."""
        prev_pos = np.arange(-1, len(cells) - 1)
        next_pos = np.arange(1, len(cells) + 1)
        queue = RankQueue(self._gap)
        pending_ranks = np.full(len(cells), _NO_RANK, np.int32)

        def enqueue(positions: np.ndarray) -> None:
            pending_ranks[positions] = ranks = self._rank_of(
                cells[positions], cells[next_pos[positions]]
            )
            is_token = ranks != _NO_RANK
            queue.push(ranks[is_token], positions[is_token])

        def drop_overlaps(positions: np.ndarray) -> np.ndarray:
            """Keep every other pair in a run of overlapping pairs, such as "aaaaa"."""
            if not (overlaps := next_pos[positions[:-1]] == positions[1:]).any():
                return positions
            indices = np.arange(len(positions))
            run_start = np.maximum.accumulate(
                np.where(np.append(False, overlaps), 0, indices)
            )
            return positions[(indices - run_start) % 2 == 0]

        def drop_blocked_merges(positions: np.ndarray, rank: int) -> np.ndarray:
            """In the rare case that a merge creates a lower-ranked pair, exclude later positions in the same piece."""
            follows_merge = np.append(
                False, next_pos[positions[:-1]] == prev_pos[positions[1:]]
            )
            left = np.where(follows_merge, rank, cells[prev_pos[positions]])
            right = cells[next_pos[next_pos[positions]]]
            blockers = positions[
                np.minimum(self._rank_of(left, rank), self._rank_of(rank, right)) < rank
            ]
            if not len(blockers):
                return positions
            piece_start = gap_positions[gap_positions.searchsorted(positions) - 1]
            return positions[
                blockers.searchsorted(positions) == blockers.searchsorted(piece_start)
            ]

        for start in range(0, len(cells), _MAX_CELLS_PER_BATCH):
            enqueue(np.arange(start, min(start + _MAX_CELLS_PER_BATCH, len(cells) - 1)))
        while queue:
            rank, bucket = queue.pop()
            bucket = np.sort(bucket[pending_ranks[bucket] == rank])
            if not len(bucket):
                continue
            positions = candidates = drop_overlaps(bucket[run_starts(bucket)])
            if rank in self._part_of_lower and len(
                positions := drop_blocked_merges(candidates, rank)
            ) < len(candidates):
                queue.push(pending_ranks[bucket], bucket)
            right_positions = next_pos[positions]
            cells[positions], cells[right_positions], pending_ranks[right_positions] = (
                rank,
                self._gap,
                _NO_RANK,
            )
            next_pos[positions] = successors = next_pos[right_positions]
            prev_pos[successors] = positions
            enqueue(np.concatenate([prev_pos[positions], positions]))


def _split_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space that follows a visible ASCII character; return the segments and per-text offsets.

    No pre-token of the standard pattern crosses such a boundary, so the pattern only needs to run on distinct segments.
    """
    text_bytes = to_utf8_bytes(texts)
    data = np.frombuffer(b"".join(text_bytes), np.uint8)
    text_offsets = np.cumsum([0, *map(len, text_bytes)])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        (data[1:] == ord(" ")) & (data[:-1] > ord(" ")) & (data[:-1] < 127)
    )
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = pa.Array.from_buffers(
        pa.large_binary(),
        len(boundaries) - 1,
        [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
    )
    return segments, boundaries.searchsorted(text_offsets)


def _concat_lists(ids: pa.ListArray, offsets: np.ndarray | pa.Array) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values)
