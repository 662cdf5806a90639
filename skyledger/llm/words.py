"""Vectorized word operations on batches of texts, using flat arrays to avoid allocating a Python object per word."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from skyledger.llm.columns import WHITE_SPACE

NOT_SPACE = bytes(chr(byte) not in WHITE_SPACE for byte in range(256))
DENSE_CELLS = 1 << 20

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert each text to bytes, treating null as empty."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def to_strings(texts: pa.Array) -> list[str]:
    """Convert each text to a string, treating null as empty and decoding invalid UTF-8 as the replacement character."""
    return [text.decode(errors="replace") for text in to_utf8_bytes(texts)]


def indices_within_groups(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its group, given the group lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


class WordSpans:
    """Byte offsets of the words in a batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]`` and belongs to text ``owner[i]``, which has ``counts[owner[i]]`` words.
    ``alphabet`` is a lookup table flagging the byte values that are part of a word. Each text in ``data`` is
    surrounded by newlines.
    """

    def __init__(self, texts: list[bytes], alphabet: bytes = NOT_SPACE):
        joined = b"\n".join([b"", *texts, b"\n" * 8])
        is_word_byte = np.frombuffer(joined.translate(alphabet), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.data = np.frombuffer(joined, np.uint8)
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.text_starts = np.cumsum([1, *[len(text) + 1 for text in texts]])
        self.counts = np.diff(np.searchsorted(self.starts, self.text_starts))
        self.owner = np.repeat(np.arange(len(texts)), self.counts)

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, truncated to ``max_bytes`` if given. Reads eight bytes at a time."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_blocks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return mix64(
                (uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
                + remaining.view(np.uint64) * HASH_MULTIPLIER
            )

        lengths = (self.ends - self.starts).clip(0, max_bytes)
        hashes = hash_blocks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_words] - 1) >> 3
        word_indices = np.repeat(long_words, extra_blocks)
        offsets = 8 * indices_within_groups(extra_blocks) + 8
        np.add.at(
            hashes,
            word_indices,
            hash_blocks(
                self.starts[word_indices] + offsets, lengths[word_indices] - offsets
            ),
        )
        return hashes

    def windows(self, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return hashes of the n-grams of up to ``width`` words starting at each word, and a mask of complete ones."""
        positions = np.arange(len(hashes)) + self.owner * (width - 1)
        size = len(hashes) + len(self.counts) * (width - 1)
        padded = np.zeros(size + width, np.uint64)
        is_word = np.zeros(size + width, bool)
        padded[positions], is_word[positions] = hashes, True
        ngram_hashes = padded[:size].copy()
        for offset in range(1, width):
            ngram_hashes *= HASH_MULTIPLIER
            ngram_hashes += padded[offset : size + offset]
        return mix64(ngram_hashes[positions]), is_word[positions + width - 1]

    def repeated(self, hashes: np.ndarray, width: int) -> np.ndarray:
        """Return a mask of the words covered by an n-gram of ``width`` words that repeats within the same text."""
        ngram_hashes, is_complete = self.windows(hashes, width)
        ngram_starts = np.flatnonzero(is_complete)
        keys = (ngram_hashes + self.owner.view(np.uint64))[ngram_starts]
        order = np.argsort(keys)
        duplicate_indices = np.flatnonzero(~run_starts(keys[order]))
        duplicate_starts = ngram_starts[
            order[np.concatenate([duplicate_indices, duplicate_indices - 1])]
        ]
        is_repeated = np.zeros(len(hashes), bool)
        for offset in range(width):
            is_repeated[duplicate_starts + offset] = True
        return is_repeated


class TermCounts(NamedTuple):
    """Sparse document-term matrix of hashed terms in coordinate format, sorted by document."""

    texts: int
    owner: np.ndarray
    term: np.ndarray
    count: np.ndarray

    def dense_blocks(
        self, term_index: np.ndarray, num_columns: int, values: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield dense blocks of consecutive rows with each value in column ``term_index[term]``; -1 drops the term."""
        block_rows = max(1, DENSE_CELLS // (num_columns + 1))
        for start_row in range(0, self.texts, block_rows):
            entries = slice(
                *np.searchsorted(self.owner, [start_row, start_row + block_rows])
            )
            block = np.zeros(
                (min(block_rows, self.texts - start_row), num_columns + 1), values.dtype
            )
            block[self.owner[entries] - start_row, term_index[self.term[entries]]] = (
                values[entries]
            )
            yield block[:, :num_columns]

    def totals(self, values: np.ndarray | None = None) -> np.ndarray:
        """Sum ``values`` per document, or count its distinct terms if ``values`` is omitted."""
        return np.bincount(self.owner, values, self.texts)


def count_terms(num_texts: int, keys: np.ndarray, bits: int) -> TermCounts:
    """Count packed keys (term in the low ``bits``, text index in the high bits). Sorts ``keys`` in place."""
    keys.sort()
    starts = np.flatnonzero(run_starts(keys))
    unique_keys = keys[starts].astype(np.int64)
    return TermCounts(
        num_texts,
        unique_keys >> bits,
        unique_keys & ((1 << bits) - 1),
        np.diff(starts, append=len(keys)),
    )


def build_term_index(terms: np.ndarray, bits: int) -> np.ndarray:
    """Build a lookup array mapping every possible term to its index in ``terms``, or -1 if absent."""
    term_index = np.full(1 << bits, -1, np.int32)
    term_index[terms] = np.arange(len(terms))
    return term_index
