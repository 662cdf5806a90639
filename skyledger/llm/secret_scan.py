"""Secret detection using fixed regex patterns and a characters-per-token heuristic.

A tokenizer's vocabulary covers common fragments of natural language and code, so these average three or more
characters per token, while random keys average fewer than two. Digests and generated identifiers are equally random
but not sensitive, so an allowlist excludes them before this check.
"""

import bisect
import re
from collections.abc import Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame

from skyledger.llm.batches import add_batch_columns
from skyledger.llm.vocabulary import SPLIT_PATTERN
from skyledger.llm.words import to_strings

# Fixed-pattern detectors: kind -> (regex, capture group to check, minimum length of that group).
PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
KINDS = (*PATTERNS, "random")

# Strings that look random but are not secrets.
ALLOWLIST_PATTERNS = (
    r"(?:.*[-_/])?(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})",  # UUIDs
    *[
        rf"(?:0x)?[0-9a-fA-F]{{{length}}}" for length in (24, 32, 40, 56, 64, 96, 128)
    ],  # object ids and digests
    r"(?:md5|sha1|sha256|sha384|sha512)-.+",  # subresource integrity
    r"[0-7][0-9A-HJKMNP-TV-Z]{25}",  # ULIDs
    r"Qm[1-9A-HJ-NP-Za-km-z]{44}",  # IPFS content identifiers
    r"[0-9TZ+/_-]+",  # numbers, dates and times
    r"(?:[-_/]*(?:[A-Z]?[a-z]{1,31}|[A-Z]{1,31}|[0-9]{1,8})(?![A-Za-z0-9]))++[-_/]*",  # words, slugs, paths, constants
)
# Prefixes that mark the following value as a digest or identifier.
ALLOWLIST_PREFIX_PATTERN = r"""(?i:\b(?:md5|sha-?\d+(?:sum)?|checksum|digest|hash|etag|commit|uuid|\w*_id|id))["']?[ :=]+["']?\Z"""

_PREFIX_LENGTH = 32
# Tokenize long strings in segments to keep the running time linear.
_SEGMENT_LENGTH = 256

Span = tuple[str, int, int]


def find_secrets(
    documents: DataFrame,
    ranks: Mapping[bytes, int],
    min_length: int = 20,
    max_chars_per_token: float = 2.0,
) -> DataFrame:
    """Add a ``secrets`` array with each finding's ``kind`` and code point offsets ``start`` and ``end`` (exclusive).

    Findings are sorted by start offset, then in ``KINDS`` order. Findings of the same kind never overlap. A ``random``
    finding is a run of at least ``min_length`` base64 or base64url characters that is not allowlisted, is not contained
    in another finding and averages fewer than ``max_chars_per_token`` characters per token.

    Texts are scanned in full, and null or empty text has no findings. All rows, including duplicates, and all other
    columns are preserved. No shuffle is required.
    """
    scanner = _SecretScanner(ranks, min_length, max_chars_per_token)
    return add_batch_columns(
        documents,
        "text",
        scanner.scan,
        "secrets array<struct<kind: string, start: long, end: long>>",
    )


class _SecretScanner:
    def __init__(
        self, ranks: Mapping[bytes, int], min_length: int, max_chars_per_token: float
    ):
        self._encoding = tiktoken.Encoding(
            "own", pat_str=SPLIT_PATTERN, mergeable_ranks=dict(ranks), special_tokens={}
        )
        self._candidate = rf"[A-Za-z0-9+/_-]{{{min_length},}}={{0,2}}"
        self._limit = max_chars_per_token

    def scan(self, texts: pa.Array) -> list[list[list[Span]]]:
        # Prefilter with a single regex pass, since few texts match any pattern.
        combined_pattern = "|".join(
            [self._candidate, *[pattern for pattern, _, _ in PATTERNS.values()]]
        )
        match_mask = pc.match_substring_regex(texts, combined_pattern).to_pylist()
        return [
            [
                self._spans(text) if has_match else []
                for text, has_match in zip(to_strings(texts), match_mask)
            ]
        ]

    def _spans(self, text: str) -> list[Span]:
        by_kind = [
            [
                (kind, *match.span())
                for match in re.finditer(pattern, text, re.ASCII)
                if len(match[group]) >= min_length
            ]
            for kind, (pattern, group, min_length) in PATTERNS.items()
        ]
        random_spans = [
            span
            for span in self._random(text)
            if not any(_is_span_contained(span, spans) for spans in by_kind)
        ]
        return sorted(
            (span for spans in (*by_kind, random_spans) for span in spans),
            key=lambda span: span[1],
        )

    def _random(self, text: str) -> Iterator[Span]:
        allowlist_re = re.compile("|".join(ALLOWLIST_PATTERNS), re.ASCII)
        prefix_re = re.compile(ALLOWLIST_PREFIX_PATTERN, re.ASCII)
        for match in re.finditer(self._candidate, text):
            candidate, (start, end) = match[0], match.span()
            if allowlist_re.fullmatch(candidate) or prefix_re.search(
                text, max(0, start - _PREFIX_LENGTH), start
            ):
                continue
            segments = (
                candidate[offset : offset + _SEGMENT_LENGTH]
                for offset in range(0, len(candidate), _SEGMENT_LENGTH)
            )
            if len(candidate) < self._limit * sum(
                len(self._encoding.encode_ordinary(segment)) for segment in segments
            ):
                yield "random", start, end


def _is_span_contained(span: Span, spans: list[Span]) -> bool:
    """Return whether ``span`` is contained in any of ``spans``, which must be sorted and disjoint."""
    index = bisect.bisect_right(spans, span[1], key=lambda other: other[1])
    return index > 0 and spans[index - 1][2] >= span[2]
