"""Rank file loading and split patterns for byte-level tokenizers, compatible with tiktoken."""

import base64
import functools
import os
import sys

import regex
import tiktoken

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern for the public 50k vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Load the mapping from token bytes to rank. Defaults to ``DEFAULT_RANK_FILE`` in ``$TOKENIZER_DIR``.

    Only the driver reads the file; the vocabulary is broadcast to executors.
    """
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE), "rb"
    ) as rank_file:
        entries = [line.split() for line in rank_file if line.strip()]
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def to_tiktoken_compatible_pattern(pattern: str) -> str:
    """Rewrite a pattern for ``regex`` so that each Unicode property matches the same characters as in tiktoken.

    The two libraries ship their own Unicode tables, so a letter defined in only one would be split differently.
    """
    return "(?V1)" + regex.sub(
        r"\\p\{\w+\}", lambda match: _align_unicode_property(match[0]), pattern
    )


@functools.cache
def _align_unicode_property(unicode_property: str) -> str:
    """Return a character class matching tiktoken's definition of a Unicode property.

    The definition is probed with a single-byte tokenizer that splits on the property, so it emits only matches.
    """
    characters = (
        "".join(map(chr, range(sys.maxunicode + 1))).encode(errors="ignore").decode()
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    probe = tiktoken.Encoding(
        "probe", pat_str=unicode_property, mergeable_ranks=byte_ranks, special_tokens={}
    )
    tiktoken_chars = set(bytes(probe.encode_ordinary(characters)).decode())
    regex_chars = set(regex.findall(unicode_property, characters))
    for operation, difference in (
        ("--", regex_chars - tiktoken_chars),
        ("||", tiktoken_chars - regex_chars),
    ):
        if difference:
            unicode_property = (
                f"[{unicode_property}{operation}{_character_class(difference)}]"
            )
    return unicode_property


def _character_class(characters: set[str]) -> str:
    """Build a character class of ranges. The bounding range is checked first to reject ordinary text in one step."""
    code_points = set(map(ord, characters))
    starts, ends = (
        [f"\\U{cp:08x}" for cp in sorted(code_points) if cp + step not in code_points]
        for step in (-1, 1)
    )
    ranges = "".join(f"{start}-{end}" for start, end in zip(starts, ends))
    return f"[[{starts[0]}-{ends[-1]}]&&[{ranges}]]"
