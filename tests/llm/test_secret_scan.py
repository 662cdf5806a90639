"""All keys, passwords and digests in this module are synthetic test data."""

import hashlib
import random
import re
import string

from skyledger.llm import queries
from skyledger.llm.secret_scan import find_secrets
from tests.building import collect_records, values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    make_documents,
    make_documents_from_texts,
    make_edge_case_documents,
)


def random_string(
    length: int, alphabet: str = string.ascii_letters + string.digits, seed: int = 0
) -> str:
    return "".join(random.Random(seed).choices(alphabet, k=length))


def reference_secret_scan(text: str) -> tuple:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches = {
        "assign": [
            match
            for match in re.finditer(assignment_pattern, text, re.IGNORECASE | re.ASCII)
            if len(match[2]) >= 8
        ],
        "access": [
            match for match in re.finditer("AKIA[A-Z0-9]+", text) if len(match[0]) >= 16
        ],
        "hex": [
            match for match in re.finditer("[0-9a-f]+", text) if len(match[0]) >= 32
        ],
    }
    spans = sorted(
        (match.start(), n, kind, match.end())
        for n, kind in enumerate(matches)
        for match in matches[kind]
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    return (
        *map(len, matches.values()),
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def test_pattern_based_detection_matches_brute_force(spark, tmp_path):
    rng = random.Random(1)
    parts = [
        "Token",
        "api_key",
        "PASSWD",
        "to\u212aen",
        "\u017fecret",
        " = ",
        ":",
        '"',
        "😀",
        " ",
    ]
    parts += ["AKIA", "Z" * 6, "0a" * 8, "1234"]
    texts = ["".join(rng.choices(parts, k=30)) for _ in range(400)]
    texts += ["token=1234567", "AKIA" + "1" * 11, "f" * 31, None]
    make_documents_from_texts(spark, texts).coalesce(2).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = [
        (
            *row[:5],
            ",".join(
                span for span in row[5].split(",") if not span.startswith("random")
            ),
        )
        for row in values(queries.secret_spans(spark, str(tmp_path)))
    ]
    assert actual == [
        (n, *reference_secret_scan(text or "")) for n, text in enumerate(texts)
    ]
    assert all(
        sum(row[column_index] for row in actual) > 3 for column_index in (1, 2, 3)
    )


def test_detects_random_keys_and_ignores_benign_strings(spark, ranks):
    keys = [random_string(length, seed=length) for length in range(20, 70)]
    keys += [
        f"key_{random_string(36)}",
        random_string(42, string.ascii_letters + "+/") + "==",
        random_string(40, string.ascii_uppercase),
    ]
    benign_strings = [
        "123e4567-e89b-12d3-a456-426614174000",
        random_string(64, "0123456789ABCDEF"),
        f"sha512-{random_string(86)}==",
        f'"request_id": "{random_string(24)}"',
        "2025-11-01T000000Z-000123456",
        "AbstractSingletonProxyFactoryBean",
        "Donaudampfschifffahrtsgesellschaft",
        "/usr/lib/jvm/xz-5/pkg_cfg/tmp",
        "MAX_RX_BUF_SZ_KB_CFG_V",
    ]
    actual = collect_records(
        find_secrets(
            make_documents_from_texts(
                spark, [f"é😀 {text}." for text in keys + benign_strings]
            ).coalesce(2),
            ranks,
        )
    )
    expected = [
        [{"kind": "random", "start": 3, "end": 3 + len(key)}] for key in keys
    ] + [[]] * len(benign_strings)
    assert {row["doc_id"]: row["secrets"] for row in actual} == dict(
        enumerate(expected)
    )


def test_scans_long_texts_and_strings_without_truncation(spark, ranks):
    texts = [
        f"{VERY_LONG_TEXT} {random_string(30)}",
        random_string(300_000),
        "a-" * 100_000 + "aB3",
        f"token={random_string(30)}",
    ]
    actual = collect_records(
        find_secrets(
            make_documents_from_texts(spark, texts).coalesce(2), ranks
        ).orderBy("doc_id")
    )
    assert [
        [(span["kind"], span["end"]) for span in row["secrets"]]
        for row in actual
        if row["doc_id"] != 2
    ] == [
        [("random", len(texts[0]))],
        [("random", 300_000)],
        [("assign", 36)],
    ]


def test_handles_edge_case_rows_and_empty_input(spark, ranks):
    scanned_df = find_secrets(make_edge_case_documents(spark).coalesce(2), ranks)
    assert values(scanned_df, "secrets", "row") == [([], "mine")] * len(EDGE_CASE_ROWS)
    assert values(find_secrets(make_documents(spark, []), ranks)) == []
