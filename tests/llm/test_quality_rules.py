import random
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import quality_rules, queries
from skyledger.llm.statements import QUALITY_VERDICTS_SQL
from skyledger.schemas import LONG, TEXT, schema
from tests.building import make_dataframe, values
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    make_documents_from_texts,
    make_edge_case_documents,
    generate_text,
    split_words,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_quality_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        n + offset
        for n, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(1)
    parts = [
        "a ",
        "b ",
        "A",
        "é😀",
        "#<",
        "\n",
        "\n",
        "\r",
        "\u00a0",
        "\x1c",
        "a_rather_long_word ",
    ]
    texts = (
        [row[1] for row in EDGE_CASE_ROWS]
        + ["".join(rng.choices(parts, k=n % 40)) for n in range(400)]
        + ["a a a a"]
    )
    actual = values(
        quality_rules.add_quality_metrics(make_documents_from_texts(spark, texts)),
        "doc_id",
        *COUNT_COLUMNS,
    )
    assert actual == [
        (n, *reference_quality_counts(text)) for n, text in enumerate(texts)
    ]


def test_host_filter_rejects_large_low_quality_host_but_not_small_sample_host(spark):
    hosts = {f"site{n}": (40, 2 + n % 5) for n in range(60)} | {
        "spam": (200, 150),
        "tiny": (3, 2),
        None: (50, 49),
    }
    pages = [
        (host, "too short" if n < failures else generate_text(n))
        for host, (size, failures) in hosts.items()
        for n in range(size)
    ]
    corpus_df = make_documents(
        spark, [(n, text, "en", host) for n, (host, text) in enumerate(pages)]
    )
    verdicts = set(
        values(
            quality_rules.apply_quality_rules(corpus_df), "host", "base_failed", "kept"
        )
    )
    assert verdicts == {(host, True, False) for host in hosts} | {
        (host, False, host != "spam") for host in hosts
    }


def test_fit_prior_recovers_beta_binomial_parameters(spark):
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 60, 5000)
    rows = zip(sizes.tolist(), rng.binomial(sizes, rng.beta(2, 8, 5000)).tolist())
    prior = quality_rules.fit_prior(
        make_dataframe(spark, schema(host_documents=LONG, host_failures=LONG), rows)
    )
    assert prior == pytest.approx((0.2, 10), rel=0.1)


def test_thresholds_are_inclusive(spark):
    unique_words = [f"w{n}" for n in range(50)]
    word_lists = [
        unique_words,
        unique_words[1:],
        unique_words[:25] + ["x"] * 25,
        unique_words[:25] + ["x"] * 26,
    ]
    verdicts_df = quality_rules.apply_quality_rules(
        make_documents_from_texts(spark, map(" ".join, word_lists))
    )
    assert values(verdicts_df, "doc_id", "kept") == [
        (0, True),
        (1, False),
        (2, True),
        (3, False),
    ]


def test_extracts_normalized_domain_from_url(spark):
    domain_by_url = {
        "HTTP://WWW.Example.org:80/a": "example.org",
        "https://m.a.example./": "a.example",
        "http://m.io": "m.io",
    }
    urls_df = make_dataframe(
        spark, schema(url=TEXT), [(url,) for url in [*domain_by_url, "not a url", None]]
    )
    assert dict(
        values(urls_df.select("url", quality_rules.extract_domain("url")))
    ) == domain_by_url | {"not a url": None, None: None}


def test_handles_edge_case_rows_and_empty_input(spark):
    verdicts = values(
        quality_rules.apply_quality_rules(
            make_edge_case_documents(spark), max_host_rate=1.0
        ),
        "doc_id",
        "kept",
    )
    assert len(verdicts) == len(EDGE_CASE_ROWS)
    assert [doc_id for doc_id, is_kept in verdicts if is_kept] == [
        None,
        1,
        1,
        2,
        2,
        2**63 - 1,
    ]
    assert values(quality_rules.apply_quality_rules(make_documents(spark, []))) == []


def test_query_matches_reference_sql(spark, medium_tables):
    connection = duckdb.connect()
    connection.sql(
        f"CREATE VIEW documents AS SELECT * FROM '{medium_tables}/documents.parquet'"
    )
    assert_same_rows(
        queries.quality_verdicts(spark, medium_tables).toArrow(),
        pa.table(connection.sql(QUALITY_VERDICTS_SQL)),
    )
