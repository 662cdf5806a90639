import itertools
import random

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import near_dedup, queries
from skyledger.llm.minhash import MinHasher, hashed_shingles
from skyledger.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from skyledger.llm.statements import NEAR_DUPLICATES_SQL
from skyledger.operators import joins
from skyledger.schemas import LONG, TEXT, schema
from tests import brute_force
from tests.building import make_dataframe, values
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    make_documents,
    make_documents_from_texts,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def shingles(text: str) -> set[tuple]:
    words = split_words(text.encode().lower().decode())
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))} - {()}


def expected_duplicate_pairs(texts: list[str]) -> list[tuple[int, int]]:
    pairs = itertools.combinations(enumerate(map(shingles, texts)), 2)
    return [
        (m, n) for (m, a), (n, b) in pairs if a and 100 * len(a & b) >= 75 * len(a | b)
    ]


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(3)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def tangled() -> list[str]:
    """Return texts that are hard to deduplicate.

    Includes clusters near the similarity threshold (one without its original text), shared boilerplate,
    a transitive chain of overlapping texts, and very short texts.
    """
    tokens = [f"w{n}" for n in range(400)]
    texts = [generate_text(1, 120)] * 3 + [
        apply_random_edits(generate_text(n % 2 + 1, 120), 1 + n % 5, n)
        for n in range(120)
    ]
    texts += [
        f"{generate_text(3, 90)} {generate_text(100 + n, 3 + n % 50)}"
        for n in range(100)
    ]
    texts += [" ".join(tokens[n : n + 74]) for n in range(0, 200, 10)] + [
        " ".join(tokens[201:275])
    ]
    texts += [
        "A b",
        "a\tB\n",
        "a b c",
        "É",
        "é",
        "",
        " ",
        "x x x x x",
        "x x x x x x x",
        "x x x x",
    ]
    random.Random(0).shuffle(texts)
    return texts


def test_groups_match_brute_force(spark, tangled):
    component_ids = {
        n: min(group)
        for group in brute_force.reference_connected_components(
            expected_duplicate_pairs(tangled)
        )
        for n in group
    }
    expected = [
        (n, len(shingles(text)), component_ids.get(n, n), component_ids.get(n, n) == n)
        for n, text in enumerate(tangled)
    ]
    assert (
        values(near_duplicate_groups(make_documents_from_texts(spark, tangled)))
        == expected
    )


def collect_candidate_pairs(spark, texts: list[str]) -> set[tuple]:
    rows = [(n, n, len(shingles(text)), text) for n, text in enumerate(texts)]
    nodes_df = make_dataframe(
        spark, schema(node=LONG, component=LONG, size=LONG, text=TEXT), rows
    )
    return set(values(near_dedup._find_candidate_pairs(nodes_df, SimilarityConfig())))


def test_prefix_filter_retains_all_duplicate_pairs(spark, tangled):
    assert set(expected_duplicate_pairs(tangled)) <= collect_candidate_pairs(
        spark, tangled
    )


def test_shared_boilerplate_alone_yields_no_candidate_pairs(spark):
    assert (
        collect_candidate_pairs(
            spark,
            [
                f"{generate_text(3, 90)} {generate_text(100 + n, 22 + n % 50)}"
                for n in range(300)
            ],
        )
        == set()
    )


@pytest.mark.parametrize(("length", "shift"), [(8, 1), (40, 6), (3000, 1000)])
def test_minhash_signatures_estimate_jaccard_similarity(length, shift):
    texts = [
        " ".join(f"{pair}w{n + start}" for n in range(length))
        for pair in range(100)
        for start in (0, shift)
    ]
    signatures = MinHasher(48, 5).signatures(*hashed_shingles(pa.array(texts), 5))
    assert signatures.all()
    similarity = (length - 4 - shift) / (length - 4 + shift)
    assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(
        similarity, abs=0.02
    )


def test_query_matches_reference_sql_when_tables_exceed_broadcast_limit(
    spark, medium_tables, monkeypatch
):
    monkeypatch.setattr(joins, "fits_in", lambda df, limit: False)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 40)
    connection = duckdb.connect()
    connection.sql(
        f"CREATE VIEW documents AS SELECT * FROM '{medium_tables}/documents.parquet'"
    )
    assert_same_rows(
        queries.near_duplicates(spark, medium_tables).toArrow(),
        pa.table(connection.sql(NEAR_DUPLICATES_SQL)),
    )


def test_handles_edge_case_rows(spark):
    corpus_df = with_conflicting_columns(
        make_documents(
            spark,
            [
                *EDGE_CASE_ROWS,
                (10, f"{VERY_LONG_TEXT} more"),
                (11, generate_text(4).upper()),
            ],
        )
    )
    groups = values(near_duplicate_groups(corpus_df), "doc_id", "component_id", "kept")
    retained_ids = [None, 1, 1, 2, 2, 5, 6, 7, 8, 10, 11]
    assert [row for row in groups if row[2]] == [(n, n, True) for n in retained_ids]
    assert [row for row in groups if not row[2]] == [
        (None, 11, False),
        (2**63 - 1, 10, False),
    ]

    deduplicated_df = drop_near_duplicates(corpus_df)
    assert deduplicated_df.columns == corpus_df.columns
    assert values(deduplicated_df, "doc_id") == [
        (n,) for n in (None, 1, 2, 2, 5, 6, 7, 8, 10, 11)
    ]


def test_empty_input_returns_no_rows(spark):
    assert values(near_duplicate_groups(make_documents(spark, []))) == []
