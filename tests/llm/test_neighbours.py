import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import ArrayType

from skyledger.llm import neighbours, queries
from skyledger.schemas import DOUBLE, LONG, schema
from tests.building import make_dataframe, values
from tests.explaining import get_plan_operators
from tests.llm.corpus import with_conflicting_columns

EMBEDDING_SCHEMA = schema(vec_id=LONG, embedding=ArrayType(DOUBLE))


def assert_knn_recall(results: list[tuple], vectors: np.ndarray, k: int = 20) -> None:
    dot_products = vectors @ vectors.T
    np.fill_diagonal(dot_products, -np.inf)
    query_ids = range(0, len(vectors), 20)
    assert [row[:2] for row in results] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, k + 1)
    ]
    assert results == sorted(results, key=lambda row: (row[0], -row[3], row[2]))
    assert [row[3] for row in results] == pytest.approx(
        [dot_products[row[0], row[2]] for row in results], rel=1e-12
    )
    ground_truth = {
        (query_id, vec_id)
        for query_id in query_ids
        for vec_id in np.argsort(-dot_products[query_id])[:k]
    }
    assert len(
        ground_truth.intersection((row[0], row[2]) for row in results)
    ) >= 0.98 * len(ground_truth)


def test_recall_against_brute_force(spark, large_tables):
    table = pq.read_table(f"{large_tables}/embeddings.parquet").sort_by("vec_id")
    result_df = queries.nearest_neighbours(spark, large_tables)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert not [
        op for op in get_plan_operators(result_df) if "Join" in op or "Cartesian" in op
    ]
    assert_knn_recall(values(result_df), np.array(table["embedding"].to_pylist()))


def test_recall_with_many_blocks_varying_norms_and_dense_cluster(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(0.3, 1, (900, 24)) * rng.lognormal(0, 0.5, (900, 1))
    vectors[::3] = 3 * vectors[0] + rng.normal(0, 0.01, (300, 24))
    embeddings_df = make_dataframe(spark, EMBEDDING_SCHEMA, enumerate(vectors.tolist()))
    result_df = neighbours.search(
        neighbours.build_index(embeddings_df),
        embeddings_df.filter("vec_id % 20 = 0"),
        block_rows=40,
    )
    assert_knn_recall(values(result_df), vectors)


def test_error_bounds_are_calibrated_and_prune_most_candidates(monkeypatch):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((8000, 64))
    quantizer = neighbours.Quantizer(
        np.zeros(64), np.linalg.qr(rng.standard_normal((256, 64))).Q.T
    )
    embeddings = pa.array(list(vectors))
    codes, scale, error = quantizer.encode(embeddings)
    signs = (
        np.unpackbits(np.frombuffer(b"".join(codes), np.uint8)).reshape(8000, 256) * 2.0
        - 1
    )
    direction = vectors[0] / np.linalg.norm(vectors[0])
    z_scores = (
        signs @ (direction @ quantizer.rotation) * scale - vectors @ direction
    ) / error
    assert abs(z_scores.mean()) < 0.05 and 0.9 < z_scores.std() < 1.1

    def spy_rerank(search, rows, offset, candidate_mask):
        rerank_counts.append(candidate_mask.sum())
        original_rerank(search, rows, offset, candidate_mask)

    rerank_counts = []
    original_rerank = neighbours._BlockSearch._rerank
    monkeypatch.setattr(neighbours._BlockSearch, "_rerank", spy_rerank)
    entries = pa.table(
        {
            "vec_id": range(8000),
            "embedding": embeddings,
            "code": codes,
            "scale": scale,
            "error": error,
        }
    )
    neighbours._BlockSearch(quantizer, entries[:50], entries, 20, True).run(2.5)
    assert sum(rerank_counts) < 0.15 * 50 * 8000


def test_handles_invalid_vectors_ties_and_duplicate_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0]),
        (1, [-1.0, 0.0]),
        (1, [9.0, 9.0]),
    ]
    rows += [
        (None, [5.0, 5.0]),
        *[(20 * n, vector) for n, vector in enumerate(invalid_vectors, start=1)],
    ]
    embeddings_df = with_conflicting_columns(
        make_dataframe(spark, EMBEDDING_SCHEMA, rows)
    )
    result_df = neighbours.search(
        neighbours.build_index(embeddings_df), embeddings_df.filter("vec_id % 20 = 0")
    )
    assert values(result_df) == [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0)]


def test_ties_are_broken_by_smallest_id(spark):
    embeddings_df = make_dataframe(
        spark, EMBEDDING_SCHEMA, [(n, [0.1, 0.7, -0.3]) for n in range(3000)]
    )
    result_df = neighbours.search(
        neighbours.build_index(embeddings_df), embeddings_df.filter("vec_id = 1"), k=3
    )
    assert values(result_df, "vec_id") == [(0,), (2,), (3,)]


def test_empty_index_returns_no_rows(spark):
    index = neighbours.build_index(make_dataframe(spark, EMBEDDING_SCHEMA, []))
    assert (
        values(neighbours.search(index, make_dataframe(spark, EMBEDDING_SCHEMA, [])))
        == []
    )
    assert (
        values(
            neighbours.search(
                index, make_dataframe(spark, EMBEDDING_SCHEMA, [(1, [1.0])])
            )
        )
        == []
    )
