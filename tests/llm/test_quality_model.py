import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm.quality_model import fit_quality_model, score_quality
from tests.building import make_dataframe, values
from tests.llm.corpus import LABEL_SCHEMA, make_documents_from_texts, generate_text


def test_knn_scores_match_brute_force_and_include_all_tied_neighbours(spark):
    train_texts = [generate_text(n, 30) for n in range(40)] + ["SAME!! SAME!!"] * 8
    labels = np.array([n % 3 > 0 for n in range(40)] + [1, 1, 0, 0, 0, 0, 0, 0])
    model = fit_quality_model(
        make_documents_from_texts(spark, train_texts),
        make_dataframe(spark, LABEL_SCHEMA, enumerate(labels.tolist())),
    )
    test_texts = [generate_text(n, 30) for n in range(100, 120)]
    similarities = (
        model.space.embed(pa.array(test_texts))
        @ model.space.embed(pa.array(train_texts)).T
    )
    neighbour_indices = [np.argsort(-row)[:5] for row in similarities]
    expected = [
        np.average(labels[top_k], weights=row[top_k])
        for row, top_k in zip(similarities, neighbour_indices)
    ]

    scores = values(
        score_quality(
            make_documents_from_texts(spark, [*test_texts, "SAME!! SAME!!", ""]), model
        ),
        "doc_id",
        "score",
    )
    assert [score for _, score in scores] == pytest.approx(
        [*expected, 0.25, labels.mean()]
    )
