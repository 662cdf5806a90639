"""Shared tests for the quality and toxicity classifiers: held-out accuracy and edge case handling."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from skyledger.llm import queries
from skyledger.llm.quality_model import fit_quality_model, score_quality
from skyledger.llm.sampling import in_fold
from skyledger.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.building import make_dataframe, values
from tests.llm.corpus import (
    LABEL_SCHEMA,
    EDGE_CASE_ROWS,
    make_documents,
    make_documents_from_texts,
    make_edge_case_documents,
    with_conflicting_columns,
)

CLASSIFIERS = [(fit_quality_model, score_quality), (fit_toxicity_model, score_toxicity)]


@pytest.mark.parametrize(
    ("query", "label", "fold"),
    [
        (queries.quality_scores, "quality", (3, 1)),
        (queries.toxicity_scores, "toxic", (4, 2)),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, large_tables, tmp_path, query, label, fold
):
    labels_df = queries.read_table(spark, large_tables, "labels")
    flipped_label = when(in_fold(*fold), 1 - col(label)).otherwise(col(label))
    labels_df.withColumn(label, flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{large_tables}/documents.parquet")

    confusion_matrix = Counter(
        values(
            query(spark, str(tmp_path)).filter("held_out").join(labels_df, "doc_id"),
            label,
            "predicted",
        )
    )
    for class_id in (0, 1):
        assert confusion_matrix[class_id, class_id] >= 0.9 * (
            confusion_matrix[class_id, 0] + confusion_matrix[class_id, 1]
        )
        assert (
            confusion_matrix[class_id, class_id]
            >= 0.9 * (confusion_matrix[0, class_id] + confusion_matrix[1, class_id])
            > 50
        )


@pytest.mark.parametrize(("fit", "score"), CLASSIFIERS)
def test_handles_edge_case_rows_and_labels(spark, fit, score):
    label_rows = [
        (1, 1, 0),
        (1, 1, 0),
        (2, 0, 1),
        (2, 1, 1),
        (5, 1, 0),
        (6, 0, 0),
        (8, None, 7),
        (None, 1, 1),
        (99, 1, 1),
    ]
    documents_df = make_edge_case_documents(spark)
    model = fit(
        documents_df,
        with_conflicting_columns(
            make_dataframe(spark, LABEL_SCHEMA, [*label_rows, (2**63 - 1, 1, 0)])
        ),
    )
    scores = values(score(documents_df, model), "doc_id", "score", "label")
    assert len(scores) == len(EDGE_CASE_ROWS)
    assert all(
        0 <= value <= 1 and passthrough == "mine" for _, value, passthrough in scores
    )
    assert len({value for doc_id, value, _ in scores if doc_id in (5, 6, 7)}) == 1


@pytest.mark.parametrize(("fit", "score"), CLASSIFIERS)
def test_fits_on_empty_texts_with_single_class(spark, fit, score):
    documents_df = make_documents_from_texts(spark, ["", None, "some text"])
    scores = values(
        score(
            documents_df,
            fit(
                documents_df,
                make_dataframe(spark, LABEL_SCHEMA, [(0, 1, 1), (1, 1, 1)]),
            ),
        ),
        "score",
    )
    assert len(scores) == 3 and all(0.3 < value <= 1 for (value,) in scores)


@pytest.mark.parametrize(("fit", "score"), CLASSIFIERS)
def test_handles_empty_training_and_scoring_input(spark, fit, score):
    model = fit(make_documents(spark, []), make_dataframe(spark, LABEL_SCHEMA, []))
    assert values(score(make_documents(spark, []), model)) == []
    [(value,)] = values(
        score(make_documents_from_texts(spark, ["some text"]), model), "score"
    )
    assert 0 < value <= 0.5
