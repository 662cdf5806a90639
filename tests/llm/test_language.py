import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from skyledger.llm import language, queries
from skyledger.llm.sampling import in_fold
from tests.building import collect_records, values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    make_documents,
    make_documents_from_texts,
    make_edge_case_documents,
    generate_text,
)


@pytest.fixture(scope="module")
def model(spark) -> language.LanguageModel:
    rows = [
        (n, generate_text(n, 60, lang), lang)
        for n, lang in enumerate(["en"] * 150 + ["de"] * 30 + ["ru"] * 4)
    ]
    return language.fit_language_model(
        make_documents(spark, rows), sample_rows=90, landmarks=24
    )


def test_kernel_counts_distinct_shared_ngrams():
    def extract_ngrams(text: str) -> set[str]:
        padded = f"  {text}    "
        return {
            padded[start : start + length]
            for start in range(len(text) + 4)
            for length in (1, 2, 3)
        }

    ngram_counts = language.count_char_ngrams(["Banana, é", "bandana é"], 3)
    left_terms, right_terms = (
        set(ngram_counts.term[ngram_counts.owner == n]) for n in (0, 1)
    )
    assert (len(left_terms), len(left_terms & right_terms)) == (
        len(extract_ngrams("banana  é")),
        len(extract_ngrams("banana  é") & extract_ngrams("bandana é")),
    )


def test_identifies_held_out_languages_without_leakage(spark, medium_tables, tmp_path):
    predictions_df = queries.languages(spark, medium_tables)
    expected_langs = {
        row["doc_id"]: row["lang"]
        for row in pq.read_table(f"{medium_tables}/documents.parquet").to_pylist()
    }
    is_correct = [
        row["lang_pred"] == expected_langs[row["doc_id"]]
        for row in collect_records(predictions_df)
        if row["held_out"]
    ]
    assert len(is_correct) > 200 and sum(is_correct) >= 0.98 * len(is_correct)

    corrupted_lang = when(in_fold(4, 2), "wrong").otherwise(col("lang"))
    documents_df = queries.read_table(spark, medium_tables).withColumn(
        "lang", corrupted_lang
    )
    documents_df.write.parquet(f"{tmp_path}/documents.parquet")
    rerun_df = queries.languages(spark, str(tmp_path))
    assert values(rerun_df, "doc_id", "lang_pred") == values(
        predictions_df, "doc_id", "lang_pred"
    )


def test_handles_rare_languages_long_texts_and_unseen_scripts(spark, model):
    texts = [generate_text(999, 30, lang) for lang in SYLLABLES] + [
        "a " * 5000 + generate_text(5, 200, "de"),
        "12 + 3!",
        "これは日本語です",
    ]
    documents_df = make_documents_from_texts(spark, texts)
    predictions = values(
        language.identify_language(documents_df, model), "doc_id", "lang_pred", "score"
    )
    assert [row[1] for row in predictions[:5]] == [*SYLLABLES, "de", "und"]
    assert (
        min(row[2] for row in predictions[:3]) > 0.7
        and predictions[4][2] == 0
        and predictions[5][2] < 0.4
    )
    assert values(
        language.filter_by_language_score(documents_df.filter("doc_id <> 3"), model),
        "doc_id",
    ) == [(0,), (1,), (2,)]


def test_handles_edge_case_rows(spark):
    documents_df = make_edge_case_documents(spark)
    model = language.fit_language_model(documents_df)
    predictions = values(
        language.identify_language(documents_df, model), "doc_id", "lang_pred", "score"
    )
    assert len(predictions) == len(EDGE_CASE_ROWS) and all(
        0 <= row[2] <= 1 for row in predictions
    )
    assert [row for row in predictions if row[1] not in ("en", "de")] == [
        (n, "und", 0.0) for n in (None, 5, 6, 7)
    ]
    assert (
        language.filter_by_language_score(documents_df, model).columns
        == documents_df.columns
    )


def test_empty_training_set_predicts_undetermined_and_keeps_alphabetic_text(spark):
    model = language.fit_language_model(make_documents(spark, []))
    documents_df = make_documents_from_texts(spark, ["word", "12"])
    assert (
        values(language.identify_language(documents_df, model), "lang_pred", "score")
        == [("und", 0.0)] * 2
    )
    assert values(language.filter_by_language_score(documents_df, model), "text") == [
        ("word",)
    ]
    assert values(language.identify_language(make_documents(spark, []), model)) == []
