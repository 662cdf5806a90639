"""Language identification using kernel ridge regression with a string kernel.

The kernel counts the distinct character n-grams, up to a maximum length, shared by two texts (the blended-spectrum
presence kernel) and is cosine-normalized. A one-vs-rest regression is fitted for each language, restricted to the
span of a few landmark texts (the Nyström method). Because the kernel is an inner product, the landmarks and
coefficients reduce to one weight matrix, so scoring a batch of texts takes a single matrix multiplication.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from skyledger.llm.batches import add_batch_columns, to_list_array, sum_over_chunks
from skyledger.llm.sampling import sample_training_documents
from skyledger.llm.words import TermCounts, build_term_index, count_terms, to_strings
from skyledger.scratch import temporary_tables

UNDETERMINED = "und"

# N-grams are hashed to this many bits, which bounds the model size regardless of script or text length.
GRAM_BITS = 18


def count_char_ngrams(texts: list[str], max_gram: int) -> TermCounts:
    """Count the character n-grams of each full, lowercased text, treating ASCII non-letters as spaces."""
    padding = " " * (max_gram - 1)
    padded = [padding + text.lower() + padding for text in texts]
    code_points = np.frombuffer(
        "".join([*padded, padding]).encode("utf-32-le"), np.uint32
    )
    code_points = np.where(
        (code_points > 127) | (code_points - np.uint32(ord("a")) < 26),
        code_points,
        np.uint32(ord(" ")),
    )
    doc_keys = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << GRAM_BITS,
        [len(text) for text in padded],
    )
    keys = np.empty((max_gram, len(doc_keys)), np.uint32)
    hashes = np.ones(len(doc_keys), np.uint32)
    for offset in range(max_gram):
        hashes = (
            (hashes ^ (hashes >> 15)) + code_points[offset : offset + len(doc_keys)]
        ) * np.uint32(0x9E3779B1)
        keys[offset] = doc_keys | hashes >> (32 - GRAM_BITS)
    return count_terms(len(texts), keys.ravel(), GRAM_BITS)


def _project_presence_vectors(
    ngrams: TermCounts, term_index: np.ndarray, matrix: np.ndarray
) -> np.ndarray:
    """Multiply the texts' L2-normalized presence vectors by a matrix with one row per known n-gram."""
    blocks = ngrams.dense_blocks(
        term_index, len(matrix), np.ones(len(ngrams.term), matrix.dtype)
    )
    return (
        np.vstack([block @ matrix for block in blocks])
        / np.sqrt(ngrams.totals().clip(1))[:, None]
    )


class LanguageModel(NamedTuple):
    """A fitted language classifier.

    ``weights`` has one column per language and one row per landmark n-gram. ``columns`` maps n-gram hashes to those rows.
    """

    languages: list[str]
    max_gram: int
    columns: np.ndarray
    weights: np.ndarray

    def predict(self, chunk: pa.Array) -> list:
        if not self.languages:
            return [[UNDETERMINED] * len(chunk), np.zeros(len(chunk))]
        texts = to_strings(chunk)
        ngrams = count_char_ngrams(texts, self.max_gram)
        decision_scores = _project_presence_vectors(ngrams, self.columns, self.weights)
        positive_scores = decision_scores.clip(0)
        coverage = ngrams.totals(
            ngrams.count * (self.columns[ngrams.term] >= 0)
        ) / ngrams.totals(ngrams.count).clip(1)
        score = (
            coverage
            * positive_scores.max(axis=1)
            / positive_scores.sum(axis=1).clip(1e-12)
        )
        has_letter = [any(map(str.isalpha, text)) for text in texts]
        predictions = np.array(self.languages, object)[decision_scores.argmax(axis=1)]
        return [
            np.where(has_letter, predictions, UNDETERMINED),
            np.where(has_letter, score.round(9), 0.0),
        ]


@temporary_tables()
def fit_language_model(
    documents_df: DataFrame,
    sample_rows: int = 4096,
    landmarks: int = 256,
    max_gram: int = 3,
    reg_param: float = 0.1,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang`` from at most ``sample_rows`` documents, balanced across languages.

    Rows with no id, no language or no letters are ignored. If none remain, the model has no languages.
    """
    labels_df = documents_df.select("doc_id", col("lang").cast("string").alias("label"))
    sample_df = sample_training_documents(
        documents_df, labels_df, sample_rows, balanced=True
    ).filter(_has_letter())
    languages = sorted(
        row.label for row in sample_df.select("label").distinct().collect()
    )
    if not languages:
        return LanguageModel([], max_gram, np.zeros(0, np.int32), np.zeros((0, 0)))

    def extract_ngrams(chunk: pa.Array) -> list:
        ngrams = count_char_ngrams(to_strings(chunk), max_gram)
        return [to_list_array(ngrams.term, ngrams.totals())]

    landmarks_df = add_batch_columns(
        sample_df.orderBy("turn", "doc_id").limit(landmarks),
        "text",
        extract_ngrams,
        "grams array<int>",
    )
    landmark_ngrams = (
        landmarks_df.select("doc_id", "grams")
        .toArrow()
        .sort_by("doc_id")["grams"]
        .combine_chunks()
    )
    vocabulary, row_indices = np.unique(
        landmark_ngrams.flatten().to_numpy(), return_inverse=True
    )
    term_index = build_term_index(vocabulary, GRAM_BITS)
    num_landmarks = len(landmark_ngrams)
    presence = np.zeros((len(vocabulary), num_landmarks), bool)
    presence[row_indices, landmark_ngrams.value_parent_indices().to_numpy()] = True
    scale = (presence.sum(axis=0) ** -0.5).astype(np.float32)

    def build_normal_equations(batch: pa.RecordBatch) -> np.ndarray:
        kernel = _project_presence_vectors(
            count_char_ngrams(to_strings(batch["text"]), max_gram),
            term_index,
            presence * scale,
        )
        targets = np.equal.outer(
            np.array(batch["label"].to_pylist(), object), np.array(languages, object)
        )
        return kernel.T @ np.hstack([kernel, targets])

    sums = sum_over_chunks(
        sample_df,
        build_normal_equations,
        (num_landmarks, num_landmarks + len(languages)),
    )
    basis = presence * scale
    coefficients = np.linalg.lstsq(
        sums[:, :num_landmarks] + reg_param * (basis.T @ basis),
        sums[:, num_landmarks:],
        rcond=1e-10,
    )[0]
    return LanguageModel(
        languages,
        max_gram,
        term_index,
        (basis @ coefficients.astype(np.float32)).astype(float),
    )


def identify_language(documents_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1, both computed only from the full ``text``.

    The score is the predicted language's share of all positive decision scores, multiplied by the fraction of the
    text's n-grams known to the model, so it is low for mixed-language text and unseen scripts. Ties go to the first
    language in code point order. Text that is null or has no letters is labeled ``und`` with score 0, as is all text
    if the model has no languages. Returns one row per input row, including duplicates, with other columns unchanged
    and no shuffle.
    """
    return add_batch_columns(
        documents_df, "text", model.predict, "lang_pred string, score double"
    )


def filter_by_language_score(
    documents_df: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Return the rows whose language is identified with a score of at least ``min_score``, with columns unchanged.

    Text that is null or has no letters is always dropped. If the model has no languages, all other rows are kept.
    """
    if not model.languages:
        return documents_df.filter(_has_letter())
    predictions_df = identify_language(
        documents_df.select("text", struct("*").alias("row")), model
    )
    return predictions_df.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    ).select("row.*")


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")
