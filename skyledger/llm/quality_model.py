"""A k-nearest-neighbours classifier for document quality.

Each text is represented as a bag of terms: its words, their shapes, and whether each word is part of a repeated phrase.
Latent semantic analysis of the labelled sample reduces the weighted bags to low-dimensional unit vectors. The sample's
vectors are broadcast, and documents are compared with all of them by brute force, one batch at a time.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, explode

from skyledger.llm.batches import add_batch_columns, to_list_array, sum_over_chunks
from skyledger.llm.sampling import sample_training_documents
from skyledger.llm.words import (
    DENSE_CELLS,
    TermCounts,
    WordSpans,
    build_term_index,
    count_terms,
    mix64,
    to_utf8_bytes,
)
from skyledger.scratch import temporary_tables

TERM_BITS = 20
POWER_ITERATIONS = 2

_TIE_TOLERANCE = 1e-9
_MAX_SHAPE_LENGTH = 8

# Word shape classes: uppercase letters, digits and other letters. Every other ASCII character is its own class.
_BYTE_CLASSES = np.arange(256, dtype=np.uint64)
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_CLASSES[ord("0") : ord("9") + 1] = ord("0")
_BYTE_CLASSES[ord("a") : ord("z") + 1] = _BYTE_CLASSES[128:] = ord("a")


def _extract_term_counts(texts: pa.Array) -> TermCounts:
    words = WordSpans(to_utf8_bytes(texts))
    hashes = words.hashes()
    length_buckets = (
        np.minimum(words.ends - words.starts, _MAX_SHAPE_LENGTH).view(np.uint64) // 4
    )
    shapes = (
        _BYTE_CLASSES[words.data[words.starts]] << 16
        | _BYTE_CLASSES[words.data[words.ends - 1]] << 8
        | length_buckets
    )
    repetition_features = words.repeated(hashes, 3) + np.uint64(1 << 24)
    terms = (
        np.stack([hashes, mix64(shapes), mix64(repetition_features)])
        >> (64 - TERM_BITS)
    ).astype(np.uint32)
    return count_terms(
        len(texts),
        (terms | words.owner.astype(np.uint32) << TERM_BITS).ravel(),
        TERM_BITS,
    )


class LatentSpace(NamedTuple):
    """A latent semantic projection. ``columns`` maps each term to its row in ``basis``."""

    columns: np.ndarray
    basis: np.ndarray

    def bags(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Return dense document-term blocks holding the square root of each vocabulary term's relative frequency."""
        terms = _extract_term_counts(texts)
        term_frequencies = terms.count / terms.totals(terms.count)[terms.owner]
        return terms.dense_blocks(
            self.columns, len(self.basis), np.sqrt(term_frequencies)
        )

    def power_step(self, batch: pa.RecordBatch) -> np.ndarray:
        return sum(block.T @ (block @ self.basis) for block in self.bags(batch["text"]))

    def embed(self, texts: pa.Array) -> np.ndarray:
        vectors = np.vstack([block @ self.basis for block in self.bags(texts)])
        return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(
            _TIE_TOLERANCE
        )


class QualityModel(NamedTuple):
    """A k-NN model that stores the labelled documents as unit ``vectors`` in a latent space."""

    space: LatentSpace
    vectors: np.ndarray
    labels: np.ndarray

    def vote(self, texts: pa.Array, num_neighbours: int) -> np.ndarray:
        scores = np.full(len(texts), self.labels.mean() if len(self.labels) else 0.5)
        if not self.vectors.size:
            return scores
        embeddings = self.space.embed(texts)
        batch_size = max(1, DENSE_CELLS // len(self.labels))
        kth_index = -min(num_neighbours, len(self.labels))
        for start in range(0, len(texts), batch_size):
            similarities = embeddings[start : start + batch_size] @ self.vectors.T
            weights = similarities * (
                similarities
                > (
                    np.partition(similarities, kth_index, axis=1)[:, [kth_index]]
                    - _TIE_TOLERANCE
                ).clip(_TIE_TOLERANCE)
            )
            total_weight = weights.sum(axis=1)
            np.divide(
                weights @ self.labels,
                total_weight,
                out=scores[start : start + batch_size],
                where=total_weight > 0,
            )
        return scores.round(9)


@temporary_tables()
def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = 4096,
    vocab_size: int = 2048,
    dimensions: int = 32,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on the ``text`` of at most ``sample_rows`` documents whose ``quality`` in ``labels`` is 0 or 1.

    The vocabulary is the ``vocab_size`` terms with the highest document frequency in the sample. Other label values,
    including null, are ignored. If an id has several labels, the lowest is used.
    """
    valid_labels = labels.select(
        "doc_id", col("quality").cast("double").alias("label")
    ).filter(col("label").isin(0, 1))
    sample = sample_training_documents(documents, valid_labels, sample_rows)

    def extract_distinct_terms(texts: pa.Array) -> list:
        terms = _extract_term_counts(texts)
        return [to_list_array(terms.term, terms.totals())]

    document_terms = add_batch_columns(
        sample, "text", extract_distinct_terms, "terms array<int>"
    ).select(explode("terms").alias("term"))
    vocabulary = (
        document_terms.groupBy("term")
        .count()
        .orderBy(desc("count"), "term")
        .limit(vocab_size)
        .toArrow()
    )
    initial_basis = np.random.default_rng(seed).standard_normal(
        (len(vocabulary), min(dimensions, len(vocabulary)))
    )
    space = LatentSpace(
        build_term_index(vocabulary["term"].to_numpy(), TERM_BITS), initial_basis
    )
    for _ in range(POWER_ITERATIONS):
        space = space._replace(
            basis=np.linalg.qr(
                sum_over_chunks(sample, space.power_step, initial_basis.shape)
            ).Q
        )

    embedded_sample = add_batch_columns(
        sample, "text", lambda texts: [list(space.embed(texts))], "vector array<double>"
    )
    training_table = (
        embedded_sample.select("doc_id", "label", "vector").toArrow().sort_by("doc_id")
    )
    vectors = (
        training_table["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(training_table), initial_basis.shape[1])
    )
    return QualityModel(space, vectors, training_table["label"].to_numpy())


def score_quality(
    documents: DataFrame, model: QualityModel, num_neighbours: int = 5
) -> DataFrame:
    """Add ``score``: the mean label of the full ``text``'s nearest labelled neighbours, weighted by cosine similarity.

    All neighbours tied for k-th place are included. A text with no similar neighbour, such as a null or empty one, gets
    the fraction of positive training labels, or 0.5 if the training set was empty. Returns one row per input row,
    including duplicates, with other columns unchanged. No shuffle is required.
    """
    return add_batch_columns(
        documents,
        "text",
        lambda texts: [model.vote(texts, num_neighbours)],
        "score double",
    )
