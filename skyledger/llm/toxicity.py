"""Toxicity scoring based on clauses matched by the abuse grammar.

Labelled documents are used in two ways: to extend the grammar's insult lexicon, in any language, with words and stems
that are frequent in toxic documents and rare elsewhere, and to calibrate clause weights into a probability.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    desc,
    get,
    inline,
    length,
    lit,
    lower,
    regexp_extract_all,
    replace,
    substring,
    transform,
)

from skyledger.functions.columns import sum_columns
from skyledger.llm.abuse_grammar import (
    ROLE_WORDS,
    Machine,
    compose_transducers,
    score_clause,
)
from skyledger.llm.batches import add_batch_columns
from skyledger.llm.columns import bind, named_struct
from skyledger.llm.sampling import sample_training_documents
from skyledger.llm.words import to_strings
from skyledger.scratch import materialize_with_metrics, temporary_tables

TOKEN_PATTERN = r"[\p{L}\p{M}]+(?:'\p{L}+)?"
STEM_LENGTH = 5

# Training assumptions: the fraction of terms that are insults, and the fraction of insult occurrences that are toxic.
INSULT_PRIOR = 1e-4
INSULT_TOXIC_SHARE = 0.95

# Coefficients used without labels: intercept, maximum clause weight, total weight and weight density.
DEFAULT_COEFFICIENTS = (-3.5, 2.0, 0.5, 0.3)

_DEFAULT_WORD_ROLE = ("other", 0.0)
_FINDINGS_SCHEMA = "clauses array<struct<start: long, end: long, weight: double>>"


class Matcher:
    """Tags words with their roles and runs the composed grammar on each candidate clause."""

    def __init__(self, insults: dict[str, float]):
        """``insults`` maps learned words and stems (marked by a trailing hyphen) to confidence scores."""
        learned_roles = {
            term: ("insult", confidence) for term, confidence in insults.items()
        }
        builtin_roles = {
            word: (role, 1.0)
            for role, words in ROLE_WORDS.items()
            for word in words.split()
        }
        self._machine: Machine = compose_transducers()
        self._stems = {
            term[:-1]: entry
            for term, entry in learned_roles.items()
            if term.endswith("-")
        }
        self._words = learned_roles | builtin_roles
        self._triggers = {
            word
            for word, (role, _) in self._words.items()
            if role in ("insult", "violence", "doom")
        }
        self._token = regex.compile(rf"{TOKEN_PATTERN}|[,“”]")
        self._clause = regex.compile(r"[^.!?;\n]+")
        self._opening_quote = regex.compile(r'(?<![^\s(])"(?=\S)')

    def _tokens(self, text: str) -> list[str]:
        if '"' in text:
            text = self._opening_quote.sub("“", text).replace('"', "”")
        return self._token.findall(text.lower().replace("’", "'"))

    def _may_match(self, tokens: list[str]) -> bool:
        stems = (token[:STEM_LENGTH] for token in tokens)
        return not self._triggers.isdisjoint(
            tokens
        ) or not self._stems.keys().isdisjoint(stems)

    def _role(self, token: str) -> tuple[str, float]:
        return self._words.get(token) or self._stems.get(
            token[:STEM_LENGTH], _DEFAULT_WORD_ROLE
        )

    def _clauses(self, text: str) -> Iterator[tuple[int, int, float]]:
        for clause in self._clause.finditer(text):
            tokens = self._tokens(clause[0])
            if self._may_match(tokens) and (
                weight := score_clause(self._machine, map(self._role, tokens))
            ):
                yield *clause.span(), weight

    def match(self, batch: pa.Array) -> tuple[list, np.ndarray]:
        """Return the matched clauses for each text and the feature matrix used for calibration."""
        clauses, features = [], []
        for text in to_strings(batch):
            tokens = self._tokens(text)
            clauses.append(list(self._clauses(text)) if self._may_match(tokens) else [])
            weights = [weight for _, _, weight in clauses[-1]]
            features.append(
                [
                    max(weights, default=0),
                    sum(weights),
                    100 * sum(weights) / (len(tokens) + 100),
                ]
            )
        return clauses, np.column_stack([np.ones(len(batch)), np.log1p(features)])


class ToxicityModel(NamedTuple):
    """Learned insults and coefficients. Without labels, use ``ToxicityModel({})`` for the English grammar alone."""

    insults: dict[str, float]
    coefficients: tuple[float, ...] = DEFAULT_COEFFICIENTS


@temporary_tables()
def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = 8192,
    max_insults: int = 10_000,
) -> ToxicityModel:
    """Fit a model on the ``text`` of up to ``sample_rows`` documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Other values, including null, are ignored. If an id has multiple labels, the minimum is used. Insults are only
    learned if both classes are present, and an empty sample leaves the coefficients at their defaults.
    """
    valid_labels = labels.select(
        "doc_id", col("toxic").cast("double").alias("label")
    ).filter(col("label").isin(0, 1))
    sample = sample_training_documents(documents, valid_labels, sample_rows)
    insults = _learn_insults(sample, max_insults)
    matcher = Matcher(insults)
    featurized = add_batch_columns(
        sample,
        "text",
        lambda batch: [list(matcher.match(batch)[1])],
        "figures array<double>",
    )
    examples = (
        featurized.select("doc_id", "label", "figures").toArrow().sort_by("doc_id")
    )
    features = np.array(examples["figures"].to_pylist()).reshape(
        -1, len(DEFAULT_COEFFICIENTS)
    )
    return ToxicityModel(insults, _calibrate(features, examples["label"].to_numpy()))


def _learn_insults(sample: DataFrame, limit: int) -> dict[str, float]:
    """Return up to ``limit`` terms whose probability of being an insult exceeds 0.5.

    Occurrences are deduplicated by context (previous and next word), so duplicated text adds no evidence.
    """
    words = regexp_extract_all(
        replace(lower("text"), lit("’"), lit("'")), lit(TOKEN_PATTERN), 0
    )

    def add_context(words: Column) -> Column:
        def to_occurrence(word: Column, index: Column) -> Column:
            return named_struct(
                word=word, context=F.hash(get(words, index - 1), get(words, index + 1))
            )

        return transform(words, to_occurrence)

    occurrences = sample.select("label", inline(bind(words, add_context)))
    contexts = occurrences.groupBy("word", "context").agg(F.min("label").alias("label"))
    word_counts = contexts.groupBy("word").agg(
        F.sum("label").alias("toxic"), F.sum(1 - col("label")).alias("clean")
    )
    word_counts, totals = materialize_with_metrics(
        word_counts, toxic=F.sum("toxic"), clean=F.sum("clean")
    )
    if not totals["toxic"] or not totals["clean"]:
        return {}
    base_rate = totals["toxic"] / (totals["toxic"] + totals["clean"])
    toxic_rate = base_rate + INSULT_TOXIC_SHARE * (1 - base_rate)

    stem = concat(substring("word", 1, STEM_LENGTH), lit("-")).alias("word")
    stem_counts = (
        word_counts.filter(length("word") >= STEM_LENGTH)
        .groupBy(stem)
        .agg(*sum_columns("toxic", "clean"))
    )
    log_likelihood_ratio = col("toxic") * math.log(toxic_rate / base_rate) + col(
        "clean"
    ) * math.log((1 - toxic_rate) / (1 - base_rate))
    terms = word_counts.unionByName(stem_counts).select(
        "word", (log_likelihood_ratio + math.log(INSULT_PRIOR)).alias("log_odds")
    )
    top_terms = (
        terms.filter(col("log_odds") > 0).orderBy(desc("log_odds"), "word").limit(limit)
    )
    return {term: float(_logistic(log_odds)) for term, log_odds in top_terms.collect()}


def _logistic(log_odds: np.ndarray | float) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _calibrate(
    features: np.ndarray, labels: np.ndarray, ridge: float = 0.3
) -> tuple[float, ...]:
    """Fit a logistic regression with damped Newton steps, L2-regularized towards the default coefficients."""
    coefficients = defaults = np.array(DEFAULT_COEFFICIENTS)
    for _ in range(200):
        probabilities = _logistic(features @ coefficients)
        gradient = features.T @ (probabilities - labels) + ridge * (
            coefficients - defaults
        )
        hessian = (
            features.T * (probabilities * (1 - probabilities))
        ) @ features + ridge * np.eye(len(defaults))
        step = np.linalg.solve(hessian, gradient)
        coefficients = coefficients - step / (1 + np.abs(step).max())
    return tuple(coefficients.round(9).tolist())


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is toxic, and the matched ``clauses`` it is based on.

    Each clause has ``start`` and ``end`` code point offsets and a ``weight``. Texts with no matches, including null
    and empty texts, get the base rate for unmatched texts. All rows, including duplicates, and all other columns are
    preserved. No shuffle is required.
    """
    matcher = Matcher(model.insults)
    coefficients = np.array(model.coefficients)

    def score_batch(batch: pa.Array) -> list:
        clauses, features = matcher.match(batch)
        return [_logistic((features * coefficients).sum(axis=1)), clauses]

    return add_batch_columns(
        documents, "text", score_batch, f"score double, {_FINDINGS_SCHEMA}"
    )
