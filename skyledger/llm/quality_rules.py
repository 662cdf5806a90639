"""Heuristic quality filters at the document and host level.

If most of a host's documents fail, all of its documents are dropped, including those that pass. To avoid rejecting
a small host over a few bad pages, its failure rate is shrunk towards the mean across hosts, using a beta prior whose
mean and strength are estimated from the corpus (empirical Bayes).
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    lower,
    regexp_replace,
    try_parse_url,
    var_pop,
)

from skyledger.functions.columns import ColumnOrName, as_column, null_to_false
from skyledger.llm.batches import add_batch_columns
from skyledger.llm.columns import WHITE_SPACE
from skyledger.llm.words import WordSpans, to_utf8_bytes
from skyledger.operators.joins import lookup_join, materialize_with_size
from skyledger.scratch import materialize

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

# Lower bound on the intra-host correlation. It keeps the prior's strength below 1,000 documents, so a host with
# enough failures can still be rejected when all other hosts have similar rates.
MIN_CORRELATION = 1e-3

_NOT_WORD_CHARACTERS = WHITE_SPACE.encode() + bytes(range(0x80, 0xC0))


class BetaPrior(NamedTuple):
    """Beta prior on host failure rates. ``strength`` is its effective sample size in documents."""

    mean: float
    strength: float


def extract_domain(url: ColumnOrName) -> Column:
    """Return the URL's lowercase host without a leading ``www.`` or ``m.``, or null if it has no host."""
    return regexp_replace(
        lower(try_parse_url(url, lit("HOST"))), r"^(www\d*|m)\.(?=.+\.)|\.$", ""
    )


def add_quality_metrics(documents: DataFrame) -> DataFrame:
    """Add the metrics used by the quality rules. All are 0 for null or empty text.

    The columns are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank lines
    that duplicate an earlier line) and ``n_repeat_words`` (words covered by a repeated trigram).
    """
    schema = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    return add_batch_columns(documents, "text", _compute_quality_metrics, schema)


def _compute_quality_metrics(batch: pa.Array) -> list:
    texts = to_utf8_bytes(batch)
    words = WordSpans(texts)
    non_blank_lines = (
        [line for line in text.split(b"\n") if line and not line.isspace()]
        for text in texts
    )
    return [
        words.counts,
        [len(text.translate(None, _NOT_WORD_CHARACTERS)) for text in texts],
        [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        [len(lines) - len(set(lines)) for lines in non_blank_lines],
        np.bincount(
            words.owner[words.repeated(words.hashes(), REPEAT_WINDOW)],
            minlength=len(texts),
        ),
    ]


def fit_prior(host_stats: DataFrame) -> BetaPrior:
    """Fit the prior to per-host ``host_documents`` and ``host_failures`` by the beta-binomial method of moments.

    Hosts are weighted equally, so a very large host does not dominate the mean. If the between-host variance cannot
    be estimated, for example when every host has one document, the correlation falls back to ``MIN_CORRELATION``.
    """
    rate = col("host_failures") / col("host_documents")
    mean, variance, noise = host_stats.agg(
        avg(rate), var_pop(rate), avg(1 / col("host_documents"))
    ).first()
    if mean is None:
        return BetaPrior(0.0, 0.0)
    correlation = (
        (variance / (mean * (1 - mean)) - noise) / (1 - noise)
        if 0 < mean < 1 and noise < 1
        else 0.0
    )
    return BetaPrior(mean, 1 / min(max(correlation, MIN_CORRELATION), 1.0) - 1)


def apply_quality_rules(
    documents: DataFrame,
    host: ColumnOrName = "source",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_host_rate: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, the :func:`add_quality_metrics` columns, ``base_failed``, ``kept`` and host statistics.

    A document fails if it has fewer than ``min_words`` words or more than ``max_repeat_percent`` repeated words, so
    null and empty texts fail. It is kept unless it fails or its host's smoothed failure rate, ``host_rate``, exceeds
    ``max_host_rate``. Values equal to a threshold pass, and documents without a host skip the host check.

    Every input row, including duplicates and rows with a null id, counts towards its host and produces one output
    row. Other columns are ignored. Empty input produces empty output.
    """
    metrics = add_quality_metrics(
        documents.select("doc_id", "text", as_column(host).cast("string").alias("host"))
    ).drop("text")
    is_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    metrics = materialize(
        metrics.withColumn("base_failed", (col("n_words") < min_words) | is_repetitive)
    )

    agg_exprs = [
        count("*").alias("host_documents"),
        count_if("base_failed").alias("host_failures"),
    ]
    host_stats = materialize_with_size(
        metrics.filter(col("host").isNotNull()).groupBy("host").agg(*agg_exprs)
    )
    prior = fit_prior(host_stats)
    smoothed_rate = (col("host_failures") + prior.mean * prior.strength) / (
        col("host_documents") + prior.strength
    )
    is_host_rejected = null_to_false(smoothed_rate > max_host_rate)
    return lookup_join(metrics, host_stats, ["host"], "left").select(
        *metrics.drop("host").columns,
        (~col("base_failed") & ~is_host_rejected).alias("kept"),
        *host_stats.columns,
        smoothed_rate.alias("host_rate"),
        is_host_rejected.alias("host_rejected"),
    )
