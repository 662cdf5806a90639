"""Pipeline that turns raw documents into a shuffled, tokenized training mix.

Each stage takes the session, the previous stage's output, and the data directory. All but the last return only the
``documents`` columns. Empty input produces empty output; each stage documents how it handles edge cases.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from skyledger.llm import bpe, language, line_dedup, mixing, near_dedup
from skyledger.llm.columns import has_word
from skyledger.llm.queries import MIX_LIMITS, MIX_WEIGHTS, read_table
from skyledger.llm.vocabulary import read_ranks
from skyledger.scratch import materialize, drop_materialized, releases_spent_tables

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in one of the corpus languages, using a model fitted on the labeled documents.

    Drops texts that are null, contain no letters or match none of the languages. Duplicate rows and nulls in other
    columns are not filtered out.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    return language.filter_by_language_score(docs, language.fit_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen three-line spans and recompute ``n_chars``.

    A document is dropped only if this removes all its words. Null and empty texts pass through, and duplicate rows
    get the same result.
    """
    cleaned = line_dedup.remove_repeated_lines(docs.select(DOCUMENT_COLUMNS))
    filtered = cleaned.filter((col("n_removed_lines") == 0) | has_word("text"))
    return filtered.withColumn("n_chars", length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate cluster. Texts without words are not clustered."""
    return near_dedup.drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to twice to match the source weights, and shuffle the result.

    A null source is treated as its own source. Texts that are null or contain no words are excluded.
    """
    mixed = mixing.mix(
        docs.select(DOCUMENT_COLUMNS),
        mixing.round_robin_weights(*MIX_WEIGHTS),
        **MIX_LIMITS
    )
    return mixed.select(DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token IDs, with digests of the IDs and the decoded text. A null text has no tokens."""
    encoded = bpe.encode_and_decode(docs.select(DOCUMENT_COLUMNS), read_ranks())
    return encoded.select(
        "doc_id", *bpe.round_trip_digests(), "lang", "source", "token_ids"
    )


STAGES = [
    ("language_id", filter_by_language),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("byte_pair_encoding", tokenize),
]


@releases_spent_tables
def _run_and_materialize_stage(
    stage, spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    return materialize(stage(spark, docs, sf_dir))


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        previous_docs = docs
        docs = _run_and_materialize_stage(stage, spark, docs, sf_dir)
        drop_materialized(previous_docs)
    return docs
