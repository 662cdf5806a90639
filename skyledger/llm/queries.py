"""Queries that run the corpus operators on a data folder's full ``documents``, ``labels`` and ``embeddings`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

from skyledger.llm import (
    bpe,
    language,
    line_dedup,
    mixing,
    near_dedup,
    neighbours,
    quality_model,
    quality_rules,
    secret_scan,
    toxicity,
)
from skyledger.llm.sampling import in_fold
from skyledger.llm.vocabulary import read_ranks

# Default mix: round-robin source weights of 5, 2, 1, a budget of 1.5x the corpus and at most two epochs per source.
MIX_WEIGHTS = (5, 2, 1)
MIX_LIMITS = {"budget": 1.5, "max_epochs": 2.0}


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every twentieth embedding, excluding self-matches."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors), vectors.filter(col("vec_id") % 20 == 0), k=20
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with previously seen three-line spans removed, along with the removed line ranges."""
    return line_dedup.remove_repeated_lines(
        read_table(spark, data_dir).select("doc_id", "text")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the default mix uses from each document, with its source's size and target."""
    documents = read_table(spark, data_dir).select("doc_id", "source", "text")
    return mixing.plan_mix(
        documents, mixing.round_robin_weights(*MIX_WEIGHTS), **MIX_LIMITS
    ).usage()


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return bpe.encode_and_decode(read_table(spark, data_dir), read_ranks()).select(
        "doc_id", *bpe.round_trip_digests()
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is kept as the group's representative."""
    return near_dedup.near_duplicate_groups(read_table(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result, using ``source`` as the host."""
    return quality_rules.apply_quality_rules(read_table(spark, data_dir), host="source")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    documents = read_table(spark, data_dir)
    is_held_out = in_fold(4, 2)
    predictions = language.identify_language(
        documents, language.fit_language_model(documents.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training."""
    documents = read_table(spark, data_dir)
    is_held_out = in_fold(3, 1)
    model = quality_model.fit_quality_model(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return _select_predictions(
        quality_model.score_quality(documents, model), is_held_out, threshold=0.5
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of its fixed-pattern findings and a list of all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")

    return secret_scan.find_secrets(read_table(spark, data_dir), read_ranks()).select(
        "doc_id",
        *map(count_spans, secret_scan.PATTERNS),
        sha2(format_spans(filter_by_kind(*secret_scan.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
        count_spans("random"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels from training."""
    documents = read_table(spark, data_dir)
    is_held_out = in_fold(4, 2)
    model = toxicity.fit_toxicity_model(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return _select_predictions(
        toxicity.score_toxicity(documents, model), is_held_out, threshold=0.3
    )


def _select_predictions(
    scored: DataFrame, is_held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
