"""Sampling of labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32

from skyledger.functions.columns import null_to_false, all_not_null
from skyledger.llm.columns import uniform
from skyledger.operators.joins import lookup_join
from skyledger.scratch import materialize


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether ``crc32(doc_id) % num_folds == fold``, hashing the id as a decimal string. False for null ids."""
    return null_to_false(crc32(col("doc_id").cast("string")) % num_folds == fold)


def sample_training_documents(
    documents: DataFrame, labels: DataFrame, size: int, balanced: bool = False
) -> DataFrame:
    """Materialize a sample of up to ``size`` documents: ``doc_id``, ``label``, ``text`` and the sort key ``turn``.

    Rows of ``labels`` with a null ``doc_id`` or ``label`` are ignored. Ids are deduplicated by taking the minimum
    label and text. Sampling is uniform unless ``balanced`` is set, which gives each label an equal share, limited by
    its available rows. Sampling is keyed on ids and does not read the text, so only the sampled texts are shuffled.
    """
    labelled = (
        labels.filter(all_not_null("doc_id", "label"))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
    )
    sort_key = uniform("doc_id")
    if balanced:
        labelled = lookup_join(labelled, labels.groupBy("label").count(), ["label"])
        sort_key *= col("count")
    sampled_labels = (
        labelled.select("doc_id", "label", sort_key.alias("turn"))
        .orderBy("turn", "doc_id")
        .limit(size)
    )
    texts = documents.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    return materialize(
        texts.groupBy("doc_id", "label", "turn").agg(F.min("text").alias("text"))
    )
