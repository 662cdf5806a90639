"""Builders for small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from skyledger.schemas import INT, LONG, TEXT, schema
from tests.building import make_dataframe

DOCUMENT_SCHEMA = schema(doc_id=LONG, text=TEXT, lang=TEXT, source=TEXT, n_chars=LONG)
LABEL_SCHEMA = schema(doc_id=LONG, quality=INT, toxic=INT)

SYLLABLES = {
    "en": "th er an ing ed ou wh ly st ea".split(),
    "de": "sch ei ung keit ß ü ch pf tz ge".split(),
    "ru": "по ст ов ни ка ра ть же ый ло".split(),
}

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "row node size Score n hash document outcome removed n_lines bucket buckets text_key component_id kept leads "
    "label turn count host shard position epoch serial row_key weight target offset token_ids decoded secrets "
    "clauses lang_pred n_words code scale error rank query_id odd.name"
).split()


def generate_text(seed: int, num_words: int = 80, lang: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


VERY_LONG_TEXT = "\n".join(generate_text(seed, 6) for seed in range(20_000))

# Covers nulls in every column, empty and blank texts, a text longer than a chunk, a duplicate row and a duplicate ID.
EDGE_CASE_ROWS = [
    (1, generate_text(1), "en", "a", 1),
    (1, generate_text(1), "en", "a", 1),
    (2, generate_text(2), None, None, None),
    (2, generate_text(3, lang="de"), "de", "a", 1),
    (None, generate_text(4), "en", "b", 1),
    (5, None, "en", "b", 0),
    (6, "", "en", "b", 0),
    (7, " \t\r\n\x0b\x0c", "en", "", 0),
    (8, "a\u00a0b\x1cc\x00 \u2003 😀", "en", "b", 9),
    (2**63 - 1, VERY_LONG_TEXT, "en", "c", 1),
    (None, None, None, None, None),
]


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_dataframe(spark, DOCUMENT_SCHEMA, rows)


def make_documents_from_texts(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return make_documents(spark, enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS))
