import re
import zlib
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import batches
from skyledger.llm.sampling import in_fold, sample_training_documents
from skyledger.llm.words import WordSpans, to_strings
from tests.building import values
from tests.explaining import get_plan_operators
from tests.llm.corpus import make_documents, make_documents_from_texts

BYTE_FRAGMENTS = st.sampled_from(
    [b"a", b"b", b"\0", b"abcdefg", b"\xc3\xa9", b" ", b"\n", b"\x0b"]
)


@settings(deadline=None, database=None)
@given(st.lists(st.lists(BYTE_FRAGMENTS).map(b"".join)))
def test_word_hashes_match_iff_words_are_equal(texts):
    word_spans = WordSpans(texts)
    expected = [word for text in texts for word in text.split()]
    assert word_spans.counts.tolist() == [len(text.split()) for text in texts]
    word_hash_pairs = set(zip(expected, word_spans.hashes().tolist(), strict=True))
    assert (
        len(word_hash_pairs)
        == len(set(expected))
        == len(set(word_spans.hashes().tolist()))
    )


def test_chunks_are_bounded_without_splitting_texts():
    texts = pa.array(["x" * 4, None, "x" * 6, "x" * 25, "", "x"])
    assert [
        (chunk.start, chunk.stop) for chunk in batches.iter_chunk_slices(texts, 10)
    ] == [(0, 3), (3, 4), (4, 6)]
    assert (
        len(list(batches.iter_chunk_slices(pa.array([""] * (batches.CHUNK_ROWS + 1)))))
        == 2
    )


def test_invalid_utf8_does_not_fail_job(spark):
    # The text deliberately contains an invalid UTF-8 byte.
    malformed_df = spark.range(1).selectExpr("cast(X'61FF62' AS string) AS text")
    decoded_df = batches.add_batch_columns(
        malformed_df, "text", lambda chunk: [to_strings(chunk)], "read string"
    )
    assert values(decoded_df, "read") == [("a\ufffdb",)]


def test_filter_does_not_duplicate_udf_evaluation(spark):
    result_df = batches.add_batch_columns(
        make_documents_from_texts(spark, ["a", "b"]),
        "text",
        lambda chunk: [[1] * len(chunk)],
        "one int",
    )
    assert get_plan_operators(result_df.filter("one > 0")).count("ArrowEvalPython") == 1


def test_worker_releases_freed_memory_between_batches(spark):
    retained_blocks = []

    def measure_rss_and_fragment_heap(chunk: pa.Array) -> list:
        """Measure anonymous RSS in MB, then allocate and free about 128 MB between small retained blocks."""
        rss_mb = (
            int(
                re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]
            )
            >> 10
        )
        retained_blocks.extend([b"x" * (1 << 16) for _ in range(2048)][::-64])
        return [[rss_mb]]

    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    texts_df = session.range(2, numPartitions=1).selectExpr("id", "'' AS text")
    (_, first_rss_mb), (_, second_rss_mb) = values(
        batches.add_batch_columns(
            texts_df, "text", measure_rss_and_fragment_heap, "mb long"
        ),
        "id",
        "mb",
    )
    assert second_rss_mb - first_rss_mb < 32


def test_oversized_model_is_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(batches, "MODEL_BYTES", 100)
    with pytest.raises(ValueError, match="at most 100"):
        batches.share(spark, bytes(200))


def test_assigns_folds_by_crc32_of_doc_id(spark):
    doc_ids = range(-5, 20)
    held_out_df = make_documents(spark, [(n,) for n in [None, *doc_ids]]).filter(
        in_fold(4, 2)
    )
    assert values(held_out_df, "doc_id") == [
        (n,) for n in doc_ids if zlib.crc32(str(n).encode()) % 4 == 2
    ]


def test_balanced_sample_is_bounded_and_keeps_minority_class(spark):
    documents_df = make_documents(
        spark, [(n, "text", "rare" if n < 3 else "common") for n in range(600)] * 2
    )
    labels_df = documents_df.selectExpr("doc_id", "lang AS label")
    sample_df = sample_training_documents(documents_df, labels_df, 20, balanced=True)
    assert values(sample_df.groupBy("label").count()) == [("common", 17), ("rare", 3)]
