import hashlib
from collections import Counter
from pathlib import Path

import corpus_pipeline
from skyledger.scratch import materialize
from tests.building import collect_records
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)

FOOTER = "\n".join(generate_text(seed, 20) for seed in (901, 902, 903))
CLEAN_ROWS = [
    (n, generate_text(n, 60, lang), lang, "abc"[n % 3], 0)
    for n, lang in enumerate(["en", "de"] * 20, start=100)
]
DIRTY_ROWS = [
    (200, "12 34 56", "en", "a", 0),
    (201, "これは日本語で書かれた文章です", None, "a", 0),
    (202, f"{generate_text(202)}\n{FOOTER}", "en", "a", 0),
    (203, f"{generate_text(203)}\n{FOOTER}", "en", "b", 0),
    (204, FOOTER, "en", "b", 0),
    (205, f"{generate_text(100, 60)} and more", "en", "c", 0),
]


def test_each_stage_transforms_previous_stage_output(spark, tokenizer):
    docs_df = make_documents(
        spark, CLEAN_ROWS + DIRTY_ROWS + [row for row in EDGE_CASE_ROWS if row[0] != 8]
    )
    snapshots = []
    snapshots.append(collect_records(docs_df))
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == [
            (field.name, field.dataType.simpleString()) for field in DOCUMENT_SCHEMA
        ]
        docs_df = materialize(stage(spark, with_conflicting_columns(docs_df), "unused"))
        snapshots.append(collect_records(docs_df))
    id_counts = [Counter(row["doc_id"] for row in rows) for rows in snapshots]
    _, _, trimmed, deduplicated, mixed, encoded = snapshots

    assert id_counts[0] - id_counts[1] == Counter([200, 201, 5, 6, 7, None])
    assert id_counts[1] - id_counts[2] == Counter([204])
    assert [
        (row["text"], row["n_chars"]) for row in trimmed if row["doc_id"] == 203
    ] == [(generate_text(203), len(generate_text(203)))]
    assert id_counts[2] - id_counts[3] == Counter([205, 1])
    assert all(mixed.count(row) <= 2 for row in deduplicated) and all(
        row in deduplicated for row in mixed
    )
    word_counts = [len(split_words(row["text"])) for row in deduplicated]
    assert (
        abs(
            sum(len(split_words(row["text"])) for row in mixed) - 1.5 * sum(word_counts)
        )
        <= max(word_counts) / 2
    )
    assert Counter(
        (row["doc_id"], tuple(row["token_ids"]), row["decoded_sha256"])
        for row in encoded
    ) == Counter(
        (
            row["doc_id"],
            tuple(tokenizer.encode_ordinary(row["text"])),
            hashlib.sha256(row["text"].encode()).hexdigest(),
        )
        for row in mixed
    )


def test_pipeline_handles_empty_corpus_and_retains_only_final_checkpoint(
    spark, tmp_path
):
    make_documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("stage-*"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
    assert len(set(checkpoint_dir.glob("stage-*")) - existing_checkpoints) == 1
    assert (tmp_path / "documents.parquet").exists()
