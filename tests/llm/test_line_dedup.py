import itertools
import random

import pyarrow.parquet as pq

from skyledger.llm import queries
from skyledger.llm.line_dedup import remove_repeated_lines
from tests.building import collect_records, values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    make_documents,
    make_documents_from_texts,
    make_edge_case_documents,
)


def reference_line_dedup(texts: list[str]) -> list[dict]:
    seen_windows, results = set(), []
    for text in texts:
        lines, duplicate_indices = text.split("\n"), set()
        non_blank_indices = [i for i, line in enumerate(lines) if line.encode().strip()]
        for start in range(len(non_blank_indices) - 2):
            window = tuple(
                lines[i].encode().strip() for i in non_blank_indices[start : start + 3]
            )
            if window in seen_windows:
                duplicate_indices.update(non_blank_indices[start : start + 3])
            seen_windows.add(window)
        duplicate_runs = [
            list(run)
            for is_duplicate, run in itertools.groupby(
                non_blank_indices, duplicate_indices.__contains__
            )
            if is_duplicate
        ]
        retained_lines = [
            line
            for i, line in enumerate(lines)
            if not any(run[0] <= i <= run[-1] for run in duplicate_runs)
        ]
        removed_spans = [
            {"start": run[0], "end": run[-1] + 1} for run in duplicate_runs
        ]
        counts = {
            "n_lines": len(lines),
            "n_removed_lines": len(lines) - len(retained_lines),
        }
        results.append(
            {"text": "\n".join(retained_lines), **counts, "removed": removed_spans}
        )
    return results


def collect_dedup_results(deduplicated_df) -> list[dict]:
    return collect_records(
        deduplicated_df.orderBy("doc_id").select(
            "text", "n_lines", "n_removed_lines", "removed"
        )
    )


def test_overlapping_and_adjacent_duplicates_match_reference(spark):
    rng = random.Random(1)
    lines = ["a", "b", "c", "d", "e", " a\r", "A", "é", "", " "]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 25))) for _ in range(60)] + [
        "x\nx\nx\nx\nx"
    ]
    assert collect_dedup_results(
        remove_repeated_lines(make_documents_from_texts(spark, texts))
    ) == reference_line_dedup(texts)


def test_dedup_query_matches_reference(spark, medium_tables):
    texts = (
        pq.read_table(f"{medium_tables}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    assert collect_dedup_results(
        queries.deduplicated_lines(spark, medium_tables)
    ) == reference_line_dedup(texts)


def test_preserves_edge_case_rows_and_passthrough_columns(spark):
    documents_df = make_edge_case_documents(spark)
    deduplicated_df = remove_repeated_lines(documents_df)
    assert values(
        deduplicated_df.drop("n_lines", "n_removed_lines", "removed")
    ) == values(documents_df.drop("n_lines", "removed"))
    assert values(deduplicated_df, "n_removed_lines", "removed") == [(0, [])] * len(
        EDGE_CASE_ROWS
    )
    assert values(deduplicated_df.filter("doc_id IN (5, 6)"), "doc_id", "n_lines") == [
        (5, 0),
        (6, 1),
    ]


def test_null_id_sorts_last_and_long_duplicate_span_is_fully_removed(spark):
    deduplicated_df = remove_repeated_lines(
        make_documents(
            spark, [(None, f"top\n{VERY_LONG_TEXT}\nend"), (9, VERY_LONG_TEXT)]
        )
    )
    assert values(deduplicated_df, "doc_id", "text") == [
        (None, "top\nend"),
        (9, VERY_LONG_TEXT),
    ]


def test_empty_input_returns_no_rows(spark):
    assert values(remove_repeated_lines(make_documents(spark, []))) == []
