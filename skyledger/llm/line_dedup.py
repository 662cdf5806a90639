"""Corpus-wide deduplication of repeated passages, using sliding windows of consecutive lines.

Windows are aggregated by hash to find each one's first occurrence, and those positions are joined back by document.
All other windows in a document are duplicates. The window hash is never a join key, so boilerplate shared by a third
of the corpus causes no skew: it costs one row per task. The texts are shuffled only once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    get,
    isnull,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from skyledger.functions.columns import null_to_zero
from skyledger.llm.columns import WHITE_SPACE, bind, hash128, named_struct
from skyledger.operators.frames import with_pushdown_barrier


def remove_repeated_lines(documents: DataFrame, window_size: int = 3) -> DataFrame:
    """Remove from ``text`` every run of ``window_size`` consecutive lines that occurred earlier in the corpus.

    Adds ``n_lines`` (the original count), ``n_removed_lines`` and ``removed``, the merged zero-based line ranges with
    an exclusive ``end``. Lines are split on line feeds and trimmed for comparison. Blank lines are excluded from
    windows and dropped only inside a removed range. Occurrences are ordered by ``doc_id`` (nulls last), text hash and
    position. Duplicates within one text also count, and are removed in full even if they overlap the first occurrence.

    Returns one row per input row, with other columns unchanged. Rows with the same id and text are treated as one
    document and get the same result. A null text stays null and has no lines; one shorter than a window is unchanged.
    """
    document_key = named_struct(
        unnamed=isnull("doc_id"), doc_id=null_to_zero("doc_id"), text=xxhash64("text")
    )
    line_hashes = bind(
        _split_lines(col("text")),
        lambda lines: transform(
            _non_blank_indices(lines), lambda n: hash128(_strip_line(lines[n]))
        ),
    )
    indexed_hashes = posexplode(
        bind(line_hashes, lambda hashes: _window_hashes(hashes, window_size))
    ).alias("n", "hash")
    windows = documents.select(document_key.alias("document"), indexed_hashes)
    first_occurrences = (
        windows.groupBy("hash")
        .agg(F.min(struct("document", "n")).alias("first"))
        .select("first.*")
    )
    first_occurrences_by_doc = first_occurrences.groupBy("document").agg(
        collect_list("n").alias("originals")
    )

    keyed_documents = documents.select(
        document_key.alias("document"), col("text"), struct("*").alias("row")
    )
    joined = keyed_documents.join(
        first_occurrences_by_doc.hint("shuffle_hash"), "document", "left"
    )
    dedup_result = bind(
        _split_lines(col("text")),
        lambda lines: _deduplicate_lines(lines, col("originals"), window_size),
    )
    deduplicated = with_pushdown_barrier(
        joined.select("row", dedup_result.alias("outcome"))
    )

    added_columns = ["n_lines", "n_removed_lines", "removed"]
    retained_columns = [
        name for name in documents.columns if name.lower() not in added_columns
    ]
    output_columns = {
        name: col("outcome" if name.lower() in ("text", *added_columns) else "row")[
            name
        ]
        for name in retained_columns + added_columns
    }
    return deduplicated.select(
        *[column.alias(name) for name, column in output_columns.items()]
    )


def _split_lines(text: Column) -> Column:
    return split(text, "\n")


def _strip_line(line: Column) -> Column:
    return btrim(line, lit(WHITE_SPACE))


def _index_range(count: Column) -> Column:
    """Return an array of the integers from 0 to ``count``, exclusive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def _non_blank_indices(lines: Column) -> Column:
    """Return the indices of the non-blank lines."""
    return F.filter(_index_range(size(lines)), lambda n: _strip_line(lines[n]) != "")


def _window_hashes(line_hashes: Column, window_size: int) -> Column:
    starts = _index_range(size(line_hashes) - window_size + 1)
    return transform(
        starts,
        lambda n: hash128(*[line_hashes[n + offset] for offset in range(window_size)]),
    )


def _merge_ranges(
    duplicate_windows: Column, line_indices: Column, window_size: int
) -> Column:
    """Convert ascending window indices to line ranges, merging overlapping or adjacent windows."""
    start_windows = F.filter(
        duplicate_windows,
        lambda n, i: coalesce(
            n - get(duplicate_windows, i - 1) > window_size, lit(True)
        ),
    )
    end_windows = F.filter(
        duplicate_windows,
        lambda n, i: coalesce(
            get(duplicate_windows, i + 1) - n > window_size, lit(True)
        ),
    )
    return zip_with(
        start_windows,
        end_windows,
        lambda first, last: named_struct(
            start=line_indices[first], end=line_indices[last + window_size - 1] + 1
        ),
    )


def _deduplicate_lines(
    lines: Column, first_occurrences: Column, window_size: int
) -> Column:
    def find_duplicate_ranges(line_indices: Column) -> Column:
        duplicate_windows = array_except(
            _index_range(size(line_indices) - window_size + 1),
            coalesce(first_occurrences, _index_range(lit(0))),
        )
        return bind(
            duplicate_windows,
            lambda windows: _merge_ranges(windows, line_indices, window_size),
        )

    def remove_ranges(ranges: Column) -> Column:
        starts = concat(array(lit(0)), ranges["end"])
        ends = concat(ranges["start"], array(size(lines)))
        remaining_lines = flatten(
            zip_with(
                starts,
                ends,
                lambda start, end: transform(
                    _index_range(end - start), lambda n: lines[start + n]
                ),
            )
        )
        return named_struct(
            text=when(lines.isNotNull(), array_join(remaining_lines, "\n")),
            n_lines=null_to_zero(array_size(lines)).cast("long"),
            n_removed_lines=aggregate(
                ranges, lit(0), lambda acc, span: acc + span["end"] - span["start"]
            ).cast("long"),
            removed=ranges,
        )

    return bind(bind(_non_blank_indices(lines), find_duplicate_ranges), remove_ranges)
