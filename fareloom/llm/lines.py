"""Deduplicate runs of lines across a corpus using only built-in Spark functions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareloom.functions.expressions import evaluate_once
from fareloom.llm.corpus import merge_spans, deduplicate_by_id, find_duplicate_rows
from fareloom.llm.words import WHITE_SPACE


def _hash_line_windows(docs: DataFrame, width: int) -> DataFrame:
    """Return each sliding window's 128-bit hash, as two 64-bit columns, and its start and end line numbers."""
    numbered_lines = F.transform(
        F.split("text", "\n"),
        lambda line, index: F.struct(
            F.btrim(line, F.lit(WHITE_SPACE)).alias("line"), index.alias("number")
        ),
    )
    lines_df = docs.select(
        "doc_id",
        evaluate_once({"lines": F.filter(numbered_lines, lambda x: x["line"] != "")}),
    )
    num_windows = F.greatest(F.size("lines") - width + 1, F.lit(0))
    line_cols = [f"member_{offset}" for offset in range(width)]
    shifted = [
        F.slice("lines", offset + 1, num_windows).alias(name)
        for offset, name in enumerate(line_cols)
    ]
    texts = [F.col(name)["line"] for name in line_cols]
    return lines_df.select("doc_id", F.inline(F.arrays_zip(*shifted))).select(
        F.xxhash64(*texts).alias("high"),
        F.xxhash64(F.lit(1), *texts).alias("low"),
        "doc_id",
        F.col(line_cols[0])["number"].alias("start"),
        (F.col(line_cols[-1])["number"] + 1).alias("end"),
    )


def _find_duplicate_spans(docs: DataFrame, width: int) -> DataFrame:
    position = F.struct("doc_id", "start")
    duplicates_df = find_duplicate_rows(
        _hash_line_windows(docs, width), ["high", "low"], position
    )
    return merge_spans(duplicates_df.filter(position != F.col("earliest")))


def remove_repeated_lines(docs: DataFrame, width: int = 3) -> DataFrame:
    """Remove the lines of every window that duplicates an earlier one, and add an ``n_removed_lines`` column.

    A window is ``width`` consecutive non-blank lines, compared after trimming whitespace. Occurrences
    are ordered by ``doc_id``, then by line number. Overlapping windows are merged into one span, which
    is removed along with any blank lines inside it.

    Texts that are null, empty or shorter than one window are unchanged. Otherwise, a duplicate of an
    earlier document becomes empty. Rows with a null ID are dropped and the rest are deduplicated by ID.
    Other columns are preserved, but an existing ``n_removed_lines`` column is overwritten.
    """
    if width < 1:
        raise ValueError("a window needs at least one line")
    docs = deduplicate_by_id(docs)
    removed_indices = F.flatten(F.collect_list(F.sequence("start", F.col("end") - 1)))
    removed_df = (
        _find_duplicate_spans(docs, width)
        .groupBy("doc_id")
        .agg(removed_indices.alias("removed"))
    )
    joined_df = docs.select("doc_id", F.struct("*").alias("doc")).join(
        removed_df, "doc_id", "left"
    )
    has_duplicates = F.col("removed").isNotNull()
    lines_df = joined_df.select(
        "doc",
        "removed",
        evaluate_once({"lines": F.when(has_duplicates, F.split("doc.text", "\n"))}),
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed"
    )
    text = F.when(
        has_duplicates,
        F.array_join(
            F.transform(retained_indices, lambda index: F.get("lines", index)), "\n"
        ),
    )
    doc = F.col("doc").withField("text", F.coalesce(text, "doc.text"))
    num_removed = F.when(has_duplicates, F.size("removed")).otherwise(0).cast("long")
    return lines_df.select(
        doc.withField("n_removed_lines", num_removed).alias("doc")
    ).select("doc.*")
