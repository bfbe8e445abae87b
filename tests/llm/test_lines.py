"""Tests for deduplicating windows of consecutive lines."""

from fareloom.llm import queries
from fareloom.llm.expected import LINE_DEDUP_SQL
from fareloom.llm.lines import remove_repeated_lines
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_sorted_by_id, documents
from tests.support import compare


def _run_line_removal(spark, texts, **options):
    return [
        (row.text, row.n_removed_lines)
        for row in collect_sorted_by_id(
            remove_repeated_lines(documents(spark, texts), **options)
        )
    ]


def test_sample_corpus_matches_reference_sql_without_python_udfs(
    spark, sample_store, capsys
):
    result = queries.line_dedup(spark, sample_store)
    compare.assert_same_rows(
        result.collect(),
        compare.connect(sample_store).execute(LINE_DEDUP_SQL).fetchall(),
    )
    result.explain()
    plan = capsys.readouterr().out
    assert "Generate" in plan and not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas")
    )


def test_removes_later_duplicate_windows_and_merges_overlaps(spark):
    cases = {
        "a\nb\nc\nd\ne": ("a\nb\nc\nd\ne", 0),
        "x\nb\nc\nd\ne\ny": ("x\ny", 4),
        "a\nb\nz\nd\ne": ("a\nb\nz\nd\ne", 0),
        "\n a\r\n\nb\t\nc\n": ("\n", 4),
        "p\nq\nr\np\nq\nr\ns": ("p\nq\nr\ns", 3),
        "c\nd\ne": ("", 3),
        "ab\nc\nd": ("ab\nc\nd", 0),
    }
    assert _run_line_removal(spark, cases) == list(cases.values())


def test_duplicate_texts_shorter_than_window_are_unchanged(spark):
    assert _run_line_removal(spark, EDGE_CASE_TEXTS * 2) == [
        (text, 0) for text in EDGE_CASE_TEXTS * 2
    ]


def test_single_line_window_removes_all_duplicate_lines(spark):
    assert _run_line_removal(spark, ["a\nb\na", "b\nc"], width=1) == [
        ("a\nb", 1),
        ("c", 1),
    ]


def test_deduplicates_common_footer_and_very_long_text(spark):
    long_text = "\n".join(map(str, range(100_000)))
    texts = [f"page {n}\nterms\nprivacy\ncontact" for n in range(500)] + [
        long_text,
        f"{long_text}\nend",
    ]
    expected = [
        (texts[0], 0),
        *((f"page {n}", 3) for n in range(1, 500)),
        (long_text, 0),
        ("end", 100_000),
    ]
    assert _run_line_removal(spark, texts) == expected
