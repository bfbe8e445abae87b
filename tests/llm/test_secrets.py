"""Tests for secret detection and redaction. All keys, passwords and addresses in this file are synthetic."""

import hashlib
import random
import re

from fareloom.llm import queries
from fareloom.llm.secrets import find_secrets, redact_secrets
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_sorted_by_id, documents

ACCESS = "AKIA" + "MADEUP12" * 2
KEY = "MadeUp/Key" * 4
HEX = "0a1b" * 8

_STRONG_PATTERNS = [
    (
        "assign",
        re.compile(
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        2,
        8,
    ),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile("[0-9a-f]+"), 0, 32),
]


def _find_strong_matches(text):
    matches = (
        (kind, match, len(match[group]) >= min_length)
        for kind, pattern, group, min_length in _STRONG_PATTERNS
        for match in pattern.finditer(text or "")
    )
    return sorted(
        ((kind, *match.span()) for kind, match, is_valid in matches if is_valid),
        key=lambda span: span[1],
    )


def _collect_findings(spark, texts):
    rows = collect_sorted_by_id(find_secrets(documents(spark, texts)))
    return [
        [(finding.kind, text[finding.start : finding.end]) for finding in row.findings]
        for row, text in zip(rows, texts, strict=True)
    ]


def test_strong_findings_match_python_regex(spark):
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "=",
        " = ",
        ":",
        '"',
        " ",
        "\n",
        "\n\n",
        "😀",
        "é",
        "abc",
        "AKIA",
        ACCESS,
        HEX,
        HEX[1:],
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(random.Random(seed).choices(fragments, k=seed % 30))
        for seed in range(1500)
    ]
    rows = collect_sorted_by_id(find_secrets(documents(spark, texts)))
    assert [
        [
            (finding.kind, finding.start, finding.end)
            for finding in row.findings
            if finding.strong
        ]
        for row in rows
    ] == list(map(_find_strong_matches, texts))


def test_sample_corpus_counts_and_digests_match_reference(
    spark, sample_store, sample_texts
):
    for row, text in zip(
        collect_sorted_by_id(queries.secret_findings(spark, sample_store)),
        sample_texts,
        strict=True,
    ):
        matches = _find_strong_matches(text)
        expected_spans = [f"{kind}:{start}:{end}" for kind, start, end in matches]
        assert row[1:4] == tuple(
            sum(match[0] == kind for match in matches)
            for kind in ("assign", "access", "hex")
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert set(expected_spans) <= set(row.spans.split(","))


def test_base_digest_uses_match_spans_and_values_digest_uses_value_spans(
    spark, tmp_path
):
    documents(spark, [f"token={HEX}"]).write.parquet(f"{tmp_path}/documents.parquet")
    [row] = queries.secret_findings(spark, str(tmp_path)).collect()
    serialized_spans = b"assign:0:38,hex:6:38", b"assign:6:38,hex:6:38"
    assert [row.base_sha256, row.values_sha256] == [
        hashlib.sha256(spans).hexdigest() for spans in serialized_spans
    ]


def test_weak_findings_require_nearby_complementary_match(spark):
    cases = {
        "pwd=abcd": [],
        f"see {KEY}": [],
        "user=ann at https://db.example.test/x": [],
        "user=ann pwd=abcd": [("account", "user=ann"), ("passphrase", "pwd=abcd")],
        f"{ACCESS}\n{KEY}": [("access", ACCESS), ("key", KEY)],
        f"host: db.example.test:5432 {HEX}": [
            ("host", "host: db.example.test:5432"),
            ("hex", HEX),
        ],
        "https://example.test password=abcdefgh": [
            ("url", "https://example.test"),
            ("assign", "password=abcdefgh"),
        ],
        f"pwd=abcd {HEX}": [("hex", HEX)],
        "user=ann\n \npwd=abcd": [],
        "user=ann"
        + " " * 200
        + "pwd=abcd": [("account", "user=ann"), ("passphrase", "pwd=abcd")],
        "user=ann" + " " * 201 + "pwd=abcd": [],
    }
    assert _collect_findings(spark, list(cases)) == list(cases.values())


def test_reports_all_findings_in_large_credential_dump(spark):
    assert _collect_findings(spark, ["user=ann pwd=abcd\n" * 5000]) == [
        [("account", "user=ann"), ("passphrase", "pwd=abcd")] * 5000
    ]


def test_redaction_merges_overlapping_findings_and_preserves_clean_texts(spark):
    texts = [f'é😀 token = "{HEX}" and {ACCESS}', "user=ann pwd=abcd", *EDGE_CASE_TEXTS]
    expected = [
        'é😀 token = "[REDACTED]" and [REDACTED]',
        "user=[REDACTED] pwd=[REDACTED]",
        *EDGE_CASE_TEXTS,
    ]
    assert [
        row.text
        for row in collect_sorted_by_id(redact_secrets(documents(spark, texts)))
    ] == expected


def test_redacts_long_text_with_many_findings_in_one_pass(spark):
    line = "\ufeffé😀 " + "and so on " * 10
    [row] = redact_secrets(documents(spark, [f"{line}{ACCESS}" * 30_000])).collect()
    assert row.text == f"{line}[REDACTED]" * 30_000
