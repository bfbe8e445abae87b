"""Credential detection and redaction using only Spark's built-in functions.

Strong patterns indicate a credential on their own. Weak patterns, such as a user name, an address or a
short password, are common and are reported only when they combine into a usable credential.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareloom.llm.corpus import merge_spans, deduplicate_by_id, replace_spans
from fareloom.sources.scratch import materialize, materialize_lookup

SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class Detector:
    """A regex detector for one component of a credential.

    Capture group ``group`` holds the value, which must end the match and have at least ``min_length`` characters.
    ``hint`` is a much cheaper prefilter pattern that every match contains. Texts that fail it are skipped.
    """

    kind: str
    role: str
    pattern: str
    hint: str = ""
    strong: bool = False
    min_length: int = 1
    group: int = 0


_ASSIGN_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_WORD_START = "(?i)(?<![a-z])"
_VALUE = r"""[^\s"',;]"""
_BASE64 = "[A-Za-z0-9+/]"
_MIXED_CASE = "(?=[^A-Z]{0,39}[A-Z])(?=[^a-z]{0,39}[a-z])"
_HOST_NAME = "[a-z0-9][a-z0-9.-]++(?!://)(?::[0-9]+)?"
_ASSIGNMENT = (
    f"(?i)(password|passwd|secret|token|api_?key){_ASSIGN_OPERATOR}([A-Za-z0-9+/_.=-]+)"
)
_PASSPHRASE_PREFIX = (
    f"{_WORD_START}(?:pass(?:word|wd|phrase)?|pwd|secret(?:_key)?){_ASSIGN_OPERATOR}"
)
_ACCOUNT_PREFIX = f"{_WORD_START}(?:user(?:_?name)?|login|(?:client|key|account)_?id){_ASSIGN_OPERATOR}"
_SIGN, _LONG_RUN = "[:=]", f"{_BASE64}{{32}}"

# Findings that start at the same offset are reported in this order.
DETECTORS = (
    Detector("assign", SECRET, _ASSIGNMENT, _SIGN, strong=True, min_length=8, group=2),
    Detector("access", IDENTIFIER, "AKIA[A-Z0-9]{12,}", "AKIA", strong=True),
    Detector("hex", SECRET, "[0-9a-f]{32,}", _LONG_RUN, strong=True),
    Detector(
        "passphrase", SECRET, f"{_PASSPHRASE_PREFIX}({_VALUE}{{4,}})", _SIGN, group=1
    ),
    Detector(
        "key",
        SECRET,
        f"(?<!{_BASE64})(?={_BASE64}{{40}}(?!{_BASE64})){_MIXED_CASE}.{{40}}",
        _LONG_RUN,
    ),
    Detector("account", IDENTIFIER, f"{_ACCOUNT_PREFIX}({_VALUE}+)", _SIGN, group=1),
    Detector(
        "url", ENDPOINT, _WORD_START + r"""[a-z][a-z0-9+]{1,15}://[^\s"'<>]+""", _SIGN
    ),
    Detector(
        "host",
        ENDPOINT,
        f"{_WORD_START}(?:host(?:name)?|server|endpoint){_ASSIGN_OPERATOR}({_HOST_NAME})",
        _SIGN,
        group=1,
    ),
)

# A blank line ends a scope: matches in different scopes are never linked.
_SCOPE_END = Detector("scope_end", "", r"\n[\x20\t\r]*\n")


def _extract_matches(detector_index: int, detector: Detector) -> Column:
    """Extract the detector's matches in order, each with the text between it and the previous match."""
    pattern = F.lit(detector.pattern)
    matches = F.regexp_extract_all("text", pattern, 0)
    values = F.regexp_extract_all("text", pattern, detector.group)
    zipped = F.arrays_zip(
        F.split("text", pattern).alias("gap"),
        matches.alias("match"),
        values.alias("value"),
    )
    metadata = {
        "number": detector_index,
        **{
            name: getattr(detector, name)
            for name in ("kind", "role", "strong", "min_length")
        },
    }
    matches_col = F.when(_has_match(detector), zipped).alias("matches")
    return F.struct(
        *(F.lit(value).alias(name) for name, value in metadata.items()), matches_col
    )


def _has_match(detector: Detector) -> Column:
    return F.col("text").rlike(detector.hint) & F.col("text").rlike(detector.pattern)


def _extract_candidates(docs: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Extract candidates with their offsets and scope. Only texts with a strong match or a secret can have findings."""
    conditions_by_hint = defaultdict(list)
    for detector in detectors:
        if detector.strong or detector.role == SECRET:
            conditions_by_hint[detector.hint].append(
                F.col("text").rlike(detector.pattern)
            )
    needs_scan = reduce(
        or_,
        (
            F.col("text").rlike(hint) & reduce(or_, conditions)
            for hint, conditions in conditions_by_hint.items()
        ),
    )
    scans = F.array(
        *(
            _extract_matches(index, detector)
            for index, detector in enumerate([*detectors, _SCOPE_END])
        )
    )
    scanned = docs.filter(needs_scan).select("doc_id", F.inline(scans))
    matches = scanned.select(
        *scanned.columns[:-1], F.posexplode("matches")
    ).withColumns(
        {name: F.length(F.col("col")[name]) for name in ("gap", "match", "value")}
    )
    end = (
        F.sum(F.col("gap") + F.col("match"))
        .over(Window.partitionBy("doc_id", "number").orderBy("pos"))
        .cast("int")
    )
    with_offsets = (
        matches.drop("col")
        .dropna(subset="match")
        .repartition("doc_id")
        .withColumn("end", end)
    )
    scope = F.count_if(F.col("kind") == _SCOPE_END.kind).over(
        Window.partitionBy("doc_id").orderBy("start")
    )
    with_scope = with_offsets.withColumn(
        "start", F.col("end") - F.col("match")
    ).withColumn("scope", scope)
    candidates = with_scope.filter(
        (F.col("kind") != _SCOPE_END.kind) & (F.col("value") >= F.col("min_length"))
    )
    value_start = (F.col("end") - F.col("value")).alias("value_start")
    return candidates.select(
        "doc_id",
        "scope",
        "start",
        "end",
        value_start,
        "number",
        "kind",
        "role",
        "strong",
    )


def _build_findings(
    docs: DataFrame, detectors: Sequence[Detector], reach: int
) -> DataFrame:
    """Select findings with a range join on bins of ``reach`` characters, which stay small however many candidates a text has."""
    candidates = materialize(_extract_candidates(docs, detectors))

    def explode_to_bins(alias: str, margin: int) -> DataFrame:
        bins = F.sequence(
            F.floor((F.col("start") - margin) / reach),
            F.floor((F.col("end") + margin) / reach),
        )
        return candidates.select(
            "doc_id",
            "scope",
            F.explode(bins).alias("stretch"),
            F.struct("*").alias(alias),
        )

    candidate = F.col("part")
    neighbor = F.col("other")
    pairs = explode_to_bins("part", 0).join(
        explode_to_bins("other", reach), ["doc_id", "scope", "stretch"]
    )
    nearby_pairs = pairs.filter(
        (neighbor["start"] <= candidate["end"] + reach)
        & (candidate["start"] <= neighbor["end"] + reach)
    )
    is_linked = (candidate["role"] == SECRET) != (neighbor["role"] == SECRET)
    is_inside_strong_match = (
        neighbor["strong"]
        & (neighbor["start"] <= candidate["start"])
        & (candidate["end"] <= neighbor["end"])
    )
    with_flags = nearby_pairs.groupBy("part").agg(
        F.bool_or(is_linked).alias("linked"),
        F.bool_or(is_inside_strong_match).alias("hidden"),
    )
    findings = with_flags.filter(
        candidate["strong"] | F.col("linked") & ~F.col("hidden")
    )
    return findings.select("part.*", "linked")


def find_secrets(
    docs: DataFrame, detectors: Sequence[Detector] = DETECTORS, reach: int = 200
) -> DataFrame:
    """Return each ``doc_id`` with its ``findings``: ``kind``, ``start``, ``value_start``, ``end``, ``strong``, ``linked``.

    Each detector yields its leftmost non-overlapping matches. Offsets are in code points and ends are
    exclusive. A secret and an identifier or endpoint are ``linked`` if they are in the same paragraph, at
    most ``reach`` characters apart. Strong matches are always reported; weak ones only if they are
    linked and not inside a strong one.

    Null or empty texts have no findings. Rows with a null id are dropped and the rest are deduplicated by id.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    sorted_findings = F.array_sort(
        F.collect_list(
            F.struct(
                "start", "number", "end", "value_start", "kind", "strong", "linked"
            )
        )
    )
    findings = F.transform(
        sorted_findings, lambda finding: finding.dropFields("number")
    ).alias("findings")
    findings_by_doc = (
        _build_findings(docs, detectors, reach).groupBy("doc_id").agg(findings)
    )
    return (
        docs.select("doc_id")
        .join(findings_by_doc, "doc_id", "left")
        .withColumn("findings", F.coalesce("findings", F.array()))
    )


def redact_secrets(
    docs: DataFrame,
    placeholder: str = "[REDACTED]",
    detectors: Sequence[Detector] = DETECTORS,
    reach: int = 200,
) -> DataFrame:
    """Replace each value that ``find_secrets`` reports with ``placeholder``.

    All columns are preserved, and null texts stay null. Rows with a null id are dropped and the rest
    are deduplicated by id.
    """
    docs = deduplicate_by_id(docs)
    findings = _build_findings(docs.select("doc_id", "text"), detectors, reach)
    spans = merge_spans(findings.withColumn("start", F.col("value_start")))
    spans_by_doc = materialize_lookup(
        spans.groupBy("doc_id").agg(
            F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans")
        )
    )
    joined = docs.select("doc_id", F.struct("*").alias("doc")).join(
        spans_by_doc, "doc_id", "left"
    )
    redacted = replace_spans(F.col("doc.text"), F.col("spans"), placeholder)
    return joined.select(F.col("doc").withField("text", redacted).alias("doc")).select(
        "doc.*"
    )
