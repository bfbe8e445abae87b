"""Text quality scoring with weak supervision: heuristic rules vote, and their weights are learned from the corpus."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareloom.llm.arrays import (
    coverage_mask,
    from_binary,
    mix64,
    offsets_to_row_indices,
    row_sums,
)
from fareloom.llm.batches import limit_arrow_batch_size
from fareloom.llm.corpus import sanitize_text
from fareloom.llm.words import WHITE_SPACE, Words, byte_mask
from fareloom.sources.scratch import materialize

# Counts computed for each document. Rules are SQL expressions over these columns.
SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_plain_words",
    "n_short_words",
    "n_shouted_words",
    "n_letterless_words",
)

_SYMBOLS = bytes(chr(byte) in "#*$%&|<>" for byte in range(256))
_REPEAT_WIDTH = 3

BAD, ABSTAIN, GOOD = 0, 1, 2


@dataclass(frozen=True)
class QualityRule:
    """A labelling function that votes good or bad when ``measure`` reaches the ``good`` or ``bad`` threshold.

    It abstains when the value is null or between the thresholds.
    """

    name: str
    measure: str
    good: float
    bad: float

    def vote(self) -> Column:
        """Return the expression that computes this rule's vote from the signal columns."""
        badness = (F.expr(self.measure) - self.good) / (self.bad - self.good)
        return F.when(badness >= 1, BAD).when(badness <= 0, GOOD).otherwise(ABSTAIN)


QUALITY_RULES = (
    QualityRule("symbols", "try_divide(n_symbols, n_words)", good=0.02, bad=0.1),
    QualityRule("plain_words", "try_divide(n_plain_words, n_words)", good=0.7, bad=0.6),
    QualityRule(
        "function_words", "try_divide(n_short_words, n_words)", good=0.15, bad=0.1
    ),
    QualityRule("shouting", "try_divide(n_shouted_words, n_words)", good=0.1, bad=0.3),
    QualityRule(
        "letterless_words",
        "try_divide(n_letterless_words, n_words)",
        good=0.05,
        bad=0.2,
    ),
    QualityRule(
        "word_length", "abs(try_divide(word_chars, n_words) - 6.5)", good=2.5, bad=3.5
    ),
    QualityRule(
        "repeated_phrases", "try_divide(n_repeat_words, n_words)", good=0.2, bad=0.4
    ),
    QualityRule(
        "repeated_lines", "try_divide(n_dup_lines, n_lines)", good=0.1, bad=0.3
    ),
)


def _line_counts(text: str) -> tuple[int, int]:
    """Return the number of non-blank lines and how many of them duplicate an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return len(lines), len(lines) - len(set(lines))


def _repeated_word_mask(words: Words) -> np.ndarray:
    """Return a mask of the words covered by a trigram that occurs more than once in the same document."""
    hashes, offsets = words.shingles(_REPEAT_WIDTH)
    doc_idx = offsets_to_row_indices(offsets)
    ngram_ids = pa.array(hashes ^ mix64(doc_idx)).dictionary_encode().indices.to_numpy()
    repeated = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
    first_words = repeated + (words.bounds - offsets)[doc_idx[repeated]]
    return coverage_mask(len(words.codes), first_words, first_words + _REPEAT_WIDTH)


def _count_signals(texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    vocab_bytes, vocab_offsets = from_binary(words.vocabulary)
    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    is_alpha, is_upper, has_letter = (
        flags.to_numpy(zero_copy_only=False)
        for flags in (
            pc.utf8_is_alpha(words.vocabulary),
            pc.utf8_is_upper(words.vocabulary),
            pc.match_substring_regex(words.vocabulary, r"\pL"),
        )
    )
    vocab_signals = {
        "word_chars": lengths,
        "n_symbols": row_sums(byte_mask(vocab_bytes, _SYMBOLS), vocab_offsets),
        "n_plain_words": is_alpha,
        "n_short_words": is_alpha & (lengths <= 3),
        "n_shouted_words": is_upper & (lengths > 1),
        "n_letterless_words": ~has_letter,
    }
    counts = {
        name: row_sums(values[words.codes], words.bounds)
        for name, values in vocab_signals.items()
    }
    line_counts = np.array(
        [_line_counts(text) for text in texts.to_pylist()], np.int64
    ).reshape(-1, 2)
    counts["n_lines"], counts["n_dup_lines"] = line_counts.T
    counts["n_words"], counts["n_repeat_words"] = words.counts, row_sums(
        _repeated_word_mask(words), words.bounds
    )
    return pa.StructArray.from_arrays([counts[name] for name in SIGNALS], SIGNALS)


def _with_signals(docs: DataFrame, passthrough_col: Column) -> DataFrame:
    """Select ``passthrough_col`` and all signal columns.

    The UDF is marked nondeterministic so that Spark does not re-evaluate it for a filter on its result.
    """
    limit_arrow_batch_size(docs.sparkSession)
    signals_udf = F.arrow_udf(
        _count_signals, ", ".join(f"{name} long" for name in SIGNALS)
    ).asNondeterministic()
    return (
        docs.select(passthrough_col, signals_udf(sanitize_text()).alias("signals"))
        .select("*", "signals.*")
        .drop("signals")
    )


def _fails_base_checks() -> Column:
    """Flag documents that are too short to score or mostly repetition. These are rejected regardless of the votes."""
    return (F.col("n_words") < 50) | (2 * F.col("n_repeat_words") > F.col("n_words"))


@dataclass(frozen=True)
class VoteModel:
    """A label model with class prior ``good_share`` and vote probabilities ``chances[label, rule, vote]``.

    Labels are bad (0) and good (1). Votes are assumed conditionally independent given the true label
    (Dawid and Skene, 1979).
    """

    rules: Sequence[QualityRule]
    good_share: float
    chances: np.ndarray

    @classmethod
    def fit(
        cls,
        signals: DataFrame,
        rules: Sequence[QualityRule] = QUALITY_RULES,
        num_iterations: int = 200,
    ) -> "VoteModel":
        """Estimate the model by expectation-maximisation, without labels.

        Vote patterns are counted in Spark over all rows, so at most ``3 ** len(rules)`` rows are collected to
        the driver. A document with no bad votes is treated as good. This anchors the two classes, so that a
        corpus with no low-quality documents is not split on an irrelevant feature.
        """
        pattern_counts = (
            signals.groupBy(F.array(*(rule.vote() for rule in rules)).alias("votes"))
            .count()
            .collect()
        )
        table = np.array(
            sorted([*votes, count] for votes, count in pattern_counts), np.int64
        ).reshape(-1, len(rules) + 1)
        patterns = np.eye(3)[table[:, :-1]]
        counts = table[:, -1]
        num_bad_votes = patterns[:, :, BAD].sum(axis=1)
        # Smoothing prior: votes are uniform for bad documents, while good documents rarely get a bad vote.
        pseudocounts = np.array([[[2.0, 2.0, 2.0]], [[1.0, 4.0, 15.0]]])
        p_good = np.where(num_bad_votes < 2, 1.0, 0.0)
        for _ in range(num_iterations):
            expected_counts = (
                np.einsum(
                    "tp,prv->trv", np.stack([1 - p_good, p_good]) * counts, patterns
                )
                + pseudocounts
            )
            class_totals = expected_counts.sum(axis=2, keepdims=True)
            model = cls(
                rules,
                float(class_totals[1, 0, 0] / class_totals[:, 0, 0].sum()),
                expected_counts / class_totals,
            )
            log_odds = model.prior_log_odds + np.einsum(
                "prv,rv->p", patterns, model.vote_weights
            )
            p_good = np.where(
                num_bad_votes == 0, 1.0, np.exp(-np.logaddexp(0, -log_odds))
            )
        return model

    @property
    def prior_log_odds(self) -> float:
        """The prior log odds that a document is good."""
        return float(np.log(self.good_share / (1 - self.good_share)))

    @property
    def vote_weights(self) -> np.ndarray:
        """The log-likelihood ratio of good to bad for each rule and vote."""
        return np.log(self.chances[1] / self.chances[0])

    @property
    def accuracies(self) -> dict[str, float]:
        """The estimated accuracy of each rule, excluding abstentions."""
        joint_bad = self.chances[0] * (1 - self.good_share)
        joint_good = self.chances[1] * self.good_share
        correct = joint_bad[:, BAD] + joint_good[:, GOOD]
        incorrect = joint_bad[:, GOOD] + joint_good[:, BAD]
        return dict(
            zip(
                (rule.name for rule in self.rules),
                (correct / (correct + incorrect)).tolist(),
            )
        )

    def judge(self, signals: DataFrame, min_probability: float) -> DataFrame:
        """Add ``base_failed``, ``kept``, the posterior ``probability`` of being good, and ``objections`` (failed rules)."""
        votes = [rule.vote() for rule in self.rules]
        weights = (
            F.get(F.lit(rule_weights), vote)
            for rule_weights, vote in zip(self.vote_weights.tolist(), votes)
        )
        failed_rules = F.array_compact(
            F.array(
                *(
                    F.when(vote == BAD, rule.name)
                    for rule, vote in zip(self.rules, votes)
                )
            )
        )
        posterior = 1 / (1 + F.exp(-sum(weights, F.lit(self.prior_log_odds))))
        probability = F.when(F.size(failed_rules) == 0, 1.0).otherwise(posterior)
        should_keep = ~_fails_base_checks() & (probability >= min_probability)
        return signals.withColumns(
            {
                "base_failed": _fails_base_checks(),
                "kept": should_keep,
                "probability": probability,
                "objections": failed_rules,
            }
        )


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return each row's ``doc_id``, ``SIGNALS``, ``base_failed``, ``kept``, ``probability`` and ``objections``.

    Words are split on ASCII whitespace. A document fails the base checks if it has fewer than 50 words or
    more than half of them are in repeated trigrams. Any other document is kept if its probability of being
    good is at least ``min_probability``, so an unreliable rule cannot reject a document on its own.

    Null text is treated as empty and fails the base checks. Every row gets a result, regardless of its id.
    """
    signals = materialize(_with_signals(docs, F.col("doc_id")))
    return VoteModel.fit(signals, rules).judge(signals, min_probability)


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with all their columns. Text is read twice and never shuffled."""
    signals = _with_signals(docs, F.struct("*").alias("doc"))
    return (
        VoteModel.fit(signals, rules)
        .judge(signals, min_probability)
        .filter("kept")
        .select("doc.*")
    )
