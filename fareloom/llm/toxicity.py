"""Toxic span tagging with a conditional random field (CRF), and document scoring based on its output."""

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareloom.llm import crf
from fareloom.llm.arrays import (
    offsets_to_row_indices,
    run_offsets,
    to_struct_list_array,
)
from fareloom.llm.batches import map_batches
from fareloom.llm.corpus import select_id_and_text, training_sample
from fareloom.llm.words import NOT_PUNCTUATION, Words

# A word's features are its normalized form and its prefixes of these lengths, which approximate stemming.
_STEM_LENGTHS = (3, 4, 5, 6, 7)

# Non-ASCII punctuation that tokenization leaves attached to words.
_UNICODE_PUNCTUATION = "«»‹›‘’‚“”„¡¿…–—\u00a0"

# A feature is a toxicity cue if it is at least this many times as frequent in toxic texts and passes a log-likelihood test.
_CUE_RATIO = 6.0
_CUE_LOG_LIKELIHOOD = 8.0


def _word_feature_values(words: Words) -> list[pa.Array]:
    """Return one array per feature type, with a value for each vocabulary word."""
    normalized = pc.utf8_trim(pc.utf8_lower(words.vocabulary), _UNICODE_PUNCTUATION)
    return [
        normalized,
        *(pc.utf8_slice_codeunits(normalized, 0, length) for length in _STEM_LENGTHS),
    ]


def _build_token_sequence(words: Words) -> np.ndarray:
    """Return all word codes as one sequence, with a -1 separator before and after each text."""
    return np.insert(words.codes, words.bounds, -1)


def _deduplicate_sample(sample: pa.Table) -> pa.Table:
    """Keep one text per MinHash, so that benign words in a heavily duplicated toxic text are not learned as toxic."""
    shingles, offsets = Words.of(sample["text"]).shingles(5)
    min_hashes = np.minimum.reduceat(np.append(shingles, ~np.uint64(0)), offsets[:-1])
    return sample.take(np.unique(min_hashes, return_index=True)[1])


def _find_cue_words(words: Words, is_toxic: np.ndarray) -> np.ndarray:
    """Return a mask of the vocabulary words with a feature that is overrepresented in toxic texts.

    A word counts once per distinct preceding word, so repeated passages add no evidence. A stem must
    qualify without its most toxic word, or that word alone would flag every word with the same prefix.
    """
    bigrams = words.codes.astype(np.int64) << 32 | np.roll(words.codes, 1)
    in_toxic_text = is_toxic[offsets_to_row_indices(words.bounds)]
    bigrams_by_class = (
        pc.unique(pa.array(bigrams[mask])).to_numpy()
        for mask in (in_toxic_text, ~in_toxic_text)
    )
    toxic_counts, clean_counts = (
        np.bincount(class_bigrams >> 32, minlength=len(words.vocabulary))
        for class_bigrams in bigrams_by_class
    )
    toxic_prior = (toxic_counts.sum() + 1) / (
        toxic_counts.sum() + clean_counts.sum() + 2
    )
    is_cue = np.zeros(len(words.vocabulary), bool)
    full_words, *stems = _word_feature_values(words)
    for values in (full_words, *stems):
        feature_ids = values.dictionary_encode().indices.to_numpy()
        toxic_freq, clean_freq = np.bincount(feature_ids, toxic_counts), np.bincount(
            feature_ids, clean_counts
        )
        if values is not full_words:
            np.minimum.at(
                toxic_freq, feature_ids, toxic_freq[feature_ids] - toxic_counts
            )
        log_likelihood_ratio = sum(
            observed
            * np.log(
                np.maximum(observed, 1)
                / (prior * np.maximum(toxic_freq + clean_freq, 1))
            )
            for observed, prior in (
                (toxic_freq, toxic_prior),
                (clean_freq, 1 - toxic_prior),
            )
        )
        is_cue |= (
            (toxic_freq / toxic_prior >= _CUE_RATIO * clean_freq / (1 - toxic_prior))
            & (log_likelihood_ratio >= _CUE_LOG_LIKELIHOOD)
        )[feature_ids]
    return is_cue


@dataclass(frozen=True)
class _FeatureVocabulary:
    """Feature values observed on toxic words, by feature type. Feature 0 is the bias term, active for every word."""

    values: list[pa.Array]

    @property
    def size(self) -> int:
        return 1 + sum(map(len, self.values))

    def of(self, words: Words) -> np.ndarray:
        columns = [np.zeros(len(words.vocabulary), np.int64)]
        offset = 1
        for word_values, known_values in zip(_word_feature_values(words), self.values):
            columns.append(
                offset
                + pc.index_in(word_values, known_values)
                .fill_null(self.size - offset)
                .to_numpy()
            )
            offset += len(known_values)
        return np.column_stack(columns)


def _document_features(words: Words, marginals: np.ndarray) -> np.ndarray:
    """Build per-text features: an intercept, the log toxic word count and the log length.

    Words are weighted by their squared marginals, so that low probabilities do not accumulate over a long text.
    """
    toxic_counts = np.bincount(
        offsets_to_row_indices(words.bounds), marginals**2, len(words.counts)
    )
    return np.column_stack(
        [
            np.ones(len(toxic_counts)),
            np.log(toxic_counts + 0.25),
            np.log1p(words.counts / 200),
        ]
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _calibrate(
    features: np.ndarray,
    is_toxic: np.ndarray,
    num_iterations: int = 25,
    l2_penalty: float = 0.3,
) -> np.ndarray:
    """Fit an L2-regularized logistic regression with balanced class weights, using Newton's method."""
    sample_weights = len(is_toxic) / (
        2 * np.where(is_toxic, is_toxic.sum(), (~is_toxic).sum())
    )
    coefficients = np.zeros(features.shape[1])
    for _ in range(num_iterations):
        probs = _sigmoid(features @ coefficients)
        hessian = features.T * (
            sample_weights * probs * (1 - probs)
        ) @ features + l2_penalty * np.eye(len(coefficients))
        coefficients += np.linalg.solve(
            hessian,
            features.T @ (sample_weights * (is_toxic - probs))
            - l2_penalty * coefficients,
        )
    return coefficients


@dataclass(frozen=True)
class _Tagger:
    features: _FeatureVocabulary
    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, words: Words) -> np.ndarray:
        """Return the probability that each word is toxic, given its whole text."""
        sequence = _build_token_sequence(words)
        scores = crf.token_scores(self.features.of(words), sequence, self.weights)
        probs, _ = crf.forward_backward(scores, self.transitions)
        return probs[sequence >= 0]


@dataclass(frozen=True)
class ToxicityModel:
    """A toxic word tagger, and the regression coefficients (``slopes``) that map its marginals to a document score."""

    tagger: _Tagger
    slopes: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        lexicon: Collection[str] = (),
        max_rows: int = 4000,
        max_chars: int = 3_000_000,
    ) -> "ToxicityModel":
        """Train on the ``toxic`` column of ``labels``, using at most ``max_rows`` texts and ``max_chars`` characters per class.

        Token labels are derived first. In a toxic text, a token is toxic if it is in ``lexicon`` or its normalized
        form or stem is overrepresented in toxic texts; all other tokens are clean. Null labels are ignored, and a
        document with conflicting labels is toxic. With no labels, every text scores 0.5.
        """
        doc_labels = labels.select(
            "doc_id", F.col("toxic").cast("boolean").alias("label")
        )
        sample = _deduplicate_sample(
            training_sample(docs, doc_labels, max_rows, max_chars)
        )
        words = Words.of(sample["text"], NOT_PUNCTUATION)
        is_toxic = sample["label"].to_numpy()
        feature_values = _word_feature_values(words)
        in_lexicon = pc.is_in(
            feature_values[0],
            pa.array([word.lower() for word in lexicon], pa.large_string()),
        )
        is_cue = _find_cue_words(words, is_toxic) | in_lexicon.to_numpy(
            zero_copy_only=False
        )
        tags = is_cue[words.codes] & is_toxic[offsets_to_row_indices(words.bounds)]
        features = _FeatureVocabulary(
            [values.take(words.codes[tags]).unique() for values in feature_values]
        )
        crf_params = crf.fit(
            features.of(words),
            _build_token_sequence(words),
            np.insert(tags, words.bounds, False),
            features.size,
        )
        tagger = _Tagger(features, *crf_params)
        return cls(
            tagger,
            _calibrate(_document_features(words, tagger.marginals(words)), is_toxic),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, its ``score`` from 0 to 1, and its toxic ``spans``.

        A span is a run of words whose toxic probabilities each exceed 0.5, with ``start`` and exclusive ``end``
        in code points. A null or empty text has no spans and scores like any text without a toxic word.
        Every row gets a result, regardless of its id or length.
        """
        tagger, coefficients = self.tagger, self.slopes

        def score_batch(batch: pa.RecordBatch) -> list:
            words = Words.of(batch["text"], NOT_PUNCTUATION)
            marginals = tagger.marginals(words)
            runs = run_offsets(marginals > 0.5, offsets_to_row_indices(words.bounds))
            is_toxic_run = marginals[runs[:-1]] > 0.5
            text_indices, starts, ends = words.character_spans(
                runs[:-1][is_toxic_run], runs[1:][is_toxic_run] - 1
            )
            spans = to_struct_list_array(
                np.searchsorted(text_indices, np.arange(len(batch) + 1)),
                start=starts,
                end=ends,
            )
            return [
                batch["doc_id"],
                _sigmoid(_document_features(words, marginals) @ coefficients),
                spans,
            ]

        schema = "doc_id long, score double, spans array<struct<start: int, end: int>>"
        return map_batches(select_id_and_text(docs), score_batch, schema)
