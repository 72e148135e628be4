"""Toxicity classifier trained with non-negative positive-unlabelled (PU) learning (Kiryo et al. 2017).

No negative labels are required. The risk on non-toxic texts is estimated as the risk on unlabelled
texts minus the contribution of the toxic fraction among them. The estimate is constrained to be
non-negative, because an overfitted model would drive it below zero.

Spark counts word and subword features in both corpora and selects those overrepresented in the toxic
texts. NumPy then fits their weights on a bounded sample, and the model scores every document.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reviewmart.llm.arrays import (
    lengths_to_offsets,
    distinct,
    find_in_sorted,
    from_list_array,
    element_row_indices,
    concat_ranges,
    to_list_array,
)
from reviewmart.llm.batches import (
    with_text_annotations,
    rebatch,
    partial_sums,
    select_texts,
)
from reviewmart.llm.words import (
    Words,
    byte_ngrams,
    hash_strings,
    split_normalised_words,
)
from reviewmart.operators.checkpoints import checkpoint_with_stats
from reviewmart.operators.frames import aggregate, with_expressions, require_columns

_SUBWORD_LENGTH = 5
_COUNTED_BYTES = 4 << 20
_LEARNING_RATE = 0.2

# Sparse binary feature matrix in CSR layout, one row per text: (feature indices, row offsets).
Examples = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class ToxicitySettings:
    """Training hyperparameters for the classifier.

    Feature selection uses counts from all texts and keeps features whose overrepresentation in toxic
    texts has a log-likelihood ratio of at least ``min_evidence``. Weights are fitted on at most
    ``max_examples`` distinct texts from each of the toxic and unlabelled sets, sampled by text hash.
    """

    max_examples: int = 50_000
    min_evidence: float = 3.0
    steps: int = 400
    weight_decay: float = 3e-6


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model over binary presence features. ``features`` is sorted."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def train_toxicity_model(
    toxic: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Train on the ``text`` column of both inputs. ``prior`` is the fraction of unlabelled texts that are toxic.

    Null texts are treated as empty, and toxic texts are deduplicated. If either input is empty or the
    prior is 0 or 1, returns a constant model that scores every text as the prior.
    """
    for frame in (toxic, unlabelled):
        require_columns(frame, ["text"])
    if not 0 <= prior <= 1:
        raise ValueError("The prior must be between 0 and 1")
    clipped_prior = np.clip(prior, 1e-12, 1 - 1e-12)
    constant_model = ToxicityModel(
        np.zeros(0, np.int64),
        np.zeros(0),
        float(np.log(clipped_prior / (1 - clipped_prior))),
    )
    if prior in (0, 1):
        return constant_model
    positives = checkpoint_with_stats(select_texts(toxic).distinct(), columnar=True)
    unlabelled_texts = select_texts(unlabelled)
    features = _select_features(positives.frame, unlabelled_texts, prior, settings)
    if not len(features):
        return constant_model
    samples = (
        _sample_examples(texts, features, settings.max_examples)
        for texts in (positives.frame, unlabelled_texts)
    )
    return ToxicityModel(
        features, *fit_non_negative_pu(*samples, len(features), prior, settings)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the ``score`` column, which ranges from 0 (non-toxic) to 1 (toxic).

    The score depends only on the full ``text``, so duplicate rows get equal scores. Features are binary,
    so non-toxic words do not dilute the score, regardless of text length. A null or empty text gets
    the same score as a text with no features.
    """
    require_columns(docs, ["text"])

    def score_batch(texts: pa.Array) -> tuple:
        return (
            _sigmoid(
                _margins(_vectorise_texts(texts, model.features), model.weights)
                + model.bias
            ),
        )

    return with_text_annotations(docs, score_batch, "score double")


def fit_non_negative_pu(
    positive: Examples,
    unlabelled: Examples,
    num_features: int,
    prior: float,
    settings: ToxicitySettings,
) -> tuple[np.ndarray, float]:
    """Minimise the non-negative PU risk under sigmoid loss with Adam, and return the weights and bias.

    With p and u the mean scores of the two samples, the risk is prior * (1 - p) + max(0, u - prior * p).
    When u - prior * p is negative, the step increases that term instead of lowering the risk. Weights are
    clipped at zero so that a toxic text cannot evade detection by adding words.
    """
    parameters, first_moment, second_moment = np.zeros((3, num_features + 1))

    def mean_score_and_gradient(examples: Examples) -> tuple[float, np.ndarray]:
        """Return the mean score and its gradient."""
        scores = _sigmoid(_margins(examples, parameters) + parameters[-1])
        margin_gradients = scores * (1 - scores) / len(scores)
        return scores.mean(), np.append(
            np.bincount(
                examples[0],
                margin_gradients[element_row_indices(examples[1])],
                num_features,
            ),
            margin_gradients.sum(),
        )

    for step in range(1, settings.steps + 1):
        (p, p_gradient), (u, u_gradient) = mean_score_and_gradient(
            positive
        ), mean_score_and_gradient(unlabelled)
        negative_risk_gradient = u_gradient - prior * p_gradient
        gradient = (
            negative_risk_gradient - prior * p_gradient
            if u >= prior * p
            else -negative_risk_gradient
        )
        gradient[:-1] += settings.weight_decay * parameters[:-1]
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        parameters -= (
            _LEARNING_RATE
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
        )
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters[:-1], float(parameters[-1])


def _select_features(
    toxic: DataFrame, unlabelled: DataFrame, prior: float, settings: ToxicitySettings
) -> np.ndarray:
    """Select significant features with a lift of at least sqrt(1 / prior). A toxic-only feature has lift 1 / prior."""

    def count_batch_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in rebatch(batches, _COUNTED_BYTES):
            words = split_normalised_words(batch["text"])
            vocab_size = len(words.vocabulary)
            doc_frequencies = np.bincount(
                distinct(element_row_indices(words.bounds) * vocab_size + words.codes)
                % vocab_size,
                minlength=vocab_size,
            )
            features, offsets = _extract_word_features(words)
            unique_features, inverse = np.unique(features, return_inverse=True)
            yield pa.table(
                {
                    "feature": unique_features,
                    "n": np.bincount(
                        inverse, doc_frequencies[element_row_indices(offsets)]
                    ).astype(np.int64),
                }
            )

    def count_features(texts: DataFrame) -> DataFrame:
        return texts.mapInArrow(
            lambda batches: partial_sums(count_batch_features(batches), ["feature"]),
            "feature bigint, n bigint",
        )

    partial_counts = count_features(toxic).selectExpr("feature", "n AS p", "0L AS u")
    partial_counts = partial_counts.union(
        count_features(unlabelled).selectExpr("feature", "0L", "n")
    )
    counts = checkpoint_with_stats(
        aggregate(partial_counts, ["feature"], p="sum(p)", u="sum(u)"),
        columnar=True,
        p="sum(p)",
        u="sum(u)",
    )
    total_p = counts.figures["p"]
    total_u = counts.figures["u"]
    if not total_p or not total_u:
        return np.zeros(0, np.int64)
    candidates = counts.frame.filter(
        f"p > 0 AND p >= u * {total_p / total_u / prior**0.5}D"
    )
    scored = with_expressions(
        candidates, expected=f"(p + u) * {total_p / (total_p + total_u)}D"
    )
    scored = with_expressions(
        scored, evidence="p * ln(p / expected) - p + expected"
    ).filter(f"evidence >= {settings.min_evidence}")
    return np.sort(scored.select("feature").toArrow()["feature"])


def _sample_examples(
    texts: DataFrame, features: np.ndarray, sample_size: int
) -> Examples:
    def hash_and_vectorise(batch: pa.Array) -> tuple:
        feature_indices, offsets = _vectorise_texts(batch, features)
        return hash_strings(batch), to_list_array(
            feature_indices.astype(np.int32), offsets
        )

    vectorised = with_text_annotations(
        texts, hash_and_vectorise, "draw bigint, present array<int>"
    ).drop("text")
    return from_list_array(
        vectorised.distinct().orderBy("draw").limit(sample_size).toArrow()["present"]
    )


def _extract_word_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct word's features (hash, prefixes and byte n-grams) and the per-word offsets."""
    ngrams, offsets = byte_ngrams(words.vocabulary, _SUBWORD_LENGTH)
    features = np.insert(
        ngrams.astype(np.int64), offsets[:-1], hash_strings(words.vocabulary)
    )
    return features, offsets + np.arange(len(offsets))


def _vectorise_texts(texts: pa.Array, features: np.ndarray) -> Examples:
    words = split_normalised_words(texts)
    num_features = max(len(features), 1)
    word_features, offsets = _extract_word_features(words)
    feature_indices = find_in_sorted(features, word_features)
    starts = lengths_to_offsets(feature_indices >= 0)[offsets]
    counts = np.diff(starts)
    positions = np.flatnonzero(counts[words.codes])
    codes = words.codes[positions]
    text_indices = np.searchsorted(words.bounds, positions, "right") - 1
    pairs = distinct(
        text_indices.repeat(counts[codes]) * num_features
        + feature_indices[feature_indices >= 0][
            concat_ranges(starts[codes], counts[codes])
        ]
    )
    return pairs % num_features, lengths_to_offsets(
        np.bincount(pairs // num_features, minlength=len(texts))
    )


def _margins(examples: Examples, weights: np.ndarray) -> np.ndarray:
    feature_indices, offsets = examples
    return np.bincount(
        element_row_indices(offsets), weights[feature_indices], len(offsets) - 1
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
