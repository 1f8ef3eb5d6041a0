"""A positive-unlabelled (PU) quality classifier, trained on trusted documents and raw web text without negative labels.

The corpus is a mixture of high-quality (positive) and low-quality (negative) text. The positive fraction, or class
**prior**, is estimated from the top scores of a trusted-versus-unlabelled ranker (best bin estimation; Garg et al.,
2021). The negative risk is then the risk on the corpus minus the prior times the risk on trusted text. Training
minimizes the risk while keeping that difference non-negative (non-negative PU learning; Kiryo et al., 2017).

The text is read once and reduced to 100 structural features, so the model is language-independent.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchloom.llm import arrays
from watchloom.llm.descent import minimize, sigmoid
from watchloom.llm.frames import annotate, bounded_sample, intermediate_steps
from watchloom.llm.texts import Texts
from watchloom.storage.scratch import materialize

MAX_EXAMPLES = 40_000

# Byte classes: lowercase and non-ASCII, uppercase, digits, spaces and tabs, line breaks, periods and commas,
# exclamation and question marks, and other punctuation. All remaining bytes are class 0.
_BYTE_CLASSES = (
    bytes([*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]),
    bytes(range(ord("A"), ord("Z") + 1)),
    b"0123456789",
    b" \t",
    b"\n\r",
    b".,",
    b"!?",
    b"\"'()-:;",
)
_N_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_WORD_LENGTH_BINS = 14
N_FEATURES = _N_BYTE_CLASSES**2 + _WORD_LENGTH_BINS + 5

_SCORE_BINS = 1000
# Lower bound on the scale, so that standardization does not amplify near-constant features.
_MIN_FEATURE_SCALE = 0.05
# L2 penalties, divided by the number of trusted examples. The ranker's is higher because its labels are noisier.
_RANKING_PENALTY, _RISK_PENALTY = 10, 1


@dataclass(frozen=True)
class QualityModel:
    """Linear model weights (one per feature, then the bias) and the estimated fraction of high-quality documents."""

    weights: np.ndarray
    prior: float


def extract_features(docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Return the ``keep`` columns and the ``features`` of each full ``text``, all zero for null or empty text.

    The features are the relative frequencies of byte-class bigrams and word lengths, the fractions of duplicate words,
    phrases and lines, and the document length. Materialize the result if it is used for both fitting and scoring.
    """

    def featurize_batch(column: pa.Array) -> list:
        features = _compute_features(Texts.of(column)).astype(np.float32)
        return [
            arrays.to_list_array(
                N_FEATURES * np.arange(len(column) + 1), features.ravel()
            )
        ]

    return annotate(docs, ["text"], featurize_batch, "features array<float>", keep)


def fit_quality(
    trusted: DataFrame, unlabelled: DataFrame, max_examples: int = MAX_EXAMPLES
) -> QualityModel:
    """Fit a model on the ``doc_id`` and ``features`` of trusted documents and of the corpus, which may include them.

    Duplicate rows count as separate examples. If either input is empty, the model scores every text 0.5.

    Args:
        max_examples: the maximum number of rows sampled from each input to fit the weights. The prior is estimated from
            all rows of both.
    """
    with intermediate_steps(unlabelled.sparkSession):
        # Identical texts hash to the same fold, so a ranker never scores a text it was trained on.
        columns = (
            "doc_id",
            "features",
            F.pmod(F.hash("features"), F.lit(2)).alias("half"),
        )
        datasets = materialize(trusted.select(*columns)), unlabelled.select(*columns)
        (x_pos, pos_folds), (x_unl, unl_folds) = (
            _sample_features(df, max_examples) for df in datasets
        )
        if not len(x_pos) or not len(x_unl):
            return QualityModel(np.zeros(N_FEATURES + 1), 0.5)
        scaler = _FeatureScaler(x_unl)
        x_pos, x_unl = scaler.apply(x_pos), scaler.apply(x_unl)
        rankers = [
            scaler.undo(_fit_ranker(x_pos[pos_folds != fold], x_unl[unl_folds != fold]))
            for fold in (0, 1)
        ]
        prior = estimate_prior(*(_score_histogram(df, rankers) for df in datasets))
    return QualityModel(scaler.undo(minimize_risk(x_pos, x_unl, prior)), prior)


def score_quality(features_df: DataFrame, model: QualityModel) -> DataFrame:
    """Replace ``features`` with a ``score`` in [0, 1] and a ``predicted`` label: 1 if ``score >= 0.5``, else 0.

    Each input row, duplicates included, produces one output row. Other columns are kept unless an output has their name.
    """
    scored = features_df.withColumn("score", _predict_probability(model.weights)).drop(
        "features"
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def estimate_prior(trusted_hist: np.ndarray, unlabelled_hist: np.ndarray) -> float:
    """Estimate the fraction of high-quality documents from two histograms of ranker scores.

    Above a high enough score threshold all documents are positive, so the ratio of the two tails equals the prior.
    The threshold is chosen to minimize the upper confidence bound on that ratio.
    """
    pos_tail, unl_tail = (
        np.cumsum(counts[::-1]) / counts.sum()
        for counts in (trusted_hist, unlabelled_hist)
    )
    pos_tail, unl_tail = pos_tail[pos_tail > 0], unl_tail[pos_tail > 0]
    error_bound = sum(
        np.sqrt(np.log(40) / (2 * counts.sum()))
        for counts in (trusted_hist, unlabelled_hist)
    )
    best_bin = np.argmin((unl_tail + error_bound) / pos_tail)
    return float(min(unl_tail[best_bin] / pos_tail[best_bin], 1))


def minimize_risk(x_pos: np.ndarray, x_unl: np.ndarray, prior: float) -> np.ndarray:
    """Fit linear weights to positive and unlabelled examples, minimizing non-negative PU risk under logistic loss."""

    def gradient(weights: np.ndarray) -> np.ndarray:
        pos_logits = x_pos @ weights.astype(x_pos.dtype)
        unl_logits = x_unl @ weights.astype(x_unl.dtype)
        neg_risk = (
            np.logaddexp(0, unl_logits).mean()
            - prior * np.logaddexp(0, pos_logits).mean()
        )
        neg_grad = _weighted_mean(x_unl, sigmoid(unl_logits)) - prior * _weighted_mean(
            x_pos, sigmoid(pos_logits)
        )
        # A risk below zero can only come from overfitting, so take a gradient ascent step on it instead.
        if neg_risk < 0:
            return -neg_grad
        pos_grad = -prior * _weighted_mean(x_pos, sigmoid(-pos_logits))
        return pos_grad + neg_grad + _RISK_PENALTY / len(x_pos) * _zero_bias(weights)

    return minimize(gradient, x_pos.shape[1], steps=500, rate=0.05)


def _fit_ranker(x_pos: np.ndarray, x_unl: np.ndarray) -> np.ndarray:
    """Fit a class-balanced logistic regression of trusted versus unlabelled examples."""

    def gradient(weights: np.ndarray) -> np.ndarray:
        pos_logits = x_pos @ weights.astype(x_pos.dtype)
        unl_logits = x_unl @ weights.astype(x_unl.dtype)
        loss_grad = _weighted_mean(x_unl, sigmoid(unl_logits)) - _weighted_mean(
            x_pos, sigmoid(-pos_logits)
        )
        return loss_grad + _RANKING_PENALTY / max(len(x_pos), 1) * _zero_bias(weights)

    return minimize(gradient, x_pos.shape[1], steps=200, rate=0.05)


def _weighted_mean(rows: np.ndarray, row_weights: np.ndarray) -> np.ndarray:
    return row_weights @ rows / max(len(rows), 1)


def _zero_bias(weights: np.ndarray) -> np.ndarray:
    return np.append(weights[:-1], 0)


class _FeatureScaler:
    """Standardizes features for fitting and converts the fitted weights back to the raw feature scale."""

    def __init__(self, features: np.ndarray) -> None:
        self._center = features.mean(axis=0)
        self._spread = np.maximum(features.std(axis=0), _MIN_FEATURE_SCALE)

    def apply(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack(
            (
                (features - self._center) / self._spread,
                np.ones(len(features), features.dtype),
            )
        )

    def undo(self, weights: np.ndarray) -> np.ndarray:
        raw_weights = weights[:-1] / self._spread
        return np.append(raw_weights, weights[-1] - raw_weights @ self._center)


def _sample_features(df: DataFrame, max_examples: int) -> tuple[np.ndarray, np.ndarray]:
    table = bounded_sample(df, ["doc_id", "features"], max_examples).toArrow()
    return (
        arrays.flatten_lists(table["features"])[0].to_numpy().reshape(-1, N_FEATURES),
        table["half"].to_numpy(),
    )


def _score_histogram(df: DataFrame, rankers: list[np.ndarray]) -> np.ndarray:
    score = F.when(F.col("half") == 0, _predict_probability(rankers[0])).otherwise(
        _predict_probability(rankers[1])
    )
    counts = df.groupBy(F.floor(score * _SCORE_BINS).alias("bin")).count().toArrow()
    return np.bincount(
        counts["bin"].to_numpy(), counts["count"].to_numpy(), _SCORE_BINS + 1
    )


def _predict_probability(weights: np.ndarray) -> Column:
    weight_literals = ", ".join(f"{weight!r}D" for weight in weights[:-1].tolist())
    products = F.zip_with(
        "features",
        F.expr(f"array({weight_literals})"),
        lambda feature, weight: feature * weight,
    )
    return 0.5 + 0.5 * F.tanh(
        F.aggregate(products, F.lit(float(weights[-1])), lambda acc, term: acc + term)
        / 2
    )


def _compute_features(texts: Texts) -> np.ndarray:
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, class_bytes in enumerate(_BYTE_CLASSES, 1):
        byte_to_class[list(class_bytes)] = class_id
    classes = byte_to_class.take(texts.data)
    prev_classes = np.roll(classes, 1)
    prev_classes[texts.offsets[:-1][texts.lengths > 0]] = byte_to_class[ord("\n")]

    words = texts.words()
    lines = texts.words(texts.data != ord("\n"))
    hashes = words.hashes()
    text_starts = words.offsets[:-1][words.counts > 0]
    trigram_hashes = hashes + arrays.mix64(
        _lag_within_text(
            hashes + arrays.mix64(_lag_within_text(hashes, text_starts)), text_starts
        )
    )
    frequencies = [
        _relative_frequencies(
            prev_classes * _N_BYTE_CLASSES + classes, texts.lengths, _N_BYTE_CLASSES**2
        ),
        _relative_frequencies(
            np.minimum(words.ends - words.starts, _WORD_LENGTH_BINS) - 1,
            words.counts,
            _WORD_LENGTH_BINS,
        ),
        _relative_frequencies(
            hashes == _lag_within_text(hashes, text_starts), words.counts, 2
        )[:, 1],
        _duplicate_fraction(hashes, words.counts),
        _duplicate_fraction(trigram_hashes, words.counts),
        _duplicate_fraction(lines.hashes(), lines.counts),
    ]
    return np.column_stack((*map(np.sqrt, frequencies), np.log1p(words.counts)))


def _lag_within_text(values: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Lag the values by one position within each text, filling each text's first position with 0."""
    lagged = np.roll(values, 1)
    lagged[text_starts] = 0
    return lagged


def _relative_frequencies(
    bins: np.ndarray, lengths: np.ndarray, n_bins: int
) -> np.ndarray:
    flat_idx = np.repeat(n_bins * np.arange(len(lengths)), lengths) + bins
    return (
        np.bincount(flat_idx, minlength=n_bins * len(lengths)).reshape(-1, n_bins)
        / np.maximum(lengths, 1)[:, None]
    )


def _duplicate_fraction(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    rows, _ = arrays.distinct_pairs(
        arrays.row_indices(lengths), (hashes >> 33).view(np.int64)
    )
    return (lengths - np.bincount(rows, minlength=len(lengths))) / np.maximum(
        lengths, 1
    )
