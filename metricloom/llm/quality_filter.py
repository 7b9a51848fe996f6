"""Filter documents by quality using heuristic rules and a calibrated logistic regression on hashed n-grams."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from metricloom.llm.batches import apply_text_udf, utf8_bytes
from metricloom.llm.ngrams import NgramBag, Words
from metricloom.llm.text_statistics import COUNTS, count_texts
from metricloom.llm.training import (
    TRAINING_BYTES,
    TRAINING_ROWS,
    Adam,
    Examples,
    Minibatches,
    collect_examples,
    sample_labelled_docs,
    prior_log_odds,
    sigmoid,
)
from metricloom.session import pickle_module_by_value

pickle_module_by_value(__name__)

CHARACTER_SIZES = (2, 3, 4)
BUCKET_BITS = 18
FOLDS = 3

_EPOCHS, _FEWEST_STEPS = 3, 120
# Initial learning rates, decayed linearly to zero. Weights are large because they multiply small relative frequencies.
_WEIGHT_RATE, _BIAS_RATE = 4.0, 0.1
_L2_PENALTY = 2e-7


@dataclass(frozen=True)
class Thresholds:
    """The minimum word count, maximum repeated-word percentage and minimum probability required to pass the filter."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_probability: float = 0.5


def _featurize(words: Words) -> NgramBag:
    return NgramBag(words, CHARACTER_SIZES, BUCKET_BITS, word_pairs=True)


@dataclass(frozen=True)
class NgramModel:
    """A linear model with one weight per hash bucket. ``scale`` and ``shift`` map margins to calibrated log-odds."""

    weights: np.ndarray
    bias: float
    scale: float = 1.0
    shift: float = 0.0

    def margins(self, bag: NgramBag) -> np.ndarray:
        return bag.means(self.weights) + self.bias

    def probabilities(self, words: Words) -> np.ndarray:
        """Return the calibrated probability that each text is high quality."""
        return sigmoid(self.scale * self.margins(_featurize(words)) + self.shift)


def _build_minibatches(examples: Examples, mask: np.ndarray) -> Minibatches:
    subset = Examples(examples.texts.filter(mask), examples.labels[mask])
    return Minibatches(subset, lambda texts: _featurize(Words.of(texts)))


def _fit_logistic_regression(batches: Minibatches) -> NgramModel:
    weights = np.zeros(2**BUCKET_BITS)
    bias = np.zeros(1)
    weight_optimizer = Adam(weights)
    bias_optimizer = Adam(bias)
    for bag, labels, lr_scale in batches.schedule(_EPOCHS, _FEWEST_STEPS):
        errors = (sigmoid(bag.means(weights) + bias) - labels) / len(labels)
        weight_optimizer.step(
            bag.spread(errors) + _L2_PENALTY * weights, _WEIGHT_RATE * lr_scale
        )
        bias_optimizer.step(errors.sum(keepdims=True), _BIAS_RATE * lr_scale)
    return NgramModel(weights.astype(np.float32), bias.item())


def platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the scale and shift that map held-out margins to log-odds, using smoothed labels (Platt, 1999)."""
    n_positive = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    coefs = np.zeros(2)
    # Use an upper bound on the log-loss Hessian so that no step can overshoot.
    inv_hessian_bound = np.linalg.pinv(design.T @ design / 4)
    for _ in range(500):
        coefs -= inv_hessian_bound @ (design.T @ (sigmoid(design @ coefs) - targets))
    return float(coefs[0]), float(coefs[1])


def fit_ngram_model(examples: Examples) -> NgramModel:
    """Train one model per cross-validation split, average them, and calibrate on the out-of-fold margins."""
    labels = examples.labels
    margins = np.zeros(len(examples.labels))
    models = []
    if len(set(labels)) < 2:
        return NgramModel(np.zeros(2**BUCKET_BITS, np.float32), prior_log_odds(labels))
    # Stratify the folds by assigning the examples of each class round-robin.
    folds = np.argsort(np.argsort(labels, kind="stable")) % FOLDS
    for holdout in (folds == fold for fold in np.unique(folds)):
        models.append(_fit_logistic_regression(_build_minibatches(examples, ~holdout)))
        margins[holdout] = np.concatenate(
            [
                models[-1].margins(bag)
                for bag, _ in _build_minibatches(examples, holdout)
            ]
        )
    scale, shift = platt_scaling(margins, labels)
    if scale < 0:
        # Margins that are worse than chance on held-out data are uninformative, so fall back to the class prior.
        scale, shift = 0.0, prior_log_odds(labels)
    weights = np.mean([model.weights for model in models], axis=0)
    bias = np.mean([model.bias for model in models])
    return NgramModel(weights, float(bias), scale, shift)


def train_ngram_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    key: str = "doc_id",
    text: str = "text",
    training_rows: int = TRAINING_ROWS,
    training_bytes: int = TRAINING_BYTES,
    seed: int = 0,
) -> NgramModel:
    """Train on a random sample of untruncated labelled documents, capped at ``training_rows`` and ``training_bytes``.

    Features are word unigrams, word bigrams and character 2- to 4-grams. Null and conflicting labels are skipped.
    With only one class, the model predicts the smoothed positive rate for every text; with no examples, 0.5.
    """
    sample = sample_labelled_docs(docs, labels, label, training_rows, key, text, seed)
    return fit_ngram_model(collect_examples(sample, training_rows, training_bytes))


def _compute_quality_metrics(model: NgramModel, texts: pa.Array) -> pa.StructArray:
    words = Words.of(texts)
    metrics = count_texts(utf8_bytes(texts), words) | {
        "probability": model.probabilities(words)
    }
    return pa.StructArray.from_arrays([*metrics.values()], [*metrics])


def judge_quality(
    docs: DataFrame,
    model: NgramModel,
    thresholds: Thresholds = Thresholds(),
    *,
    text: str = "text",
) -> DataFrame:
    """Add the ``COUNTS`` columns, the quality ``probability``, ``base_failed`` and ``kept``, computed on the full text.

    ``base_failed`` flags text that is too short or too repetitive, which always includes null or empty text. ``kept``
    is true if the text passes those checks and meets the probability threshold. All thresholds are inclusive. Existing
    columns with these names are overwritten and others pass through. All rows are preserved, including duplicates,
    empty input produces empty output, and no shuffle is required.
    """
    schema = ", ".join([*(f"{name} long" for name in COUNTS), "probability double"])
    metrics = apply_text_udf(partial(_compute_quality_metrics, model), schema, text)
    too_repetitive = (
        100 * metrics["n_repeat_words"]
        > thresholds.max_repeat_percent * metrics["n_words"]
    )
    failed = (metrics["n_words"] < thresholds.min_words) | too_repetitive
    flags = {
        "base_failed": failed,
        "kept": ~failed & (metrics["probability"] >= thresholds.min_probability),
    }
    return docs.withColumns(
        {name: metrics[name] for name in (*COUNTS, "probability")} | flags
    )
