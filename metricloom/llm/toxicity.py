"""A toxicity classifier based on bags of subword embeddings (Joulin et al., 2017; Bojanowski et al., 2017).

Every word and character n-gram has an embedding. A text's embeddings are mean-pooled and passed to a linear softmax
classifier. Misspelled or obfuscated out-of-vocabulary words still share most n-grams with the original word.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from metricloom.llm.batches import apply_text_udf
from metricloom.llm.ngrams import NgramBag, Words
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

SUBWORD_SIZES = (3, 4, 5, 6)
BUCKET_BITS = 18
DIMENSION = 4
THRESHOLD = 0.5

_EPOCHS, _FEWEST_STEPS = 2, 80
# Initial learning rates, decayed linearly to zero.
_EMBEDDING_RATE = 20.0
_OUTPUT_RATE = 0.7
_BIAS_RATE = 0.25
_PRIOR_OCCURRENCES = 20


def _build_ngram_bag(texts: pa.Array) -> NgramBag:
    words = Words.of(texts)
    normalized_vocabulary = pc.utf8_lower(
        pc.ascii_trim(words.vocabulary, string.punctuation)
    )
    return NgramBag(words.respelt(normalized_vocabulary), SUBWORD_SIZES, BUCKET_BITS)


@dataclass(frozen=True)
class SubwordModel:
    """Holds ``embeddings`` (buckets x dimension) and the ``output`` weights and ``bias`` for classes (clean, toxic)."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def toxic_share(self, bag: NgramBag) -> np.ndarray:
        """Return the softmax probability of the toxic class, which depends only on the difference of the two logits.

        Mean pooling and the linear layer commute, so the layer is applied to the buckets first, which is cheaper.
        """
        logit_diffs = self.embeddings @ (self.output[:, 1] - self.output[:, 0])
        return sigmoid(bag.means(logit_diffs) + self.bias[1] - self.bias[0])

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return self.toxic_share(_build_ngram_bag(texts))


def _bucket_learning_rates(batches: Minibatches) -> np.ndarray:
    """Compute per-bucket learning rate multipliers, which are higher for n-grams concentrated in toxic texts.

    A few words can make a long text toxic. With a uniform learning rate, the model would overfit to the other words.
    """
    clean_counts, toxic_counts = sum(
        np.array([bag.spread((labels == x) * bag.sizes) for x in (0, 1)])
        for bag, labels in batches
    )
    toxic_prior = (toxic_counts.sum() + 1) / (
        toxic_counts.sum() + clean_counts.sum() + 2
    )
    log_ratios = np.log(toxic_counts / toxic_prior + _PRIOR_OCCURRENCES) - np.log(
        clean_counts / (1 - toxic_prior) + _PRIOR_OCCURRENCES
    )
    return ((np.maximum(log_ratios, 0) / max(log_ratios.max(), 1e-9)) ** 3).astype(
        np.float32
    )[:, None]


def fit_subword_model(examples: Examples, seed: int = 0) -> SubwordModel:
    """Jointly train the embeddings and softmax layer by minibatch gradient descent on the cross-entropy loss."""
    model = SubwordModel(
        np.zeros((2**BUCKET_BITS, DIMENSION), np.float32),
        np.random.default_rng(seed).standard_normal((DIMENSION, 2), np.float32),
        np.array([0, prior_log_odds(np.append(examples.labels, 0))], np.float32),
    )
    if len(set(examples.labels)) < 2:
        return model
    batches = Minibatches(examples, _build_ngram_bag)
    bucket_rates = _bucket_learning_rates(batches)
    embedding_optimizer = Adam(model.embeddings)
    output_optimizer = Adam(model.output)
    bias_optimizer = Adam(model.bias)
    class_signs = np.array([-1, 1], np.float32)
    for bag, labels, lr_decay in batches.schedule(_EPOCHS, _FEWEST_STEPS):
        errors = (model.toxic_share(bag) - labels) / len(labels)
        bucket_errors = np.outer(bag.spread(errors).astype(np.float32), class_signs)
        embedding_gradient = bucket_errors @ model.output.T
        output_gradient = model.embeddings.T @ bucket_errors
        embedding_optimizer.step(
            embedding_gradient, _EMBEDDING_RATE * lr_decay * bucket_rates
        )
        output_optimizer.step(output_gradient, _OUTPUT_RATE * lr_decay)
        bias_optimizer.step(class_signs * float(errors.sum()), _BIAS_RATE * lr_decay)
    return model


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "toxic",
    key: str = "doc_id",
    text: str = "text",
    training_rows: int = TRAINING_ROWS,
    training_bytes: int = TRAINING_BYTES,
    seed: int = 0,
) -> SubwordModel:
    """Train on a random sample of full labelled texts, capped at ``training_rows`` and ``training_bytes`` in total.

    Null and conflicting labels are ignored. If either class is missing, the model predicts the smoothed fraction of
    toxic examples for every text. With no examples, it classifies nothing as toxic.
    """
    sample = sample_labelled_docs(docs, labels, label, training_rows, key, text, seed)
    return fit_subword_model(
        collect_examples(sample, training_rows, training_bytes), seed
    )


def score_toxicity(
    docs: DataFrame, model: SubwordModel, *, text: str = "text"
) -> DataFrame:
    """Add or replace a ``toxicity`` column containing the predicted probability for each full text.

    Scores depend only on the text, so identical texts score equally. Null or empty text is scored by the bias alone.
    All rows, including duplicates, and other columns are preserved without a shuffle. Empty input gives empty output.
    """
    return docs.withColumn(
        "toxicity", apply_text_udf(model.probabilities, "double", text)
    )


def drop_toxic(
    docs: DataFrame,
    model: SubwordModel,
    *,
    text: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the unmodified rows whose ``score_toxicity`` is below ``threshold``."""
    return docs.filter(apply_text_udf(model.probabilities, "double", text) < threshold)
