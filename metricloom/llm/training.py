"""Shared classifier training utilities: fold assignment, bounded sampling and numerical helpers."""

from collections.abc import Callable, Iterator
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, octet_length

from metricloom.llm.batches import split_by_budget, sanitize_text
from metricloom.llm.frames import bounded_sample, checkpoint, deterministic_uniform
from metricloom.llm.ngrams import NgramBag
from metricloom.session import pickle_module_by_value

pickle_module_by_value(__name__)

TRAINING_ROWS = 10_000
TRAINING_BYTES = 24 * 2**20

_MINIBATCH_BYTES = 2**19
_MAX_CACHED_MINIBATCHES = 8


def assign_fold(num_folds: int, key: str = "doc_id") -> Column:
    """Assign each row a fold: the CRC-32 of its key as a string, modulo ``num_folds``. Null keys get a null fold."""
    return crc32(col(key).cast("string")) % num_folds


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    max_keys: int,
    key: str = "doc_id",
    text: str = "text",
    seed: int = 0,
) -> DataFrame:
    """Sample up to ``max_keys`` labelled keys and return the ``draw``, ``text`` and ``label`` of their documents.

    Labels other than 0 and 1, null keys and keys with conflicting labels are ignored. Only keys are shuffled.
    """
    valid_labels = labels.select(
        col(key).alias("id"), col(label).cast("int").alias("label")
    ).filter("label IN (0, 1)")
    consistent_labels = (
        valid_labels.groupBy("id")
        .agg(F.min("label").alias("label"), F.max("label").alias("most"))
        .filter("label = most")
    )
    documents = docs.select(col(key).alias("id"), col(text).alias("text"))
    matched_labels = checkpoint(
        consistent_labels.select("id", "label").join(
            documents.select("id").distinct(), "id", "left_semi"
        )
    )
    sampled_docs = documents.join(
        broadcast(bounded_sample(matched_labels, max_keys, ["id"], seed)), "id"
    )
    return sampled_docs.select(
        deterministic_uniform(seed, "id", "text").alias("draw"),
        sanitize_text("text").alias("text"),
        "label",
    )


class Examples(NamedTuple):
    """Untruncated training texts in random order, with their labels."""

    texts: pa.Array
    labels: np.ndarray


def collect_examples(sample: DataFrame, max_rows: int, byte_budget: int) -> Examples:
    """Collect up to ``max_rows`` distinct ``sample_labelled_docs`` examples to the driver, within ``byte_budget``.

    Texts are selected in ``draw`` order and never truncated. Any text that exceeds the remaining budget is skipped.
    """
    checkpointed = checkpoint(sample)
    sizes = (
        checkpointed.groupBy("draw")
        .agg(F.max(octet_length("text")).alias("size"))
        .orderBy("draw")
        .take(max_rows)
    )
    draws = []
    for draw, text_bytes in sizes:
        if text_bytes <= byte_budget:
            draws.append(draw)
            byte_budget -= text_bytes
    selected_draws = broadcast(
        sample.sparkSession.createDataFrame(
            pa.table({"draw": pa.array(draws, pa.float64())})
        )
    )
    table = (
        checkpointed.join(selected_draws, "draw")
        .dropDuplicates(["draw"])
        .toArrow()
        .sort_by("draw")
    )
    return Examples(
        table["text"].combine_chunks(), table["label"].to_numpy().astype(float)
    )


class Minibatches:
    """A reusable iterable of (n-gram bag, labels) minibatches of similar byte size.

    A bag is about eight times the size of its texts, so only the first few are cached and the rest are recomputed.
    """

    def __init__(self, examples: Examples, featurize: Callable[[pa.Array], NgramBag]):
        batch_slices = split_by_budget(
            pc.binary_length(examples.texts).to_numpy(), _MINIBATCH_BYTES
        )
        self._parts = [
            (examples.texts[batch_slice], examples.labels[batch_slice])
            for batch_slice in batch_slices
        ]
        self._bag_of = featurize
        self._kept = [
            (featurize(texts), labels)
            for texts, labels in self._parts[:_MAX_CACHED_MINIBATCHES]
        ]

    def __len__(self) -> int:
        return len(self._parts)

    def __iter__(self) -> Iterator[tuple[NgramBag, np.ndarray]]:
        yield from self._kept
        for texts, labels in self._parts[_MAX_CACHED_MINIBATCHES:]:
            yield self._bag_of(texts), labels

    def schedule(
        self, epochs: int, min_steps: int
    ) -> Iterator[tuple[NgramBag, np.ndarray, float]]:
        """Yield the minibatch for each training step, along with the fraction of steps remaining."""
        steps = max(min_steps, epochs * len(self))
        for step, (bag, labels) in zip(
            range(steps), chain.from_iterable(repeat(self, steps))
        ):
            yield bag, labels, 1 - step / steps


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the log-odds of label 1, using add-one smoothing to keep the result finite."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates an array in place with per-parameter adaptive learning rates."""

    def __init__(self, params: np.ndarray):
        self._values, self._steps = params, 0
        self._mean = np.zeros_like(params)
        self._square = np.zeros_like(params)

    def step(self, gradient: np.ndarray, learning_rate: float | np.ndarray) -> None:
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (np.square(gradient) - self._square)
        bias_correction = (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        self._values -= (
            learning_rate
            * bias_correction
            * self._mean
            / (np.sqrt(self._square) + 1e-12)
        )
