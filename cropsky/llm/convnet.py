"""A small convolutional network over byte windows, implemented in NumPy.

Bytes are embedded and convolved with filters of several widths. The responses are max-pooled over
the window and fed to a hidden layer and a softmax (Kim 2014, on bytes instead of words).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, xxhash64

from cropsky.llm.arrays import sizes_to_offsets, parent_indices, concat_ranges
from cropsky.llm.texts import annotate_texts
from cropsky.llm.training import Adam, softmax

PADDING_ID = 256
EMBEDDING_SIZE = 8
HIDDEN_UNITS = 48
BATCH_WINDOWS = 64
LEARNING_RATE = 0.01
# Positions convolved at a time, sized so that the filter responses fit in the CPU cache.
POSITIONS_PER_CHUNK = 2048
WINDOWS_PER_CHUNK = 16_384


@dataclass(frozen=True)
class ByteWindows:
    """Texts split into fixed-length byte windows.

    Attributes:
        symbols: One row of bytes per window, padded with ``PADDING_ID``.
        counts: The number of windows per text, at least one.
    """

    symbols: np.ndarray
    counts: np.ndarray

    def total(self, values: np.ndarray) -> np.ndarray:
        """Return the sum of the per-window values for each text."""
        return np.add.reduceat(values, sizes_to_offsets(self.counts)[:-1])

    def lowest(self, values: np.ndarray) -> np.ndarray:
        """Return the minimum of the per-window values for each text."""
        return np.minimum.reduceat(values, sizes_to_offsets(self.counts)[:-1])


def split_into_windows(texts: pa.Array, length: int, stride: int) -> ByteWindows:
    """Split texts into windows covering every byte.

    The last window is aligned to the end of its text, so only short texts are padded.
    """
    sizes = pc.binary_length(texts).to_numpy()
    last_starts = np.maximum(sizes - length, 0)
    counts = -(-last_starts // stride) + 1
    text_indices = parent_indices(counts)
    starts = sizes_to_offsets(sizes)[text_indices] + np.minimum(
        concat_ranges(0, counts) * stride, last_starts[text_indices]
    )
    buffer = b"".join([*texts.cast(pa.binary()).to_pylist(), bytes(length)])
    symbols = sliding_window_view(np.frombuffer(buffer, np.uint8), length)[
        starts
    ].astype(np.int16)
    symbols[np.arange(length) >= sizes[text_indices, None]] = PADDING_ID
    return ByteWindows(symbols, counts)


def sample_training_windows(
    sample: DataFrame, length: int, windows_per_text: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect up to ``windows_per_text`` evenly spaced windows from each text, and their labels.

    The result is collected to the driver, so ``sample`` must be bounded in size.
    """

    def select_windows(texts: pa.Array) -> list[pa.Array]:
        windows = split_into_windows(texts, length, length)
        sample_counts = np.minimum(windows.counts, windows_per_text)
        positions = (concat_ranges(0, sample_counts) + 0.5) * np.repeat(
            windows.counts / sample_counts, sample_counts
        )
        indices = np.repeat(
            sizes_to_offsets(windows.counts)[:-1], sample_counts
        ) + positions.astype(int)
        unpadded = [
            row[row != PADDING_ID].astype(np.uint8).tobytes()
            for row in windows.symbols[indices]
        ]
        return [
            pa.ListArray.from_arrays(
                sizes_to_offsets(sample_counts), pa.array(unpadded, pa.binary())
            )
        ]

    examples = annotate_texts(sample, select_windows, "windows array<binary>")
    examples = examples.select(explode("windows").alias("window"), "label")
    table = examples.withColumn("draw", xxhash64("window", "label")).toArrow()
    # Sort by content hash so that training does not depend on how the sample was partitioned.
    order = np.argsort(table["draw"].to_numpy())
    ranks = np.argsort(order)
    symbols = np.empty((len(table), length), np.int16)
    for batch in table.to_batches(BATCH_WINDOWS):
        batch_ranks, ranks = np.split(ranks, [len(batch)])
        symbols[batch_ranks] = split_into_windows(
            batch["window"], length, length
        ).symbols
    return symbols, table["label"].to_numpy()[order]


class ByteConvNet:
    """A byte window classifier with ``filters`` convolution filters for each of the ``widths``."""

    def __init__(
        self, num_classes: int, widths: Sequence[int], filters: int, seed: int = 0
    ):
        self._random = np.random.default_rng(seed)
        self._span = max(widths)
        # All widths share one weight matrix, in which the narrower filters are zero-padded.
        fan_in = np.repeat(widths, filters) * EMBEDDING_SIZE
        self._in_reach = np.arange(self._span * EMBEDDING_SIZE)[:, None] < fan_in
        normal = self._random.standard_normal
        initial_weights = {
            "embedding": 0.5 * normal((PADDING_ID + 1, EMBEDDING_SIZE)),
            "filters": normal(self._in_reach.shape) * self._in_reach / np.sqrt(fan_in),
            "filter_bias": np.full(len(fan_in), -0.5),
            "hidden": normal((len(fan_in) + 1, HIDDEN_UNITS)) / np.sqrt(len(fan_in)),
            "hidden_bias": np.full(HIDDEN_UNITS, 0.1),
            "output": np.zeros((HIDDEN_UNITS, num_classes)),
            "output_bias": np.zeros(num_classes),
        }
        self.weights = {
            name: values.astype(np.float32) for name, values in initial_weights.items()
        }

    def logits(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of class logits per window."""
        if len(windows) > WINDOWS_PER_CHUNK:
            return np.concatenate(
                [self.logits(half) for half in np.array_split(windows, 2)]
            )
        chunk_size = max(1, POSITIONS_PER_CHUNK // windows.shape[1])
        max_responses = [
            self._responses(windows[start : start + chunk_size]).max(axis=0)
            for start in range(0, len(windows), chunk_size)
        ]
        return self._dense_layers(np.concatenate(max_responses), windows)[-1].astype(
            np.float64
        )

    def fit(
        self, windows: np.ndarray, labels: np.ndarray, steps: int, epochs: int = 60
    ) -> None:
        """Train on random mini-batches for ``steps`` steps, capped at ``epochs`` epochs."""
        steps = min(steps, epochs * -(-len(windows) // BATCH_WINDOWS))
        optimiser = Adam(self.weights, LEARNING_RATE, steps)
        for _ in range(steps):
            batch = self._random.integers(len(windows), size=BATCH_WINDOWS)
            optimiser.step(self.gradients(windows[batch], labels[batch]))

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradient of the mean cross-entropy loss with respect to each weight array."""
        weights = self.weights
        rows = np.arange(len(windows))
        responses = self._responses(windows)
        max_responses = responses.max(axis=0)
        pooled, hidden, logits = self._dense_layers(max_responses, windows)
        grad_logits = softmax(logits)
        grad_logits[rows, labels] -= 1
        grad_logits /= len(windows)
        grad_hidden = grad_logits @ weights["output"].T * (hidden > 0)
        grad_max = (grad_hidden @ weights["hidden"].T * (pooled > 0))[:, :-1]

        # Max pooling passes the gradient only to the patch with each filter's maximum response.
        max_patches = self._patches(windows)[
            (responses == max_responses).argmax(axis=0), rows[:, None]
        ]
        inputs = (
            weights["embedding"]
            .take(max_patches, axis=0)
            .reshape(*max_responses.shape, -1)
        )
        grad_inputs = (grad_max[:, :, None] * weights["filters"].T).reshape(
            -1, EMBEDDING_SIZE
        )
        grad_embedding = [
            np.bincount(max_patches.ravel(), grad, PADDING_ID + 1)
            for grad in grad_inputs.T
        ]
        return {
            "embedding": np.stack(grad_embedding, axis=1),
            "filters": np.einsum("wfi,wf->if", inputs, grad_max) * self._in_reach,
            "filter_bias": grad_max.sum(axis=0),
            "hidden": pooled.T @ grad_hidden,
            "hidden_bias": grad_hidden.sum(axis=0),
            "output": hidden.T @ grad_logits,
            "output_bias": grad_logits.sum(axis=0),
        }

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        """Return the bytes in the filters' receptive field, indexed by position and window."""
        padded = np.full((len(windows), windows.shape[1] + self._span - 1), PADDING_ID)
        padded[:, : windows.shape[1]] = windows
        return sliding_window_view(padded.T, self._span, axis=0)

    def _responses(self, windows: np.ndarray) -> np.ndarray:
        """Return the response of every filter, indexed by position and window."""
        filters = self.weights["filters"]
        inputs = self.weights["embedding"].take(self._patches(windows), axis=0)
        return (inputs.reshape(-1, len(filters)) @ filters).reshape(
            *windows.T.shape, -1
        )

    def _dense_layers(
        self, max_responses: np.ndarray, windows: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the pooled features, hidden activations and logits. Short texts have lower maximum
        responses, so the non-padding fraction of the window is included as a feature.
        """
        weights = self.weights
        fill_ratio = (windows != PADDING_ID).mean(
            axis=1, keepdims=True, dtype=np.float32
        )
        pooled = np.hstack(
            [np.maximum(max_responses + weights["filter_bias"], 0), fill_ratio]
        )
        hidden = np.maximum(pooled @ weights["hidden"] + weights["hidden_bias"], 0)
        return pooled, hidden, hidden @ weights["output"] + weights["output_bias"]
