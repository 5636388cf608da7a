"""A character-level convolutional network in NumPy for variable-length sequences.

A single convolution runs over a sequence made up of a few segments. Its outputs are max-pooled per
filter and segment, then passed through a hidden layer to produce one logit.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from traceloom.llm import ragged
from traceloom.llm.descent import Adam, sigmoid

# Each ASCII character has its own token ID; all others share the last (out-of-vocabulary) ID.
_SYMBOLS = 129
_EMBEDDING = 16
_WIDTH = 5
_FILTERS = 48
_HIDDEN = 32
_POSITIONS_AT_ONCE = 2**16


@dataclass(frozen=True)
class Encoded:
    """An encoded batch: the token ID `windows` around each character, and the segment `lengths`."""

    windows: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, examples: Sequence[Sequence[str]]) -> "Encoded":
        """Encode `examples`, terminating each segment with a separator token.

        The separator keeps segments non-empty and lets filters detect segment boundaries.
        """
        padding = "\0" * (_WIDTH // 2)
        text = (
            "".join(padding + "\1".join(example) + "\1" for example in examples)
            + padding
        )
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        token_ids = np.minimum(code_points, _SYMBOLS - 1).astype(np.uint8)
        lengths = np.array(
            [[len(segment) + 1 for segment in example] for example in examples]
        )
        sizes = lengths.sum(axis=1)
        windows = np.lib.stride_tricks.sliding_window_view(token_ids, _WIDTH)
        return cls(
            windows[
                ragged.concat_ranges(ragged.segment_starts(sizes + len(padding)), sizes)
            ],
            lengths,
        )


@dataclass(frozen=True)
class CharNetwork:
    embeddings: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def initial(cls, n_segments: int, rng: np.random.Generator) -> "CharNetwork":
        def init_weights(*shape: int, fan_in: int) -> np.ndarray:
            return rng.normal(0, fan_in**-0.5, shape).astype(np.float32)

        return cls(
            init_weights(_SYMBOLS, _EMBEDDING, fan_in=4),
            init_weights(_WIDTH, _EMBEDDING, _FILTERS, fan_in=_WIDTH * _EMBEDDING),
            init_weights(n_segments * _FILTERS, _HIDDEN, fan_in=n_segments * _FILTERS),
            np.zeros(_HIDDEN, np.float32),
            init_weights(_HIDDEN, fan_in=_HIDDEN),
            np.zeros(1, np.float32),
        )

    @classmethod
    def fit(
        cls,
        examples: Sequence[Sequence[str]],
        labels: np.ndarray,
        rng: np.random.Generator,
        n_steps: int = 1_600,
        batch_size: int = 32,
    ) -> "CharNetwork":
        """Train a network by minimizing the logistic loss on random mini-batches."""
        network = cls.initial(len(examples[0]), rng)
        optimizer = Adam(network.parameters(), rate=0.005)
        for batch_indices in rng.integers(len(examples), size=(n_steps, batch_size)):
            encoded = Encoded.of([examples[index] for index in batch_indices])
            optimizer.step(network.gradients(encoded, labels[batch_indices]))
        return network

    def parameters(self) -> list[np.ndarray]:
        return list(vars(self).values())

    def logits(self, examples: Sequence[Sequence[str]]) -> np.ndarray:
        if not examples:
            return np.empty(0)
        encoded = Encoded.of(examples)
        segment_ids = ragged.segment_ids(encoded.lengths.ravel())
        pooled = np.full((encoded.lengths.size, _FILTERS), -np.inf, self.filters.dtype)
        for chunk_start in range(0, len(segment_ids), _POSITIONS_AT_ONCE):
            chunk = slice(chunk_start, chunk_start + _POSITIONS_AT_ONCE)
            starts, _ = ragged.find_runs(segment_ids[chunk])
            chunk_max = np.maximum.reduceat(
                self._responses(encoded.windows[chunk]), starts
            )
            chunk_segment_ids = segment_ids[chunk][starts]
            pooled[chunk_segment_ids] = np.maximum(pooled[chunk_segment_ids], chunk_max)
        return self._head(pooled.reshape(len(examples), -1))[1]

    def gradients(self, encoded: Encoded, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean logistic loss with respect to each of the `parameters`."""
        conv_output = self._responses(encoded.windows)
        lengths = encoded.lengths.ravel()
        spans = zip(ragged.segment_starts(lengths), np.cumsum(lengths))
        max_positions = np.array(
            [start + conv_output[start:end].argmax(axis=0) for start, end in spans]
        )
        pooled = conv_output[max_positions, np.arange(_FILTERS)].reshape(
            len(labels), -1
        )
        activations, logits = self._head(pooled)

        grad_logits = (sigmoid(logits) - labels) / len(labels)
        grad_hidden = np.outer(grad_logits, self.output) * (activations > 0)
        grad_pooled = (grad_hidden @ self.hidden.T).reshape(max_positions.shape)
        # Gradients flow only through each argmax window: one lookup table entry per offset and filter.
        table_indices = np.arange(_WIDTH) * _SYMBOLS + encoded.windows[max_positions]
        table_indices = table_indices * _FILTERS + np.arange(_FILTERS)[:, None]
        grad_tables = np.bincount(
            table_indices.ravel(),
            np.repeat(grad_pooled, _WIDTH),
            _WIDTH * _SYMBOLS * _FILTERS,
        ).reshape(_WIDTH, _SYMBOLS, _FILTERS)
        return [
            (grad_tables @ self.filters.transpose(0, 2, 1)).sum(axis=0),
            self.embeddings.T @ grad_tables,
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            grad_logits @ activations,
            grad_logits.sum(keepdims=True),
        ]

    def _responses(self, windows: np.ndarray) -> np.ndarray:
        """Compute the convolution by summing one table lookup per kernel offset."""
        tables = self.embeddings @ self.filters
        return sum(
            table.take(token_ids, axis=0) for table, token_ids in zip(tables, windows.T)
        )

    def _head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        activations = np.maximum(pooled @ self.hidden + self.hidden_bias, 0)
        return activations, activations @ self.output + self.output_bias
