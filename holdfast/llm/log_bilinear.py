"""A log-bilinear model over unit sequences, trained with noise-contrastive estimation (Mnih and Teh, 2012).

The embeddings of the preceding units and words are scaled by per-position weights and summed into a
predicted vector. A unit's score is the dot product of its output embedding with that prediction, plus a bias
and its log unigram probability. Training only discriminates true units from noise sampled from the unigram
distribution, so it never normalises. Scoring does, using one matrix multiplication per block of positions.
"""

import math
from functools import reduce
from itertools import accumulate, pairwise
from operator import iadd
from typing import NamedTuple

import numpy as np

from holdfast.llm.kernels import scatter_add, matmul_log_softmax, sigmoid

TOKENS_PER_BATCH = 2048
TOKENS_PER_NOISE_DRAW = 64
NOISE_SAMPLES = 16
LEARNING_RATE = 0.15
SCORING_BLOCK_SIZE = 2048
TOKEN_DTYPE = np.dtype([("unit", "<u2"), ("word", "<u2")])


class ModelShape(NamedTuple):
    """Model sizes. The context is ``context`` units and ``word_context`` words, hashed into ``word_rows`` buckets."""

    context: int
    dimensions: int
    word_context: int = 0
    word_rows: int = 0


class LogBilinear:
    """A log-bilinear model. All parameters are views of ``weights``; ``squares`` holds the AdaGrad accumulators.

    The input embeddings are laid out as the units, one start-of-text padding row, then the hashed words.
    Word embeddings are zero-initialised, so a row never seen in training contributes nothing.
    """

    def __init__(
        self,
        unigram_probs: np.ndarray,
        shape: ModelShape,
        state: np.ndarray | None = None,
    ):
        self.shares, self.shape = unigram_probs, shape
        n_units = len(unigram_probs)
        dimensions = shape.dimensions
        n_slots = shape.context + shape.word_context
        sizes = [
            (n_units + 1 + shape.word_rows) * dimensions,
            n_units * dimensions,
            n_units,
            n_slots * dimensions,
        ]
        self._borders = [0, *accumulate(sizes)]
        if state is None:
            state = np.repeat([0.0, 1.0], sum(sizes))
            inputs, _, _, positions = self._parts(state)
            inputs[: n_units + 1], positions[:] = (
                np.random.default_rng(0).normal(0, 0.2, (n_units + 1, dimensions)),
                0.5,
            )
        self.state = state.astype(np.float32)
        self.weights, self.squares = np.split(self.state, 2)
        self.inputs, self.outputs, self.biases, self.positions = self._parts(
            self.weights
        )

    def _parts(self, weights: np.ndarray) -> tuple[np.ndarray, ...]:
        inputs, outputs, biases, positions = (
            weights[start:end] for start, end in pairwise(self._borders)
        )
        inputs, outputs, positions = (
            x.reshape(-1, self.shape.dimensions) for x in (inputs, outputs, positions)
        )
        return inputs, outputs, biases, positions

    def with_state(self, state: np.ndarray) -> "LogBilinear":
        return LogBilinear(self.shares, self.shape, state)

    def __reduce__(self):
        return LogBilinear, (self.shares, self.shape, self.state)

    def histories(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return, for each token, the input embedding rows of the preceding units and then words in its text."""
        pad_row = len(self.shares)
        units = tokens["unit"]
        words = tokens["word"].astype(np.int32) + pad_row + 1
        slots = [(units, lag + 1) for lag in range(self.shape.context)]
        slots += [(words, lag + 1) for lag in range(self.shape.word_context)]
        text_positions = np.arange(len(tokens)) - np.repeat(
            offsets[:-1], np.diff(offsets)
        )
        near_start = np.flatnonzero(text_positions < len(slots))
        histories = np.empty((len(slots), len(tokens)), np.int32)
        for history, (rows, lag) in zip(histories, slots):
            history[lag:] = rows[:-lag]
            history[near_start[text_positions[near_start] < lag]] = pad_row
        return histories.T

    def train(
        self, tokens: np.ndarray, offsets: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Run one epoch of mini-batch AdaGrad over all positions in random order."""
        units = tokens["unit"]
        histories = np.ascontiguousarray(self.histories(tokens, offsets))
        order = rng.permutation(len(tokens))
        updates = np.empty_like(self.weights)
        order = np.resize(
            order, -(-len(order) // TOKENS_PER_NOISE_DRAW) * TOKENS_PER_NOISE_DRAW
        )
        noise = rng.choice(
            len(self.shares),
            (len(order) // TOKENS_PER_NOISE_DRAW, NOISE_SAMPLES),
            p=self.shares,
        )
        for start in range(0, len(order), TOKENS_PER_BATCH):
            batch = order[start : start + TOKENS_PER_BATCH]
            batch_noise = noise[
                start
                // TOKENS_PER_NOISE_DRAW : (start + len(batch))
                // TOKENS_PER_NOISE_DRAW
            ]
            gradient = self.gradient(
                histories.take(batch, axis=0).T, units[batch], batch_noise
            )
            self.squares += np.square(gradient, out=updates)
            np.divide(gradient, np.sqrt(self.squares, out=updates), out=updates)
            self.weights -= np.multiply(updates, LEARNING_RATE, out=updates)

    def gradient(
        self, histories: np.ndarray, targets: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the NCE logistic loss. Each row of ``noise`` is shared by a group of targets."""
        # Flatten each group's vectors, since NumPy is slow along an axis as short as one embedding.
        embeddings = self.inputs.take(histories, axis=0).reshape(
            len(histories), len(noise), -1
        )
        scales = np.tile(self.positions, len(targets) // len(noise))
        predicted = np.einsum("cgx,cx->gx", embeddings, scales).reshape(
            len(targets), -1
        )
        grouped = predicted.reshape(len(noise), -1, self.shape.dimensions)
        true_vectors = self.outputs.take(targets, axis=0)
        noise_vectors = self.outputs.take(noise, axis=0)

        # The log-odds of data versus noise are the score minus the log of the number of noise samples.
        biases = self.biases - math.log(noise.shape[1])
        true_errors = (
            sigmoid(np.einsum("bd,bd->b", predicted, true_vectors) + biases[targets])
            - 1
        )
        noise_errors = sigmoid(
            grouped @ noise_vectors.transpose(0, 2, 1).copy() + biases[noise][:, None]
        )
        grad_predicted = true_errors[:, None] * true_vectors + (
            noise_errors @ noise_vectors
        ).reshape(predicted.shape)
        grad_predicted = grad_predicted.reshape(len(noise), -1)

        grad_inputs = scatter_add(
            np.zeros_like(self.inputs), histories, scales[:, None] * grad_predicted
        )
        grad_outputs = scatter_add(
            np.zeros_like(self.outputs), targets, true_errors[:, None] * predicted
        )
        grad_outputs = scatter_add(
            grad_outputs, noise, noise_errors.transpose(0, 2, 1) @ grouped
        )
        grad_biases = np.bincount(targets, true_errors, len(biases))
        grad_biases += np.bincount(
            noise.ravel(), np.einsum("gbn->gn", noise_errors).ravel(), len(biases)
        )
        grad_positions = (
            np.einsum("cgx,gx->cx", embeddings, grad_predicted)
            .reshape(len(embeddings), -1, self.shape.dimensions)
            .sum(axis=1)
        )
        return np.concatenate(
            [grad_inputs, grad_outputs, grad_biases, grad_positions],
            axis=None,
            dtype=np.float32,
        )

    def log_probabilities(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each unit given its history, normalised over all units."""
        units = tokens["unit"]
        histories = self.histories(tokens, offsets)
        log_probs = np.empty(len(tokens))
        scaled_inputs = list(self.inputs * self.positions[:, None])
        # Each prediction has a trailing 1, so the matmul also adds every unit's bias and log unigram probability.
        outputs = np.vstack([self.outputs.T, self.biases + np.log(self.shares)]).astype(
            np.float32, order="C"
        )
        predicted = np.ones((SCORING_BLOCK_SIZE, len(outputs)), np.float32)
        for start in range(0, len(units), SCORING_BLOCK_SIZE):
            block = slice(start, start + SCORING_BLOCK_SIZE)
            size = len(units[block])
            embeddings = (
                table.take(history, axis=0)
                for table, history in zip(scaled_inputs, histories[block].T)
            )
            predicted[:size, :-1] = reduce(iadd, embeddings)
            log_probs[block] = matmul_log_softmax(predicted[:size], outputs)[
                np.arange(size), units[block]
            ]
        return log_probs
