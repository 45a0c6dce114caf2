"""A NumPy GRU language model with a fixed vocabulary of units and a class-factored softmax.

Unit ``u`` is member ``u % class_size`` of class ``u // class_size``, and its probability is
P(class) * P(member | class). Arrays have features on the first axis and the batch on the last.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from recgraph.llm.batches import (
    counts_to_offsets,
    counts_to_run_ids,
    pieces,
    concat_ranges,
)

# Terminates every document and also serves as the start-of-sequence token.
END_TOKEN_ID = 0

SCORED_AT_ONCE = 8192


@dataclass(frozen=True)
class NetworkConfig:
    """Network dimensions. The cost per token grows with ``classes + class_size``."""

    hidden: int = 16
    classes: int = 32
    class_size: int = 64

    @property
    def units(self) -> int:
        return self.classes * self.class_size


class Network:
    """GRU weights, or their gradients, stored as named views into one flat vector."""

    def __init__(self, shape: NetworkConfig, flat: np.ndarray | None = None) -> None:
        hidden = shape.hidden
        # The last column of the output layers is their bias.
        param_shapes = [
            (hidden, shape.units),
            (3 * hidden, hidden),
            (3 * hidden, hidden),
            (3 * hidden, 1),
            (shape.classes, hidden + 1),
            (shape.classes, shape.class_size, hidden + 1),
        ]
        offsets = counts_to_offsets([math.prod(dims) for dims in param_shapes])
        self.shape = shape
        self.flat = np.zeros(offsets[-1], np.float32) if flat is None else flat
        (
            self.embedding,
            self.input,
            self.recurrent,
            self.bias,
            self.classes,
            self.members,
        ) = (
            self.flat[start:end].reshape(dims)
            for (start, end), dims in zip(pairwise(offsets), param_shapes)
        )

    @classmethod
    def from_frequencies(
        cls, shape: NetworkConfig, frequencies: np.ndarray, seed: int
    ) -> Network:
        """Initialize a network to predict the unigram ``frequencies``, which must be positive."""
        network = cls(shape)
        rng = np.random.default_rng(seed)
        for weights in (network.embedding, network.input, network.recurrent):
            weights[:] = rng.normal(0, shape.hidden**-0.5, weights.shape)
        # Spread the update gate biases so memory timescales range from one token to dozens.
        network.bias[shape.hidden : 2 * shape.hidden, 0] = np.linspace(
            -2, 3, shape.hidden
        )
        by_class = frequencies.reshape(shape.classes, shape.class_size)
        network.classes[:, -1] = np.log(by_class.sum(axis=1) / by_class.sum())
        network.members[:, :, -1] = np.log(
            by_class / by_class.sum(axis=1, keepdims=True)
        )
        return network

    def log_likelihoods(self, units: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the natural log-probability of each document concatenated in ``units``.

        Documents are processed as one batch, sorted by descending length. Each document's hidden
        state is carried across windows until the document ends.
        """
        order = np.argsort(-lengths, kind="stable")
        doc_starts = counts_to_offsets(lengths)[order]
        active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        unit_proj = self.input @ self.embedding + self.bias
        state = np.zeros((self.shape.hidden, len(order)), self.flat.dtype)
        totals = np.zeros(len(order))
        for start, end in pieces(active_counts, SCORED_AT_ONCE):
            batch_sizes = active_counts[start:end]
            batch_idx = concat_ranges(np.zeros_like(batch_sizes), batch_sizes)
            positions = doc_starts[batch_idx] + start + counts_to_run_ids(batch_sizes)
            input_proj = unit_proj.take(units[positions - 1], axis=1)
            states = np.ones((self.shape.hidden + 1, len(positions)), self.flat.dtype)
            for low, high in pairwise(counts_to_offsets(batch_sizes).tolist()):
                state = self._step(input_proj[:, low:high], state[:, : high - low])[0]
                states[:-1, low:high] = state
            totals[: batch_sizes[0]] += np.bincount(
                batch_idx, self._predict(states, units[positions])[0]
            )
        return totals[np.argsort(order)]

    def backpropagate(
        self,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
        gradient: Network,
    ) -> tuple[float, np.ndarray]:
        """Fill ``gradient`` for one (steps, batch) window and return the loss and final state.

        The gradient is truncated at the window's start. State is reset after ``END_TOKEN_ID``.
        """
        hidden, (steps, batch_size) = self.shape.hidden, inputs.shape
        embedded = self.embedding.take(inputs.ravel(), axis=1)
        step_inputs = embedded.reshape(hidden, steps, batch_size).swapaxes(0, 1)
        input_proj = self.input @ step_inputs + self.bias
        state_mask = (inputs != END_TOKEN_ID).astype(self.flat.dtype)
        states = np.ones((hidden + 1, steps, batch_size), self.flat.dtype)
        prev_states = np.empty((steps, hidden, batch_size), self.flat.dtype)
        cache = []
        for step in range(steps):
            prev_states[step] = state * state_mask[step]
            state, *activations = self._step(input_proj[step], prev_states[step])
            states[:-1, step] = state
            cache.append(activations)

        log_p, d_states = self._predict(
            states.reshape(hidden + 1, -1), targets.ravel(), gradient
        )
        d_states = d_states.reshape(hidden, steps, batch_size)
        d_input_proj = np.empty_like(input_proj)
        d_hidden_proj = np.empty_like(input_proj)
        d_carry = 0
        for step in reversed(range(steps)):
            gates, hidden_proj, candidate = cache[step]
            reset_gate = gates[:hidden]
            update_gate = gates[hidden:]
            d_state = d_states[:, step] + d_carry
            d_direct = d_state * update_gate
            d_candidate = (d_state - d_direct) * (1 - candidate * candidate)
            d_gates = d_hidden_proj[step, : 2 * hidden]
            d_gates[:hidden] = d_candidate * hidden_proj
            d_gates[hidden:] = d_state * (prev_states[step] - candidate)
            d_gates *= gates * (1 - gates)
            d_hidden_proj[step, 2 * hidden :] = d_candidate * reset_gate
            d_input_proj[step, : 2 * hidden], d_input_proj[step, 2 * hidden :] = (
                d_gates,
                d_candidate,
            )
            d_carry = (d_direct + self.recurrent.T @ d_hidden_proj[step]) * state_mask[
                step
            ]

        gradient.recurrent[:] = (d_hidden_proj @ prev_states.swapaxes(1, 2)).sum(axis=0)
        gradient.input[:] = (d_input_proj @ step_inputs.swapaxes(1, 2)).sum(axis=0)
        gradient.bias[:, 0] = d_input_proj.sum(axis=0).sum(axis=1)
        for feature, d_embedded in enumerate(
            (self.input.T @ d_input_proj).swapaxes(0, 1)
        ):
            gradient.embedding[feature] = np.bincount(
                inputs.ravel(), d_embedded.ravel(), self.shape.units
            )
        return -log_p.sum(), state

    def _step(
        self, input_proj: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        hidden = self.shape.hidden
        hidden_proj = self.recurrent @ state
        gates = 0.5 + 0.5 * np.tanh(
            0.5 * (input_proj[: 2 * hidden] + hidden_proj[: 2 * hidden])
        )
        candidate = np.tanh(
            input_proj[2 * hidden :] + gates[:hidden] * hidden_proj[2 * hidden :]
        )
        return (
            candidate + gates[hidden:] * (state - candidate),
            gates,
            hidden_proj[2 * hidden :],
            candidate,
        )

    def _predict(
        self, states: np.ndarray, targets: np.ndarray, gradient: Network | None = None
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return target log-probabilities and, when filling ``gradient``, the state gradients."""
        class_ids, member_ids = np.divmod(targets, self.shape.class_size)
        order = np.argsort(class_ids.astype(np.uint16), kind="stable")
        inverse = np.empty_like(order)
        inverse[order] = np.arange(len(order))
        offsets = counts_to_offsets(
            np.bincount(class_ids, minlength=self.shape.classes)
        ).tolist()
        blocks = [slice(low, high) for low, high in pairwise(offsets)]
        sorted_states = states.take(order, axis=1)

        class_logits = self.classes @ states
        member_logits = np.empty((self.shape.class_size, len(targets)), states.dtype)
        for weights, block in zip(self.members, blocks):
            np.matmul(weights, sorted_states[:, block], out=member_logits[:, block])
        log_p = (
            _softmax_loss_gradient(class_logits, class_ids)
            + _softmax_loss_gradient(member_logits, member_ids[order])[inverse]
        )
        if gradient is None:
            return log_p, None

        gradient.classes[:] = class_logits @ states.T
        d_sorted_states = np.empty_like(sorted_states)
        for weights, d_weights, block in zip(self.members, gradient.members, blocks):
            np.matmul(member_logits[:, block], sorted_states[:, block].T, out=d_weights)
            np.matmul(weights.T, member_logits[:, block], out=d_sorted_states[:, block])
        return (
            log_p,
            (self.classes.T @ class_logits + d_sorted_states.take(inverse, axis=1))[
                :-1
            ],
        )


class Trainer:
    """Trains a copy of a network using truncated backpropagation through time and Adam."""

    WINDOW = 16
    MOST_LANES = 384
    # Short streams use a smaller batch size so that they still yield this many updates.
    UPDATES_PER_STREAM = 64

    def __init__(self, network: Network, learning_rate: float) -> None:
        self.network = Network(network.shape, network.flat.copy())
        self.learning_rate = learning_rate
        self._gradient = Network(network.shape)
        self._mean, self._square = np.zeros((2, len(network.flat)), np.float32)
        self._updates = 0

    def learn(self, units: np.ndarray) -> None:
        """Train on concatenated documents, split into a batch of equal-length sequences."""
        batch_size = min(
            len(units) // (self.WINDOW * self.UPDATES_PER_STREAM) + 1, self.MOST_LANES
        )
        steps = -(-len(units) // batch_size)
        # Pad the last sequence by wrapping around to the start of the stream.
        inputs, targets = (
            np.resize(ids, (batch_size, steps)).T for ids in (np.roll(units, 1), units)
        )
        state = np.zeros((self.network.shape.hidden, batch_size), np.float32)
        for start in range(0, steps, self.WINDOW):
            window = [
                ids[start : start + self.WINDOW].astype(np.intp, "C")
                for ids in (inputs, targets)
            ]
            _, state = self.network.backpropagate(*window, state, self._gradient)
            self._update(self._gradient.flat)

    def _update(self, gradient: np.ndarray) -> None:
        self._updates += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        # Gradients are summed over tokens, so an epsilon of 1 damps updates to rarely used weights.
        scale = np.sqrt(self._square / (1 - 0.99**self._updates)) + 1
        self.network.flat -= self.learning_rate * self._mean / scale


def _softmax_loss_gradient(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Overwrite ``logits`` with the loss gradient and return the target log-probabilities."""
    target_idx = targets * len(targets) + np.arange(len(targets))
    logits -= logits.max(axis=0)
    target_logits = logits.take(target_idx)
    sum_exp = np.exp(logits, out=logits).sum(axis=0)
    logits *= 1 / sum_exp
    logits.reshape(-1)[target_idx] -= 1
    return target_logits - np.log(sum_exp)
