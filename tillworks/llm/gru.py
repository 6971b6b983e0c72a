"""A GRU language model over token ids, with a class-factored output softmax.

Token 0 marks the end of a document and, as an input, the start of the next. Activations are stored
with one column per token, so that each gate is one contiguous block.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple, Self

import numpy as np

from tillworks.llm.batches import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)

END = 0

_TOKENS_PER_SOFTMAX = 16_384
_TOKENS_IN_CACHE = 768
# Hidden states lie in [-1, 1], so output weights with at most this L1 norm cannot overflow ``exp``.
_MAX_LOGIT = 50
_MAX_BIAS = 25


class Weights(NamedTuple):
    """Views into a flat parameter vector. All matrices but the first two end in a bias column."""

    embeddings: np.ndarray
    recurrent: np.ndarray
    inputs: np.ndarray
    classes: np.ndarray
    members: np.ndarray


class _StepCache(NamedTuple):
    """Activations of one time step, cached for the backward pass."""

    embedded: np.ndarray
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    after: np.ndarray


@dataclass(frozen=True)
class Network:
    """The GRU architecture. The token ids of class ``c`` start at ``class_bounds[c]``."""

    class_bounds: np.ndarray
    embedding: int
    hidden: int

    @classmethod
    def for_counts(
        cls, counts: np.ndarray, classes: int, embedding: int, hidden: int
    ) -> Self:
        """Build classes with equal sums of sqrt(count), so frequent tokens get small classes."""
        cumulative_mass = np.cumsum(np.sqrt(counts))
        split_points = (
            np.searchsorted(
                cumulative_mass, cumulative_mass[-1] * np.arange(1, classes) / classes
            )
            + 1
        )
        return cls(np.unique([0, *split_points, len(counts)]), embedding, hidden)

    @cached_property
    def class_of(self) -> np.ndarray:
        return offsets_to_parent_indices(self.class_bounds).astype(np.uint16)

    @cached_property
    def _shapes(self) -> list[tuple[int, int]]:
        vocab_size = len(self.class_of)
        gate_size = 3 * self.hidden
        return [
            (vocab_size, self.embedding),
            (gate_size, self.hidden),
            (gate_size, self.embedding + 1),
            (len(self.class_bounds) - 1, self.hidden + 1),
            (vocab_size, self.hidden + 1),
        ]

    def weights(self, params: np.ndarray) -> Weights:
        parts = np.split(
            params, np.cumsum([rows * columns for rows, columns in self._shapes])[:-1]
        )
        return Weights(*map(np.reshape, parts, self._shapes))

    def initial_vector(self, counts: np.ndarray) -> np.ndarray:
        """Return initial parameters that predict the unigram distribution of ``counts``."""
        params = np.zeros(
            sum(rows * columns for rows, columns in self._shapes), np.float32
        )
        weights = self.weights(params)
        rng = np.random.default_rng(0)
        weights.embeddings[:] = rng.normal(0, 0.3, weights.embeddings.shape)
        for matrix in (weights.recurrent, weights.inputs[:, :-1]):
            matrix[:] = rng.normal(0, matrix.shape[1] ** -0.5, matrix.shape)
        # Spread the update gate biases so that initial timescales range from one token to dozens.
        weights.inputs[self.hidden : 2 * self.hidden, -1] = np.linspace(
            -2, 3, self.hidden
        )
        class_counts = np.add.reduceat(counts, self.class_bounds[:-1])
        weights.classes[:, -1] = np.log(class_counts / counts.sum())
        weights.members[:, -1] = np.log(counts / class_counts[self.class_of])
        return params

    def log_likelihoods(
        self, params: np.ndarray, ids: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log of each document's probability.

        Documents are batched longest first and leave the batch as they end. Hidden states carry
        over between windows of time steps, so every token is conditioned on its full prefix.
        """
        weights = self.weights(params)
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        window_starts = (
            np.flatnonzero(np.diff(np.cumsum(active_counts) // _TOKENS_PER_SOFTMAX)) + 1
        )
        state = np.zeros((self.hidden, len(order)), params.dtype)
        totals = np.zeros(len(order))
        for window_start, window_end in itertools.pairwise(
            [0, *window_starts, len(active_counts)]
        ):
            batch_sizes = active_counts[window_start:window_end]
            doc_indices = order[concat_ranges(np.zeros_like(batch_sizes), batch_sizes)]
            time_steps = np.repeat(np.arange(window_start, window_end), batch_sizes)
            positions = offsets[doc_indices] + time_steps
            embedded = _append_bias_column(weights.embeddings)[
                np.where(time_steps > 0, ids[positions - 1], END)
            ]
            states = np.ones((len(positions), self.hidden + 1), params.dtype)
            for start, end in itertools.pairwise(
                lengths_to_offsets(batch_sizes).tolist()
            ):
                state = self._step(
                    weights, embedded[start:end], state[:, : end - start]
                ).after
                states[start:end, :-1] = state.T
            totals += np.bincount(
                doc_indices, self._output(weights, states, ids[positions]), len(order)
            )
        return totals

    def gradient(
        self,
        params: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of the summed loss over a (time, batch) window, and the final state.

        Backpropagation is truncated at ``state``, and the state is reset at each document start.
        """
        weights = self.weights(params)
        flat_grad = np.zeros_like(params)
        size = self.hidden
        grads, caches = self.weights(flat_grad), []
        states = np.ones((*inputs.shape, size + 1), params.dtype)
        for t, embedded in enumerate(_append_bias_column(weights.embeddings)[inputs]):
            state[:, inputs[t] == END] = 0
            caches.append(self._step(weights, embedded, state))
            state = caches[-1].after
            states[t, :, :-1] = state.T
        grad_output = self._output(
            weights, states.reshape(-1, size + 1), targets.ravel(), grads
        )
        grad_output = grad_output.reshape(states.shape)
        grad_embedded = np.empty((self.embedding, *inputs.shape), params.dtype)
        grad_state = np.zeros_like(state)
        grad_gates = np.empty((3 * size, state.shape[1]), params.dtype)
        for t, cache in reversed(list(enumerate(caches))):
            reset = cache.gates[:size]
            update = cache.gates[size:]
            grad_state += grad_output[t, :, :-1].T
            grad_carry = grad_state * update
            np.multiply(
                grad_state - grad_carry,
                1 - cache.candidate**2,
                out=grad_gates[2 * size :],
            )
            np.multiply(grad_gates[2 * size :], cache.recalled, out=grad_gates[:size])
            np.multiply(
                grad_state,
                cache.before - cache.candidate,
                out=grad_gates[size : 2 * size],
            )
            grad_gates[: 2 * size] *= cache.gates * (1 - cache.gates)
            grads.inputs[:] += grad_gates @ cache.embedded
            grad_embedded[:, t] = weights.inputs[:, :-1].T @ grad_gates
            grad_gates[2 * size :] *= reset
            grads.recurrent[:] += grad_gates @ cache.before.T
            grad_state = grad_carry + weights.recurrent.T @ grad_gates
            grad_state[:, inputs[t] == END] = 0
        for column, values in enumerate(grad_embedded):
            grads.embeddings[:, column] = np.bincount(
                inputs.ravel(), values.ravel(), len(self.class_of)
            )
        return flat_grad, state

    def _step(
        self, weights: Weights, embedded: np.ndarray, prev_state: np.ndarray
    ) -> _StepCache:
        size = self.hidden
        input_proj = weights.inputs @ embedded.T
        hidden_proj = weights.recurrent @ prev_state
        gates = input_proj[: 2 * size]
        candidate = input_proj[2 * size :]
        gates += hidden_proj[: 2 * size]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        candidate += gates[:size] * hidden_proj[2 * size :]
        np.tanh(candidate, out=candidate)
        next_state = prev_state - candidate
        next_state *= gates[size:]
        next_state += candidate
        return _StepCache(
            embedded, prev_state, gates, hidden_proj[2 * size :], candidate, next_state
        )

    def _output(
        self,
        weights: Weights,
        states: np.ndarray,
        targets: np.ndarray,
        grads: Weights | None = None,
    ) -> np.ndarray:
        """Return each target's log-probability.

        If ``grads`` is given, accumulate the output layer's gradients into it and return the
        gradient of the loss with respect to ``states`` instead.
        """
        order = np.argsort(self.class_of[targets], kind="stable")
        states = states.take(order, axis=0)
        targets = targets[order]
        classes = self.class_of[targets]
        member_indices = targets - self.class_bounds[classes]
        row_offsets = lengths_to_offsets(
            np.bincount(classes, minlength=len(weights.classes))
        ).tolist()
        result = np.empty(len(targets) if grads is None else states.shape, states.dtype)
        for members, rows in zip(
            _iter_slices(self.class_bounds.tolist()),
            _iter_slices(row_offsets),
            strict=True,
        ):
            grad = grads and grads.members[members]
            result[rows] = _softmax(
                weights.members[members], states[rows], member_indices[rows], grad
            )
        for rows in _iter_slices([*range(0, len(order), _TOKENS_IN_CACHE), len(order)]):
            grad = grads and grads.classes
            result[rows] += _softmax(weights.classes, states[rows], classes[rows], grad)
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return result.take(inverse_order, axis=0)


@dataclass
class Trainer:
    """Adagrad with backpropagation truncated to ``steps``. ``squares`` sums squared gradients."""

    network: Network
    vector: np.ndarray
    squares: np.ndarray
    steps: int
    lanes: int
    learning_rate: float

    def learn(self, ids: np.ndarray) -> None:
        """Train for one epoch on concatenated documents, split into parallel sequences (lanes)."""
        upper_bounds = np.full_like(self.vector, np.inf)
        state = None
        for limits in self.network.weights(upper_bounds)[-2:]:
            limits[:, :-1], limits[:, -1] = _MAX_LOGIT / self.network.hidden, _MAX_BIAS
        lower_bounds = -upper_bounds
        for inputs, targets in self._windows(ids):
            if state is None:
                state = np.zeros(
                    (self.network.hidden, inputs.shape[1]), self.vector.dtype
                )
            grad, state = self.network.gradient(self.vector, inputs, targets, state)
            self.squares += grad * grad
            self.vector -= self.learning_rate * grad / np.sqrt(self.squares)
            np.maximum(
                np.minimum(self.vector, upper_bounds), lower_bounds, out=self.vector
            )

    def _windows(self, ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (inputs, targets) windows of shape (time, batch).

        Short inputs use a smaller batch size to get more updates. The last sequence is padded by
        wrapping around to the start of ``ids``.
        """
        batch_size = int(np.clip(np.sqrt(2 * len(ids) / self.steps), 1, self.lanes))
        targets = np.resize(ids, (batch_size, -(-len(ids) // batch_size)))
        inputs = np.roll(targets, 1)
        inputs[0, 0] = END
        for start in range(0, targets.shape[1], self.steps):
            window = slice(start, start + self.steps)
            yield tuple(
                np.ascontiguousarray(tokens[:, window].T, np.intp)
                for tokens in (inputs, targets)
            )


def _append_bias_column(matrix: np.ndarray) -> np.ndarray:
    return np.hstack([matrix, np.ones((len(matrix), 1), matrix.dtype)])


def _iter_slices(offsets: list[int]) -> Iterator[slice]:
    return map(slice, offsets, offsets[1:])


def _softmax(
    matrix: np.ndarray, states: np.ndarray, targets: np.ndarray, grad: np.ndarray | None
) -> np.ndarray:
    """Return each target's log-probability.

    If ``grad`` is given, accumulate the gradient of the loss with respect to ``matrix`` into it and
    return the gradient with respect to ``states`` instead.
    """
    logits = matrix @ states.T
    target_indices = targets * np.intp(len(states)) + np.arange(len(states))
    target_logits = logits.take(target_indices)
    np.exp(logits, out=logits)
    exp_sums = np.ones(len(matrix), matrix.dtype) @ logits
    if grad is None:
        return target_logits - np.log(exp_sums)
    logits /= exp_sums
    logits.ravel()[target_indices] -= 1
    grad += logits @ states
    return logits.T @ matrix
