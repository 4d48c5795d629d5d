"""Per-task training and inference for a GRU network with a class-factored softmax.

Tokens form a flat stream in which ``END`` terminates each document. The stream is processed as a
batch of parallel sequences (lanes), one window of time steps at a time. The hidden state carries
over between windows and is reset after ``END``; gradients are truncated at the start of a window.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

END = 0
CLASS_SIZE = 64
BPTT_STEPS = 16
SCORING_LANES = 512

# Decay rates for Adam's first and second moment estimates.
_ADAM_BETAS = 0.9, 0.99
# Exponentials of logits up to this magnitude, and their sums, fit in float32.
_MAX_SAFE_LOGIT = 40


class Network(NamedTuple):
    """GRU weights. Token ``t`` is member ``t % CLASS_SIZE`` of class ``t // CLASS_SIZE``.

    The three gates are update, reset and candidate. The last input row and the last output column
    are biases.
    """

    embeddings: np.ndarray  # token, feature
    inputs: np.ndarray  # gate, feature + 1, unit
    recurrent: np.ndarray  # gate, unit, unit
    classes: np.ndarray  # class, unit + 1
    members: np.ndarray  # class, member, unit + 1

    @classmethod
    def initial(cls, token_counts: np.ndarray, units: int, seed: int) -> "Network":
        """Initialize embeddings and gates randomly, and the output layer to the unigram model."""
        rng = np.random.default_rng(seed)
        counts = token_counts.reshape(-1, CLASS_SIZE) + 0.01
        network = cls(
            rng.normal(0, 0.1, (counts.size, units)),
            rng.normal(0, 0.5 * units**-0.5, (3, units + 1, units)),
            rng.normal(0, 0.5 * units**-0.5, (3, units, units)),
            np.zeros((len(counts), units + 1)),
            np.zeros((*counts.shape, units + 1)),
        )
        network.classes[:, -1] = np.log(counts.sum(axis=1) / counts.sum())
        network.members[:, :, -1] = np.log(counts / counts.sum(axis=1, keepdims=True))
        return network.with_values(network.values().astype(np.float32))

    def values(self) -> np.ndarray:
        return np.concatenate([array.ravel() for array in self])

    def with_values(self, values: np.ndarray) -> "Network":
        """Return a network of the same shape whose arrays are views of ``values``."""
        parts = np.split(values, np.cumsum([array.size for array in self])[:-1])
        return Network(*(part.reshape(array.shape) for part, array in zip(parts, self)))


def log_likelihoods(
    network: Network, tokens: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the natural log probability of each full document, using one lane per document."""
    lengths = np.diff(offsets)
    totals = np.zeros(len(lengths))
    longest_first = np.argsort(-lengths, kind="stable")
    for start in range(0, len(lengths), SCORING_LANES):
        doc_indices = longest_first[start : start + SCORING_LANES]
        for window in windows(
            network, tokens, offsets[doc_indices], lengths[doc_indices]
        ):
            totals[doc_indices] += np.bincount(
                window.lanes, window.log_probabilities, len(doc_indices)
            )
    return totals


class Trainer:
    """Train a copy of the network with Adam and truncated backpropagation through time."""

    def __init__(self, network: Network, learning_rate: float, lanes: int):
        self.values = network.values()
        self.learning_rate = learning_rate
        self.lanes = lanes
        self.network = network.with_values(self.values)
        self._mean, self._square = np.zeros_like(self.values), np.zeros_like(
            self.values
        )
        self._updates = 0

    def learn(self, tokens: np.ndarray) -> None:
        n_lanes = int(np.clip(len(tokens) // (8 * BPTT_STEPS), 1, self.lanes))
        starts = np.arange(0, len(tokens), -(-len(tokens) // n_lanes))
        for window in windows(
            self.network, tokens, starts, np.diff(starts, append=len(tokens))
        ):
            self._step(window.gradient().values())

    def _step(self, gradient: np.ndarray) -> None:
        """Apply one Adam update.

        Moments are stored as decaying sums, and ``gradient`` is overwritten as a scratch buffer.
        """
        self._updates += 1
        mean_scale, square_scale = (
            (1 - beta) / (1 - beta**self._updates) for beta in _ADAM_BETAS
        )
        # The epsilon keeps the moments of unused tokens out of the slow subnormal range.
        gradient += 1e-12
        self._mean *= _ADAM_BETAS[0]
        self._mean += gradient
        self._square *= _ADAM_BETAS[1]
        self._square += np.square(gradient, out=gradient)
        step = np.sqrt(self._square, out=gradient)
        step += 1
        np.divide(self._mean, step, out=step)
        step *= self.learning_rate * mean_scale / square_scale**0.5
        self.values -= step


def windows(
    network: Network, tokens: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> Iterator["Window"]:
    """Yield each window's forward pass, skipping finished lanes. Lanes must be longest first."""
    state = np.zeros(
        (network.recurrent.shape[-1], len(starts)), network.recurrent.dtype
    )
    for offset in range(0, lengths[0], BPTT_STEPS):
        n_lanes = np.count_nonzero(lengths > offset)
        steps = offset + np.arange(-1, BPTT_STEPS)[:, None]
        # Position -1 wraps to the stream's final END, so the first document also follows an END.
        window_tokens = tokens.take(starts[:n_lanes] + steps, mode="wrap")
        valid_mask = steps[1:] < lengths[:n_lanes]
        window = Window(
            network,
            state[:, :n_lanes],
            window_tokens[:-1],
            window_tokens[1:],
            valid_mask,
        )
        state = window.states[-1]
        yield window


class Window:
    """Forward pass over (step, lane) arrays, with activations cached for the backward pass.

    Lanes are the last axis of gates and states, so each step operates on contiguous arrays.
    """

    def __init__(self, network: Network, state, inputs, targets, valid_mask):
        self.network, self.inputs = network, inputs
        self._recur(state)
        self._predict(targets.ravel(), np.flatnonzero(valid_mask))

    def _recur(self, state: np.ndarray) -> None:
        units, n_lanes = state.shape
        self.features = np.ones((BPTT_STEPS, units + 1, n_lanes), state.dtype)
        self.features[:, :-1] = self.network.embeddings.take(self.inputs, axis=0).mT
        self.gates = _stack_gate_weights(self.network.inputs) @ self.features
        self.gates = self.gates.reshape(BPTT_STEPS, 3, units, n_lanes)
        self.carries = (self.inputs != END).astype(state.dtype)
        self.before, self.recalled, self.states = np.empty(
            (3, BPTT_STEPS, units, n_lanes), state.dtype
        )
        recurrent = _stack_gate_weights(self.network.recurrent)
        for step, gates in enumerate(self.gates):
            prev_state = np.multiply(state, self.carries[step], out=self.before[step])
            hidden_proj = (recurrent @ prev_state).reshape(gates.shape)
            sigmoid_gates, candidate = gates[:2], gates[2]
            sigmoid_gates += hidden_proj[:2]
            _apply_sigmoid(sigmoid_gates)
            candidate += np.multiply(
                sigmoid_gates[1], hidden_proj[2], out=self.recalled[step]
            )
            np.tanh(candidate, out=candidate)
            state = np.subtract(prev_state, candidate, out=self.states[step])
            state *= sigmoid_gates[0]
            state += candidate

    def _predict(self, targets: np.ndarray, positions: np.ndarray) -> None:
        """Compute the class and member softmaxes.

        Positions are sorted by target class, so each class needs only one matrix multiplication.
        """
        _, units, n_lanes = self.states.shape
        self.places = positions[
            np.argsort(targets[positions] // CLASS_SIZE, kind="stable")
        ]
        outputs = np.ones((BPTT_STEPS, n_lanes, units + 1), self.states.dtype)
        outputs[:, :, :-1] = self.states.mT
        self.outputs = outputs.reshape(-1, units + 1).take(self.places, axis=0)
        targets = targets[self.places].astype(np.int64)
        classes = targets // CLASS_SIZE
        bounds = np.searchsorted(
            classes, np.arange(len(self.network.classes) + 1)
        ).tolist()
        self.blocks = [
            (c, slice(a, b))
            for c, (a, b) in enumerate(zip(bounds, bounds[1:]))
            if a < b
        ]
        logits = np.empty((len(positions), CLASS_SIZE), outputs.dtype)
        member_weights = self.network.members
        member_weights = np.ascontiguousarray(member_weights.mT)
        for class_id, block in self.blocks:
            np.dot(self.outputs[block], member_weights[class_id], out=logits[block])
        self.of_member = _Softmax(logits, targets - classes * CLASS_SIZE)
        self.of_class = _Softmax(self.outputs @ self.network.classes.T, classes)

    @property
    def lanes(self) -> np.ndarray:
        return self.places % self.inputs.shape[1]

    @property
    def log_probabilities(self) -> np.ndarray:
        return self.of_class.log_chosen() + self.of_member.log_chosen()

    def gradient(self) -> Network:
        """Return the gradient of the window's negative log likelihood.

        This overwrites the cached activations, so it can be called only once.
        """
        network, (_, units, n_lanes) = self.network, self.states.shape
        d_class_logits = self.of_class.into_errors()
        d_classes = d_class_logits.T @ self.outputs
        d_outputs = d_class_logits @ network.classes
        d_member_logits = self.of_member.into_errors()
        d_members = np.zeros_like(network.members)
        # The extra row of zeros is for padding steps past the end of a lane.
        d_sorted = np.zeros((len(self.places) + 1, units + 1), d_outputs.dtype)
        for class_id, block in self.blocks:
            np.dot(
                d_member_logits[block].T, self.outputs[block], out=d_members[class_id]
            )
            np.dot(
                d_member_logits[block], network.members[class_id], out=d_sorted[block]
            )
        d_sorted[:-1] += d_outputs
        rows = np.full(BPTT_STEPS * n_lanes, len(self.places))
        rows[self.places] = np.arange(len(self.places))
        d_states = (
            d_sorted.take(rows, axis=0)
            .reshape(BPTT_STEPS, n_lanes, -1)
            .mT[:, :-1]
            .copy()
        )

        d_gates, d_hidden_proj = (
            d.reshape(BPTT_STEPS, -1, n_lanes) for d in self._back_in_time(d_states)
        )
        d_features = np.empty((units, BPTT_STEPS, n_lanes))
        d_features.swapaxes(0, 1)[:] = (
            _stack_gate_weights(network.inputs)[:, :-1].T @ d_gates
        )
        tokens = self.inputs.ravel().astype(np.int64)
        vocab_size = len(network.embeddings)
        d_embeddings = [np.bincount(tokens, d.ravel(), vocab_size) for d in d_features]
        return Network(
            np.array(d_embeddings, d_gates.dtype).T,
            (d_gates @ self.features.mT).sum(axis=0).reshape(3, units, -1).mT,
            (d_hidden_proj @ self.before.mT).sum(axis=0).reshape(3, units, -1).mT,
            d_classes,
            d_members,
        )

    def _back_in_time(self, d_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate through time, returning gradients for the input and hidden projections."""
        d_gates = self.gates
        d_hidden_proj = np.empty_like(self.gates)
        recurrent_transposed = _stack_gate_weights(self.network.recurrent).T.copy()
        d_prev_state = 0
        for step in reversed(range(BPTT_STEPS)):
            update, reset, candidate = self.gates[step]
            d_update, d_reset, d_candidate_proj = d_hidden_proj[step]
            d_state = d_states[step]
            d_state += d_prev_state
            d_direct = d_state * update
            d_candidate_out = d_state - d_direct
            np.multiply(
                d_candidate_out * update, self.before[step] - candidate, out=d_update
            )
            d_candidate = np.multiply(
                d_candidate_out, 1 - candidate * candidate, out=d_gates[step, 2]
            )
            np.multiply(d_candidate, reset, out=d_candidate_proj)
            np.multiply(
                d_candidate - d_candidate_proj, self.recalled[step], out=d_reset
            )
            d_gates[step, :2] = d_hidden_proj[step, :2]
            d_prev_state = recurrent_transposed @ d_hidden_proj[step].reshape(
                recurrent_transposed.shape[1], -1
            )
            d_prev_state += d_direct
            d_prev_state *= self.carries[step]
        return d_gates, d_hidden_proj


class _Softmax:
    """Row-wise softmax that overwrites ``logits`` in place."""

    def __init__(self, logits: np.ndarray, targets: np.ndarray):
        self._chosen = targets + np.arange(0, logits.size, logits.shape[1])
        self._picked = logits.take(self._chosen)
        if logits.max() > _MAX_SAFE_LOGIT or self._picked.min() < -_MAX_SAFE_LOGIT:
            logits -= logits.max(axis=1, keepdims=True)
            self._picked = logits.take(self._chosen)
        self._weights = np.exp(logits, out=logits)
        self._sums = self._weights @ np.ones(logits.shape[1], logits.dtype)

    def log_chosen(self) -> np.ndarray:
        return self._picked - np.log(self._sums)

    def into_errors(self) -> np.ndarray:
        """Compute the cross-entropy gradient in place: probabilities minus one-hot targets."""
        self._weights *= 1 / self._sums[:, None]
        self._weights.ravel()[self._chosen] -= 1
        return self._weights


def _apply_sigmoid(values: np.ndarray) -> None:
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5


def _stack_gate_weights(weights: np.ndarray) -> np.ndarray:
    """Stack (gate, input, unit) weights into a matrix with one row per gate and unit."""
    return weights.mT.reshape(-1, weights.shape[1])
