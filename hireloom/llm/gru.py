"""A NumPy GRU language model over symbol streams, with a class-factored softmax.

A stream is a concatenation of documents, each terminated by `END_SYMBOL`. The hidden state is reset
only at document boundaries. Symbol s is member `s % class_size` of class `s // class_size`, so each
step computes two small softmaxes instead of one large one (Goodman, 2001).
"""

import heapq
from typing import NamedTuple

import numpy as np

from hireloom.llm.arrays import counts_to_offsets, concat_ranges, reduce_rows

END_SYMBOL = 0
SYMBOL_TYPE = np.dtype("<u2")
BPTT_STEPS = 16
MAX_BATCH_SIZE = 512
# Short streams use a smaller batch size so they still produce this many updates.
MIN_UPDATES = 120
ADAM_DECAYS = (0.9, 0.99)
ADAM_EPSILON = 1e-4
MAX_GRADIENT_NORM = 2.0


class Weights(NamedTuple):
    """Model parameters. The first axis of the gate weights indexes reset, update and candidate."""

    inputs: np.ndarray
    recurrent: np.ndarray
    classes: np.ndarray
    class_bias: np.ndarray
    members: np.ndarray
    member_bias: np.ndarray

    def flatten(self) -> np.ndarray:
        """Copy all parameters into a single flat vector."""
        return np.concatenate([param.ravel() for param in self])

    def over(self, vector: np.ndarray) -> "Weights":
        """Return weights with the same shapes, backed by views of `vector`."""
        chunks = np.split(
            vector, counts_to_offsets([param.size for param in self])[1:-1]
        )
        return Weights(
            *(chunk.reshape(param.shape) for chunk, param in zip(chunks, self))
        )


def initialize_weights(frequencies: np.ndarray, hidden: int, seed: int = 0) -> Weights:
    """Initialize weights to predict the unigram distribution of `frequencies[class, member]`."""
    rng, (num_classes, class_size) = np.random.default_rng(seed), frequencies.shape
    class_totals = frequencies.sum(axis=1, keepdims=True)
    input_weights = rng.normal(0, 0.1, (3, frequencies.size, hidden))
    # Vary the update gate bias so hidden units start with different memory timescales.
    input_weights[1] += np.linspace(-1, 3, hidden)
    params = (
        input_weights,
        rng.normal(0, 0.3 / np.sqrt(hidden), (3, hidden, hidden)),
        np.zeros((num_classes, hidden)),
        np.log(class_totals / class_totals.sum()),
        np.zeros((num_classes, class_size, hidden)),
        np.log(frequencies / class_totals)[:, :, None],
    )
    return Weights(*(param.astype(np.float32) for param in params))


class UnrolledWindow:
    """A forward pass from `state` over `inputs[step, slot]`, predicting `targets[step, slot]`."""

    def __init__(
        self,
        weights: Weights,
        state: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
    ):
        self._weights = weights
        self._inputs = inputs
        self._steps = []
        outputs = np.empty((*inputs.shape, state.shape[1]), state.dtype)
        for step, symbols in enumerate(inputs):
            prev_state = state.copy()
            prev_state[symbols == END_SYMBOL] = 0
            input_proj = weights.inputs.take(symbols, axis=1)
            recurrent_proj = prev_state @ weights.recurrent
            gates = 0.5 + 0.5 * np.tanh(0.5 * (input_proj[:2] + recurrent_proj[:2]))
            candidate = np.tanh(input_proj[2] + gates[0] * recurrent_proj[2])
            state = outputs[step] = candidate + gates[1] * (prev_state - candidate)
            self._steps.append((prev_state, gates, recurrent_proj[2], candidate))
        self.state = state

        # Sort by target class so each class needs only one matrix multiplication.
        classes, members = np.divmod(targets.ravel(), weights.members.shape[1])
        self._order = np.argsort(classes, kind="stable")
        offsets = counts_to_offsets(np.bincount(classes)).tolist()
        self._runs = [
            (class_id, slice(*span))
            for class_id, span in enumerate(zip(offsets, offsets[1:]))
        ]
        self._hidden = outputs.reshape(targets.size, -1).take(self._order, axis=0)
        member_logits = np.empty((weights.members.shape[1], targets.size), state.dtype)
        for class_id, span in self._runs:
            product = weights.members[class_id] @ self._hidden[span].T
            np.add(product, weights.member_bias[class_id], out=member_logits[:, span])
        class_logits = weights.classes @ self._hidden.T + weights.class_bias
        class_log_probs, self._class_errors = _log_softmax_with_gradient(
            class_logits, classes[self._order]
        )
        member_log_probs, self._member_errors = _log_softmax_with_gradient(
            member_logits, members[self._order]
        )
        self.log_likelihoods = self._unsorted(
            class_log_probs + member_log_probs
        ).reshape(targets.shape)

    def gradient(self) -> Weights:
        """Return the negative log-likelihood gradient, backpropagated within this window only."""
        weights, hidden = self._weights, self._hidden
        grads = Weights(*map(np.zeros_like, weights))
        grads.classes[:] = self._class_errors @ hidden
        grads.class_bias[:] = self._class_errors.sum(axis=1, keepdims=True)
        grad_hidden = self._class_errors.T @ weights.classes
        for class_id, span in self._runs:
            errors = self._member_errors[:, span]
            grads.members[class_id], grads.member_bias[class_id, :, 0] = (
                errors @ hidden[span],
                errors.sum(axis=1),
            )
            grad_hidden[span] += errors.T @ weights.members[class_id]
        grad_outputs = self._unsorted(grad_hidden).reshape(*self._inputs.shape, -1)

        grad_inputs = np.empty((3, *grad_outputs.shape), hidden.dtype)
        grad_state = 0
        recurrent_transposed = weights.recurrent.transpose(0, 2, 1).copy()
        for step in reversed(range(len(self._steps))):
            prev_state, (reset, update), recurrent_proj, candidate = self._steps[step]
            grad_state = grad_state + grad_outputs[step]
            grad_candidate = grad_state * (1 - update)
            grad_preactivation = grad_candidate * (1 - candidate * candidate)
            grad_gates = grad_inputs[:, step]
            grad_gates[2] = grad_preactivation * reset
            grad_gates[1] = grad_candidate * update * (prev_state - candidate)
            grad_gates[0] = grad_gates[2] * recurrent_proj * (1 - reset)
            grads.recurrent[:] += prev_state.T @ grad_gates
            grad_state = grad_state * update + (grad_gates @ recurrent_transposed).sum(
                axis=0
            )
            grad_state[self._inputs[step] == END_SYMBOL] = 0
            grad_gates[2] = grad_preactivation

        units = np.arange(hidden.shape[1])
        flat_indices = (
            self._inputs.reshape(-1, 1).astype(np.intp) * len(units) + units
        ).ravel()
        for grad_embedding, errors in zip(grads.inputs, grad_inputs):
            np.add.at(grad_embedding.reshape(-1), flat_indices, errors.reshape(-1))
        return grads

    def _unsorted(self, values: np.ndarray) -> np.ndarray:
        restored = np.empty_like(values)
        restored[self._order] = values
        return restored


class Trainer:
    """Trains a copy of the weights using truncated backpropagation through time and Adam."""

    def __init__(self, weights: Weights, learning_rate: float):
        self.vector = weights.flatten()
        self.weights = weights.over(self.vector)
        self._learning_rate = learning_rate
        self._updates = 0
        self._lanes = 1
        self._mean, self._square = np.zeros_like(self.vector), np.zeros_like(
            self.vector
        )

    def learn(self, stream: np.ndarray) -> None:
        """Train for one pass over a stream split into equal-length sequences, wrapping the last."""
        # Never shrink the batch size, or a short final stream would end training on noisy updates.
        target_batch_size = len(stream) // (BPTT_STEPS * MIN_UPDATES)
        batch_size = self._lanes = int(
            np.clip(target_batch_size, self._lanes, MAX_BATCH_SIZE)
        )
        shape = (batch_size, -(-len(stream) // batch_size))
        inputs, targets = (
            np.resize(s, shape).T.copy() for s in (np.roll(stream, 1), stream)
        )
        state = np.zeros((batch_size, self.weights.classes.shape[1]), np.float32)
        for start in range(0, len(targets), BPTT_STEPS):
            steps = slice(start, start + BPTT_STEPS)
            window = UnrolledWindow(self.weights, state, inputs[steps], targets[steps])
            self._update(window.gradient().flatten() / (batch_size * BPTT_STEPS))
            state = window.state

    def _update(self, gradient: np.ndarray) -> None:
        gradient *= MAX_GRADIENT_NORM / max(MAX_GRADIENT_NORM, np.linalg.norm(gradient))
        self._updates += 1
        first_moment_rate, second_moment_rate = (
            max(1 - decay, 1 / self._updates) for decay in ADAM_DECAYS
        )
        self._mean += first_moment_rate * (gradient - self._mean)
        self._square += second_moment_rate * (
            gradient * gradient + ADAM_EPSILON**2 - self._square
        )
        learning_rate = self._learning_rate / (1 + self._updates / MIN_UPDATES) ** 0.5
        self.vector -= learning_rate * self._mean / np.sqrt(self._square)


def log_likelihoods(
    weights: Weights, stream: np.ndarray, doc_lengths: np.ndarray
) -> np.ndarray:
    """Return the log-likelihood (natural log) of each full document in a stream."""
    batch_size = int(np.clip(len(stream) // doc_lengths.max(), 1, MAX_BATCH_SIZE))
    slots, offsets = _assign_batch_slots(doc_lengths, batch_size)
    seq_len = int((offsets + doc_lengths).max())
    positions = concat_ranges(slots * seq_len + offsets, doc_lengths)
    packed = np.full(batch_size * seq_len, END_SYMBOL, SYMBOL_TYPE)
    packed[positions] = stream
    targets = packed.reshape(batch_size, seq_len).T.copy()
    inputs = np.roll(targets, 1, axis=0)

    log_probs = np.empty((batch_size, seq_len), np.float32)
    state = np.zeros((batch_size, weights.classes.shape[1]), np.float32)
    for start in range(0, seq_len, BPTT_STEPS):
        steps = slice(start, start + BPTT_STEPS)
        window = UnrolledWindow(weights, state, inputs[steps], targets[steps])
        log_probs[:, steps], state = window.log_likelihoods.T, window.state
    return reduce_rows(log_probs.ravel()[positions], doc_lengths)


def _assign_batch_slots(
    doc_lengths: np.ndarray, batch_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack documents longest first into the least-loaded slot; return their slots and offsets."""
    loads = [(0, slot) for slot in range(batch_size)]
    assignments = np.empty((2, len(doc_lengths)), np.int64)
    for doc_idx in np.argsort(-doc_lengths, kind="stable").tolist():
        load, slot = loads[0]
        assignments[:, doc_idx] = slot, load
        heapq.heapreplace(loads, (load + int(doc_lengths[doc_idx]), slot))
    return assignments[0], assignments[1]


def _log_softmax_with_gradient(
    logits: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each column's target log-probability and the loss gradient, overwriting `logits`."""
    flat_indices = targets.astype(np.intp) * len(targets) + np.arange(len(targets))
    logits -= logits.max(axis=0)
    target_logits = logits.take(flat_indices)
    totals = np.exp(logits, out=logits).sum(axis=0)
    logits *= 1 / totals
    logits.reshape(-1)[flat_indices] -= 1
    return target_logits - np.log(totals), logits
