"""A small gated recurrent network (Cho et al., 2014) with a class-factored softmax (Goodman, 2001).

Symbols are numbered so that ``symbol // class_size`` is the class. A symbol's probability is
P(class) * P(symbol | class), which needs two small softmaxes instead of one over the whole
vocabulary. The end symbol terminates a document and also serves as the start symbol of the next,
with the hidden state reset to zero.
"""

import math
from typing import NamedTuple

import numpy as np

from reelkin.llm.arrays import split_by_size, lengths_to_offsets, owners, concat_ranges

TRUNCATION = 16

_UPDATES_PER_CALL = 64
_MAX_LANES = 512
_SCORED_PER_WINDOW = 8192
_LEARNING_RATE = 0.02
_MAX_LOGIT = 60


class NetworkShape(NamedTuple):
    """Network dimensions: number of classes, symbols per class and hidden units."""

    n_classes: int = 32
    class_size: int = 32
    hidden: int = 16

    @property
    def n_symbols(self) -> int:
        """The size of the alphabet."""
        return self.n_classes * self.class_size

    def parts(self) -> list[tuple[int, ...]]:
        """Return the array shape of each ``Weights`` field."""
        return [
            (3, self.n_symbols, self.hidden),
            (3, self.hidden, self.hidden),
            (self.n_classes, self.hidden),
            (self.n_classes, 1),
            (self.n_classes, self.class_size, self.hidden),
            (self.n_classes, self.class_size, 1),
        ]


class Weights(NamedTuple):
    """Views into one flat parameter vector. The gate order is update, reset, candidate."""

    inputs: np.ndarray
    recurrent: np.ndarray
    classes: np.ndarray
    class_bias: np.ndarray
    members: np.ndarray
    member_bias: np.ndarray

    @classmethod
    def of(cls, vector: np.ndarray, shape: NetworkShape = NetworkShape()) -> "Weights":
        """Split a flat parameter or gradient vector into named views."""
        parts = np.split(
            vector, np.cumsum([math.prod(part) for part in shape.parts()])[:-1]
        )
        return cls(*map(np.reshape, parts, shape.parts()))


def init_parameters(
    symbol_counts: np.ndarray, shape: NetworkShape = NetworkShape(), seed: int = 0
) -> np.ndarray:
    """Initialise the network to the unigram model of ``symbol_counts``, which must be positive."""
    vector = np.zeros(sum(map(math.prod, shape.parts())), dtype=np.float32)
    weights = Weights.of(vector, shape)
    rng = np.random.default_rng(seed)
    weights.inputs[:] = rng.normal(0, 0.2, weights.inputs.shape)
    # Bias the update gates so that initial memory timescales range from one symbol to a few dozen.
    weights.inputs[0] -= np.linspace(0, 3, shape.hidden)
    weights.recurrent[:] = rng.normal(0, 0.1, weights.recurrent.shape)
    counts_by_class = symbol_counts.reshape(weights.member_bias.shape)
    weights.class_bias[:] = np.log(counts_by_class.sum(axis=1) / counts_by_class.sum())
    weights.member_bias[:] = np.log(
        counts_by_class / counts_by_class.sum(axis=1, keepdims=True)
    )
    return vector


def log_likelihoods(
    parameters: np.ndarray,
    symbols: np.ndarray,
    offsets: np.ndarray,
    shape: NetworkShape = NetworkShape(),
) -> np.ndarray:
    """Return the natural log-probability of each document. Each must finish with the end symbol.

    Documents are batched longest first and processed in windows of bounded size. The hidden state
    carries over between windows, so every symbol is conditioned on its full history.
    """
    weights = Weights.of(parameters, shape)
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths, kind="stable")
    batch_sizes = np.cumsum(np.bincount(lengths)[::-1])[::-1][1:]
    state = np.zeros((len(lengths), shape.hidden), dtype=parameters.dtype)
    totals = np.zeros(len(lengths))
    for steps in split_by_size(batch_sizes, _SCORED_PER_WINDOW):
        doc_indices = longest_first[concat_ranges(0, batch_sizes[steps])]
        positions = offsets[doc_indices] + steps.start + owners(batch_sizes[steps])
        input_terms = weights.inputs.take(symbols[positions - 1], axis=1)
        states = np.empty((len(positions), shape.hidden), dtype=parameters.dtype)
        bounds = lengths_to_offsets(batch_sizes[steps]).tolist()
        for start, stop in zip(bounds, bounds[1:]):
            prev_state = state[: stop - start]
            state = states[start:stop]
            _forward_step(
                input_terms[:, start:stop],
                prev_state @ weights.recurrent,
                prev_state,
                state,
            )
        totals += np.bincount(
            doc_indices, _predict(weights, states, symbols[positions])[0], len(totals)
        )
    return totals


def window_gradient(
    parameters: np.ndarray,
    inputs: np.ndarray,
    targets: np.ndarray,
    state: np.ndarray,
    end: int,
    shape: NetworkShape = NetworkShape(),
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the loss, gradient and final hidden state for a window of shape (steps, batch)."""
    weights = Weights.of(parameters, shape)
    flat_gradient = np.zeros_like(parameters)
    gradient = Weights.of(flat_gradient, shape)
    gates = weights.inputs.take(inputs, axis=1)
    recurrent_terms = np.empty_like(gates)
    prev_states, states = np.empty(
        (2, *inputs.shape, shape.hidden), dtype=parameters.dtype
    )
    is_doc_start = inputs == end
    for step in range(len(inputs)):
        prev_states[step] = state
        prev_states[step, is_doc_start[step]] = 0
        state = states[step]
        np.matmul(prev_states[step], weights.recurrent, out=recurrent_terms[:, step])
        _forward_step(
            gates[:, step], recurrent_terms[:, step], prev_states[step], state
        )

    flat_states = states.reshape(-1, shape.hidden)
    log_probs, state_grads = _predict(weights, flat_states, targets.ravel(), gradient)
    state_grads = state_grads.reshape(states.shape)
    carry_grad = 0
    for step in reversed(range(len(inputs))):
        state_grad = state_grads[step] + carry_grad
        carry_grad = _backward_step(
            gates[:, step], recurrent_terms[:, step], prev_states[step], state_grad
        )
        carry_grad += (recurrent_terms[:, step] @ weights.recurrent.mT).sum(axis=0)
        carry_grad[is_doc_start[step]] = 0

    gradient.recurrent[:] = prev_states.reshape(
        inputs.size, -1
    ).T @ recurrent_terms.reshape(3, inputs.size, -1)
    flat_indices = (
        inputs.reshape(-1, 1).astype(np.intp) * shape.hidden + np.arange(shape.hidden)
    ).ravel()
    for embedding_grad, gate_grad in zip(gradient.inputs, gates):
        np.add.at(embedding_grad.reshape(-1), flat_indices, gate_grad.reshape(-1))
    return -float(log_probs.sum()), flat_gradient, state


class Trainer:
    """Truncated backpropagation through time with Adam, on a private copy of the parameters."""

    def __init__(
        self,
        parameters: np.ndarray,
        shape: NetworkShape,
        end: int,
        n_earlier_updates: float,
    ):
        self.parameters = parameters.copy()
        self.n_updates = 0
        self._shape = shape
        self._end = end
        self._n_earlier_updates = n_earlier_updates
        self._mean, self._square = np.zeros(
            (2, len(parameters)), dtype=parameters.dtype
        )

    def learn(self, symbols: np.ndarray) -> None:
        """Train one pass over concatenated documents, split into a batch of sequences.

        The last sequence is padded by wrapping around to the start of ``symbols``.
        """
        batch_size = min(
            max(len(symbols) // (TRUNCATION * _UPDATES_PER_CALL), 1), _MAX_LANES
        )
        batch_shape = (batch_size, -(-len(symbols) // batch_size))
        inputs, targets = (
            np.resize(np.roll(symbols, lag), batch_shape).T.copy() for lag in (1, 0)
        )
        state = np.zeros((batch_size, self._shape.hidden), dtype=self.parameters.dtype)
        for start in range(0, len(inputs), TRUNCATION):
            window = slice(start, start + TRUNCATION)
            _, gradient, state = window_gradient(
                self.parameters,
                inputs[window],
                targets[window],
                state,
                self._end,
                self._shape,
            )
            self._update(gradient, inputs[window].size)

    def _update(self, gradient: np.ndarray, n_symbols: int) -> None:
        """Apply an Adam step. The learning rate decays over time and is lower for small, noisy batches."""
        self.n_updates += 1
        gradient /= n_symbols
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        decay = 1 + (self._n_earlier_updates + self.n_updates) / _UPDATES_PER_CALL
        bias_correction = math.sqrt(1 - 0.99**self.n_updates) / (
            1 - 0.9**self.n_updates
        )
        step_size = (
            _LEARNING_RATE
            * math.sqrt(min(n_symbols / 4096, 1) / decay)
            * bias_correction
        )
        self.parameters -= step_size * self._mean / (np.sqrt(self._square) + 1e-6)


def _forward_step(
    gates: np.ndarray,
    recurrent_terms: np.ndarray,
    prev_state: np.ndarray,
    next_state: np.ndarray,
) -> None:
    """Compute ``next_state`` in place, overwriting the input terms in ``gates`` with activations."""
    sigmoid_gates, candidate = gates[:2], gates[2]
    sigmoid_gates += recurrent_terms[:2]
    sigmoid_gates *= 0.5
    np.tanh(sigmoid_gates, out=sigmoid_gates)
    sigmoid_gates *= 0.5
    sigmoid_gates += 0.5
    candidate += gates[1] * recurrent_terms[2]
    np.tanh(candidate, out=candidate)
    np.subtract(candidate, prev_state, out=next_state)
    next_state *= gates[0]
    next_state += prev_state


def _backward_step(
    gates: np.ndarray,
    recurrent_terms: np.ndarray,
    prev_state: np.ndarray,
    error: np.ndarray,
) -> np.ndarray:
    """Backpropagate one step, overwriting ``gates`` and ``recurrent_terms`` with their gradients.

    Returns the gradient that flows directly to the previous state, bypassing the gates.
    """
    update, reset, candidate = gates
    candidate_grad = error * update
    update[:] = candidate_grad * (candidate - prev_state) * (1 - update)
    candidate[:] = candidate_grad * (1 - candidate * candidate)
    recurrent_grad = candidate * reset
    reset[:] = recurrent_grad * recurrent_terms[2] * (1 - reset)
    recurrent_terms[:2], recurrent_terms[2] = gates[:2], recurrent_grad
    return error - candidate_grad


def _predict(
    weights: Weights,
    states: np.ndarray,
    targets: np.ndarray,
    gradient: Weights | None = None,
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return each target's log-probability and, if ``gradient`` is given, each state's gradient.

    The output-layer fields of ``gradient`` are filled in place.
    """
    n_classes, class_size, _ = weights.members.shape
    order = np.argsort(
        (targets // class_size).astype(np.min_scalar_type(n_classes)), kind="stable"
    )
    inverse_order = np.empty_like(order)
    inverse_order[order] = np.arange(len(order))
    states, (classes, members) = states.take(order, axis=0), np.divmod(
        targets[order], class_size
    )
    bounds = np.searchsorted(classes, np.arange(n_classes + 1)).tolist()
    class_slices = [
        (c, slice(a, b)) for c, (a, b) in enumerate(zip(bounds, bounds[1:])) if a < b
    ]

    class_logits = weights.classes @ states.T
    class_logits += weights.class_bias
    member_logits = np.empty((class_size, len(states)), dtype=states.dtype)
    for c, rows in class_slices:
        np.add(
            weights.members[c] @ states[rows].T,
            weights.member_bias[c],
            out=member_logits[:, rows],
        )
    compute_grad = gradient is not None
    log_probs = _log_softmax_at_targets(
        class_logits, classes, compute_grad
    ) + _log_softmax_at_targets(member_logits, members, compute_grad)
    if not compute_grad:
        return log_probs[inverse_order], None

    gradient.classes[:] = class_logits @ states
    gradient.class_bias[:] = class_logits.sum(axis=1, keepdims=True)
    state_grads = class_logits.T @ weights.classes
    for c, rows in class_slices:
        gradient.members[c] = member_logits[:, rows] @ states[rows]
        gradient.member_bias[c] = member_logits[:, rows].sum(axis=1, keepdims=True)
        state_grads[rows] += member_logits[:, rows].T @ weights.members[c]
    return log_probs[inverse_order], state_grads.take(inverse_order, axis=0)


def _log_softmax_at_targets(
    logits: np.ndarray, targets: np.ndarray, compute_grad: bool
) -> np.ndarray:
    """Return the log-softmax of each column at its target row.

    ``logits`` is always overwritten. With ``compute_grad``, it holds the loss gradient on return.
    """
    flat_indices = targets.astype(np.intp) * len(targets) + np.arange(len(targets))
    target_logits = np.clip(logits, -_MAX_LOGIT, _MAX_LOGIT, out=logits).take(
        flat_indices
    )
    exp_sums = np.exp(logits, out=logits).sum(axis=0)
    if compute_grad:
        logits *= 1 / exp_sums
        logits.reshape(-1)[flat_indices] -= 1
    return target_logits - np.log(exp_sums)
