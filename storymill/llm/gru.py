"""A NumPy GRU language model with a class-factored softmax output.

The cell follows Cho et al., "Learning phrase representations using RNN encoder-decoder" (2014). The output layer
follows Mikolov et al., "Extensions of recurrent neural network language model" (2011): symbols are binned into
classes by frequency, and P(symbol) = P(class) * P(symbol | class). The cost of a prediction then scales with
roughly the square root of the vocabulary size.

Hidden states have shape ``(feature, batch)`` so that every gate is one contiguous block.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np

from storymill.llm.arrays import lengths_to_offsets

# End-of-document symbol. As an input, it starts the next document and resets the hidden state.
END = 0

# Gradients are truncated to one window; the hidden state carries over between windows.
_BPTT_STEPS = 16
# Training splits a batch into parallel sequences (lanes) of this many symbols.
_LANE_SYMBOLS = 1024
_MAX_LANES = 512
_LEARNING_RATE = 0.2
_INITIAL_ACCUMULATOR = 10.0
# A low update gate makes the state start out as a slow moving average, so that long contexts are learned early.
_UPDATE_GATE_BIAS = -2.0
_SAFE_EXPONENT = 70


class Layers(NamedTuple):
    """Per-layer views into a flat array of weights or gradients. The last column of each output layer is its bias."""

    embedding: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    gate_bias: np.ndarray
    class_output: np.ndarray
    symbol_output: np.ndarray


class _StepCache(NamedTuple):
    """Activations from one forward step, cached for the backward pass."""

    previous: np.ndarray
    update: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray


@dataclass
class Network:
    """The GRU language model. ``squares`` is the Adagrad accumulator of squared gradients for ``weights``."""

    class_offsets: np.ndarray
    hidden: int
    weights: np.ndarray
    squares: np.ndarray

    @classmethod
    def initial(cls, frequencies: np.ndarray, hidden: int, seed: int = 0) -> "Network":
        """Initialize a network that predicts exactly ``frequencies`` for any input. Pass them in descending order."""
        cum_sqrt_freqs = np.cumsum(np.sqrt(frequencies))
        class_starts = np.searchsorted(
            cum_sqrt_freqs,
            np.linspace(
                0, cum_sqrt_freqs[-1], math.isqrt(len(cum_sqrt_freqs)), endpoint=False
            ),
            "right",
        )
        network = cls(
            np.union1d(class_starts, [len(cum_sqrt_freqs)]),
            hidden,
            np.zeros(0),
            np.zeros(0),
        )
        num_params = sum(map(math.prod, network._shapes()))
        network.weights, network.squares = np.zeros(num_params, np.float32), np.full(
            num_params, _INITIAL_ACCUMULATOR, np.float32
        )

        layers = network.layers(network.weights)
        rng = np.random.default_rng(seed)
        layers.embedding[:] = rng.normal(0, 0.1, layers.embedding.shape)
        layers.from_input[:] = rng.normal(0, hidden**-0.5, layers.from_input.shape)
        layers.from_state[:] = rng.normal(
            0, 0.5 * hidden**-0.5, layers.from_state.shape
        )
        layers.gate_bias[:hidden] = _UPDATE_GATE_BIAS
        unigram_probs = frequencies / frequencies.sum()
        layers.class_output[:, -1] = np.log(
            np.add.reduceat(unigram_probs, network.class_offsets[:-1])
        )
        layers.symbol_output[:, -1] = np.log(unigram_probs)
        return network

    def layers(self, flat: np.ndarray) -> Layers:
        shapes = self._shapes()
        offsets = lengths_to_offsets(np.array([math.prod(shape) for shape in shapes]))
        return Layers(
            *(
                flat[start:stop].reshape(shape)
                for start, stop, shape in zip(offsets, offsets[1:], shapes)
            )
        )

    def _shapes(self) -> list[tuple[int, int]]:
        vocab_size = int(self.class_offsets[-1])
        num_classes = len(self.class_offsets) - 1
        hidden = self.hidden
        gate_dim = 3 * hidden
        return [
            (vocab_size, hidden),
            (gate_dim, hidden),
            (gate_dim, hidden),
            (gate_dim, 1),
            (num_classes, hidden + 1),
            (vocab_size, hidden + 1),
        ]

    def train(self, symbols: np.ndarray) -> None:
        """Run one pass of truncated backpropagation through time over concatenated whole documents."""
        batch_size = min(math.ceil(len(symbols) / _LANE_SYMBOLS), _MAX_LANES)
        seq_len = math.ceil(len(symbols) / batch_size)
        # Pad the last sequence by wrapping around to the first documents.
        targets = np.resize(symbols, batch_size * seq_len)
        inputs = np.append(END, targets[:-1]).reshape(batch_size, seq_len).T
        targets = targets.reshape(batch_size, seq_len).T
        state = np.zeros((self.hidden, batch_size), self.weights.dtype)
        for start in range(0, seq_len, _BPTT_STEPS):
            gradient, state = self.gradient(
                inputs[start : start + _BPTT_STEPS],
                targets[start : start + _BPTT_STEPS],
                state,
            )
            self.squares += np.square(gradient)
            gradient /= np.sqrt(self.squares)
            gradient *= _LEARNING_RATE
            self.weights -= gradient

    def log_likelihoods(
        self, symbols: np.ndarray, offsets: np.ndarray, window: int = 2 * _BPTT_STEPS
    ) -> np.ndarray:
        """Return each document's total log-likelihood (natural log). The hidden state is carried across windows."""
        lengths = np.diff(offsets)
        totals = np.zeros(len(lengths))
        longest_first = np.argsort(-lengths, kind="stable")
        layers = self.layers(self.weights)
        for batch_start in range(0, len(lengths), _MAX_LANES):
            active_docs = longest_first[batch_start : batch_start + _MAX_LANES]
            start = 0
            state = np.zeros((self.hidden, len(active_docs)), self.weights.dtype)
            while len(active_docs):
                # Use longer windows as documents finish and the batch shrinks.
                steps = np.arange(
                    start, start + window * math.isqrt(_MAX_LANES // len(active_docs))
                )[:, None]
                positions = offsets[active_docs] + np.minimum(
                    steps, lengths[active_docs] - 1
                )
                inputs = np.where(steps > 0, symbols[positions - 1], END)
                embedded = layers.embedding.take(inputs, axis=0)
                outputs, state, _ = self._forward(
                    layers, embedded, inputs != END, state[:, : len(active_docs)]
                )
                log_probs, _ = self._predict(
                    layers, outputs, symbols[positions].ravel()
                )
                totals[active_docs] += log_probs.reshape(positions.shape).sum(
                    axis=0, where=steps < lengths[active_docs], dtype=np.float64
                )
                start += len(steps)
                active_docs = active_docs[lengths[active_docs] > start]
        return totals

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of one window's summed loss and the final state. Symbols have shape ``(step, batch)``."""
        flat_grad = np.zeros_like(self.weights)
        hidden = self.hidden
        layers = self.layers(self.weights)
        gradients = self.layers(flat_grad)
        embedded = layers.embedding.take(inputs, axis=0)
        state_mask = inputs != END
        outputs, final_state, caches = self._forward(
            layers, embedded, state_mask, state
        )
        _, output_grads = self._predict(layers, outputs, targets.ravel(), gradients)
        output_grads = output_grads.reshape(*inputs.shape, hidden + 1)

        state_grad = np.zeros_like(state)
        gate_grads = np.empty((3 * hidden, state.shape[1]), state.dtype)
        input_grads = np.empty((hidden, *inputs.shape), state.dtype)
        for t in reversed(range(len(caches))):
            prev_state, update, reset, state_proj, candidate = caches[t]
            state_grad += output_grads[t, :, :hidden].T
            gated_grad = state_grad * update
            state_grad -= gated_grad
            candidate_grad = np.multiply(
                gated_grad, 1 - np.square(candidate), out=gate_grads[2 * hidden :]
            )
            state_proj_grad = candidate_grad * reset
            np.multiply(
                state_grad * update, candidate - prev_state, out=gate_grads[:hidden]
            )
            np.multiply(
                state_proj_grad * state_proj,
                1 - reset,
                out=gate_grads[hidden : 2 * hidden],
            )
            gradients.gate_bias[:, 0] += gate_grads @ np.ones_like(state_grad[0])
            gradients.from_input[:] += gate_grads @ embedded[t]
            input_grads[:, t] = layers.from_input.T @ gate_grads
            gate_grads[2 * hidden :] = state_proj_grad
            gradients.from_state[:] += gate_grads @ prev_state.T
            state_grad += layers.from_state.T @ gate_grads
            state_grad[:, ~state_mask[t]] = 0

        input_ids = inputs.ravel().astype(np.intp)
        for feature, feature_grads in enumerate(input_grads):
            gradients.embedding[:, feature] = np.bincount(
                input_ids, feature_grads.ravel(), len(layers.embedding)
            )
        return flat_grad, final_state

    def _forward(
        self,
        layers: Layers,
        embedded: np.ndarray,
        state_mask: np.ndarray,
        state: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, list[_StepCache]]:
        """Run the forward pass over one window. Each symbol's output row is the new state and a 1 for the bias."""
        hidden, caches = self.hidden, []
        outputs = np.ones((*state_mask.shape, hidden + 1), state.dtype)
        all_gates = layers.from_input @ embedded.transpose(0, 2, 1)
        all_gates += layers.gate_bias
        for t, (gates, keep_all_states) in enumerate(
            zip(all_gates, state_mask.all(axis=1))
        ):
            prev_state = (
                state if keep_all_states else state * state_mask[t].astype(state.dtype)
            )
            state_proj = layers.from_state @ prev_state
            sigmoid_gates = gates[: 2 * hidden]
            candidate = gates[2 * hidden :]
            sigmoid_gates += state_proj[: 2 * hidden]
            _sigmoid_in_place(sigmoid_gates)
            update = sigmoid_gates[:hidden]
            reset = sigmoid_gates[hidden:]
            candidate += reset * state_proj[2 * hidden :]
            np.tanh(candidate, out=candidate)
            state = prev_state + update * (candidate - prev_state)
            outputs[t, :, :hidden] = state.T
            caches.append(
                _StepCache(
                    prev_state, update, reset, state_proj[2 * hidden :], candidate
                )
            )
        return outputs.reshape(-1, hidden + 1), state, caches

    def _predict(
        self,
        layers: Layers,
        outputs: np.ndarray,
        targets: np.ndarray,
        gradients: Layers | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return the log probability of each target.

        If ``gradients`` is given, fill in its output layers and also return the gradient with respect to ``outputs``.
        """
        class_sizes = np.diff(self.class_offsets)
        classes = np.repeat(np.arange(len(class_sizes), dtype=np.uint16), class_sizes)[
            targets
        ]
        sort_order = np.argsort(classes, kind="stable")
        inverse_order = np.empty(len(targets), np.intp)
        inverse_order[sort_order] = np.arange(len(targets))
        outputs = outputs.take(sort_order, axis=0)
        targets = targets.take(sort_order)
        row_offsets = lengths_to_offsets(
            np.bincount(classes, minlength=len(class_sizes))
        ).tolist()

        # Outputs are in [-1, 1], so small weights cannot overflow; skipping the max shift saves two passes over the logits.
        logit_bound = max(
            (np.abs(weights) @ np.ones_like(weights[0])).max()
            for weights in layers[-2:]
        )
        softmax = partial(_softmax, shifted=logit_bound > _SAFE_EXPONENT)
        log_probs, output_grads = softmax(
            layers.class_output,
            outputs,
            classes[sort_order],
            gradients and gradients.class_output,
        )
        for rows, class_symbols in zip(
            _slices(row_offsets), _slices(self.class_offsets.tolist())
        ):
            if rows.stop > rows.start and class_symbols.stop > class_symbols.start + 1:
                gradient = gradients and gradients.symbol_output[class_symbols]
                within_class = softmax(
                    layers.symbol_output[class_symbols],
                    outputs[rows],
                    targets[rows] - class_symbols.start,
                    gradient,
                )
                log_probs[rows] += within_class[0]
                if gradients:
                    output_grads[rows] += within_class[1]
        return log_probs.take(inverse_order) * math.log(
            2
        ), gradients and output_grads.take(inverse_order, axis=0)


def _slices(offsets: list[int]) -> Iterator[slice]:
    return map(slice, offsets, offsets[1:])


def _softmax(
    weights: np.ndarray,
    outputs: np.ndarray,
    targets: np.ndarray,
    gradient: np.ndarray | None,
    shifted: bool,
) -> tuple[np.ndarray, np.ndarray | None]:
    """Compute the targets' log probabilities in base 2, since ``exp2`` is twice as fast as ``exp``."""
    target_indices = targets.astype(np.intp) * len(targets) + np.arange(len(targets))
    scores = (weights / math.log(2)) @ outputs.T
    if shifted:
        scores -= scores.max(axis=0)
    log_probs = scores.take(target_indices)
    exp_sums = np.exp2(scores, out=scores).sum(axis=0)
    log_probs -= np.log2(exp_sums)
    if gradient is None:
        return log_probs, None
    scores *= 1 / exp_sums
    scores.ravel()[target_indices] -= 1
    np.matmul(scores, outputs, out=gradient)
    return log_probs, scores.T @ weights


def _sigmoid_in_place(values: np.ndarray) -> None:
    values *= 0.5
    np.tanh(values, out=values)
    values += 1
    values *= 0.5
