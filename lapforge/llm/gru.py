"""A GRU language model (Cho et al., 2014) with a class-factored softmax (Goodman, 2001), run within a single task.

A token's probability is P(class) * P(token | class), so each step costs about twice the square root of the vocabulary
size. Sequences are batched as the columns of one hidden state matrix.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

from lapforge.llm.numerics import Adam

END = 0

_TOKENS_PER_WINDOW = 16384
_MAX_WINDOW_STEPS = 512
# Limit the batch size so that the gate activations fit in the CPU cache.
_MAX_LANES = 1024
_MAX_GRADIENT_NORM = 1.0
# Logits up to this magnitude can be exponentiated and summed in float32 without subtracting the maximum.
_SAFE_SCORE = 70.0


class Network:
    """A GRU whose weight matrices are views into one flat ``parameters`` vector.

    Class ``c`` contains the tokens from ``class_bounds[c]`` up to ``class_bounds[c + 1]``. ``END`` terminates a
    document and, as an input, resets the hidden state. The classes can be split into sections at the token ids in
    ``section_starts``, provided the preceding tokens always determine the next token's section. The class softmax is
    then normalized over that section only.
    """

    def __init__(
        self,
        class_bounds: np.ndarray,
        width: int,
        parameters: np.ndarray | None = None,
        section_starts: Sequence[int] = (),
    ):
        self.class_bounds = class_bounds
        self.width = width
        self.section_starts = section_starts
        self._sections = list(
            pairwise(
                np.searchsorted(
                    class_bounds, [0, *section_starts, class_bounds[-1]]
                ).tolist()
            )
        )
        vocab_size = int(class_bounds[-1])
        num_classes = len(class_bounds) - 1
        # The last column of the input and output weights is a bias.
        width_with_bias = width + 1
        shapes = [
            (vocab_size, width),
            (3 * width, width_with_bias),
            (3 * width, width),
            (num_classes, width_with_bias),
            (vocab_size, width_with_bias),
        ]
        ends = np.cumsum([rows * columns for rows, columns in shapes])
        self.parameters = (
            np.zeros(ends[-1], np.float32) if parameters is None else parameters
        )
        matrices = [
            part.reshape(shape)
            for part, shape in zip(np.split(self.parameters, ends[:-1]), shapes)
        ]
        (
            self.embedding,
            self.from_input,
            self.from_state,
            self.to_class,
            self.to_token,
        ) = matrices
        self._outputs = self.to_class, self.to_token
        self._class_of = np.repeat(
            np.arange(num_classes, dtype=np.int16), np.diff(class_bounds)
        )

    def __reduce__(self) -> tuple:
        return Network, (
            self.class_bounds,
            self.width,
            self.parameters,
            self.section_starts,
        )

    @classmethod
    def initial(
        cls,
        counts: np.ndarray,
        width: int,
        num_classes: int,
        seed: int,
        section_starts: Sequence[int] = (),
    ) -> "Network":
        """Initialize a network to the unigram distribution of ``counts``. Classes are balanced by ``sqrt(counts)``."""
        cumulative_mass = np.cumsum(np.sqrt(counts))
        split_points = np.searchsorted(
            cumulative_mass,
            cumulative_mass[-1] * np.arange(1, num_classes) / num_classes,
        )
        network = cls(
            np.unique([0, *split_points, *section_starts, len(counts)]),
            width,
            None,
            section_starts,
        )
        rng = np.random.default_rng(seed)
        network.embedding[:] = rng.normal(0, 0.3, network.embedding.shape)
        network.from_input[:, :-1] = rng.normal(
            0, width**-0.5, network.from_state.shape
        )
        network.from_state[:] = rng.normal(
            0, 0.5 * width**-0.5, network.from_state.shape
        )
        # Initialize the update gate biases for memory timescales from one token to about fifty.
        network.from_input[:width, -1] = np.linspace(-2, 4, width)
        network.to_class[:, -1] = np.log(
            np.add.reduceat(counts, network.class_bounds[:-1]) / counts.sum()
        )
        network.to_token[:, -1] = (
            np.log(counts / counts.sum()) - network.to_class[network._class_of, -1]
        )
        return network

    def with_parameters(self, parameters: np.ndarray) -> "Network":
        """Return a network with the same architecture and the given parameters."""
        return Network(self.class_bounds, self.width, parameters, self.section_starts)

    def log_likelihoods(
        self, tokens: np.ndarray, bounds: np.ndarray, window: int = _TOKENS_PER_WINDOW
    ) -> np.ndarray:
        """Return the natural log probability of each ``END``-terminated document.

        Each document is one sequence in a batch. Batches are processed in windows of about ``window`` tokens in total.
        The hidden state carries over between windows, so the result matches a single uninterrupted pass.
        """
        totals = np.zeros(len(bounds) - 1)
        inputs = np.roll(tokens, 1)
        batch_size = min(window, _MAX_LANES)
        for start in range(0, len(totals), batch_size):
            doc_idx = np.arange(start, min(start + batch_size, len(totals)))
            offset, end = bounds[doc_idx], bounds[doc_idx + 1]
            state = np.zeros((self.width, len(doc_idx)), self.parameters.dtype)
            while len(doc_idx):
                steps = min(
                    window // len(doc_idx), _MAX_WINDOW_STEPS, (end - offset).max()
                )
                positions = offset + np.arange(steps)[:, None]
                states, _ = self._recur(inputs.take(positions, mode="clip"), state)
                log_probs, _ = self._predict(
                    states, tokens.take(positions, mode="clip").ravel()
                )
                totals[doc_idx] += np.sum(
                    log_probs.reshape(positions.shape),
                    axis=0,
                    where=positions < end,
                    dtype=np.float64,
                )
                active = offset + steps < end
                doc_idx = doc_idx[active]
                offset = offset[active] + steps
                end = end[active]
                state = states[-1][:, active]
        return totals

    def trained(
        self,
        tokens: np.ndarray,
        batch_size: int,
        steps: int,
        lr: float,
        epochs: int = 1,
    ) -> "Network":
        """Return a copy trained on a stream of documents with truncated backpropagation through time.

        The stream is reshaped into ``batch_size`` sequences. The hidden state carries through each sequence, while
        gradients are truncated to windows of ``steps`` tokens. Padding wraps around to the start of the stream.
        """
        network = self.with_parameters(self.parameters.copy())
        optimizer = Adam(network.parameters)
        num_windows = -(-len(tokens) // (batch_size * steps))
        inputs, targets = (
            np.resize(stream, (batch_size, num_windows, steps))
            for stream in (np.roll(tokens, 1), tokens)
        )
        state = np.zeros((self.width, batch_size), np.float32)
        for iteration in range(epochs * num_windows):
            window = iteration % num_windows
            _, gradient, state = network.loss_and_gradient(
                inputs[:, window].T, targets[:, window].T, state
            )
            gradient *= min(1, _MAX_GRADIENT_NORM / (np.linalg.norm(gradient) + 1e-12))
            optimizer.step(
                gradient,
                lr
                * min(
                    1, (iteration + 1) / 10, 2 - 2 * iteration / (epochs * num_windows)
                ),
            )
        return network

    def loss_and_gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the mean loss, its gradient and the final hidden state for a ``(steps, batch_size)`` window."""
        width = self.width
        gradient = self.with_parameters(np.zeros_like(self.parameters))
        states, (embedded, masks, prev_states, gates, hidden_projs) = self._recur(
            inputs, state
        )
        log_probs, grad_states = self._predict(states, targets.ravel(), gradient)
        grad_states = grad_states.reshape(*inputs.shape, width).transpose(0, 2, 1)

        # Compute the derivatives of the new state with respect to each gate's pre-activation, for all steps at once.
        update_gate = gates[:, :width]
        reset_gate = gates[:, width : 2 * width]
        candidate = gates[:, 2 * width :]
        grad_hidden_projs = np.empty((len(inputs), 3, *state.shape), state.dtype)
        grad_update, grad_reset, grad_candidate_proj = grad_hidden_projs.swapaxes(0, 1)
        grad_candidate = 1 - update_gate
        np.multiply(states - candidate, grad_candidate, out=grad_update)
        grad_candidate *= 1 - candidate * candidate
        np.multiply(grad_candidate, reset_gate, out=grad_candidate_proj)
        np.multiply(
            grad_candidate_proj * hidden_projs[:, 2 * width :],
            0.5 * reset_gate - 0.5,
            out=grad_reset,
        )
        grad_hidden = np.zeros_like(state)
        for step in reversed(range(len(inputs))):
            grad_hidden += grad_states[step]
            grad_hidden_projs[step] *= grad_hidden
            grad_candidate[step] *= grad_hidden
            grad_hidden = grad_hidden * update_gate[
                step
            ] + self.from_state.T @ grad_hidden_projs[step].reshape(3 * width, -1)
            grad_hidden *= masks[step]

        grad_gates = grad_hidden_projs.reshape(gates.shape)
        gradient.from_state += (grad_gates @ prev_states.transpose(0, 2, 1)).sum(axis=0)
        grad_gates[:, 2 * width :] = grad_candidate
        gradient.from_input += (grad_gates @ embedded).sum(axis=0)
        grad_embedded = self.from_input[:, :width].T @ grad_gates
        tokens = inputs.astype(np.intp).ravel()
        for unit, grad_per_token in enumerate(gradient.embedding.T):
            grad_per_token += np.bincount(
                tokens, grad_embedded[:, unit].ravel(), len(grad_per_token)
            )
        return -float(log_probs.mean()), gradient.parameters / inputs.size, states[-1]

    @np.errstate(over="ignore")
    def _recur(self, inputs: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Run the forward pass, returning each step's hidden state and the values cached for the backward pass.

        ``exp`` costs a third as much as ``tanh``, so the gates use ``1 / (1 + exp(-x))`` and the candidate state uses
        ``2 / (1 + exp(-2x)) - 1``. The factors -1 and -2 are folded into the weights, and thus into ``hidden_projs``.
        """
        width = self.width
        one = state.dtype.type(1)
        two = state.dtype.type(2)
        factors = np.repeat(np.array([-1, -1, -2], state.dtype), width)[:, None]
        embedded = self._embedded(inputs)
        gates = (factors * self.from_input) @ embedded.transpose(0, 2, 1)
        recurrent_weights = factors * self.from_state
        masks = (inputs != END).astype(state.dtype)
        hidden_projs = np.empty_like(gates)
        prev_states, states = np.empty((2, len(inputs), *state.shape), state.dtype)
        for mask, prev_state, hidden_proj, gate, next_state in zip(
            masks, prev_states, hidden_projs, gates, states
        ):
            np.matmul(
                recurrent_weights,
                np.multiply(state, mask, out=prev_state),
                out=hidden_proj,
            )
            sigmoid_gates = gate[: 2 * width]
            candidate = gate[2 * width :]
            sigmoid_gates += hidden_proj[: 2 * width]
            np.divide(
                one,
                np.add(
                    np.exp(sigmoid_gates, out=sigmoid_gates), one, out=sigmoid_gates
                ),
                out=sigmoid_gates,
            )
            candidate += np.multiply(
                sigmoid_gates[width:], hidden_proj[2 * width :], out=next_state
            )
            np.divide(
                two,
                np.add(np.exp(candidate, out=candidate), one, out=candidate),
                out=candidate,
            )
            candidate -= one
            state = np.subtract(prev_state, candidate, out=next_state)
            state *= sigmoid_gates[:width]
            state += candidate
        return states, (embedded, masks, prev_states, gates, hidden_projs)

    def _embedded(self, tokens: np.ndarray) -> np.ndarray:
        """Look up each token's embedding, with a 1 appended for the bias."""
        return np.hstack([self.embedding, np.ones_like(self.embedding[:, :1])]).take(
            tokens, axis=0
        )

    def _predict(
        self, states: np.ndarray, targets: np.ndarray, gradient: "Network | None" = None
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return target log probabilities. Given ``gradient``, accumulate into it and also return state gradients."""
        features = np.ones((len(states), states.shape[2], self.width + 1), states.dtype)
        features[..., :-1] = states.transpose(0, 2, 1)
        classes = self._class_of.take(targets)
        order = np.argsort(classes, kind="stable")
        features, classes = features.reshape(len(targets), -1).take(
            order, axis=0
        ), classes.take(order).astype(np.intp)
        layer_targets = (classes, targets.take(order).astype(np.intp))
        columns = np.arange(len(targets))
        grad_states = (
            np.zeros((len(targets), self.width), features.dtype) if gradient else None
        )
        # Hidden states lie in [-1, 1], so the L1 norm of the weights bounds the logits.
        is_stable = all(
            np.max(np.abs(weights) @ np.ones_like(features[0])) < _SAFE_SCORE
            for weights in self._outputs
        )
        numerators, denominators = np.ones(
            (2, 2, len(targets)), features.dtype if is_stable else np.float64
        )
        ones = np.ones(len(self.to_token), numerators.dtype)
        for layer, low, high, start, stop in self._softmaxes(classes):
            weights, batch_features = (
                self._outputs[layer][low:high],
                features[start:stop],
            )
            logits = weights @ batch_features.T
            if not is_stable:
                logits = logits.astype(np.float64) - logits.max(axis=0)
            exp_logits = np.exp(logits, out=logits)
            target_idx = (layer_targets[layer][start:stop] - low) * (
                stop - start
            ) + columns[: stop - start]
            numerators[layer, start:stop] = exp_logits.take(target_idx)
            exp_sums = np.matmul(
                ones[low:high], exp_logits, out=denominators[layer, start:stop]
            )
            if gradient:
                exp_logits.ravel()[target_idx] -= exp_sums
                exp_logits *= 1 / exp_sums
                gradient._outputs[layer][low:high] += exp_logits @ batch_features
                grad_states[start:stop] += exp_logits.T @ weights[:, :-1]
        inverse_order = np.empty_like(order)
        inverse_order[order] = columns
        log_probs = (np.log(numerators) - np.log(denominators)).sum(axis=0)
        return log_probs.take(inverse_order), (
            grad_states.take(inverse_order, axis=0) if gradient else None
        )

    def _softmaxes(
        self, classes: np.ndarray
    ) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield each softmax's output layer, weight row range and target range. Targets must be sorted by class."""
        bounds = self.class_bounds.tolist()
        target_offsets = np.searchsorted(classes, np.arange(len(bounds))).tolist()
        for low, high in self._sections:
            for start in range(target_offsets[low], target_offsets[high], _MAX_LANES):
                yield 0, low, high, start, min(start + _MAX_LANES, target_offsets[high])
        for low, high, start, stop in zip(
            bounds, bounds[1:], target_offsets, target_offsets[1:]
        ):
            if high - low > 1 and stop > start:
                yield 1, low, high, start, stop
