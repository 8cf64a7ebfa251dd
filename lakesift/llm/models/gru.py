"""A bidirectional GRU that predicts a label for every byte in a window.

Both directions are stacked on a leading axis of size two and the batch of windows is on the last axis, so each
time step takes a few vectorized operations regardless of batch size.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from lakesift.llm.models.optimizer import Weights, random_weights

# Pads a window past the end of its text. Its embedding stays zero, which leaves a zero hidden state unchanged.
PADDING = 256


class _Step(NamedTuple):
    gate_input: np.ndarray
    gates: np.ndarray
    proposal_input: np.ndarray
    proposal: np.ndarray
    state: np.ndarray


class ByteGru:
    def __init__(
        self, labels: int, hidden: int, embedding: int, rng: np.random.Generator
    ):
        self.hidden = hidden
        fan_in = hidden + embedding
        self.weights: Weights = {
            "embedding": random_weights(rng, PADDING + 1, embedding, scale=0.5),
            "gates": random_weights(
                rng, 2, 2 * hidden, fan_in, scale=0.5 * fan_in**-0.5
            ),
            "proposal": random_weights(rng, 2, hidden, fan_in, scale=fan_in**-0.5),
            "readout": random_weights(rng, 2, labels, hidden, scale=hidden**-0.5),
        }
        # Embedding channel 0 starts as a constant and acts as the bias. A negative update bias slows state changes.
        self.weights["embedding"][:, 0] = 1
        self.weights["gates"][:, :hidden, hidden] = -0.75
        self.weights["embedding"][PADDING] = 0

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return probabilities of shape (position, label, window) for inputs of shape (position, window)."""
        return self._softmax(
            np.stack(
                [self.weights["readout"] @ step.state for step in self._steps(windows)]
            )
        )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> Weights:
        """Backpropagate the mean cross-entropy over all positions through time, given one label per window."""
        weights = self.weights
        hidden = self.hidden
        steps = list(self._steps(windows))
        states = np.stack([step.state for step in steps])
        d_logits = self._softmax(weights["readout"] @ states)
        d_logits[:, labels, np.arange(len(labels))] -= 1
        mask = windows != PADDING
        d_logits *= mask[:, None] / max(1, mask.sum())
        d_logits = np.stack([d_logits, d_logits[::-1]], axis=1)

        grads = {name: np.zeros_like(param) for name, param in weights.items()}
        grads["readout"] = (d_logits @ states.mT).sum(axis=0)
        d_outputs = weights["readout"].mT @ d_logits
        d_next = 0
        d_inputs = []
        for step, d_state in zip(reversed(steps), d_outputs[::-1]):
            d_state = d_state + d_next
            h_prev = step.gate_input[:, :hidden]
            update = step.gates[:, :hidden]
            reset = step.gates[:, hidden:]
            d_proposal = d_state * update * (1 - step.proposal**2)
            d_proposal_in = weights["proposal"].mT @ d_proposal
            d_gates = np.concatenate(
                [
                    d_state * (step.proposal - h_prev),
                    d_proposal_in[:, :hidden] * h_prev,
                ],
                1,
            )
            d_gates *= 2 * step.gates * (1 - step.gates)
            d_gate_in = weights["gates"].mT @ d_gates
            grads["proposal"] += d_proposal @ step.proposal_input.mT
            grads["gates"] += d_gates @ step.gate_input.mT
            d_next = (
                d_state * (1 - update)
                + d_proposal_in[:, :hidden] * reset
                + d_gate_in[:, :hidden]
            )
            d_inputs.append(d_proposal_in[:, hidden:] + d_gate_in[:, hidden:])

        d_inputs = np.stack(d_inputs)
        for channel, grad in enumerate(
            (d_inputs[::-1, 0] + d_inputs[:, 1]).swapaxes(0, 1)
        ):
            grads["embedding"][:PADDING, channel] = np.bincount(
                windows[mask], grad[mask], PADDING
            )
        return grads

    def _steps(self, windows: np.ndarray) -> Iterator[_Step]:
        weights, hidden = self.weights, self.hidden
        inputs = np.ascontiguousarray(weights["embedding"].take(windows, axis=0).mT)
        state = np.zeros((2, hidden, windows.shape[1]), inputs.dtype)
        for forward, backward in zip(inputs, inputs[::-1]):
            gate_input = np.empty(
                (2, hidden + len(forward), windows.shape[1]), inputs.dtype
            )
            gate_input[:, :hidden], gate_input[0, hidden:], gate_input[1, hidden:] = (
                state,
                forward,
                backward,
            )
            # Compute sigmoid(2x) as (tanh(x) + 1) / 2, which is faster.
            gates = weights["gates"] @ gate_input
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            proposal_input = gate_input.copy()
            proposal_input[:, :hidden] *= gates[:, hidden:]
            proposal = weights["proposal"] @ proposal_input
            np.tanh(proposal, out=proposal)
            delta = proposal - state
            delta *= gates[:, :hidden]
            state = np.add(delta, state, out=delta)
            yield _Step(gate_input, gates, proposal_input, proposal, state)

    @staticmethod
    def _softmax(directional_logits: np.ndarray) -> np.ndarray:
        scores = directional_logits[:, 0] + directional_logits[::-1, 1]
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores
