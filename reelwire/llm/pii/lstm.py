"""Forward and backward passes of a bidirectional LSTM that scores every tag at every character.

Array axes are (position, gate, direction, feature, window), so each time step operates on long
contiguous rows of many windows. The backward direction runs the same recurrence on reversed windows.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np

Weights = dict[str, np.ndarray]


def init_weights(
    vocab_size: int,
    embed_dim: int,
    hidden_dim: int,
    n_tags: int,
    rng: np.random.Generator,
) -> Weights:
    """Initialise the weights randomly.

    Gates are stacked as input, forget, output and cell candidate. Each takes the embedding, a
    constant 1 for the bias, and the hidden state.
    """
    input_dim = embed_dim + 1 + hidden_dim
    weights = {
        "embedding": rng.normal(0, 0.7, (embed_dim, vocab_size)),
        "gates": rng.normal(0, 0.7 / input_dim**0.5, (4, 2, hidden_dim, input_dim)),
        "tags": rng.normal(0, 0.1, (2, n_tags, 1 + hidden_dim)),
    }
    weights["gates"][1, :, :, embed_dim] += 0.75
    return {name: array.astype(np.float32) for name, array in weights.items()}


def _steps(weights: Weights, windows: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the inputs (with the updated hidden state), gates and cell state after each time step.

    Every step overwrites the same few buffers, which keeps them in the CPU cache.
    """
    embed_dim = len(weights["embedding"])
    batch_size = windows.shape[1]
    _, _, hidden_dim, input_dim = weights["gates"].shape
    zeros = partial(np.zeros, dtype=weights["gates"].dtype)
    inputs = zeros((2, input_dim, batch_size))
    gates = zeros((4, 2, hidden_dim, batch_size))
    cell, scratch = zeros((2, 2, hidden_dim, batch_size))
    inputs[:, embed_dim] = 1
    (in_gate, forget_gate, out_gate, candidate), sigmoid_gates, hidden = (
        gates,
        gates[:3],
        inputs[:, -hidden_dim:],
    )

    embedded = weights["embedding"].take(windows, axis=1).swapaxes(0, 1)
    for forward, backward in zip(embedded, embedded[::-1]):
        inputs[0, :embed_dim], inputs[1, :embed_dim] = forward, backward
        # A sigmoid is a scaled and shifted tanh, so one call covers all four gates.
        np.tanh(np.matmul(weights["gates"], inputs, out=gates), out=gates)
        sigmoid_gates *= 0.5
        sigmoid_gates += 0.5
        cell *= forget_gate
        cell += np.multiply(in_gate, candidate, out=scratch)
        np.multiply(out_gate, np.tanh(cell, out=scratch), out=hidden)
        yield inputs, gates, cell


def _compute_scores(
    weights: Weights, windows: np.ndarray, inputs: Iterable[np.ndarray]
) -> np.ndarray:
    (seq_len, batch_size), (_, n_tags, n_features) = (
        windows.shape,
        weights["tags"].shape,
    )
    scores = np.zeros((seq_len, n_tags, batch_size), weights["tags"].dtype)
    for pos, step_inputs in enumerate(inputs):
        forward, backward = weights["tags"] @ step_inputs[:, -n_features:]
        scores[pos] += forward
        scores[-1 - pos] += backward
    return scores


def tag_scores(weights: Weights, windows: np.ndarray) -> np.ndarray:
    """Map symbol IDs with axes (position, window) to scores with axes (position, tag, window)."""
    return _compute_scores(
        weights, windows, (inputs for inputs, _, _ in _steps(weights, windows))
    )


def _shift_right(sequence: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros_like(sequence[:1]), sequence[:-1]])


def forward_with_backprop(
    weights: Weights, windows: np.ndarray
) -> tuple[np.ndarray, Callable[[np.ndarray], Weights]]:
    """Return the tag scores and a function that maps score gradients to weight gradients."""
    history = [[array.copy() for array in step] for step in _steps(weights, windows)]
    inputs, gates, cells = map(np.array, zip(*history))
    (embed_dim, vocab_size), hidden_dim = weights["embedding"].shape, cells.shape[2]

    def backprop(d_scores: np.ndarray) -> Weights:
        (in_gate, forget_gate, out_gate, candidate), tanh_cells = gates.swapaxes(
            0, 1
        ), np.tanh(cells)
        # Start with the derivative of the cell state (the hidden state for the output gate) with
        # respect to each gate's pre-activation.
        d_gates = np.stack(
            [candidate, _shift_right(cells), tanh_cells, in_gate * (1 - candidate**2)],
            axis=1,
        )
        d_gates[:, :3] *= 2 * gates[:, :3] * (1 - gates[:, :3])
        dh_dc = out_gate * (1 - tanh_cells**2)

        d_outputs = np.stack([d_scores, d_scores[::-1]], axis=1)
        d_hidden = (weights["tags"].swapaxes(1, 2) @ d_outputs)[:, :, -hidden_dim:]
        d_inputs = np.empty_like(inputs)
        d_cell = 0
        d_hidden_next = 0
        for pos in reversed(range(len(windows))):
            d_hidden_total = d_hidden[pos] + d_hidden_next
            d_cell = d_cell + d_hidden_total * dh_dc[pos]
            d_gates[pos] *= d_cell, d_cell, d_hidden_total, d_cell
            d_inputs[pos] = (weights["gates"].swapaxes(2, 3) @ d_gates[pos]).sum(axis=0)
            d_cell = d_cell * forget_gate[pos]
            d_hidden_next = d_inputs[pos, :, -hidden_dim:]

        gate_inputs = np.concatenate(
            [inputs[:, :, :-hidden_dim], _shift_right(inputs[:, :, -hidden_dim:])],
            axis=2,
        )
        d_embedded = (
            d_inputs[:, 0, :embed_dim] + d_inputs[::-1, 1, :embed_dim]
        ).swapaxes(0, 1)
        d_embedding = [
            np.bincount(windows.ravel(), row.ravel(), vocab_size) for row in d_embedded
        ]
        return {
            "embedding": np.array(d_embedding, inputs.dtype),
            "gates": (d_gates @ gate_inputs[:, None].swapaxes(3, 4)).sum(axis=0),
            "tags": (d_outputs @ inputs[:, :, embed_dim:].swapaxes(2, 3)).sum(axis=0),
        }

    return _compute_scores(weights, windows, inputs), backprop
