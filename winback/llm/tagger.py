"""A character tagger in numpy: bidirectional LSTM scores, decoded by a linear-chain CRF."""

from __future__ import annotations

import numpy as np

SYMBOLS = 128


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def run_lstm(codes: np.ndarray, inputs: np.ndarray, recurrent: np.ndarray) -> tuple[np.ndarray, list]:
    """Hidden states (steps, rows, units), and what ``lstm_gradients`` needs of each step."""
    units = len(recurrent)
    hidden = cell = np.zeros((len(codes), units), inputs.dtype)
    states, trace = [], []
    for step in range(codes.shape[1]):
        gates = inputs[codes[:, step]] + hidden @ recurrent
        keep, add, show = np.split(sigmoid(gates[:, : 3 * units]), 3, axis=1)
        new = np.tanh(gates[:, 3 * units :])
        before, cell = cell, keep * cell + add * new
        squashed = np.tanh(cell)
        trace.append((hidden, before, keep, add, show, new, squashed))
        hidden = show * squashed
        states.append(hidden)
    return np.array(states), trace


def lstm_gradients(codes: np.ndarray, inputs: np.ndarray, recurrent: np.ndarray, trace: list, wanted: np.ndarray) -> tuple:
    """Gradients of the input table and the recurrent weights, from those of the hidden states."""
    for_inputs, for_recurrent = np.zeros_like(inputs), np.zeros_like(recurrent)
    hidden_back = cell_back = np.zeros_like(wanted[0])
    for step in range(codes.shape[1] - 1, -1, -1):
        hidden, before, keep, add, show, new, squashed = trace[step]
        back = wanted[step] + hidden_back
        cell_back = cell_back + back * show * (1 - squashed**2)
        gates = np.concatenate(
            [
                cell_back * before * keep * (1 - keep),
                cell_back * new * add * (1 - add),
                back * squashed * show * (1 - show),
                cell_back * add * (1 - new**2),
            ],
            axis=1,
        )
        for_inputs += (np.arange(SYMBOLS)[:, None] == codes[:, step]).astype(gates.dtype) @ gates
        for_recurrent += hidden.T @ gates
        hidden_back = gates @ recurrent.T
        cell_back = cell_back * keep
    return for_inputs, for_recurrent


def log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(values - top).sum(axis=axis))


def crf_gradients(scores: np.ndarray, moves: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the negative log-likelihood of ``tags`` (rows, steps) by forward-backward."""
    steps, rows, kinds = scores.shape
    ahead, behind = [scores[0]], [np.zeros((rows, kinds), scores.dtype)]
    for step in range(1, steps):
        ahead.append(log_sum(ahead[-1][:, :, None] + moves, 1) + scores[step])
        behind.append(log_sum(moves + (scores[-step] + behind[-1])[:, None, :], 2))
    ahead, behind = np.array(ahead), np.array(behind[::-1])
    total = log_sum(ahead[-1], 1)
    own = np.eye(kinds, dtype=scores.dtype)[tags.T]
    for_scores = np.exp(ahead + behind - total[None, :, None]) - own
    pairs = ahead[:-1, :, :, None] + moves + (scores[1:] + behind[1:])[:, :, None, :] - total[None, :, None, None]
    for_moves = np.exp(pairs).sum(axis=(0, 1)) - np.einsum("srk,srl->kl", own[:-1], own[1:])
    return for_scores, for_moves


class Tagger:
    def __init__(self, weights: dict[str, np.ndarray]) -> None:
        self.weights = weights

    def scores(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, tuple[list, list]]:
        """Tag scores (steps, rows, tags), the hidden states of both directions and their traces."""
        w = self.weights
        ahead, trace = run_lstm(codes, w["inputs"], w["recurrent"])
        back, back_trace = run_lstm(codes[:, ::-1], w["back_inputs"], w["back_recurrent"])
        states = np.concatenate([ahead, back[::-1]], axis=2)
        return states @ w["out"] + w["bias"], states, (trace, back_trace)

    def tag(self, codes: np.ndarray) -> np.ndarray:
        """The best tag sequence of each row (Viterbi)."""
        scores, moves = self.scores(codes)[0], self.weights["moves"]
        best, came_from = scores[0], []
        for step in scores[1:]:
            options = best[:, :, None] + moves
            came_from.append(options.argmax(axis=1))
            best = options.max(axis=1) + step
        tags = [best.argmax(axis=1)]
        for pointers in reversed(came_from):
            tags.append(pointers[np.arange(len(pointers)), tags[-1]])
        return np.array(tags[::-1]).T


def train_tagger(codes: np.ndarray, tags: np.ndarray, kinds: int, units: int = 16, epochs: int = 16, batch: int = 128) -> Tagger:
    """Fits a tagger to windows of character codes and their tags with Adam; always the same way."""
    random = np.random.default_rng(0)
    sizes = {
        "inputs": (SYMBOLS, 4 * units),
        "recurrent": (units, 4 * units),
        "back_inputs": (SYMBOLS, 4 * units),
        "back_recurrent": (units, 4 * units),
        "out": (2 * units, kinds),
        "bias": (kinds,),
        "moves": (kinds, kinds),
    }
    weights = {name: random.normal(0, 0.2, size).astype(np.float32) for name, size in sizes.items()}
    tagger = Tagger(weights)
    mean = {name: np.zeros_like(w) for name, w in weights.items()}
    square = {name: np.zeros_like(w) for name, w in weights.items()}
    step = 0
    for epoch in range(epochs):
        order = random.permutation(len(codes))
        for first in range(0, len(codes), batch):
            step += 1
            rows = order[first : first + batch]
            scores, states, (trace, back_trace) = tagger.scores(codes[rows])
            for_scores, for_moves = crf_gradients(scores, weights["moves"], tags[rows])
            for_states = for_scores @ weights["out"].T
            ahead = lstm_gradients(codes[rows], weights["inputs"], weights["recurrent"], trace, for_states[:, :, :units])
            back = lstm_gradients(
                codes[rows][:, ::-1], weights["back_inputs"], weights["back_recurrent"], back_trace, for_states[::-1, :, units:]
            )
            out = np.einsum("sru,srk->uk", states, for_scores)
            for name, change in zip(sizes, [*ahead, *back, out, for_scores.sum(axis=(0, 1)), for_moves], strict=True):
                change = change / len(rows)
                mean[name] = 0.9 * mean[name] + 0.1 * change
                square[name] = 0.99 * square[name] + 0.01 * change**2
                rate = 0.02 * (1 - epoch / epochs) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                weights[name] -= (rate * mean[name] / (np.sqrt(square[name]) + 1e-8)).astype(np.float32)
    return tagger
