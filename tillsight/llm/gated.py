"""A gated recurrent unit over symbols, with its gradients, in NumPy."""

from __future__ import annotations

import numpy as np


class Adam:
    """Steps of gradient descent on a dictionary of arrays, changed in place."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self.weights, self.rate, self.steps = weights, rate, 0
        self.mean = {k: np.zeros_like(w) for k, w in weights.items()}
        self.square = {k: np.zeros_like(w) for k, w in weights.items()}

    def step(self, slopes: dict[str, np.ndarray], rate: float = 1.0) -> None:
        self.steps += 1
        length = np.sqrt(sum(float((s * s).sum()) for s in slopes.values()))
        for k, slope in slopes.items():
            slope = slope * min(1.0, 5.0 / (length + 1e-9))
            self.mean[k] += 0.1 * (slope - self.mean[k])
            self.square[k] += 0.01 * (slope * slope - self.square[k])
            scale = np.sqrt(self.square[k] / (1 - 0.99**self.steps)) + 1e-7
            self.weights[k] -= rate * self.rate * self.mean[k] / (1 - 0.9**self.steps) / scale


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def new_unit(symbols: int, size: int, rng: np.random.Generator) -> dict[str, np.ndarray]:
    """Weights: by gate (update, reset, candidate), of each symbol and of the state before."""
    return {"symbol": (0.1 * rng.standard_normal((3, symbols, size))).astype(np.float32),
            "state": (rng.standard_normal((3, size, size)) / np.sqrt(size)).astype(np.float32)}


def forward(unit: dict[str, np.ndarray], symbols: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, list]:
    """States after each column of ``symbols``, and what :func:`backward` needs."""
    states, past = [], []
    for now in symbols.T:
        update = _sigmoid(unit["symbol"][0][now] + state @ unit["state"][0])
        reset = _sigmoid(unit["symbol"][1][now] + state @ unit["state"][1])
        inner = state @ unit["state"][2]
        fresh = np.tanh(unit["symbol"][2][now] + reset * inner)
        past.append((state, update, reset, inner, fresh))
        state = fresh + update * (state - fresh)
        states.append(state)
    return np.stack(states), past


def backward(unit: dict[str, np.ndarray], symbols: np.ndarray, past: list, slopes: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the weights from those of the states, back through time."""
    total = {k: np.zeros_like(w) for k, w in unit.items()}
    gates = np.empty((3, *slopes.shape), np.float32)
    later = np.zeros_like(slopes[0])
    for t in range(len(past) - 1, -1, -1):
        state, update, reset, inner, fresh = past[t]
        slope = slopes[t] + later
        by_fresh = slope * (1 - update) * (1 - fresh * fresh)
        by_update = slope * (state - fresh) * update * (1 - update)
        by_reset = by_fresh * inner * reset * (1 - reset)
        later = slope * update
        for gate, by in enumerate((by_update, by_reset, by_fresh * reset)):
            total["state"][gate] += state.T @ by
            later = later + by @ unit["state"][gate].T
        gates[:, t] = by_update, by_reset, by_fresh
    flat = symbols.T.ravel()
    for gate, slope in enumerate(gates.reshape(3, len(flat), -1)):
        for at, column in enumerate(slope.T):
            total["symbol"][gate][:, at] = np.bincount(flat, column, total["symbol"].shape[1])
    return total


class Runner:
    """The same unit without gradients, with weights laid out for speed."""

    def __init__(self, unit: dict[str, np.ndarray]):
        half = np.array([0.5, 0.5, 1.0], np.float32)[:, None, None]
        self.symbol = [np.ascontiguousarray(w) for w in unit["symbol"] * half]
        self.state = [np.ascontiguousarray(w) for w in unit["state"] * half]

    def step(self, now: np.ndarray, state: np.ndarray) -> np.ndarray:
        """The state after one more symbol for each row."""
        update, reset, fresh = (s.take(now, axis=0) for s in self.symbol)
        update += state @ self.state[0]
        np.tanh(update, out=update)
        reset += state @ self.state[1]
        np.tanh(reset, out=reset)
        reset += 1
        inner = state @ self.state[2]
        inner *= reset
        inner *= 0.5
        fresh += inner
        np.tanh(fresh, out=fresh)
        # fresh + (update + 1) / 2 * (state - fresh)
        update += 1
        update *= 0.5
        state = state - fresh
        state *= update
        state += fresh
        return state
