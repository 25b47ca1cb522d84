"""A bidirectional gated recurrent network over bytes, in numpy.

Both directions read a window of bytes; their states label every position.  Arrays
hold features in rows and windows in columns, so every step works on long rows.
"""

from __future__ import annotations

import numpy as np

#: Bytes that the network reads at a time.
WINDOW = 64


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """In place, as the states are made anew at every step."""
    x *= 0.5
    np.tanh(x, out=x)
    x *= 0.5
    x += 0.5
    return x


class ByteGru:
    """Weights of the two directions and of the position labels."""

    def __init__(self, classes: int, hidden: int = 6, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.hidden, self.classes = hidden, classes
        self.weights: dict[str, np.ndarray] = {"bias": np.zeros((classes, 1))}
        for way in "fb":
            self.weights |= {
                f"in_{way}": rng.normal(0, 0.3, (3 * hidden, 256)),
                f"gates_{way}": rng.normal(0, hidden**-0.5, (2 * hidden, hidden)),
                f"new_{way}": rng.normal(0, hidden**-0.5, (hidden, hidden)),
                f"out_{way}": rng.normal(0, hidden**-0.5, (classes, hidden)),
            }
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def _step(self, way: str, byte: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
        w, n = self.weights, self.hidden
        given = w[f"in_{way}"].take(byte, axis=1)
        gates = w[f"gates_{way}"] @ h
        gates += given[: 2 * n]
        gates = _sigmoid(gates)
        carried = w[f"new_{way}"] @ h
        new = gates[n:] * carried
        new += given[2 * n :]
        np.tanh(new, out=new)
        h = h - new
        h *= gates[:n]
        h += new
        return h, gates, carried, new

    def pooled(self, windows: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Sums over each window's positions from ``first`` on of the classes' probabilities.

        ``windows`` has a row per position and a column per window.
        """
        w, count = self.weights, windows.shape[1]
        h = np.zeros((self.hidden, count), np.float32)
        ahead = []
        for byte in windows:
            h = self._step("f", byte, h)[0]
            ahead.append(w["out_f"] @ h + w["bias"])
        h = np.zeros((self.hidden, count), np.float32)
        total = np.zeros((self.classes, count), np.float32)
        for t in range(len(windows) - 1, -1, -1):
            h = self._step("b", windows[t], h)[0]
            odds = w["out_b"] @ h
            odds += ahead[t]
            np.exp(odds, out=odds)
            odds *= (first <= t) / odds.sum(axis=0)
            total += odds
        return total

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean cross entropy over all positions, and its gradients through time."""
        w, n, (steps, count) = self.weights, self.hidden, windows.shape
        orders = {"f": range(steps), "b": range(steps - 1, -1, -1)}
        states = {way: np.zeros((steps, n, count), np.float32) for way in orders}
        kept = {way: [None] * steps for way in orders}
        for way, order in orders.items():
            h = np.zeros((n, count), np.float32)
            for t in order:
                before = h
                h, gates, carried, new = self._step(way, windows[t], before)
                states[way][t], kept[way][t] = h, (before, gates, carried, new)
        logits = w["out_f"] @ states["f"] + w["out_b"] @ states["b"] + w["bias"]
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        odds /= odds.sum(axis=1, keepdims=True)
        loss = -np.log(odds[:, labels, np.arange(count)] + 1e-9).mean()
        odds[:, labels, np.arange(count)] -= 1
        error = (odds / (steps * count)).astype(np.float32)
        grads = {k: np.zeros_like(v) for k, v in w.items()}
        grads["bias"] = error.sum(axis=(0, 2))[:, None]
        for way, order in orders.items():
            grads[f"out_{way}"] = np.einsum("tcb,tnb->cn", error, states[way])
            given = np.zeros((steps, 3 * n, count), np.float32)
            dh = np.zeros((n, count), np.float32)
            for t in reversed(order):
                before, gates, carried, new = kept[way][t]
                keep, reset = gates[:n], gates[n:]
                dh = dh + w[f"out_{way}"].T @ error[t]
                dnew = dh * (1 - keep) * (1 - new * new)
                dgates = np.concatenate([dh * (before - new), dnew * carried]) * gates * (1 - gates)
                dcarried = dnew * reset
                grads[f"gates_{way}"] += dgates @ before.T
                grads[f"new_{way}"] += dcarried @ before.T
                given[t] = np.concatenate([dgates, dnew])
                dh = dh * keep + w[f"gates_{way}"].T @ dgates + w[f"new_{way}"].T @ dcarried
            bytes_ = windows.ravel()
            grads[f"in_{way}"] = np.stack(
                [np.bincount(bytes_, row.ravel(), 256) for row in given.transpose(1, 0, 2)]
            ).astype(np.float32)
        return float(loss), grads

    def fit(self, windows: np.ndarray, labels: np.ndarray, steps: int = 500, batch: int = 128, rate: float = 0.02) -> float:
        """Trains by Adam on random batches of columns of ``windows``; returns the last losses' mean."""
        rng = np.random.default_rng(0)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        losses = []
        for step in range(1, steps + 1):
            pick = rng.integers(0, windows.shape[1], batch)
            loss, grads = self.gradients(windows[:, pick], labels[pick])
            losses.append(loss)
            size = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for k, g in grads.items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                scale = np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8
                self.weights[k] -= (size * mean[k] / (1 - 0.9**step) / scale).astype(np.float32)
        return float(np.mean(losses[-50:]))
