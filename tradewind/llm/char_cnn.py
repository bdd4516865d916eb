"""A small character convolutional network in numpy for binary decisions on text windows."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

CODES = 97  # printable ASCII, one code for every other character, 0 for none


def encode(windows: list[tuple[str, int, int]], width: int) -> np.ndarray:
    """Character codes of ``(text, start, end)`` windows, marked ones (start to end) in an alphabet of their own."""
    texts = "".join(text[:width].ljust(width, "\0") for text, _, _ in windows)
    points = np.frombuffer(texts.encode("utf-32-le"), "<u4").reshape(-1, width)
    codes = np.where((points >= 32) & (points < 127), points - 31, np.where(points == 0, 0, CODES - 1)).astype(np.int16)
    starts, ends = np.array([window[1:] for window in windows], np.int64).reshape(-1, 2, 1).swapaxes(0, 1)
    place = np.arange(width)
    return codes + ((place >= starts) & (place < ends) & (codes > 0)) * np.int16(CODES)


class CharCNN:
    """One convolution over characters, its maximum over the window, and a logistic output."""

    def __init__(self, filters: int = 16, span: int = 5, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.span = span
        self.weights = {"kernel": rng.normal(0, 0.1, (span, 2 * CODES, filters)).astype(np.float32),
                        "bias": np.zeros(filters, np.float32),
                        "out": rng.normal(0, 0.1, filters), "shift": np.zeros(1)}

    def _convolve(self, codes: np.ndarray) -> np.ndarray:
        steps = codes.shape[1] - self.span + 1
        total = self.weights["kernel"][0][codes[:, :steps]] + self.weights["bias"]
        for k in range(1, self.span):
            total += self.weights["kernel"][k][codes[:, k:k + steps]]
        return total

    def logits(self, codes: np.ndarray) -> np.ndarray:
        lengths, scores = (codes > 0).sum(axis=1), np.empty(len(codes))
        order = np.argsort(lengths, kind="stable")
        for i in range(0, len(codes), 512):
            rows = order[i:i + 512]
            # all steps beyond the end of a window give the same, so one of them is enough
            found = self._convolve(codes[rows, :lengths[rows[-1]] + self.span]).max(axis=1)
            scores[rows] = np.maximum(found, 0) @ self.weights["out"]
        return scores + self.weights["shift"]

    def fit(self, codes: np.ndarray, labels: np.ndarray, epochs: int = 6, rate: float = 0.01, batch: int = 128,
            seed: int = 5) -> None:
        """Learn rows that fit in memory, several times in random order."""
        rng = np.random.default_rng(seed)
        orders = (rng.permutation(len(codes)) for _ in range(epochs))
        rows = (order[i:i + batch] for order in orders for i in range(0, len(order), batch))
        self.follow(((codes[some], labels[some]) for some in rows), labels.mean(), rate)

    def follow(self, batches: Iterable[tuple[np.ndarray, np.ndarray]], share: float, rate: float) -> None:
        """Minimise the log loss with Adam, one step per batch; both classes weigh the same if ``share`` of all labels are 1."""
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step, (codes, labels) in enumerate(batches, start=1):
            weight = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
            for k, gradient in self._gradients(codes, labels, weight).items():
                first[k] = 0.9 * first[k] + 0.1 * gradient
                second[k] = 0.999 * second[k] + 0.001 * gradient ** 2
                self.weights[k] -= rate * (first[k] / (1 - 0.9 ** step)) / (
                    np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)

    def calibrate(self, scores: np.ndarray, labels: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[float, float]:
        """Scale and shift the scores so that they are log odds on rows not trained on; both classes weigh the same.

        Each score stands for ``counts`` rows.  Returns the scale and the shift.
        """
        share = counts @ labels / counts.sum()
        weight = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share)) * counts / counts.sum()
        inputs, line = np.stack([scores, np.ones_like(scores)]), np.array([1.0, 0.0])
        for _ in range(rounds):  # Newton steps, held back a little where the classes don't overlap
            odds = 1 / (1 + np.exp(np.clip(-line @ inputs, -50, 50)))
            slope = inputs @ ((odds - labels) * weight) + 1e-3 * (line - [1.0, 0.0])
            step = np.linalg.solve((inputs * (odds * (1 - odds) * weight)) @ inputs.T + 1e-3 * np.eye(2), slope)
            line = line - step / max(1.0, 2 * np.abs(step).max())  # long steps overshoot
        if line[0] <= 0:
            return 1.0, 0.0
        self.weights["out"] = self.weights["out"] * line[0]
        self.weights["shift"] = self.weights["shift"] * line[0] + line[1]
        return float(line[0]), float(line[1])

    def _gradients(self, codes: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        found = self._convolve(codes)
        place, pooled = found.argmax(axis=1), np.maximum(found.max(axis=1), 0)
        error = (1 / (1 + np.exp(-(pooled @ self.weights["out"] + self.weights["shift"]))) - labels) * weight / len(codes)
        back = error[:, None] * self.weights["out"] * (pooled > 0)
        kernel = np.empty_like(self.weights["kernel"])
        rows, filters = np.arange(len(codes))[:, None], np.arange(back.shape[1])
        for k in range(self.span):
            cells = codes[rows, place + k].astype(np.int64) * len(filters) + filters
            kernel[k] = np.bincount(cells.ravel(), back.ravel(), kernel[k].size).reshape(kernel[k].shape)
        return {"kernel": kernel, "bias": back.sum(axis=0), "out": pooled.T @ error, "shift": error.sum(keepdims=True)}
