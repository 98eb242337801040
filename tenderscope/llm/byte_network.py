"""A small convolutional network over UTF-8 bytes, trained and applied in numpy.

Bytes are embedded, filters of several widths slide over overlapping chunks (a chunk starts every half width),
each filter keeps its largest response within a segment, and a hidden layer turns those into class scores. A
segment is a whole document or a window of one; segments lie one after another in one array, so a batch of
any lengths is a few matrix products.
"""

from __future__ import annotations

import numpy as np

BYTE_DIMS = 8
STRETCH = 1 << 16


def layout(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, align: int) -> tuple[np.ndarray, np.ndarray]:
    """Copies segments `data[start:end]` to multiples of `align`, each followed by `align` zero bytes or more.
    Returns the array and the segments' starts in it."""
    room = (ends - starts + 2 * align - 1) // align * align
    begins = np.concatenate([[0], np.cumsum(room)])
    out = np.zeros(begins[-1], dtype=np.uint8)
    for start, end, begin in zip(starts.tolist(), ends.tolist(), begins.tolist()):
        out[begin:begin + end - start] = data[start:end]
    return out, begins[:-1]


class ByteNetwork:
    """Embedding, filters of each width, largest response per segment, hidden layer, softmax."""

    def __init__(self, n_classes: int, widths: tuple[int, ...], n_filters: int, n_hidden: int, seed: int = 1):
        random = np.random.default_rng(seed)
        normal = lambda *shape, scale: (random.standard_normal(shape) * scale).astype(np.float32)
        self.widths, self.align = widths, max(widths)
        self.weights = {"embed": normal(256, BYTE_DIMS, scale=0.5)}
        for w in widths:
            self.weights[f"filter{w}"] = normal(w * BYTE_DIMS, n_filters, scale=1 / np.sqrt(w * BYTE_DIMS))
        n_pooled = len(widths) * n_filters
        self.weights |= {
            "hidden": normal(n_pooled, n_hidden, scale=1 / np.sqrt(n_pooled)), "hidden_bias": np.zeros(n_hidden, np.float32),
            "out": normal(n_hidden, n_classes, scale=1 / np.sqrt(n_hidden)), "out_bias": np.zeros(n_classes, np.float32),
        }

    def _responses(self, embedded: np.ndarray, width: int) -> np.ndarray:
        """Each filter's response at each chunk; row i is the chunk that starts at byte i * width / 2. The last
        half width only completes the chunk before it."""
        blocks, filters = embedded.reshape(-1, width // 2 * BYTE_DIMS), self.weights[f"filter{width}"]
        halves = blocks @ np.hstack(np.split(filters, 2))
        return halves[:-1, : filters.shape[1]] + halves[1:, filters.shape[1]:]

    def _pooled(self, data: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Largest response of every filter in every segment, computed over one stretch of bytes at a time, so
        memory does not depend on the length of a segment."""
        found = [np.full((len(begins), self.weights[f"filter{w}"].shape[1]), -np.inf, np.float32) for w in self.widths]
        for a in range(0, len(data), STRETCH):
            b = min(a + STRETCH, len(data))
            embedded = np.take(self.weights["embed"], data[a:min(b + self.align, len(data))], axis=0)
            first, last = np.searchsorted(begins, [a, b - 1], side="right") - 1
            inside = np.maximum(begins[first:last + 1], a) - a
            for most, width in zip(found, self.widths):
                half = width // 2
                own = self._responses(embedded, width)[: (b - a) // half]
                ends = begins[first + 1:last + 2]
                own[(ends[ends <= b] - a) // half - 1 if b < len(data) else (ends - a) // half - 1] = -np.inf
                np.maximum(most[first:last + 1], np.maximum.reduceat(own, inside // half), out=most[first:last + 1])
        return np.maximum(np.concatenate(found, axis=1), 0)

    def _head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        w = self.weights
        hidden = np.maximum(pooled @ w["hidden"] + w["hidden_bias"], 0)
        logits = hidden @ w["out"] + w["out_bias"]
        logits -= logits.max(axis=1, keepdims=True)
        return hidden, logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))

    def log_probabilities(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Log probability of each class for each segment `data[start:end]`."""
        return self._head(self._pooled(*layout(data, starts, ends, self.align)))[1]

    def _gradients(self, data: np.ndarray, begins: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        w, n = self.weights, len(begins)
        embedded, pooled, chunks = w["embed"][data], [], []
        ends = np.append(begins[1:], len(data))
        for width in self.widths:
            half = width // 2
            found = self._responses(embedded, width)
            best = np.stack([b + found[b:e - 1].argmax(axis=0) for b, e in zip(begins // half, ends // half)])
            pooled.append(found[best, np.arange(found.shape[1])])
            chunks.append(best * half)
        raw = np.concatenate(pooled, axis=1)
        active = np.maximum(raw, 0)
        hidden, logs = self._head(active)
        error = np.exp(logs)
        error[np.arange(n), labels] -= 1
        error *= weight[:, None] / weight.sum()
        back = (error @ w["out"].T) * (hidden > 0)
        grads = {"out": hidden.T @ error, "out_bias": error.sum(0), "hidden": active.T @ back, "hidden_bias": back.sum(0)}
        to_pool = np.split((back @ w["hidden"].T) * (raw > 0), len(self.widths), axis=1)
        grads["embed"] = np.zeros_like(w["embed"])
        for width, starts, g in zip(self.widths, chunks, to_pool):
            read = data[np.minimum(starts[:, :, None] + np.arange(width), len(data) - 1)]
            seen = w["embed"][read].reshape(n, -1, width * BYTE_DIMS)
            grads[f"filter{width}"] = np.einsum("nf,nfk->kf", g, seen, optimize=True)
            to_bytes = (g[:, :, None] * w[f"filter{width}"].T[None]).reshape(-1, BYTE_DIMS)
            for d in range(BYTE_DIMS):
                grads["embed"][:, d] += np.bincount(read.ravel(), to_bytes[:, d], 256).astype(np.float32)
        return grads

    def fit(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, labels: np.ndarray, epochs: int,
            batch: int = 64, rate: float = 0.004, weight: np.ndarray | None = None, least_share: float = 1.0,
            seed: int = 1) -> None:
        """Adam steps over shuffled batches of segments, with a rate that falls to zero. Each time a segment comes
        up, another stretch of it is shown, of `least_share` of its length or more."""
        random, n = np.random.default_rng(seed), len(labels)
        weight = np.ones(n, np.float32) if weight is None else weight
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        step, steps = 0, epochs * -(-n // batch)
        for _ in range(epochs):
            order = random.permutation(n)
            for some in np.split(order, range(batch, n, batch)):
                step += 1
                length = ends[some] - starts[some]
                shown = np.maximum(np.ceil(length * random.uniform(least_share, 1, len(some))).astype(np.int64), np.minimum(length, 64))
                begin = starts[some] + np.floor((length - shown) * random.uniform(0, 1, len(some))).astype(np.int64)
                grads = self._gradients(*layout(data, begin, begin + shown, self.align), labels[some], weight[some])
                now = rate * (1 - (step - 1) / steps) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                for k, g in grads.items():
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.99 * second[k] + 0.01 * g * g
                    self.weights[k] = self.weights[k] - (now * first[k] / (np.sqrt(second[k]) + 1e-7)).astype(np.float32)
