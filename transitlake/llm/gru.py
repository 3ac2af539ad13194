"""A gated recurrent language model in NumPy: class-factored softmax, truncated
backpropagation, state carried from window to window."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

HIDDEN = 16
CLASSES = 64
STEPS = 16
"""Steps that an error is carried back over."""


@dataclass
class Vocabulary:
    """``words`` head words in order of frequency (word 0 ends a text), in CLASSES
    classes of equal size, and ``tails`` further classes whose words are told apart
    by frequency only.  Token ``words + k`` stands for any word of tail class k."""

    words: int
    tails: int

    @property
    def per_class(self) -> int:
        return -(-self.words // CLASSES)

    def classes(self, tokens: np.ndarray) -> np.ndarray:
        return np.where(tokens < self.words, tokens // self.per_class, CLASSES + tokens - self.words)


def initial(v: Vocabulary, counts: np.ndarray) -> dict[str, np.ndarray]:
    """Parameters that start as the unigram model of ``counts`` by token."""
    rng = np.random.default_rng(7)
    small = lambda *shape: (rng.standard_normal(shape) * 0.1).astype(np.float32)
    size = CLASSES * v.per_class
    counts = counts + 1.0
    by_class = np.bincount(v.classes(np.arange(len(counts))), counts, CLASSES + v.tails) + 1e-3
    words = np.full(size, -30.0)
    words[: v.words] = np.log(counts[: v.words])
    return {
        "input": small(v.words + v.tails, 3 * HIDDEN), "state": small(HIDDEN, 3 * HIDDEN), "bias": np.zeros(3 * HIDDEN, np.float32),
        "class": small(HIDDEN, CLASSES + v.tails) * 0, "class_bias": np.log(by_class / by_class.sum()).astype(np.float32),
        "word": small(CLASSES, v.per_class, HIDDEN) * 0, "word_bias": words.reshape(CLASSES, -1).astype(np.float32),
    }


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _step(p: dict, token: np.ndarray, h: np.ndarray) -> tuple:
    x, s = p["input"][token] + p["bias"], h @ p["state"]
    gates = _sigmoid(x[:, : 2 * HIDDEN] + s[:, : 2 * HIDDEN])
    z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
    new = np.tanh(x[:, 2 * HIDDEN :] + r * s[:, 2 * HIDDEN :])
    return new + z * (h - new), z, r, new, s[:, 2 * HIDDEN :]


def _softmax(x: np.ndarray) -> np.ndarray:
    """Overwrites ``x``."""
    x -= x.max(axis=1, keepdims=True)
    np.exp(x, out=x)
    x /= x.sum(axis=1, keepdims=True)
    return x


def _by_class(v: Vocabulary, token: np.ndarray):
    """The class of each token, and the places of head words class by class."""
    cls = v.classes(token)
    order = np.argsort(cls.astype(np.int16), kind="stable")
    cuts = np.searchsorted(cls[order], np.arange(CLASSES + 1))
    return cls, [(c, order[cuts[c] : cuts[c + 1]]) for c in np.flatnonzero(np.diff(cuts))]


def _log_share(x: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The log-softmax of one value of each row; overwrites ``x``."""
    if x.max() > 80:  # exp would overflow
        x -= x.max(axis=1, keepdims=True)
    picked = x[np.arange(len(x)), at]
    return picked - np.log(np.exp(x, out=x).sum(axis=1))


def _log_probability(p: dict, v: Vocabulary, h: np.ndarray, token: np.ndarray) -> np.ndarray:
    """Natural log-probability of each token, of its class for tail tokens."""
    cls, groups = _by_class(v, token)
    out = _log_share(h @ p["class"] + p["class_bias"], cls)
    for c, at in groups:
        out[at] += _log_share(h[at] @ p["word"][c].T + p["word_bias"][c], token[at] - c * v.per_class)
    return out


def _gradients(p: dict, v: Vocabulary, h: np.ndarray, token: np.ndarray, grads: dict) -> np.ndarray:
    """Adds the output layers' gradients to ``grads``; returns the states'."""
    cls, groups = _by_class(v, token)
    d = _softmax(h @ p["class"] + p["class_bias"])
    d[np.arange(len(token)), cls] -= 1
    grads["class"] += h.T @ d
    grads["class_bias"] += d.sum(axis=0)
    back = d @ p["class"].T
    for c, at in groups:
        d = _softmax(h[at] @ p["word"][c].T + p["word_bias"][c])
        d[np.arange(len(at)), token[at] - c * v.per_class] -= 1
        grads["word"][c] += d.T @ h[at]
        grads["word_bias"][c] += d.sum(axis=0)
        back[at] += d @ p["word"][c]
    return back


def train(p: dict, v: Vocabulary, texts: np.ndarray, rate: float = 0.006) -> dict:
    """One pass of Adam over rows of tokens (-1 pads), each row starting with the
    token before the first to predict.  Few rows make small batches, so that they
    too give enough steps to learn from."""
    batch = min(256, max(16, len(texts) // 24))
    p = {k: x.copy() for k, x in p.items()}
    mean, square = ({k: np.zeros_like(x) for k, x in p.items()} for _ in range(2))
    t = 0
    for at in range(0, len(texts), batch):
        rows = texts[at : at + batch]
        h = np.zeros((len(rows), HIDDEN), np.float32)
        for begin in range(0, texts.shape[1] - 1, STEPS):
            seen, saved, states = rows[:, begin : begin + STEPS + 1], [], []
            for i in range(seen.shape[1] - 1):
                before = h
                h, *rest = _step(p, np.maximum(seen[:, i], 0), h)
                saved.append((before, *rest)), states.append(h)
            target = seen[:, 1:].T
            real = target >= 0
            if not real.any():
                break
            g = {k: np.zeros_like(x) for k, x in p.items()}
            back = np.zeros((*target.shape, HIDDEN), np.float32)
            back[real] = _gradients(p, v, np.array(states)[real], target[real], g)
            dh, inputs = np.zeros_like(h), []
            for i in range(len(saved) - 1, -1, -1):
                before, z, r, new, s = saved[i]
                dh = dh + back[i]
                dn = dh * (1 - z) * (1 - new * new)
                dx = np.concatenate([dh * (before - new) * z * (1 - z), dn * s * r * (1 - r), dn], axis=1)
                ds = np.concatenate([dx[:, : 2 * HIDDEN], dn * r], axis=1)
                inputs.append(dx)
                g["bias"] += dx.sum(axis=0)
                g["state"] += before.T @ ds
                dh = dh * z + ds @ p["state"].T
            fed = np.maximum(seen[:, len(saved) - 1 :: -1], 0).T.ravel()  # as the errors went back
            order = np.argsort(fed, kind="stable")
            first = np.flatnonzero(np.diff(fed[order], prepend=-1))
            g["input"][fed[order[first]]] = np.add.reduceat(np.concatenate(inputs)[order], first)
            t += 1
            scale = np.float32(1 / real.sum())
            for k, d in g.items():
                d *= scale
                mean[k] *= 0.9
                mean[k] += 0.1 * d
                d *= d
                square[k] *= 0.999
                square[k] += 0.001 * d
                np.sqrt(square[k], out=d)
                d += 1e-8 * (1 - 0.999**t) ** 0.5
                np.divide(mean[k], d, out=d)
                d *= rate * (1 - 0.999**t) ** 0.5 / (1 - 0.9**t)
                p[k] -= d
    return p


def log_likelihood(p: dict, v: Vocabulary, tokens: np.ndarray, sizes: np.ndarray, together: int = 16_384) -> np.ndarray:
    """Log10 probability of whole texts, given end to end with their sizes; each
    ends with token 0.  The state runs on from window to window of a text; a window
    has about ``together`` tokens of all texts that are so long."""
    order = np.argsort(-sizes, kind="stable")
    first, left = (np.cumsum(sizes) - sizes)[order], sizes[order]
    h, last = np.zeros((len(sizes), HIDDEN), np.float32), np.zeros(len(sizes), np.int64)
    total, t, longest = np.zeros(len(sizes)), 0, int(sizes.max(initial=0))
    while t < longest:
        states, seen, who, count = [], [], [], 0
        while t < longest and count < together:
            n = int(np.searchsorted(-left, -t, "left"))  # texts longer than t
            h = _step(p, last[:n], h[:n])[0]
            last = tokens[first[:n] + t]
            states.append(h), seen.append(last), who.append(np.arange(n))
            t, count = t + 1, count + n
        logs = _log_probability(p, v, np.concatenate(states), np.concatenate(seen))
        total += np.bincount(np.concatenate(who), logs, len(sizes))
    out = np.empty(len(sizes))
    out[order] = total / np.log(10)
    return out
