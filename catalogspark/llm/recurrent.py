"""A small bidirectional gated recurrent network with attention pooling, trained and run in numpy."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

HIDDEN, WORD_DIMS, CHAR_DIMS = 8, 4, 4


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def run_gru(x: np.ndarray, mask: np.ndarray, recur: np.ndarray, keep: bool = False):
    """States of a gated recurrent layer over ``x`` (time, window, 3 * hidden); masked steps keep the state."""
    size = recur.shape[0]
    h = np.zeros((x.shape[1], size), np.float32)
    states, cache = np.empty((len(x), x.shape[1], size), np.float32), []
    for t, (now, there) in enumerate(zip(x, mask)):
        back = h @ recur
        gates = sigmoid(now[:, :2 * size] + back[:, :2 * size])
        update, reset = gates[:, :size], gates[:, size:]
        new = np.tanh(now[:, 2 * size:] + reset * back[:, 2 * size:])
        if keep:
            cache.append((h, back[:, 2 * size:], update, reset, new))
        h = h + there * (1 - update) * (new - h)
        states[t] = h
    return states, cache


def gru_gradient(cache: list, mask: np.ndarray, recur: np.ndarray, d_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the layer's input and of its recurrent weights."""
    size = recur.shape[0]
    d_recur, d_h = np.zeros_like(recur), np.zeros_like(d_states[0])
    d_x = np.zeros((*d_states.shape[:2], 3 * size), np.float32)
    for t in range(len(cache) - 1, -1, -1):
        h, back, update, reset, new = cache[t]
        d_h = d_h + d_states[t]
        inner = d_h * mask[t]
        d_new = inner * (1 - update) * (1 - new * new)
        d_update = inner * (h - new) * update * (1 - update)
        d_reset = d_new * back * reset * (1 - reset)
        d_x[t] = np.concatenate([d_update, d_reset, d_new], 1)
        d_back = np.concatenate([d_update, d_reset, d_new * reset], 1)
        d_recur += h.T @ d_back
        d_h = d_h - inner * (1 - update) + d_back @ recur.T
    return d_x, d_recur


@dataclass
class WindowNet:
    """Scores windows of words; each word comes as a trained vector and a code of its characters."""
    weights: dict[str, np.ndarray]
    moments: dict[str, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)
    steps: int = 0

    @classmethod
    def fresh(cls, vectors: np.ndarray, seed: int = 1) -> WindowNet:
        rng, h = np.random.default_rng(seed), HIDDEN
        draw = lambda *shape: (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
        return cls({"vectors": vectors.astype(np.float32), "enter": draw(WORD_DIMS + CHAR_DIMS, 6 * h), "shift": np.zeros(6 * h, np.float32),
                    "forward": draw(h, 3 * h), "backward": draw(h, 3 * h), "attend": draw(2 * h), "leave": draw(2 * h),
                    "level": np.zeros(1, np.float32)})

    def _states(self, word: np.ndarray, chars: np.ndarray, mask: np.ndarray, keep: bool):
        w, h = self.weights, HIDDEN
        x = np.concatenate([w["vectors"][word], chars], -1)
        entered = x @ w["enter"] + w["shift"]
        there = mask[..., None].astype(np.float32)
        ahead, cache_a = run_gru(entered[..., :3 * h], there, w["forward"], keep)
        back, cache_b = run_gru(entered[::-1, :, 3 * h:], there[::-1], w["backward"], keep)
        states = np.concatenate([ahead, back[::-1]], -1)
        score = np.where(mask, states @ w["attend"], -1e9)
        share = np.exp(score - score.max(0))
        share /= share.sum(0)
        pooled = np.einsum("tb,tbh->bh", share, states)
        return pooled @ w["leave"] + w["level"], (x, there, cache_a, cache_b, states, share, pooled)

    def logits(self, word: np.ndarray, chars: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """One logit for each window; the arrays go by (place in the window, window)."""
        return self._states(word, chars, mask, False)[0]

    def train(self, word: np.ndarray, chars: np.ndarray, mask: np.ndarray, label: np.ndarray, rate: float) -> None:
        """One step of Adam on the log loss."""
        w, h = self.weights, HIDDEN
        logit, (x, there, cache_a, cache_b, states, share, pooled) = self._states(word, chars, mask, True)
        d_logit = ((sigmoid(logit) - label) / len(label)).astype(np.float32)
        d_pooled = d_logit[:, None] * w["leave"]
        d_share = np.einsum("bh,tbh->tb", d_pooled, states)
        d_score = share * (d_share - (share * d_share).sum(0))
        d_states = share[..., None] * d_pooled + d_score[..., None] * w["attend"]
        d_ahead, d_forward = gru_gradient(cache_a, there, w["forward"], d_states[..., :h])
        d_back, d_backward = gru_gradient(cache_b, there[::-1], w["backward"], d_states[::-1, :, h:])
        d_entered = np.concatenate([d_ahead, d_back[::-1]], -1)
        d_vectors = np.zeros_like(w["vectors"])
        np.add.at(d_vectors, word, d_entered @ w["enter"][:WORD_DIMS].T)
        gradient = {"vectors": d_vectors, "enter": np.einsum("tbi,tbo->io", x, d_entered), "shift": d_entered.sum((0, 1)),
                    "forward": d_forward, "backward": d_backward, "attend": np.einsum("tb,tbh->h", d_score, states),
                    "leave": d_logit @ pooled, "level": d_logit.sum(keepdims=True)}
        self.steps += 1
        for name, g in gradient.items():
            mean, square = self.moments.get(name, (0.0, 0.0))
            mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
            self.moments[name] = mean, square
            fair = np.sqrt(square / (1 - 0.99 ** self.steps)) + 1e-6
            w[name] = (w[name] - rate * mean / (1 - 0.9 ** self.steps) / fair).astype(np.float32)
