"""A character-level bidirectional LSTM with a CRF on top, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Characters as the tagger sees them: digits, small and capital letters (others count
# as small ones), white space, and each ASCII punctuation mark for itself.
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
OUTSIDE, DIGIT, SMALL, CAPITAL, SPACE = range(5)
SYMBOLS = 5 + len(PUNCTUATION)
_CODES = np.full(128, SPACE, dtype=np.int8)
_CODES[[ord(c) for c in PUNCTUATION]] = np.arange(5, SYMBOLS)
_CODES[ord("0") : ord("9") + 1] = DIGIT
_CODES[ord("a") : ord("z") + 1] = SMALL
_CODES[ord("A") : ord("Z") + 1] = CAPITAL


def character_codes(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    return np.where(points < 128, _CODES[np.minimum(points, 127)], SMALL)


@dataclass
class Tagger:
    """Parameters by name; ``classes`` tags, 0 being outside of any span."""

    classes: int
    weights: dict[str, np.ndarray]


def new_tagger(classes: int, hidden: int = 20, embedding: int = 12, seed: int = 3) -> Tagger:
    rng = np.random.default_rng(seed)

    def draw(*shape):
        return (rng.standard_normal(shape) * 0.7 / np.sqrt(shape[0])).astype(np.float32)

    w = {"letters": draw(SYMBOLS, embedding) * 3, "out": draw(2 * hidden, classes), "out_bias": np.zeros(classes, np.float32), "next": np.zeros((classes, classes), np.float32)}
    for way in ("ahead", "back"):
        w[way] = draw(embedding + hidden, 4 * hidden)
        w[way + "_bias"] = np.repeat(np.array([0, 1, 0, 0], np.float32), hidden)
    return Tagger(classes, w)


def _sigmoid(x):
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _lstm(x: np.ndarray, w: np.ndarray, bias: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
    """Hidden states over (time, batch, features), and what the way back needs."""
    size = w.shape[1] // 4
    h = c = np.zeros((x.shape[1], size), np.float32)
    out, past = np.empty((*x.shape[:2], size), np.float32), []
    given = x @ w[: x.shape[2]] + bias
    for t in range(len(x)):
        z = given[t] + h @ w[x.shape[2] :]
        gates = _sigmoid(z[:, : 3 * size])
        i, f, o, g = gates[:, :size], gates[:, size : 2 * size], gates[:, 2 * size :], np.tanh(z[:, 3 * size :])
        before, c_before = h, c
        c = f * c + i * g
        tanh_c = np.tanh(c)
        h = out[t] = o * tanh_c
        if keep:
            past.append((before, c_before, i, f, o, g, tanh_c))
    return out, past


def _lstm_back(x: np.ndarray, w: np.ndarray, past: list, d_out: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gradients of the inputs, weights and bias."""
    features = x.shape[2]
    d_w, d_x, d_z_all = np.zeros_like(w), np.empty_like(x), np.empty((*x.shape[:2], w.shape[1]), np.float32)
    d_h = d_c = 0.0
    for t in range(len(x) - 1, -1, -1):
        before, c_before, i, f, o, g, tanh_c = past[t]
        d_h = d_h + d_out[t]
        d_c = d_c + d_h * o * (1 - tanh_c**2)
        d_z = np.concatenate([d_c * g * i * (1 - i), d_c * c_before * f * (1 - f), d_h * tanh_c * o * (1 - o), d_c * i * (1 - g**2)], axis=1)
        d_z_all[t] = d_z
        d_w[features:] += before.T @ d_z
        d_h, d_c = d_z @ w[features:].T, d_c * f
    d_w[:features] = np.tensordot(x, d_z_all, axes=([0, 1], [0, 1]))
    d_x[:] = d_z_all @ w[:features].T
    return d_x, d_w, d_z_all.sum((0, 1))


def _emissions(tagger: Tagger, codes: np.ndarray, keep: bool = False):
    w = tagger.weights
    x = w["letters"][codes.T]
    ahead, past_a = _lstm(x, w["ahead"], w["ahead_bias"], keep)
    back, past_b = _lstm(x[::-1], w["back"], w["back_bias"], keep)
    states = np.concatenate([ahead, back[::-1]], axis=2)
    return states @ w["out"] + w["out_bias"], (x, states, past_a, past_b)


def _log_sum(x, axis):
    top = x.max(axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis, keepdims=True))).squeeze(axis)


def loss_and_gradients(tagger: Tagger, codes: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
    """Mean negative log likelihood of the tag sequences, and its gradients."""
    w, (batch, length) = tagger.weights, codes.shape
    score, (x, states, past_a, past_b) = _emissions(tagger, codes, keep=True)
    step = w["next"]
    alpha, beta = [score[0]], [np.zeros_like(score[0])]
    for t in range(1, length):
        alpha.append(_log_sum(alpha[-1][:, :, None] + step, 1) + score[t])
    for t in range(length - 1, 0, -1):
        beta.append(_log_sum(step + (score[t] + beta[-1])[:, None], 2))
    alpha, beta = np.stack(alpha), np.stack(beta[::-1])
    total = _log_sum(alpha[-1], 1)
    times, rows, truth = np.arange(length)[:, None], np.arange(batch), tags.T
    value = (total - score[times, rows, truth].sum(0) - step[truth[:-1], truth[1:]].sum(0)).mean()
    d_score = np.exp(alpha + beta - total[:, None])
    d_score[times, rows, truth] -= 1
    d_score = (d_score / batch).astype(np.float32)
    joint = np.exp(alpha[:-1, :, :, None] + step + (score[1:] + beta[1:])[:, :, None] - total[:, None, None]).sum((0, 1))
    np.subtract.at(joint, (truth[:-1], truth[1:]), 1)
    d_states = d_score @ w["out"].T
    half = d_states.shape[2] // 2
    d_xa, d_ahead, d_ahead_bias = _lstm_back(x, w["ahead"], past_a, d_states[:, :, :half])
    d_xb, d_back, d_back_bias = _lstm_back(x[::-1], w["back"], past_b, d_states[::-1, :, half:])
    d_letters = np.zeros_like(w["letters"])
    np.add.at(d_letters, codes.T, d_xa + d_xb[::-1])
    return float(value), {
        "letters": d_letters, "out": np.tensordot(states, d_score, axes=([0, 1], [0, 1])), "out_bias": d_score.sum((0, 1)),
        "next": (joint / batch).astype(np.float32), "ahead": d_ahead, "ahead_bias": d_ahead_bias, "back": d_back, "back_bias": d_back_bias,
    }


def train_tagger(codes: np.ndarray, tags: np.ndarray, classes: int, steps: int = 250, batch: int = 48, rate: float = 0.02, seed: int = 3) -> Tagger:
    """Fit a tagger to windows of character codes and their tags (Adam, falling rate)."""
    tagger, rng = new_tagger(classes, seed=seed), np.random.default_rng(seed)
    mean = {k: np.zeros_like(v) for k, v in tagger.weights.items()}
    square = {k: np.zeros_like(v) for k, v in tagger.weights.items()}
    for step in range(1, steps + 1 if len(codes) else 1):
        rows = rng.integers(0, len(codes), batch)
        _, grads = loss_and_gradients(tagger, codes[rows], tags[rows])
        shrink = min(1.0, 5 / (np.sqrt(sum(float((g**2).sum()) for g in grads.values())) + 1e-9))
        for k, g in grads.items():
            mean[k] = 0.9 * mean[k] + 0.1 * shrink * g
            square[k] = 0.99 * square[k] + 0.01 * (shrink * g) ** 2
            move = mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-7)
            tagger.weights[k] = tagger.weights[k] - np.float32(rate * (1 - 0.9 * step / steps)) * move
    return tagger


def decode(tagger: Tagger, codes: np.ndarray) -> np.ndarray:
    """Most likely tag sequence of each window."""
    score, _ = _emissions(tagger, codes)
    step, best, back = tagger.weights["next"], score[0], []
    for t in range(1, len(score)):
        ways = best[:, :, None] + step
        back.append(ways.argmax(1))
        best = ways.max(1) + score[t]
    tags = np.empty(codes.shape, dtype=np.int64)
    tags[:, -1] = best.argmax(1)
    for t in range(len(score) - 2, -1, -1):
        tags[:, t] = back[t][np.arange(len(codes)), tags[:, t + 1]]
    return tags
