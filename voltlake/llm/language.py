"""Language identification with error-correcting output codes.

Each language has a codeword.  One binary classifier per bit, over hashed byte
n-grams, says how likely the bit is set; the language whose codeword loses least
against those answers wins, and a text with a close runner-up is flagged.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.llm.arrow import map_texts

UNKNOWN = "und"
FEATURES = 1 << 12
GRAMS = (1, 2, 3)
LANGUAGE_SCHEMA = "doc_id long, lang_pred string, score double, ambiguous boolean, runner_up string"


def codewords(classes: int, seed: int = 7) -> np.ndarray:
    """One row of +1 and -1 per class.

    Up to five classes get the exhaustive code (every split of the classes once);
    more get random columns, the best of 200 draws by smallest distance between rows.
    """
    if classes <= 5:
        bits = max(1, 2 ** (classes - 1) - 1)
        return np.array([[1 if c == 0 or not ((b + 1) >> (c - 1)) & 1 else -1 for b in range(bits)] for c in range(classes)])
    rng, best, least = np.random.default_rng(seed), None, -1
    for _ in range(200):
        code = rng.choice([-1, 1], size=(classes, 4 * int(np.ceil(np.log2(classes))) + 7))
        distance = (code[:, None] != code[None]).sum(-1)[np.triu_indices(classes, 1)].min()
        if distance > least:
            best, least = code, distance
    return best


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    bit_weight: np.ndarray
    scale: np.ndarray


def _buckets(data: np.ndarray, n: int) -> np.ndarray:
    """Feature of the n bytes that end at each position from n - 1 on, lower-casing A-Z."""
    low = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint32)
    key = np.full(len(low) - n + 1, n, dtype=np.uint32)
    for k in range(n):
        key = key * np.uint32(0x01000193) + low[k : k + len(key)]
    key = (key ^ (key >> np.uint32(15))) * np.uint32(0x85EBCA6B)
    return (key ^ (key >> np.uint32(13))) % np.uint32(FEATURES)


def _has_letter(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which texts have a letter of any script; only those without an ASCII one are decoded."""
    ascii_letters = np.concatenate([[0], np.cumsum(((data | 32) >= 97) & ((data | 32) <= 122))])
    beyond = np.concatenate([[0], np.cumsum(data >= 0x80)])
    out = ascii_letters[offsets[1:]] > ascii_letters[offsets[:-1]]
    for t in np.flatnonzero(~out & (beyond[offsets[1:]] > beyond[offsets[:-1]])):
        out[t] = any(map(str.isalpha, data[offsets[t] : offsets[t + 1]].tobytes().decode("utf-8", "replace")))
    return out


def _frequencies(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Share of each feature in each text, over the whole text; a row sums to 1 or 0."""
    n_texts = len(offsets) - 1
    out = np.zeros((n_texts, FEATURES), dtype=np.float32)
    for t in range(n_texts):
        piece = data[offsets[t] : offsets[t + 1]]
        for n in GRAMS:
            if len(piece) >= n:
                out[t] += np.bincount(_buckets(piece, n), minlength=FEATURES)
    return out / np.maximum(out.sum(1, keepdims=True), 1)


def train_language_model(labelled: DataFrame, per_language: int = 600, steps: int = 300) -> LanguageModel:
    """Fit the bit classifiers on up to about ``per_language`` labelled texts a language.

    ``labelled`` has doc_id, text and lang; rows without text or language don't
    count.  The sample is by a hash of doc_id, so it is the same in every run.
    """
    rows = labelled.select("doc_id", "text", F.col("lang").alias("__lang")).where("text is not null and __lang is not null")
    counts = {r[0]: r[1] for r in rows.groupBy("__lang").count().collect()}
    if not counts:
        return LanguageModel([], np.zeros((0, 1)), np.zeros((FEATURES, 1), np.float32), np.zeros(1), np.ones(1), np.ones(FEATURES, np.float32))
    languages = sorted(counts)
    share = F.create_map(*[x for k, n in counts.items() for x in (F.lit(k), F.lit(min(1.0, per_language / n)))])
    place = F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(1_000_000)) / 1_000_000
    sample = rows.where(place < F.element_at(share, F.col("__lang")))

    def work(ids, data, offsets):
        return {"lang": ids[0], "x": [r.tobytes() for r in _frequencies(data, offsets).astype(np.float16)]}

    got = map_texts(sample, work, "lang string, x binary", id_columns=("__lang",)).toPandas()
    x = np.stack([np.frombuffer(b, dtype=np.float16) for b in got["x"]]).astype(np.float32)
    y = np.searchsorted(languages, got["lang"].to_numpy(dtype=str))
    code = codewords(len(languages))
    target = (code[y] + 1) / 2
    scale = 1 / (x.std(0) + 1e-4)
    x = x * scale
    weights, bias = np.zeros((FEATURES, code.shape[1]), np.float32), np.zeros(code.shape[1], np.float32)
    balance = (1 / np.bincount(y, minlength=len(languages))[y] / len(languages)).astype(np.float32)[:, None]
    rate = 4.0 / float((x**2).sum(1).mean() + 1)
    for _ in range(steps):
        off = (1 / (1 + np.exp(-np.clip(x @ weights + bias, -30, 30))) - target) * balance
        weights -= rate * (x.T @ off + 1e-4 * weights)
        bias -= rate * off.sum(0)
    margin = (x @ weights + bias) * code[y]
    right = (margin > 0).mean(0)
    return LanguageModel(languages, code, weights * scale[:, None], bias, np.maximum(right - 0.5, 0.01), scale)


def identify_language(docs: DataFrame, model: LanguageModel, ambiguous_below: float = 0.6) -> DataFrame:
    """Language of each whole text, with the share of belief it gets.

    Decoding is loss-weighted: a bit classifier counts by how far it beats chance,
    with logistic loss on its margin.  Texts that are NULL or without a letter are
    ``und`` with score 0.  ``ambiguous`` marks a score under ``ambiguous_below``.
    """
    languages, code = np.array([*model.languages, UNKNOWN], dtype=object), model.code
    weights, bias, bit = model.weights.astype(np.float32), model.bias, model.bit_weight

    def work(ids, data, offsets):
        n_texts = len(offsets) - 1
        total, length = np.zeros((n_texts, len(bias))), np.diff(offsets)
        grams = np.zeros(n_texts)
        for t in range(n_texts):
            piece, counts = data[offsets[t] : offsets[t + 1]], 0
            for n in GRAMS:
                if len(piece) >= n:
                    counts = counts + np.bincount(_buckets(piece, n), minlength=FEATURES)
                    grams[t] += length[t] - n + 1
            total[t] = counts @ weights if grams[t] else 0
        none = ~_has_letter(data, offsets)
        if not len(code):
            none[:] = True
            belief = np.ones((n_texts, 1))
        else:
            margin = total / np.maximum(grams, 1)[:, None] + bias
            loss = np.logaddexp(0, -margin[:, None, :] * code[None]) @ bit
            belief = np.exp(loss.min(1, keepdims=True) - loss)
            belief /= belief.sum(1, keepdims=True)
        order = np.argsort(-belief, axis=1, kind="stable")
        best = np.where(none, len(languages) - 1, order[:, 0])
        second = np.where(none, len(languages) - 1, order[:, min(1, order.shape[1] - 1)])
        score = np.where(none, 0.0, belief.max(1))
        return {"doc_id": ids[0], "lang_pred": languages[best], "score": score, "ambiguous": score < ambiguous_below, "runner_up": languages[second]}

    return map_texts(docs, work, LANGUAGE_SCHEMA)
