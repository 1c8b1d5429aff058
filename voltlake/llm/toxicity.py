"""Severity of toxic language by cumulative-link ordinal regression.

The features are whole words and word beginnings that a text holds at least once.
One weight vector serves all grades; ordered thresholds cut its score into grades,
so P(grade > k) = sigmoid(score - threshold k) and the expected severity is their sum.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.llm.arrow import map_texts
from voltlake.llm.words import distinct_per_text, letter_word_features, text_slices

TOXICITY_SCHEMA = "doc_id long, toxic boolean, severity double, grade int, n_markers long"


@dataclass
class SeverityModel:
    """Sorted feature hashes with their weights, and the rising thresholds."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray


def fit_cumulative_link(x: np.ndarray, grades: np.ndarray, top: int, steps: int = 300, decay: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds that maximise the balanced likelihood of grades 0 to ``top``."""
    weight, gaps = np.zeros(x.shape[1], dtype=x.dtype), np.ones(top)
    start = 1.0
    # Each threshold splits the rows in two; both halves count alike.
    above = grades[:, None] > np.arange(top)
    part = np.where(above, 0.5 / np.maximum(above.sum(0), 1), 0.5 / np.maximum((~above).sum(0), 1))
    m = [np.zeros_like(weight), np.zeros(top + 1)]
    v = [np.zeros_like(weight), np.zeros(top + 1)]
    for step in range(1, steps + 1):
        thresholds = start + np.concatenate([[0.0], np.cumsum(np.exp(gaps[1:]))])
        off = (1 / (1 + np.exp(-np.clip((x @ weight)[:, None] - thresholds, -30, 30))) - above) * part
        slope = -off.sum(0)
        tail = np.cumsum(slope[::-1])[::-1]
        grads = [x.T @ off.sum(1).astype(x.dtype) + decay * weight, np.concatenate([[tail[0]], [0.0], tail[1:] * np.exp(gaps[1:])])]
        moves = []
        for k in range(2):
            m[k] = 0.9 * m[k] + 0.1 * grads[k]
            v[k] = 0.99 * v[k] + 0.01 * grads[k] ** 2
            moves.append(0.05 * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.99**step)) + 1e-8))
        weight = (weight - moves[0]).astype(x.dtype)
        start -= moves[1][0]
        gaps = gaps - moves[1][1:]
    return weight, start + np.concatenate([[0.0], np.cumsum(np.exp(gaps[1:]))])


def train_severity(
    docs: DataFrame, labels: DataFrame, per_class: int = 4000, max_features: int = 2000, grades: int = 3
) -> SeverityModel:
    """Fit the model on up to about ``per_class`` toxic and as many clean labelled texts.

    ``labels`` says toxic or not (1 or 0) per doc_id; rows with NULL don't count.
    Features are those far more common in toxic texts.  Toxic texts get grades 1 to
    ``grades`` by how many such features they hold, in equal shares.  Without both
    classes, or without such features, nothing is found toxic.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("__toxic")).where("doc_id is not null and __toxic in (0, 1)")
    counts = {r[0]: r[1] for r in known.groupBy("__toxic").count().collect()}
    nothing = SeverityModel(np.zeros(0, np.uint64), np.zeros(0), np.arange(1.0, grades + 1))
    if len(counts) < 2:
        return nothing
    place = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1_000_000)) / 1_000_000
    most = max(min(1.0, per_class / n) for n in counts.values())
    limit = F.when(F.col("__toxic") == 1, min(1.0, per_class / counts[1])).otherwise(min(1.0, per_class / counts[0]))
    # Documents are thinned by the same hash before the join, so few texts move.
    sample = docs.select("doc_id", "text").where(place < most).join(known.where(place < limit), "doc_id")

    def work(ids, data, offsets):
        text, hashes, _ = letter_word_features(data, offsets)
        text, hashes = distinct_per_text(text, hashes)
        cuts = np.searchsorted(text, np.arange(len(offsets)))
        return {"toxic": ids[0], "x": pa.array([hashes[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())}

    got = map_texts(sample, work, "toxic int, x binary", id_columns=("__toxic",)).toPandas()
    toxic = got["toxic"].to_numpy(dtype=bool)
    if not toxic.any() or toxic.all():
        return nothing
    rows = [np.frombuffer(b, dtype=np.uint64) for b in got["x"]]
    bad, often = np.unique(np.concatenate([r for r, t in zip(rows, toxic) if t]), return_counts=True)
    good, seldom = np.unique(np.concatenate([r for r, t in zip(rows, toxic) if not t]), return_counts=True)
    at = np.searchsorted(good, bad).clip(0, max(len(good) - 1, 0))
    other = np.where(good[at] == bad, seldom[at], 0) if len(good) else np.zeros(len(bad))
    rate, base = often / toxic.sum(), other / (~toxic).sum()
    telling = (often >= 3) & (rate >= 50 * (base + 0.2 / (~toxic).sum()))
    # Of equally telling features the more frequent ones stay, up to the limit.
    chosen = np.sort(bad[telling][np.argsort(-often[telling], kind="stable")[:max_features]])
    if not len(chosen):
        return nothing
    x = np.zeros((len(rows), len(chosen)), dtype=np.float32)
    for k, r in enumerate(rows):
        x[k, np.searchsorted(chosen, r[np.isin(r, chosen)])] = 1
    held = x.sum(1)
    cuts = np.quantile(held[toxic], np.arange(1, grades) / grades)
    grade = np.where(toxic, 1 + (held[:, None] > cuts).sum(1), 0)
    weights, thresholds = fit_cumulative_link(x, grade, grades)
    return SeverityModel(chosen, np.maximum(weights, 0), thresholds)


def _scorer(model: SeverityModel):
    """A function from texts to P(grade > k) for every threshold, and their marker counts."""
    features, weights, thresholds = model.features, model.weights, model.thresholds
    bits = np.uint64((1 << 20) - 1)
    maybe = np.zeros(1 << 20, dtype=bool)
    maybe[(features & bits).astype(np.int64)] = True

    def score(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n_texts = len(offsets) - 1
        text, hashes, _ = letter_word_features(data, offsets)
        near = maybe[(hashes & bits).astype(np.int64)]
        text, hashes = distinct_per_text(text[near], hashes[near])
        at = np.searchsorted(features, hashes).clip(0, max(len(features) - 1, 0))
        found = features[at] == hashes if len(features) else np.zeros(len(hashes), bool)
        total = np.bincount(text[found], weights=weights[at[found]], minlength=n_texts)
        above = 1 / (1 + np.exp(-np.clip(total[:, None] - thresholds, -50, 50)))
        return above, np.bincount(text[found], minlength=n_texts).astype(np.int64)

    return score


def toxicity_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Expected severity, grade and toxic flag of every whole text.

    ``grade`` counts the thresholds passed with a chance of one half or more and
    ``toxic`` means grade 1 or more.  NULL and empty texts have none of the features
    and get the lowest severity.
    """
    score = _scorer(model)

    def work(ids, data, offsets):
        above, markers = score(data, offsets)
        grade = (above >= 0.5).sum(1)
        return {"doc_id": ids[0], "toxic": grade > 0, "severity": above.sum(1), "grade": grade.astype(np.int32), "n_markers": markers}

    return map_texts(docs, work, TOXICITY_SCHEMA)


def without_toxic(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """The rows whose text isn't toxic, with all their columns, in one pass."""
    score, place = _scorer(model), docs.columns.index("text")

    def run(batches):
        for batch in batches:
            keep = [score(data, offsets)[0][:, 0] < 0.5 for _, _, data, offsets in text_slices(batch.column(place))]
            if keep:
                yield batch.filter(pa.array(np.concatenate(keep)))

    return docs.mapInArrow(run, docs.schema)
