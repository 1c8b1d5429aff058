"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

Anchors look for rows above a threshold in an index of each batch of rows.  The index
leaves out a row's first components as long as their norm alone can't reach the
threshold.  Scores add up over the indexed components; a pair goes on only if the norms of
what is left could still lift it over the threshold, and then gets its exact score.  The
threshold starts high and is lowered until an anchor's windows are full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltlake.llm.codebooks import whole_vector
from voltlake.session import scratch_path

#: Components are clipped to this size, so that scores are exact in double precision.
LARGEST = 4096
#: Numbers in the vectors of one block of anchors; each block is sent to all tasks.
BLOCK_CELLS = 4_000_000
#: Anchors that are scored at once, and components by which the index grows.
TOGETHER, STRIDE = 256, 8
#: Thresholds tried before the lowest useful one, as shares of the highest possible score.
LEVELS = (0.6, 0.45, 0.35, 0.25)

SCHEMA = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def to_matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of one matrix, shorter ones filled up with zeros."""
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(lists), width))
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


class Index:
    """Rows of one batch, indexed from the first component that can matter."""

    def __init__(self, x: np.ndarray):
        self.x = x
        self.cuts = np.arange(0, x.shape[1] + 1, STRIDE)
        self.heads = self.head_norms(x)
        self.longest = float(np.sqrt((x**2).sum(1).max(initial=0)))

    def head_norms(self, x: np.ndarray) -> np.ndarray:
        """Norms of the first 0, 8, 16 ... components."""
        sums = np.concatenate([np.zeros((len(x), 1)), np.cumsum(x**2, axis=1)], axis=1)
        return np.sqrt(sums[:, self.cuts])

    def above(self, anchors: np.ndarray, least: np.ndarray):
        """Yield (anchors, rows, scores) of all pairs that score at least the anchor's threshold."""
        heads, norms = self.head_norms(anchors), np.sqrt((anchors**2).sum(1))
        reach = np.where(norms > 0, least / np.maximum(norms, 1e-9), np.where(least > 0, np.inf, -np.inf))
        order = np.argsort(reach, kind="stable")
        for at in range(0, len(order), TOGETHER):
            own = order[at : at + TOGETHER]
            # Components before the cut have a norm below the lowest threshold of these anchors.
            cut = np.maximum((self.heads < reach[own].min()).sum(1) - 1, 0)
            for k in np.unique(cut):
                rows, start = np.flatnonzero(cut == k), self.cuts[k]
                partial = anchors[own, start:] @ self.x[rows, start:].T
                bound = partial + heads[own, k][:, None] * self.heads[rows, k]
                a, r = np.nonzero(bound >= least[own][:, None] - 1)
                for b in range(0, len(a), 1_000_000):
                    i, j = a[b : b + 1_000_000], r[b : b + 1_000_000]
                    score = partial[i, j] + np.einsum("nd,nd->n", anchors[own[i], :start], self.x[rows[j], :start])
                    good = score >= least[own[i]]
                    yield own[i[good]], rows[j[good]], score[good]


class Windows:
    """The best few rows found so far in each score window [low, high] of each anchor."""

    def __init__(self, low: np.ndarray, high: np.ndarray, size: int):
        self.low, self.high, self.size = low, high, size
        self.score, self.ids = np.full((*low.shape, size), -np.inf), np.zeros((*low.shape, size), np.int64)

    def least(self) -> np.ndarray:
        """Score below which no row can matter to an anchor."""
        last = self.score[:, :, -1]
        return np.where(self.low > self.high, np.inf, np.maximum(self.low, last)).min(1, initial=np.inf)

    def add(self, anchor: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        for w in range(self.low.shape[1]):
            fits = (score >= np.maximum(self.low[anchor, w], self.score[anchor, w, -1])) & (score <= self.high[anchor, w])
            if not fits.any():
                continue
            touched, a = np.unique(anchor[fits], return_inverse=True)
            have_a = np.repeat(np.arange(len(touched)), self.size)
            a, s = np.concatenate([have_a, a]), np.concatenate([self.score[touched, w].ravel(), score[fits]])
            i = np.concatenate([self.ids[touched, w].ravel(), ids[fits]])
            order = np.lexsort((i, -s, a))
            a, s, i = a[order], s[order], i[order]
            rank = np.arange(len(a)) - np.searchsorted(a, a)
            top = rank < self.size
            self.score[touched[a[top]], w, rank[top]], self.ids[touched[a[top]], w, rank[top]] = s[top], i[top]


def search(index: Index, ids: np.ndarray, labels: np.ndarray, anchors: dict[str, np.ndarray], windows: Windows, same_label: bool) -> None:
    """Offer the anchors every indexed row of their own or of any other label that can matter."""
    norms = np.sqrt((anchors["x"] ** 2).sum(1))
    done = np.full(len(norms), np.inf)
    for level in (*LEVELS, None):
        least = windows.least()
        # Scores from ``done`` up have been seen; windows that are full above it need no more.
        open_ = np.flatnonzero(least < done)
        if not len(open_):
            return
        aim = least[open_] if level is None else np.maximum(least[open_], level * norms[open_] * index.longest)
        for a, r, score in index.above(anchors["x"][open_], aim):
            a = open_[a]
            good = (score < done[a]) & ((labels[r] == anchors["label"][a]) == same_label) & (ids[r] != anchors["id"][a])
            windows.add(a[good], score[good], ids[r[good]])
        done[open_] = aim


def _find(rows: DataFrame, anchors: dict[str, np.ndarray], low: np.ndarray, high: np.ndarray, size: int, same_label: bool) -> DataFrame:
    """The ``size`` best rows of every window, ranked; a window is a (anchor, window) pair of numbers."""
    width = anchors["x"].shape[1]
    sent = rows.sparkSession.sparkContext.broadcast((anchors, low, high))

    def run(batches):
        anchors, low, high = sent.value
        windows = Windows(low, high, size)
        for batch in batches:
            if batch.num_rows:
                ids, labels = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1))
                search(Index(to_matrix(batch.column(2), width)), ids, labels, anchors, windows, same_label)
        a, w, k = np.nonzero(np.isfinite(windows.score))
        for at in range(0, len(a), 100_000):
            part = slice(at, at + 100_000)
            found = a[part], w[part], k[part]
            yield pa.RecordBatch.from_pydict({"anchor": found[0], "window": found[1], "id": windows.ids[found], "score": windows.score[found].astype(np.int64)})

    best = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    hits = rows.select("vec_id", "label", "whole").mapInArrow(run, "anchor long, window long, id long, score long")
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= size)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the hardest rows of another label.

    ``vectors`` has vec_id, embedding and an integer label.  A score is the inner product of
    two vectors with components floor(scale * x).  An anchor's positives are its
    ``positives`` highest-scoring other rows of the same label.  Its negatives for one of
    them score between ``low`` and ``high`` percent of that positive; the ``negatives``
    highest are returned.  Ties go to the smaller vec_id.  Fewer rows give fewer results.

    Rows with a NULL id or label, or a vector that is NULL or holds NULL or non-finite
    components, take no part.  Of rows with one vec_id the one with the smallest label,
    then vector, stays.  Shorter vectors count as filled up with zeros; components count
    as at most 4,096 in size.  An empty table gives no rows.  Anchors go in blocks of
    bounded size to where the rows are.
    """
    spark = vectors.sparkSession
    sound = vectors.select("vec_id", F.col("label").cast("long").alias("label"), whole_vector(F.col("embedding"), scale, LARGEST).alias("whole"), is_anchor.alias("anchor"))
    sound = sound.where("vec_id is not null and label is not null and whole is not null")
    path = scratch_path(spark, "vectors")
    sound.groupBy("vec_id").agg(F.min(F.struct("label", "whole", "anchor")).alias("row")).select("vec_id", "row.*").write.parquet(path)
    rows = spark.read.schema("vec_id long, label long, whole array<int>, anchor boolean").parquet(path)
    asking = rows.where("anchor")
    count, width = asking.count(), rows.agg(F.max(F.size("whole"))).first()[0]
    out = scratch_path(spark, "negatives")
    blocks = -(-count * max(1, width or 0) // BLOCK_CELLS)
    for block in range(blocks):
        own = asking.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).orderBy("vec_id").toArrow().combine_chunks()
        if not own.num_rows:
            continue
        column = {k: own.column(k).combine_chunks() for k in ("vec_id", "label", "whole")}
        anchors = {"id": column["vec_id"].to_numpy(), "label": column["label"].to_numpy(), "x": to_matrix(column["whole"], width)}
        free = np.full((own.num_rows, 1), np.inf)
        top = _find(rows, anchors, -free, free, positives, same_label=True).toArrow()
        at = top.column("anchor").to_numpy(), top.column("rank").to_numpy() - 1
        score, ids = np.full((own.num_rows, positives), -1, np.int64), np.zeros((own.num_rows, positives), np.int64)
        score[at], ids[at] = top.column("score").to_numpy(), top.column("id").to_numpy()
        # Below zero the window is empty: its lower end would lie above its upper one.
        bottom, ceiling = np.where(score < 0, 1, -(-low * score // 100)).astype(float), np.where(score < 0, 0, high * score // 100).astype(float)
        found = _find(rows, anchors, bottom, ceiling, negatives, same_label=False)
        known = spark.createDataFrame(pa.table({
            "anchor": np.repeat(np.arange(own.num_rows), positives), "window": np.tile(np.arange(positives), own.num_rows),
            "anchor_id": np.repeat(anchors["id"], positives), "positive_id": ids.ravel(), "positive_score": score.ravel(),
        }))
        (
            found.join(known, ["anchor", "window"])
            .select("anchor_id", "positive_id", F.col("rank").cast("int"), F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
            .write.mode("append").parquet(out)
        )
    return spark.read.schema(SCHEMA).parquet(out) if count else spark.createDataFrame([], SCHEMA)
