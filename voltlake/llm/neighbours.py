"""Approximate nearest neighbours by inner product, over robust-pruned graphs.

Distinct vectors are dealt into shards.  Each shard gets a directed graph: greedy
searches propose neighbours for a vector, and pruning drops a neighbour that a nearer
kept one is much closer to, so edges point in different directions.  A query walks
every shard's graph with a beam; the best of all shards are returned.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _lift(x: np.ndarray, top: float) -> np.ndarray:
    """Add a coordinate that brings all lengths to ``top``: then nearest is largest product."""
    rest = np.sqrt(np.maximum(top**2 - (x.astype(np.float64) ** 2).sum(1), 0))
    return np.concatenate([x, rest[:, None].astype(np.float32)], axis=1)


def beam_search(x: np.ndarray, graph: np.ndarray, start: int, queries: np.ndarray, beam: int, step: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest vectors met on the way, per query, nearest first.

    Many queries walk at once.  Each turn opens the ``step`` nearest unopened ones of
    every beam, until nothing in a beam is unopened.  Unused places have id -1.
    """
    q, n = len(queries), len(x)
    norms, own = (x**2).sum(1), (queries**2).sum(1)
    met = np.zeros((q, n + 1), dtype=bool)
    met[:, n] = met[:, start] = True
    ids = np.full((q, beam), n)
    far = np.full((q, beam), np.inf, dtype=np.float32)
    opened = np.ones((q, beam), dtype=bool)
    ids[:, 0], opened[:, 0] = start, False
    far[:, 0] = norms[start] + own - 2 * queries @ x[start]
    live = np.arange(q)
    while len(live):
        open_far = np.where(opened[live], np.inf, far[live])
        pick = np.argpartition(open_far, min(step, beam) - 1, axis=1)[:, :step]
        valid = np.isfinite(np.take_along_axis(open_far, pick, 1))
        rows = live[:, None]
        opened[rows, pick] = True
        near = np.where(valid[:, :, None], graph[np.minimum(ids[rows, pick], n - 1)], n).reshape(len(live), -1)
        near = np.sort(near, axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = n
        near[met[rows, near]] = n
        met[rows, near] = True
        at = np.minimum(near, n - 1)
        d = norms[at] + own[live, None] - 2 * np.matmul(x[at], queries[live][:, :, None])[:, :, 0]
        d = np.where(near == n, np.inf, d).astype(np.float32)
        all_far = np.concatenate([far[live], d], axis=1)
        order = np.argsort(all_far, axis=1, kind="stable")[:, :beam]
        far[live] = np.take_along_axis(all_far, order, 1)
        ids[live] = np.take_along_axis(np.concatenate([ids[live], near], axis=1), order, 1)
        opened[live] = np.take_along_axis(np.concatenate([opened[live], near == n], axis=1), order, 1)
        live = live[~opened[live].all(1)]
    return np.where(np.isfinite(far), ids, -1), far


def robust_prune(x: np.ndarray, points: np.ndarray, candidates: np.ndarray, degree: int, slack: float) -> np.ndarray:
    """Up to ``degree`` neighbours per point out of its candidates (-1: none).

    The nearest is kept; others that it is nearer to, by the factor ``slack``, than the
    point itself go; and so on with what is left.
    """
    candidates = np.sort(np.where(candidates == points[:, None], -1, candidates), axis=1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
    y = x[candidates]
    far = np.where(candidates < 0, np.inf, ((y - x[points][:, None]) ** 2).sum(-1))
    lengths = (y**2).sum(-1)
    between = lengths[:, :, None] + lengths[:, None] - 2 * np.matmul(y, y.transpose(0, 2, 1))
    out, row = np.full((len(points), degree), -1), np.arange(len(points))
    for k in range(degree):
        best = far.argmin(1)
        some = np.isfinite(far[row, best])
        if not some.any():
            break
        out[some, k] = candidates[row, best][some]
        # Distances are squared, so the slack is too.
        far = np.where(slack**2 * between[row, best] <= far, np.inf, far)
        far[row, best] = np.inf
    return out


def build_graph(x: np.ndarray, degree: int = 32, beam: int = 64, slack: float = 1.2, batch: int = 256, seed: int = 1) -> tuple[np.ndarray, int]:
    """Neighbours of every vector, and the vector nearest the middle, where walks start."""
    n, rng = len(x), np.random.default_rng(seed)
    start = int(((x - x.mean(0)) ** 2).sum(1).argmin())
    graph = rng.integers(0, n, size=(n, degree)) if n > 1 else np.full((n, degree), -1)
    for factor in (1.0, slack):
        order = rng.permutation(n)
        for at in range(0, n, batch):
            points = order[at : at + batch]
            found, _ = beam_search(x, np.where(graph < 0, n, graph), start, x[points], beam)
            graph[points] = robust_prune(x, points, np.concatenate([found, graph[points]], axis=1), degree, factor)
            # Edges back, so that every vector can be reached; full lists are pruned again.
            source, sink = np.repeat(points, degree), graph[points].ravel()
            source, sink = source[sink >= 0], sink[sink >= 0]
            by_sink = np.argsort(sink, kind="stable")
            source, sink = source[by_sink], sink[by_sink]
            heads, first, counts = np.unique(sink, return_index=True, return_counts=True)
            extra = np.full((len(heads), counts.max(initial=1)), -1)
            extra[np.repeat(np.arange(len(heads)), counts), np.arange(len(sink)) - np.repeat(first, counts)] = source
            for k in range(0, len(heads), batch):
                own = heads[k : k + batch]
                graph[own] = robust_prune(x, own, np.concatenate([graph[own], extra[k : k + batch]], axis=1), degree, factor)
    return np.where(graph < 0, n, graph), start


def _matrix(column) -> np.ndarray:
    return np.stack([np.asarray(v, dtype=np.float64) for v in column])


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, shard_rows: int = 4096, beam: int = 160, query_block: int = 1024) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product to each query row.

    Both inputs have vec_id and embedding; a query never finds its own vec_id.  Rows
    whose vector is NULL, empty, zero, or holds NULL or non-finite numbers take no
    part.  Equal scores go to the smaller vec_id.  Equal vectors are searched once, and
    stand for their k + 1 smallest ids, which is all that a result can need.  A task
    holds one shard's graph and one block of queries.  Vectors of different lengths have
    graphs of their own and never meet.  Without vectors or queries there are no rows.
    """
    spark = vectors.sparkSession
    e = F.col("embedding")
    sound = (F.size(e) > 0) & F.forall(e, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))) & F.exists(e, lambda v: v != 0)

    def clean(df):
        # Adding zero turns -0.0 into 0.0, so equal vectors are equal keys.
        return df.select("vec_id", "embedding").where("vec_id is not null").where(sound).select("vec_id", F.transform(e, lambda v: v.cast("double") + 0.0).alias("embedding"))

    same = Window.partitionBy("embedding").orderBy("vec_id")
    kept = clean(vectors).withColumn("__n", F.row_number().over(same)).where(F.col("__n") <= k + 1)
    distinct = kept.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")).withColumn("key", F.col("ids")[0]).checkpoint()
    shards = max(1, -(-distinct.count() // shard_rows))

    def index(pdf: pd.DataFrame) -> pd.DataFrame:
        x = _matrix(pdf["embedding"])
        lifted = _lift(x.astype(np.float32), float(np.sqrt((x**2).sum(1).max())))
        graph, start = build_graph(lifted)
        return pd.DataFrame({"shard": [pdf["shard"].iloc[0]], "keys": [pdf["key"].to_numpy(np.int64).tobytes()], "vectors": [x.tobytes()], "graph": [graph.astype(np.int32).tobytes()], "start": [start]})

    dealt = distinct.select("key", "embedding", F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int").alias("shard"))
    graphs = dealt.groupBy("shard", F.size("embedding")).applyInPandas(index, "shard int, keys binary, vectors binary, graph binary, start long")
    asked = clean(queries)
    asking = asked.groupBy("embedding").agg(F.min("vec_id").alias("query")).select("query", "embedding").checkpoint()
    blocks = max(1, -(-asking.count() // query_block))
    packed = (
        asking.groupBy(F.pmod(F.xxhash64("query"), F.lit(blocks)).alias("block"))
        .agg(F.collect_list(F.struct("query", "embedding")).alias("asked"))
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    )

    def search(batches):
        for pdf in batches:
            for row in pdf.itertuples():
                keys = np.frombuffer(row.keys, np.int64)
                x = np.frombuffer(row.vectors, np.float64).reshape(len(keys), -1)
                graph = np.frombuffer(row.graph, np.int32).reshape(len(keys), -1)
                fitting = [a for a in row.asked if len(a["embedding"]) == x.shape[1]]
                if not fitting:
                    continue
                lifted = _lift(x.astype(np.float32), float(np.sqrt((x**2).sum(1).max())))
                for at in range(0, len(fitting), 256):
                    part = fitting[at : at + 256]
                    q = _matrix(a["embedding"] for a in part)
                    flat = np.concatenate([q, np.zeros((len(q), 1))], axis=1).astype(np.float32)
                    found, _ = beam_search(lifted, graph, row.start, flat, max(beam, 2 * k))
                    score = np.where(found < 0, -np.inf, np.einsum("qkd,qd->qk", x[found], q))
                    best = np.lexsort((keys[found], -score), axis=1)[:, : k + 1]
                    query = np.repeat([a["query"] for a in part], best.shape[1])
                    score, found = np.take_along_axis(score, best, 1).ravel(), np.take_along_axis(found, best, 1).ravel()
                    yield pd.DataFrame({"query": query, "key": keys[found], "score": score})[np.isfinite(score)]

    hits = packed.join(graphs, "shard").repartition(max(1, shards * blocks), "shard", "block").mapInPandas(search, "query long, key long, score double")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "key")
    near = hits.withColumn("__r", F.row_number().over(best)).where(F.col("__r") <= k + 1)
    rows = near.join(distinct.select("key", "ids"), "key").select("query", "score", F.explode("ids").alias("vec_id"))
    ordered = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    rows = rows.withColumn("__r", F.row_number().over(ordered)).where(F.col("__r") <= k + 1).drop("__r")
    # Every id with the query's vector gets that vector's answers, without itself.
    who = asked.join(asking, "embedding").select(F.col("vec_id").alias("query_id"), "query")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        who.join(rows, "query").where("vec_id <> query_id")
        .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
