"""Reshard a corpus by minimum-cost flow: near-equal bytes, fewest bytes moved.

Documents move in blocks of equal-text groups.  A flow from the present shards to
the new capacities, where staying is free and moving costs its bytes, says how much
goes where; blocks are then picked to carry it out and the new files are written.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltlake.session import scratch_path

ROW_BYTES = 8  # per row, besides the text


def min_cost_flow(supply: list[int], capacity: list[int], cost: np.ndarray) -> np.ndarray:
    """Flow from each source to each sink that ships all supply at least total cost.

    Successive cheapest augmenting paths; ``sum(capacity)`` must cover the supply.
    """
    n, m = len(supply), len(capacity)
    flow, left, room = np.zeros((n, m), dtype=np.int64), list(supply), list(capacity)
    while any(left):
        # Cheapest way from any source with supply left to each node, over the residual graph.
        far_source = np.where(np.array(left) > 0, 0.0, np.inf)
        far_sink, into, back = np.full(m, np.inf), np.full(m, -1), np.full(n, -1)
        for _ in range(n + m):
            ways = far_source[:, None] + cost
            best = ways.argmin(0)
            better = ways[best, np.arange(m)] < far_sink - 1e-9
            far_sink[better], into[better] = ways[best, np.arange(m)][better], best[better]
            undo = np.where(flow > 0, far_sink[None, :] - cost, np.inf)
            best = undo.argmin(1)
            closer = undo[np.arange(n), best] < far_source - 1e-9
            far_source[closer], back[closer] = undo[np.arange(n), best][closer], best[closer]
            if not better.any() and not closer.any():
                break
        end = int(np.where(np.array(room) > 0, far_sink, np.inf).argmin())
        path, sink = [], end
        while True:
            source = int(into[sink])
            path.append((source, sink, 1))
            if back[source] < 0:
                break
            sink = int(back[source])
            path.append((source, sink, -1))
        amount = min([left[source], room[end], *(int(flow[i, j]) for i, j, way in path if way < 0)])
        for i, j, way in path:
            flow[i, j] += way * amount
        left[source] -= amount
        room[end] -= amount
    return flow


def assign_blocks(blocks: list[tuple[int, int, int]], shards: int) -> list[int]:
    """New shard of each (id, present shard, bytes) block, carrying out the cheapest flow."""
    total = sum(b[2] for b in blocks)
    present = sorted({b[1] for b in blocks})
    supply = [sum(b[2] for b in blocks if b[1] == p) for p in present]
    capacity = [total // shards + (k < total % shards) for k in range(shards)]
    cost = np.array([[0.0 if p == k else 1.0 for k in range(shards)] for p in present]).reshape(len(present), shards)
    due = min_cost_flow(supply, capacity, cost).astype(float) if blocks else np.zeros((0, shards))
    room, out = np.array(capacity, dtype=float), [0] * len(blocks)
    # Large blocks first, each where most is still due; the small ones even things out.
    for k in sorted(range(len(blocks)), key=lambda k: (-blocks[k][2], blocks[k][0])):
        row = due[present.index(blocks[k][1])]
        fits = np.where(row > 0, np.minimum(row, room), -np.inf)
        to = int(fits.argmax()) if fits.max() >= blocks[k][2] else int(room.argmax())
        out[k] = to
        row[to] -= blocks[k][2]
        room[to] -= blocks[k][2]
    return out


def reshard(docs: DataFrame, present: Column, shards: int = 24, blocks_per_shard: int = 512, folder: str | None = None) -> DataFrame:
    """Write every document into shards 0 to ``shards`` - 1 and return where each one is.

    ``present`` is the shard a document lies in now.  Equal texts in one shard move
    together, unless their block has more bytes or rows than a quarter of a new shard;
    such a block is cut by document id, so no task numbers a large share of all rows.  The plan has at most ``blocks_per_shard`` rows per
    present shard, plus the cut ones.  New files go to ``folder/shard=K`` (a new folder
    in the session's shared one by default), with all columns; if one of them is called
    shard, the folders are called ``new_shard=K``.  An empty table gives no rows.  Result: doc_id, size (UTF-8 bytes plus
    8; a NULL text has none), text_crc32, shard, moved, and the gapless position in it.
    """
    spark = docs.sparkSession
    text = F.col("text").cast("string")
    sized = docs.withColumns({
        "__size": F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES,
        "__from": present.cast("long"),
        "__block": F.pmod(F.xxhash64(text, F.lit(3)), F.lit(blocks_per_shard)),
        "__part": F.pmod(F.xxhash64("doc_id"), F.lit(1024)),
    })
    weights = sized.groupBy("__from", "__block").agg(F.sum("__size").alias("bytes"), F.count("*").alias("rows")).collect()
    limits = {k: max(1, sum(r[k] for r in weights) // shards // 4) for k in ("bytes", "rows")}
    heavy = {(r["__from"], r["__block"]): min(1024, max(1 + 8 * r[k] // n for k, n in limits.items())) for r in weights if any(r[k] > n for k, n in limits.items())}
    cuts = spark.createDataFrame([(*k, int(n)) for k, n in heavy.items()], "__from long, __block long, __cuts long")
    # At most 4 * shards blocks can be above either limit.
    placed = sized.join(F.broadcast(cuts), ["__from", "__block"], "left").withColumn("__part", F.coalesce(F.pmod("__part", "__cuts"), F.lit(0)).cast("long"))
    keys = ["__from", "__block", "__part"]
    plan = [tuple(r) for r in placed.groupBy(*keys).agg(F.sum("__size"), F.count("*")).collect()]
    plan.sort()
    target = assign_blocks([(k, r[0], r[3]) for k, r in enumerate(plan)], shards)
    base, rows = [0] * shards, []
    for k, (r, to) in enumerate(zip(plan, target)):
        rows.append((*r[:3], k, to, base[to]))
        base[to] += r[4]
    moves = spark.createDataFrame(rows, "__from long, __block long, __part long, __id long, __to int, __base long")
    folder = folder or scratch_path(spark, "shards")
    name = "shard"
    while name in docs.columns:
        name = f"new_{name}"
    moved = placed.join(F.broadcast(moves), keys).select(*docs.columns, "__from", "__id", "__base", "__size", F.col("__to").alias(name))
    moved.repartition(name, F.pmod("__id", F.lit(16))).write.partitionBy(name).parquet(folder)
    written = spark.read.schema(moved.schema).parquet(folder)
    order = Window.partitionBy("__id").orderBy("doc_id", "text_crc32")
    return (
        written.select("doc_id", F.col("__size").alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.col(name).alias("shard"), (F.col("__from") != F.col(name)).alias("moved"), "__id", "__base")
        .withColumn("slot", F.col("__base") + F.row_number().over(order) - 1)
        .drop("__id", "__base")
    )
