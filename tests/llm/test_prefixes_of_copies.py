"""Exact copies send the members of their prefix once per task, not once each."""

from __future__ import annotations

import numpy as np

from voltlake.llm.near_duplicates import COUNTERS, _prefixes


def test_copies_send_one_prefix_per_task(spark):
    text = " ".join(f"w{k}" for k in range(60))
    rows = [(k, text if k % 2 else f"{text} {k}") for k in range(200)] + [(200, None), (201, ""), (202, "one word")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    levels = np.zeros(COUNTERS, dtype=np.uint8)
    for tasks in (1, 3):
        found = _prefixes(docs.repartition(tasks), levels, 5, 80)
        for _ in range(2):  # a task that runs again gives the same rows
            per_set = found.groupBy("set", "member").count().groupBy("count").count().collect()
            assert max(r[0] for r in per_set) <= tasks
            assert found.select("set").distinct().count() == 102
