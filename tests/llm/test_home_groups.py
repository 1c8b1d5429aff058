"""Near duplicates whose most shared passage also stands in other texts."""

from __future__ import annotations

import numpy as np

from voltlake.llm.near_duplicates import near_duplicates, shingle_sets


def test_a_text_stays_in_its_home_group(spark):
    long = [f"y{k}" for k in range(1003)]
    raw = [" ".join(long[k : k + 4]).encode() for k in range(1000)]
    place = np.argsort(np.argsort(shingle_sets(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)]), 4)[1]))
    # A passage that the longer copy's prefix lacks, but that of the text itself has.
    start = next(s for s in range(960) if place[s : s + 37].min() > 70 and 4 < (place[s : s + 37] < 200).sum() < 12)
    other = [f"q{k}" for k in range(40)]
    texts = [*[long] * 4, long + [f"x{k}" for k in range(176)], long[start : start + 40] + other, *[other] * 4, other[1:]]
    sets = [{tuple(t[k : k + 4]) for k in range(len(t) - 3)} for t in texts]
    links = [sum(a is not b and 100 * len(a & b) >= 85 * len(a | b) for b in sets) for a in sets]
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    assert [r.n_links for r in near_duplicates(docs, 4, 85).orderBy("doc_id").collect()] == links
