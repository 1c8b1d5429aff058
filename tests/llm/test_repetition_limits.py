"""Copied passages that the plain repetition rules let pass."""

from __future__ import annotations

from voltlake.llm.repetition import repetition_rules


def test_each_limit_rejects_what_the_plain_rules_pass(spark):
    words = [f"w{k}" for k in range(1000)]
    texts = [
        words,
        words[:640] + words[100:160],  # one long passage twice
        words[:955] + words[100:145],  # the longest run alone is too long
        words[:900] + [w for k in range(10) for w in (*words[50 * k : 50 * k + 8], f"x{k}")],  # many short runs
    ]
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    got = repetition_rules(docs).orderBy("doc_id").collect()
    assert not any(r.base_failed for r in got) and [r.kept for r in got] == [True, False, False, False]
    assert got[2].repeated_fraction <= 0.1 < got[3].repeated_fraction and got[3].longest_repeat_fraction <= 0.04 < got[2].longest_repeat_fraction
