"""Pipeline stages on rows whose doc_id is NULL or repeated."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from voltlake.llm.queries import mix_languages


def test_null_and_repeated_ids_are_neither_lost_nor_multiplied(spark, tmp_dir):
    texts = [" ".join(f"{k}w{j}" for j in range(30)) for k in range(5)]
    rows = [(None, texts[0], "en"), (None, texts[1], "en"), (7, texts[2], "en"), (7, texts[2], "en"), (7, texts[3], "de"), (3, texts[4], "de"), (None, texts[4], "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, tmp_dir)
    want = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (3, texts[4])]
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter(want)
    spark.createDataFrame([(7, 0), (3, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_dir}/labels.parquet")
    rows = [(None, texts[0], "en"), (None, texts[1], "en"), (7, texts[2], "en"), (7, texts[3], "de"), (3, texts[4], "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").coalesce(1)
    mixed = Counter(r.text for r in corpus_pipeline.mix_to_targets(spark, docs, tmp_dir).collect())
    # The same rows with ids of their own; only the rounding of a rate may differ.
    own = spark.createDataFrame([(k, t, lang) for k, (_, t, lang) in enumerate(rows)], "doc_id long, text string, lang string")
    alone = {texts[r.doc_id]: r.rate for r in mix_languages(own, own.where("doc_id >= 2").select("doc_id")).collect()}
    assert set(mixed) == set(texts) and all(abs(mixed[t] - alone[t]) < 1 for t in texts)
