"""Empty tables, missing labels, clashing columns and mixed vectors give defined results.

The texts are made up for the tests, insults and addresses included.
"""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F

from voltlake.llm.mixing import domain_posteriors, mixing_rates
from voltlake.llm.neighbours import nearest_neighbours
from voltlake.llm.sharding import reshard

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def _folder(spark, path, docs, labels):
    spark.createDataFrame(docs, DOCS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_every_stage_takes_an_empty_table(spark, tmp_dir):
    folder = _folder(spark, tmp_dir, [], [])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0, name


def test_pipeline_from_end_to_end(spark, tmp_dir):
    story = "the quick brown fox number {} jumps over a lazy dog and runs home to sleep until morning comes again"
    docs = [(k, story.format(f"{k} {k * 7} {k * 13}"), "en", "a", 0) for k in range(40)]
    docs += [(100 + k, docs[0][1], "en", "a", 0) for k in range(5)]
    docs += [(200, "write to jane.doe@example.org today", "en", "b", 0), (201, None, None, None, None)]
    docs += [(300 + k, f"you {k} vile horrid scum and rotten filth {k * 3}", "en", "b", 0) for k in range(20)]
    folder = _folder(spark, tmp_dir, docs, [(d[0], 1, int(d[0] >= 300)) for d in docs])
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert not set(found) & set(range(101, 105)), "copies are gone"
    assert len(set(found) & set(range(300, 320))) <= 1, "toxic texts are gone"
    assert set(range(40)) | {200, 201} <= set(found)
    assert found[201].n_tokens == 0 and found[5].n_tokens > 10


def test_rates_without_labels_are_one(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    for labelled in ([], [(1, None)], [(7, "en")]):
        posteriors, domains = domain_posteriors(docs, spark.createDataFrame(labelled, "doc_id long, domain string"))
        got = mixing_rates(posteriors, domains, {"en": 1.0}).collect()
        assert sorted((r.doc_id, r.rate, r.copies) for r in got) == [(1, 1.0, 1), (2, 1.0, 1)]


def test_shards_keep_a_column_of_that_name(spark, tmp_dir):
    docs = spark.createDataFrame([(k, f"text {k}", f"old {k}") for k in range(50)], "doc_id long, text string, shard string")
    got = reshard(docs, F.lit(0), shards=4, folder=f"{tmp_dir}/a")
    assert got.count() == 50 and {r.shard for r in got.select("shard").collect()} == set(range(4))
    assert {r.shard for r in spark.read.parquet(f"{tmp_dir}/a").select("shard").collect()} == {f"old {k}" for k in range(50)}
    assert reshard(docs.limit(0), F.lit(0), shards=4, folder=f"{tmp_dir}/b").count() == 0


def test_vectors_of_two_lengths_never_meet(spark):
    rows = [(k, [float(k % 5) + 0.5, 1.0] + [0.25] * (k % 2)) for k in range(40)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_neighbours(vectors, vectors, k=3)
    assert got.count() == 120 and got.where("query_id % 2 <> vec_id % 2").count() == 0
    assert nearest_neighbours(vectors.limit(0), vectors.limit(0)).count() == 0
