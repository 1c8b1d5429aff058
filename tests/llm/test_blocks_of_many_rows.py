"""Resharding a table in which very many rows have one short text."""

from __future__ import annotations

from pyspark.sql import functions as F

from voltlake.llm.sharding import reshard


def test_a_light_block_of_many_rows_is_cut(spark, tmp_dir):
    rows = [(k, None if k % 3 == 0 else f"{k} " * 500) for k in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = reshard(docs, F.lit(0), shards=4, folder=f"{tmp_dir}/new")
    assert got.select("doc_id").distinct().count() == got.count() == 900
    assert spark.read.parquet(f"{tmp_dir}/new").groupBy("__id").count().agg(F.max("count")).first()[0] < 100
