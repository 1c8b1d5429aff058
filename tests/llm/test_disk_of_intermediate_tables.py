"""Finished steps leave neither shuffle files nor tables that nothing reads any more."""

from __future__ import annotations

import random
import time
from pathlib import Path

from pyspark.sql import functions as F

from voltlake import session
from voltlake.llm.katz import score_texts, train_katz
from voltlake.llm.near_duplicates import near_duplicates
from voltlake.session import Scratch


def _shuffle_files(spark) -> int:
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    return sum(1 for folder in folders for _ in Path(folder).rglob("shuffle_*.data"))


def test_shuffle_files_go_when_a_table_is_stored(spark):
    frame = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    before = _shuffle_files(spark)
    assert len(frame.collect()) == 7 and _shuffle_files(spark) > before  # what a plain query leaves
    before = _shuffle_files(spark)
    scratch = Scratch(spark, "test")
    table = scratch.store(frame)
    end = time.time() + 20
    while _shuffle_files(spark) > before and time.time() < end:
        time.sleep(0.1)
    assert _shuffle_files(spark) <= before and table.count() == 7
    assert spark.conf.get(Scratch.CLEANUP, None) in (None, "false")
    (_, path), = scratch.paths.values()
    folder = Path(path.removeprefix("file:"))
    assert folder.exists()
    scratch.drop(table)
    assert not folder.exists()


def test_near_duplicates_keep_no_prefixes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "shared_dir", lambda spark: f"file://{tmp_path}")
    rows = [(k, " ".join(f"w{k % 20}x{j}" for j in range(60)) + f" {k}") for k in range(100)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.select("component_id").distinct().count() == 20
    columns = {c for file in tmp_path.rglob("*.parquet") for c in spark.read.parquet(f"file://{file}").columns}
    assert "set" in columns and not columns & {"member", "home", "group"}


def test_language_model_stores_no_ngrams(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "shared_dir", lambda spark: f"file://{tmp_path}")
    rng = random.Random(5)
    texts = [[f"w{rng.randrange(50)}" for _ in range(200)] for _ in range(40)]
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    assert score_texts(docs, train_katz(docs)).count() == 40
    triples = {tuple(t[k : k + 3]) for t in texts for k in range(198)}
    stored = sum(spark.read.parquet(f"file://{folder}").count() for folder in tmp_path.iterdir())
    assert 0 < stored < len(triples) / 2
