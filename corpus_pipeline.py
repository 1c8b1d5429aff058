"""Clean a text corpus and turn it into tokens, stage by stage.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps, with their
columns; the last one returns token ids.  Every stage's result is written as Parquet
and read again, so a later stage never repeats an earlier one's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.llm.near_duplicates import keep_one_of_each
from voltlake.llm.personal_data import mask_personal_data, train_personal_data
from voltlake.llm.pieces import encode_pieces, read_model
from voltlake.llm.queries import mix_languages
from voltlake.llm.rows import ROW, with_row_keys
from voltlake.llm.toxicity import train_severity, without_toxic
from voltlake.session import configure_session, scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the severity model, learnt from the labels table, doesn't reject."""
    configure_session(spark)
    return without_toxic(docs, train_severity(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, the smallest id, of each group similar in 0.8 of its five-word shingles."""
    configure_session(spark)
    return keep_one_of_each(docs, words=5, percent=80)


def mask_personal(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and lengths brought up to date."""
    configure_session(spark)
    return mask_personal_data(docs, train_personal_data(docs)).withColumn("n_chars", F.length("text").cast("long"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document at least once, some again, so that languages meet their token shares.

    Rows are counted by keys of their own, so NULL and repeated doc_ids do no harm.
    """
    configure_session(spark)
    keyed = with_row_keys(docs)
    labelled = keyed.join(spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id", "left_semi").select(F.col(ROW).alias("doc_id"))
    copies = mix_languages(keyed.drop("doc_id").withColumnRenamed(ROW, "doc_id"), labelled).select(F.col("doc_id").alias(ROW), F.col("copies").alias("__copies"))
    return keyed.join(copies, ROW).withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies").cast("int")))).select(*docs.columns)


def to_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document."""
    configure_session(spark)
    return encode_pieces(docs, read_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal),
    ("mixing", mix_to_targets),
    ("pieces", to_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table of a folder; returns the last one's result."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        path = scratch_path(spark, "stage")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
