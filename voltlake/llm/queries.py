"""The text-corpus jobs over a folder of exported tables, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.llm.codebooks import compress_vectors
from voltlake.llm.katz import score_texts, train_katz
from voltlake.llm.language import identify_language, train_language_model
from voltlake.llm.mixing import domain_posteriors, mixing_rates
from voltlake.llm.near_duplicates import near_duplicates
from voltlake.llm.neighbours import nearest_neighbours
from voltlake.llm.personal_data import find_personal_data, train_personal_data
from voltlake.llm.pieces import encode_pieces, read_model
from voltlake.llm.repetition import repetition_rules
from voltlake.llm.sharding import reshard
from voltlake.llm.toxicity import toxicity_severity, train_severity
from voltlake.llm.warc import archive_pages, read_pages
from voltlake.session import configure_session, shared_dir

# Wanted shares of tokens by language; languages not named keep their tokens.
LANGUAGE_TARGETS = {"en": 0.55, "de": 0.16, "fr": 0.16, "es": 0.13}


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    configure_session(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _remainder(divisor: int):
    """crc32 of the id written as text, modulo the divisor: which fold a document is in."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def run_repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition counts and the keep-or-drop verdict of every document."""
    return repetition_rules(_table(spark, data_dir, "documents"))


def run_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from two thirds of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    model = train_language_model(docs.where(_remainder(3) != 1))
    found = identify_language(docs, model)
    return found.select("doc_id", (_remainder(3) == 1).alias("held_out"), "lang_pred", "score", "ambiguous", "runner_up")


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity of toxic language of every document, learnt from the labels table."""
    docs = _table(spark, data_dir, "documents")
    return toxicity_severity(docs, train_severity(docs, _table(spark, data_dir, "labels")))


def run_reshard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grow the corpus from 16 shards, dealt by text, to 24 of near-equal bytes."""
    present = F.pmod(F.xxhash64(F.col("text")), F.lit(16))
    found = reshard(_table(spark, data_dir, "documents"), present, shards=24)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "moved")


def mix_languages(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Rates that bring the tokens per language to their targets, no document left out.

    The documents in the labels table, whose language is known, train the classifier.
    """
    labelled = docs.select("doc_id", F.col("lang").alias("domain")).join(labels.select("doc_id"), "doc_id")
    posteriors, domains = domain_posteriors(docs, labelled)
    return mixing_rates(posteriors, domains, LANGUAGE_TARGETS)


def run_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling rate of every document for the target language mix."""
    return mix_languages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def run_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document, with a check that they decode to its text."""
    return encode_pieces(_table(spark, data_dir, "documents"), read_model())


def run_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty nearest vectors of every twentieth embedding."""
    shared_dir(spark)
    vectors = _table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents: four-word shingles, similarity 0.85."""
    return near_duplicates(_table(spark, data_dir, "documents"), words=4, percent=85)


def run_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, by patterns and a tagger trained on them."""
    docs = _table(spark, data_dir, "documents")
    return find_personal_data(docs, train_personal_data(docs))


def run_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every document under a model of four fifths of them."""
    docs = _table(spark, data_dir, "documents")
    found = score_texts(docs, train_katz(docs.where(_remainder(5) != 1)))
    return found.select("doc_id", (_remainder(5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def run_vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight-part codes of all embeddings, 16 codebook entries a part."""
    return compress_vectors(_table(spark, data_dir, "embeddings"))


def run_web_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, then read the record of each one back through the capture index."""
    pages = _table(spark, data_dir, "pages")
    return read_pages(spark, pages, archive_pages(pages)).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
