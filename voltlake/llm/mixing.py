"""Document rates that bring a corpus to target domain weights.

A classifier learnt from labelled documents gives every document a probability for
each domain.  Projected-gradient least squares then finds a rate per document, none
below a least rate, so that the expected tokens of each domain match their targets.
All work on rows is DataFrame operations; only sums of a few numbers per domain
reach the Spark driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.session import shared_dir


def domain_posteriors(docs: DataFrame, labelled: DataFrame, max_labelled: int = 20_000, features: int = 1 << 14) -> tuple[DataFrame, list[str]]:
    """Tokens and a probability per domain of every document, and the domains' order.

    ``labelled`` has doc_id and domain.  About ``max_labelled`` of its rows, picked by
    a hash of doc_id, train a naive Bayes model on hashed words.  Rows with a NULL in
    either column don't count.  A NULL or empty text has no tokens.  Without any usable
    row there are no domains, and every document's probabilities are an empty list.
    """
    words = F.filter(F.split(F.lower(F.coalesce("text", F.lit(""))), r"\s+"), lambda w: w != "")
    known = labelled.select("doc_id", F.col("domain").cast("string").alias("__domain")).where("doc_id is not null and __domain is not null")
    place = F.pmod(F.xxhash64("doc_id", F.lit(17)), F.lit(1_000_000))
    share = int(1_000_000 * min(1.0, max_labelled / max(1, known.count())))
    own = docs.select("doc_id", words.alias("__words"))
    sample = own.where(place < share).join(known.where(place < share), "doc_id").where(F.size("__words") > 0)
    if sample.isEmpty():
        return own.select("doc_id", F.size("__words").cast("long").alias("n_tokens"), F.array().cast("array<double>").alias("posteriors")), []
    model = Pipeline(stages=[
        HashingTF(inputCol="__words", outputCol="__tf", numFeatures=features),
        StringIndexer(inputCol="__domain", outputCol="__label", stringOrderType="alphabetAsc"),
        NaiveBayes(featuresCol="__tf", labelCol="__label", probabilityCol="__p"),
    ]).fit(sample)
    domains = list(model.stages[1].labels)
    scored = model.stages[2].transform(model.stages[0].transform(own))
    return scored.select("doc_id", F.size("__words").cast("long").alias("n_tokens"), vector_to_array("__p").alias("posteriors")), domains


def _dot(p, values) -> F.Column:
    return sum((p[k] * F.lit(float(v)) for k, v in enumerate(values)), F.lit(0.0))


def mixing_rates(posteriors: DataFrame, domains: list[str], targets: dict[str, float], least_rate: float = 1.0, tolerance: float = 1e-4, max_steps: int = 25) -> DataFrame:
    """Add the rate of every document and how many copies it comes to.

    The total is the smallest at which no domain has to shrink below ``least_rate``
    times its tokens.  A step moves each rate along its posteriors, in the metric of
    the domains' own second moments, and lifts rates under the least one back to it.
    ``copies`` rounds the rate up or down by a hash of doc_id, right on average.
    Domains without a target or without tokens keep their rates' least total; without any
    domain every rate is the least one.  After ``max_steps`` steps the rates are as near to
    the targets as they got.  An empty table gives no rows.
    """
    spark = posteriors.sparkSession
    shared_dir(spark)
    rows = posteriors.select("doc_id", "n_tokens", "posteriors").checkpoint()
    p, n, k = F.col("posteriors"), F.col("n_tokens"), len(domains)
    moments = [F.sum(n * p[i] * p[j]) for i in range(k) for j in range(i, k)]
    got = rows.agg(F.count("*"), *[F.sum(n * p[i]) for i in range(k)], *moments).first()[1:]
    have = np.array([float(x or 0) for x in got[:k]])
    gram, at = np.zeros((k, k)), k
    for i in range(k):
        for j in range(i, k):
            gram[i, j] = gram[j, i] = float(got[at] or 0)
            at += 1
    weight = np.array([max(0.0, targets.get(d, 0.0)) for d in domains])
    usable = (weight > 0) & (have > 0)
    steps: list[np.ndarray] = []

    def rate():
        r = F.lit(float(least_rate))
        if steps:
            moves = F.array(*[F.array(*[F.lit(float(v)) for v in s]) for s in steps])
            r = F.aggregate(moves, r, lambda r, s: F.greatest(F.lit(float(least_rate)), r + sum((p[i] * s[i] for i in range(k)), F.lit(0.0))))
        return r

    if usable.any():
        total = (least_rate * have[usable] / weight[usable]).max()
        want = np.where(usable, total * weight, least_rate * have)
        back = np.linalg.pinv(gram, rcond=1e-9)
        now = least_rate * have
        while np.abs(now - want).sum() > tolerance * want.sum() and len(steps) < max_steps:
            steps.append(back @ (want - now))
            now = np.array([float(x or 0) for x in rows.select(rate().alias("r"), "n_tokens", "posteriors").agg(*[F.sum(F.col("r") * n * p[i]) for i in range(k)]).first()])
    whole = F.floor("rate")
    coin = F.pmod(F.xxhash64("doc_id", F.lit(29)), F.lit(1_000_000)) / 1_000_000
    return rows.withColumn("rate", rate()).withColumn("copies", (whole + F.when(coin < F.col("rate") - whole, 1).otherwise(0)).cast("long"))
