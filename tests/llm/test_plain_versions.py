"""Corpus operators against plain loops that state the same results text by text.

All texts are made up for the tests, digits that look like cards or phones included.
"""

from __future__ import annotations

import hashlib
import math
import random
import re

import numpy as np
import pytest

from voltlake.llm.language import _buckets, identify_language, train_language_model
from voltlake.llm.mixing import mixing_rates
from voltlake.llm.personal_data import find_personal_data, train_personal_data
from voltlake.llm.toxicity import toxicity_severity, train_severity
from voltlake.llm.words import letter_word_features


def _docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def _luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _plain_spans(text: str) -> list[tuple[int, int, int]]:
    def digits(m):
        return re.sub("[^0-9]", "", m.group())

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.group().split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and _luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    return sorted((m.start(), kind, m.end()) for kind, (rule, fits) in enumerate(rules) for m in re.finditer(rule, text) if fits(m))


def test_counts_and_digest_of_personal_data(spark):
    rng = random.Random(21)
    texts = ["".join(rng.choices("0123456789 -.+()a@é", [4] * 10 + [3, 3, 2, 2, 1, 1, 1, 1, 1], k=rng.randrange(120))) for _ in range(1000)]
    texts += ["".join(rng.choices("0127..é ", k=rng.randrange(60))) for _ in range(500)] + ["", None]
    docs = _docs(spark, texts)
    seen = [0] * 4
    for r, text in zip(find_personal_data(docs, train_personal_data(docs.limit(0))).orderBy("doc_id").collect(), texts):
        spans = _plain_spans(text or "")
        counts = [sum(s[1] == kind for s in spans) for kind in range(4)]
        written = ",".join(f"{('email', 'ip', 'card', 'phone')[kind]}:{a}:{b}" for a, kind, b in spans)
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == counts, text
        assert r.base_sha256 == hashlib.sha256(written.encode()).hexdigest(), text
        seen = [a + b for a, b in zip(seen, counts)]
    assert min(seen) > 0


def test_nearest_codeword_by_weighted_loss(spark):
    rng = random.Random(22)
    words = {"aa": "gato perro casa verde".split(), "bb": "hund katze haus wald".split(), "cc": "dog cat house wood".split()}
    texts = [" ".join(rng.choices(words[lang], k=12)) for lang in words for _ in range(30)]
    rows = [(k, t, list(words)[k // 30]) for k, t in enumerate(texts)]
    model = train_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = texts[::9] + ["gato hund dog", "é", "x"]
    for r, text in zip(identify_language(_docs(spark, asked), model).orderBy("doc_id").collect(), asked):
        raw = np.frombuffer(text.encode(), np.uint8)
        grams = [int(_buckets(raw[k : k + n], n)[0]) for n in (1, 2, 3) for k in range(len(raw) - n + 1)]
        margins = [sum(float(model.weights[g, bit]) for g in grams) / len(grams) + model.bias[bit] for bit in range(len(model.bias))]
        losses = [sum(w * math.log1p(math.exp(-m * c)) for w, m, c in zip(model.bit_weight, margins, word)) for word in model.code]
        beliefs = [math.exp(-x) for x in losses]
        assert r.lang_pred == model.languages[int(np.argmin(losses))], text
        assert r.score == pytest.approx(max(beliefs) / sum(beliefs), rel=1e-3), text


def test_expected_severity_from_shared_weights(spark):
    rng = random.Random(23)
    plain = "river stone light house green field walk under morning".split()
    # Stand-ins for insults.
    bad = ["grumblo", "snarkus", "vilemo"]
    texts = [" ".join(rng.choices(plain, k=30) + rng.choices(bad, k=k % 4)) for k in range(160)]
    labels = spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(160)], "doc_id long, toxic int")
    model = train_severity(_docs(spark, texts), labels)
    weight = dict(zip(model.features.tolist(), model.weights.tolist()))
    asked = texts[:40] + ["", "Grumblo! grumblo, ünder snarkus7vilemo"]
    for r, text in zip(toxicity_severity(_docs(spark, asked), model).orderBy("doc_id").collect(), asked):
        found = set()
        for word in re.findall(rb"[A-Za-z\x80-\xff]+", text.encode()):
            found.update(letter_word_features(np.frombuffer(word, np.uint8), np.array([0, len(word)]))[1].tolist())
        total = sum(weight.get(f, 0.0) for f in found)
        above = [1 / (1 + math.exp(t - total)) for t in model.thresholds]
        assert r.severity == pytest.approx(sum(above), abs=1e-6), text
        assert (r.grade, r.toxic) == (sum(a >= 0.5 for a in above), above[0] >= 0.5), text


def test_rates_of_certain_domains_are_quotients(spark):
    tokens = {"a": [10, 20, 30], "b": [5, 5], "c": [100]}
    rows = [(k, n, [float(d == e) for e in tokens]) for k, (d, n) in enumerate((d, n) for d in tokens for n in tokens[d])]
    posteriors = spark.createDataFrame(rows, "doc_id long, n_tokens long, posteriors array<double>")
    targets = {"a": 0.5, "b": 0.25, "c": 0.25}
    total = max(sum(tokens[d]) / targets[d] for d in tokens)
    got = {r.doc_id: r.rate for r in mixing_rates(posteriors, list(tokens), targets).collect()}
    want = [total * targets[d] / sum(tokens[d]) for d in tokens for _ in tokens[d]]
    assert [got[k] for k in range(len(want))] == pytest.approx(want, rel=1e-3)
