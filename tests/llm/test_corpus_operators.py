"""Text-corpus operators against brute force, round trips and held-out accuracy.

All texts here are made up for the tests, personal data and insults included.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from voltlake.llm import personal_data as pd_
from voltlake.llm.components import connected_components
from voltlake.llm.katz import discounts, score_texts, train_katz
from voltlake.llm.language import codewords, identify_language, train_language_model
from voltlake.llm.mixing import domain_posteriors, mixing_rates
from voltlake.llm.near_duplicates import keep_one_of_each, near_duplicates
from voltlake.llm.neighbours import nearest_neighbours
from voltlake.llm.pieces import decode_pieces, encode_pieces, read_model
from voltlake.llm.repetition import repetition_rules, suffix_order
from voltlake.llm.sharding import min_cost_flow, reshard
from voltlake.llm.tagger import SYMBOLS, loss_and_gradients, new_tagger
from voltlake.llm.toxicity import toxicity_severity, train_severity, without_toxic

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", "  \n\t ", "one", "One  one", "é" * 50, "a b c d", "A b c D", "x\x0by\x1cz", "@@ .. 1.2.3.4.5 +", "word " * 3000]


def _docs(spark, texts, **more):
    """Documents numbered from 0, with a column that clashes with inner names."""
    names = list(more)
    rows = [(k, t, "clash", *(more[n][k] for n in names)) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", "member string", *(f"{n} string" for n in names)]))


def _lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def _prose(rng, n, words="the of and to river stone light house green field walk under morning paper table".split()):
    return " ".join(rng.choice(words) + (str(rng.randrange(30)) if rng.random() < 0.5 else "") for _ in range(n))


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(1)
    texts = list(ODD)
    for _ in range(12):
        base = _prose(rng, rng.choice([3, 12, 60, 200])).split()
        for _ in range(rng.choice([1, 3, 12])):
            copy = list(base)
            for _ in range(rng.randrange(0, max(1, len(base) // 15))):
                copy[rng.randrange(len(copy))] = "new" + str(rng.random())
            texts.append(" ".join(copy))
    sets = []
    for t in texts:
        w = WORD.findall(_lower(t))
        sets.append({tuple(w[k : k + 4]) for k in range(len(w) - 3)} or ({tuple(w)} if w else set()))
    root, links = list(range(len(texts))), Counter()
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                links.update([i, j])
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    docs = _docs(spark, texts)
    got = {r.doc_id: r for r in near_duplicates(docs, words=4, percent=85).collect()}
    assert len(got) == len(texts)
    for k in range(len(texts)):
        assert (got[k].n_shingles, got[k].component_id, got[k].n_links) == (len(sets[k]), root[k], links[k]), k
    assert sorted(r.doc_id for r in keep_one_of_each(docs, 4, 85).collect()) == sorted(set(root))


def test_components_of_a_long_chain(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, 100), (201, 200), (None, 3)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{k: 0 for k in range(41)}, 100: 100, 200: 200, 201: 200}


def test_suffix_order_equals_sorting():
    rng = np.random.default_rng(3)
    symbols = np.concatenate([rng.integers(0, 3, 60), 10 + rng.integers(0, 2, 40)])
    ends = np.repeat([60, 100], [60, 40])
    order, shared = suffix_order(symbols, ends)
    suffix = lambda k: tuple(symbols[k : ends[k]])
    assert order.tolist() == sorted(range(100), key=suffix)
    for a, b, n in zip(order[:-1], order[1:], shared):
        x, y = suffix(a), suffix(b)
        assert n == next((k for k, (p, q) in enumerate(zip(x, y)) if p != q), min(len(x), len(y)))


def test_repetition_counts_equal_brute_force(spark):
    rng = random.Random(2)
    line = _prose(rng, 14)
    texts = [*ODD, _prose(rng, 200), "\n".join([line, "new $$ line", line, "", "", " " + line]), line + " " + _prose(rng, 150) + " " + line, _prose(rng, 90) + "\n" + "a b " * 4]
    got = {r.doc_id: r for r in repetition_rules(_docs(spark, texts)).collect()}
    for k, t in enumerate(texts):
        t = t or ""
        w, seen, repeats = WORD.findall(t), set(), 0
        for x in t.split("\n"):
            repeats += bool(WORD.search(x)) and x in seen
            seen.add(x)
        grams = Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
        inside = {i + j for i in range(len(w) - 4) if grams[tuple(w[i : i + 5])] > 1 for j in range(5)}
        r = got[k]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in t), repeats, len(inside)), k
        assert r.base_failed == (len(w) < 10 or 100 * len(inside) > 20 * len(w)) and not (r.base_failed and r.kept)
    assert got[len(ODD)].kept


def test_codewords_differ():
    for n in (1, 2, 4, 9):
        code = codewords(n)
        assert len(code) == n and len({tuple(c) for c in code}) == n


def test_language_of_unseen_texts(spark):
    rng = random.Random(4)
    # Made-up languages with their own syllables.
    tongues = {"aa": "ka lo mi tu".split(), "bb": "schi ung ver ein".split(), "cc": "eau oux tre que".split()}
    make = lambda s: " ".join("".join(rng.choice(s) for _ in range(rng.randrange(1, 4))) for _ in range(40))
    langs = [k for _ in range(40) for k in tongues]
    model = train_language_model(_docs(spark, [make(tongues[k]) for k in langs], lang=langs))
    got = identify_language(_docs(spark, [make(tongues[k]) for k in langs] + [None, "", "123 !"]), model).orderBy("doc_id").collect()
    assert np.mean([r.lang_pred == k for r, k in zip(got, langs)]) > 0.95
    assert [(r.lang_pred, r.score) for r in got[-3:]] == [("und", 0.0)] * 3 and all(0 <= r.score <= 1 for r in got)


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(5)
    x = rng.standard_normal((600, 12)) * rng.uniform(0.5, 2, (600, 1))
    x[50:90] = x[50]
    rows = [(k, v.tolist()) for k, v in enumerate(x)] + [(900, None), (901, [0.0] * 12), (902, [float("nan")] * 12), (903, [None] * 12)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=10, shard_rows=200).collect()
    hits = 0
    for q in range(0, 600, 20):
        own = sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])
        score = x @ x[q]
        best = [k for k in np.lexsort((np.arange(600), -score.round(9))) if k != q][:10]
        hits += len({r.vec_id for r in own} & set(best))
        assert [r["rank"] for r in own] == list(range(1, 11)) and all(abs(r.score - score[r.vec_id]) < 1e-9 for r in own)
    assert hits / 300 > 0.95


def test_cheapest_flow_and_even_shards(spark):
    cost = np.array([[0.0, 2, 5], [3, 0, 1]])
    flow = min_cost_flow([7, 5], [4, 4, 4], cost)
    assert flow.sum(1).tolist() == [7, 5] and flow.sum(0).tolist() == [4, 4, 4] and (flow * cost).sum() == 10
    rng = random.Random(6)
    texts = [*ODD[:8], *(_prose(rng, rng.randrange(5, 60)) for _ in range(400)), *["same text"] * 300]
    from pyspark.sql import functions as F

    got = reshard(_docs(spark, texts), F.lit(0), shards=4).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(texts)))
    sizes = [sum(r["size"] for r in got if r.shard == s) for s in range(4)]
    assert max(sizes) < 1.05 * min(sizes)
    for s in range(4):
        own = sorted(r.slot for r in got if r.shard == s)
        assert own == list(range(len(own)))


def test_mixing_meets_its_targets(spark):
    rng = random.Random(7)
    kinds = ["x"] * 60 + ["y"] * 20
    texts = [_prose(rng, 50, ["sun", "sea"] if k == "x" else ["law", "tax"]) for k in kinds] + [None, ""]
    docs = _docs(spark, texts, domain=[*kinds, None, None])
    p, domains = domain_posteriors(docs, docs.select("doc_id", "domain"))
    got = mixing_rates(p, domains, {"x": 0.5, "y": 0.5}).orderBy("doc_id").collect()
    tokens = {d: sum(r.rate * r.n_tokens for r, k in zip(got, kinds) if k == d) for d in "xy"}
    assert tokens["x"] == pytest.approx(tokens["y"], rel=1e-2) and min(r.rate for r in got) >= 1 and len(got) == 82
    assert all(r.copies >= 1 for r in got)


def test_tagger_gradients():
    tagger, rng = new_tagger(5, 4, 3), np.random.default_rng(0)
    tagger.weights = {k: v.astype(np.float64) for k, v in tagger.weights.items()}
    codes, tags = rng.integers(0, SYMBOLS, (3, 7)), rng.integers(0, 5, (3, 7))
    _, grads = loss_and_gradients(tagger, codes, tags)
    for name, w in tagger.weights.items():
        at = (codes[0, 0], 1) if name == "letters" else tuple(s // 2 for s in w.shape)
        old, values = w[at], []
        for step in (1e-3, -1e-3):
            w[at] = old + step
            values.append(loss_and_gradients(tagger, codes, tags)[0])
        w[at] = old
        assert (values[0] - values[1]) / 2e-3 == pytest.approx(grads[name][at], abs=1e-3)


def test_pattern_spans_equal_plain_expressions():
    rng = random.Random(8)
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    address = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    for _ in range(3000):
        text = "".join(rng.choice("a@.1 2+-(9") for _ in range(40))
        want = [(m.start(), 0, m.end()) for m in email.finditer(text)]
        want += [(m.start(), 1, m.end()) for m in address.finditer(text) if all(int(p) <= 255 for p in m.group().split("."))]
        assert [s for s in pd_.pattern_spans(text) if s[1] < 2] == sorted(want), text


def test_personal_data_and_masking(spark):
    rng = random.Random(9)
    samples = ["a.b@mail.example.com", "10.2.3.4", "4111 1111 1111 1111", "+1 (115) 555-9688"]
    texts = [_prose(rng, 20) + f" is {samples[k % 4]} or " + _prose(rng, 20) for k in range(80)]
    tagger = pd_.train_personal_data(_docs(spark, texts))
    docs = _docs(spark, texts + ODD)
    got = pd_.find_personal_data(docs, tagger).orderBy("doc_id").collect()
    assert [(r.n_email, r.n_ip, r.n_card, r.n_phone) for r in got[:4]] == [(1, 0, 0, 0), (0, 1, 0, 0), (0, 0, 1, 0), (0, 0, 0, 1)]
    masked = pd_.mask_personal_data(docs, tagger).orderBy("doc_id").collect()
    assert "[EMAIL]" in masked[0].text and samples[0] not in masked[0].text and masked[80].text is None
    assert masked[0].member == "clash" and len(masked) == len(got) == len(texts) + len(ODD)


def test_toxic_texts_are_found(spark):
    rng = random.Random(10)
    # Stand-ins for insults.
    bad = [k % 3 == 0 for k in range(300)]
    texts = [_prose(rng, 60) + (" " + " ".join(rng.choices(["grumblo", "snarkus", "vilemo"], k=1 + k % 5)) if b else "") for k, b in enumerate(bad)]
    labels = spark.createDataFrame([(k, int(b)) for k, b in enumerate(bad)] + [(None, 1), (5000, None)], "doc_id long, toxic int")
    docs = _docs(spark, texts + ODD)
    model = train_severity(docs, labels)
    got = toxicity_severity(docs, model).orderBy("doc_id").collect()
    assert [r.toxic for r in got] == bad + [False] * len(ODD)
    assert (np.diff(model.thresholds) >= 0).all()
    assert without_toxic(docs, model).count() == 200 + len(ODD)
    assert not toxicity_severity(docs, train_severity(docs, labels.limit(0))).where("toxic").count()


def test_language_model_counts_and_sums_to_one(spark):
    rng = random.Random(11)
    texts = [_prose(rng, 30) for _ in range(60)]
    model = train_katz(_docs(spark, texts))
    got = score_texts(_docs(spark, texts + ODD), model).orderBy("doc_id").collect()
    counts = Counter(w for t in texts for w in [*WORD.findall(_lower(t)), None])
    n, v = sum(counts.values()), len(counts)
    for r, t in zip(got, texts + ODD):
        tokens = [*WORD.findall(_lower(t)), None]
        want = sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in tokens)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[w] > 0 for w in tokens), n) and r.base_score == pytest.approx(want)
    alone = model.word_probability(np.array(list(counts.values())))
    assert alone.sum() + model.low_words[0] == pytest.approx(1)
    joined = train_katz(_docs(spark, texts), memory_share=1.0)
    assert len(model.places) > 0 == len(joined.places) and joined.values.count() == len(model.places)
    for a, b in zip(got, score_texts(_docs(spark, texts + ODD), joined).orderBy("doc_id").collect()):
        assert a.score == pytest.approx(b.score) and (a.doc_id, a.n_known) == (b.doc_id, b.n_known)


def _plain_katz(texts, order, model):
    """Probability of a token after a history by plain recursion over counts; None is a text's end."""
    grams = [Counter() for _ in range(order + 1)]
    for t in texts:
        tokens = ["", *WORD.findall(_lower(t)), None]
        for n in range(1, order + 1):
            grams[n].update(tuple(tokens[k : k + n]) for k in range(n == 1, len(tokens) - n + 1))
    ratios = [discounts([list(g.values()).count(r) for r in range(1, 7)]) for g in grams]
    followers = {}
    for n in range(2, order + 1):
        for g, c in grams[n].items():
            followers.setdefault(g[:-1], {})[g[-1]] = c * (ratios[n][c] if c <= 5 else 1), c

    def probability(history, word):
        if not history:
            return float(model.word_probability(np.array([grams[1][(word,)]]))[0])
        if history not in followers:
            return probability(history[1:], word)
        own = followers[history]
        seen, taken = sum(c for _, c in own.values()), sum(left for left, _ in own.values())
        fit = min(1, (1 - 0.5 / (seen + 1)) / (taken / seen))
        if word in own:
            return fit * own[word][0] / seen
        return (1 - fit * taken / seen) / (1 - sum(probability(history[1:], w) for w in own)) * probability(history[1:], word)

    return probability, followers, [w for w, in grams[1]]


def _check_katz(spark, texts, order):
    model = train_katz(_docs(spark, texts), order=order, memory_share=0.005)
    probability, followers, vocabulary = _plain_katz(texts, order, model)
    for history in list(followers)[::17]:
        assert sum(probability(history, w) for w in [*vocabulary, "never seen"]) == pytest.approx(1)
    asked = [*texts[:10], *ODD[:-1], "never seen river stone", "stone light zebra house green"]
    for r, t in zip(score_texts(_docs(spark, asked), model).orderBy("doc_id").collect(), asked):
        tokens = ["", *WORD.findall(_lower(t)), None]
        want = sum(math.log10(probability(tuple(tokens[max(0, k - order + 1) : k]), tokens[k])) for k in range(1, len(tokens)))
        assert r.score == pytest.approx(want), t


def test_word_pairs_of_rare_words_count(spark):
    _check_katz(spark, [_prose(random.Random(k), 30) for k in range(60)], 2)


def test_triples_and_single_occurrences_count(spark):
    _check_katz(spark, [_prose(random.Random(k), 30) for k in range(60)], 3)


def test_pieces_equal_the_library_and_decode(spark):
    import os

    import sentencepiece

    rng = random.Random(12)
    texts = ODD + ["Ünïcode 日本語 🎉\n\nnew  lines ", "internationalization's HTTP://x.y/?q=1"] + ["".join(rng.choices("abcdehinorst ", k=200)) for _ in range(50)]
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = encode_pieces(_docs(spark, texts), read_model())
    got = encoded.orderBy("doc_id").collect()
    assert [r.token_ids for r in got] == [library.encode(t or "") for t in texts]
    assert all(r.exact for r in got)
    assert [r.text for r in decode_pieces(encoded, read_model()).orderBy("doc_id").collect()] == [t or "" for t in texts]


def test_empty_tables(spark):
    docs = _docs(spark, []).withColumn("lang", __import__("pyspark.sql.functions", fromlist=["lit"]).lit("x"))
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    found = [near_duplicates(docs), repetition_rules(docs), identify_language(docs, train_language_model(docs)), score_texts(docs, train_katz(docs)), toxicity_severity(docs, train_severity(docs, labels)), pd_.find_personal_data(docs, pd_.train_personal_data(docs)), encode_pieces(docs, read_model())]
    assert [f.count() for f in found] == [0] * len(found)
