"""Respelt addresses in texts without any digit; all names and addresses are made up."""

from __future__ import annotations

from voltlake.llm.personal_data import find_personal_data, mask_personal_data, train_personal_data

NAMES = "anna ben carla david emma frank greta henry iris jane karl laura".split()


def test_bracketed_at_is_found_without_a_digit(spark):
    texts = [f"please write to {a}.{b}@{c}mail.example.org about the house" for a in NAMES for b in NAMES for c in NAMES[:3]]
    tagger = train_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    docs = spark.createDataFrame([(1, "please write to jane.david(at)annamail.example.org about the house"), (2, "look (at) the house")], "doc_id long, text string")
    got = find_personal_data(docs, tagger).orderBy("doc_id").collect()
    assert [(r.spans, r.n_added) for r in got] == [("email:16:50", 1), ("", 0)]
    assert mask_personal_data(docs, tagger).orderBy("doc_id").first().text == "please write to [EMAIL] about the house"
