"""Vector codes and hard negatives against brute force; web archives by round trip."""

from __future__ import annotations

import base64
import gzip
import hashlib
import math
import os

import numpy as np
from pyspark.sql import functions as F

from voltlake.llm.codebooks import compress_vectors
from voltlake.llm.hard_negatives import mine_hard_negatives
from voltlake.llm.warc import archive_pages, read_pages

VECTORS = "vec_id long, embedding array<double>, label int, shard string"


def _vectors(spark, n=300, width=16):
    """Made-up vectors: random ones, a third of them equal, and odd ones."""
    rng = np.random.default_rng(5)
    rows = [(k, (rng.normal(size=width) / 4).tolist(), int(rng.integers(0, 4)), "x") for k in range(n)]
    rows += [(n + k, [0.25] * width, k % 3, "x") for k in range(n // 2)]
    odd = [(9001, None, 1, "x"), (9002, [0.1, None] * 8, 1, "x"), (9003, [math.nan] * width, 1, "x"), (9004, [math.inf] * width, 1, "x"), (9005, [0.5] * width, None, "x"), (9006, [0.0] * width, 2, "x"), (9007, [0.5] * 5, 2, None)]
    return rows + odd


def _kept(rows, scale):
    sound = [(i, v, l) for i, v, l, _ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    return [(i, [math.floor(scale * x) for x in v] + [0] * (16 - len(v)), l) for i, v, l in sound]


def _codes(rows):
    """The same codes by plain loops over all rows."""
    kept = sorted(_kept(rows, 4096), key=lambda r: (r[0], r[1]))
    books = [[r[1][p * 2 : p * 2 + 2] for r in kept[:16]] for p in range(8)]

    def near(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(book))

    for _ in range(6):
        for p, book in enumerate(books):
            owned = {}
            for _, v, _ in kept:
                owned.setdefault(near(v[p * 2 : p * 2 + 2], book)[1], []).append(v[p * 2 : p * 2 + 2])
            for k, parts in owned.items():
                book[k] = [sum(x) // len(parts) for x in zip(*parts)]
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    out = []
    for i, v, label in kept:
        best = [near(v[p * 2 : p * 2 + 2], books[p]) for p in range(8)]
        out.append((i, "".join(f"{k:02x}" for _, k in best), sum(e for e, _ in best), label))
    total = {}
    for *_, error, label in out:
        total[label] = total.get(label, 0) + error
    return sorted((i, code, error, total[label], digest) for i, code, error, label in out)


def test_codes_equal_plain_loops(spark):
    rows = _vectors(spark)
    rows += rows[:3]
    assert sorted(map(tuple, compress_vectors(spark.createDataFrame(rows, VECTORS)).collect())) == _codes(rows)


def test_codes_of_few_and_no_vectors(spark):
    few = [(1, [0.5, -0.5], 1, "x"), (None, [0.5], None, "x")]
    got = compress_vectors(spark.createDataFrame(few, VECTORS)).collect()
    assert sorted((r.code, r.error) for r in got) == [("00" * 8, 0), ("0001" + "00" * 6, 0)]
    assert compress_vectors(spark.createDataFrame([], VECTORS)).count() == 0


def _negatives(rows, every):
    one = {}
    for i, v, l in _kept(rows, 256):
        if l is not None:
            one[i] = min(one.get(i, (l, v)), (l, v))
    out = []
    for a, (label, v) in one.items():
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, l == label) for i, (l, w) in one.items() if i != a)
        for s, p, _ in [r for r in scored if r[2]][:5]:
            fits = [(i, -t) for t, i, same in scored if not same and 50 * -s <= 100 * -t <= 95 * -s]
            out += [(a, p, k, i, -s, t) for k, (i, t) in enumerate(fits[:3], 1)]
    return sorted(out)


def test_negatives_equal_all_pairs(spark, monkeypatch):
    rows = _vectors(spark)
    rows += rows[:3] + [(0, [0.1] * 16, 3, "again")]
    frame = spark.createDataFrame(rows, VECTORS)
    want = _negatives(rows, 10)
    assert len(want) > 300
    assert sorted(map(tuple, mine_hard_negatives(frame, F.col("vec_id") % 10 == 0).collect())) == want
    # The same in several blocks of anchors.
    monkeypatch.setattr("voltlake.llm.hard_negatives.BLOCK_CELLS", 160)
    assert sorted(map(tuple, mine_hard_negatives(frame, F.col("vec_id") % 10 == 0).collect())) == want


def test_negatives_without_rows_or_anchors(spark):
    frame = spark.createDataFrame(_vectors(spark, 5), VECTORS)
    assert mine_hard_negatives(frame, F.lit(False)).count() == 0
    assert mine_hard_negatives(frame.limit(0), F.lit(True)).count() == 0


PAGES = "page_id long, url string, html string, file string"


def _pages():
    """Made-up pages: a third share one payload and one URL; odd URLs and texts."""
    rows = [(k, f"http://www.Site{k % 7}.example/{k % 40}?q=a b#top", f"<p>é page {k % 90}</p>\r\n\r\n" * (k % 4), "x") for k in range(200)]
    rows += [(1000 + k, "https://one.example/", "<html>same</html>", "x") for k in range(100)]
    return rows + [(2001, None, "no url", "x"), (2002, "", None, "x"), (2003, "a\r\nWARC-Type: x", "", "x"), (2004, "//" + "long." * 200 + "example/", "z" * 3_000_000, None), (None, "http://null.example", "null id", "x"), (None, "http://null.example", "<html>same</html>", "x"), (7, "http://other.example", "last", "x"), (7, "http://other.example", "last", "x")]


def _expected(rows):
    latest, count = {}, {}
    for i, _, html, _ in rows:
        payload = (html or "").encode()
        latest[payload] = max(latest.get(payload, -1), -1 if i is None else i)
        count[payload] = count.get(payload, 0) + 1
    out = []
    for i, _, html, _ in rows:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        revisit = count[payload] > 1 and latest[payload] != i
        out.append((i, len(payload), digest, "revisit" if revisit else "response", latest[payload] if revisit else None))
    return sorted(out, key=str)


def test_archived_pages_are_found_by_url(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr("voltlake.llm.warc.BLOCK_LINES", 16)
    rows = _pages()
    pages = spark.createDataFrame(rows, PAGES)
    folder = archive_pages(pages, tmp_dir)
    found = read_pages(spark, pages, folder, payloads=True)
    assert sorted((tuple(r)[:1] + tuple(r)[2:6] for r in found.collect()), key=str) == _expected(rows)
    kept = {r.payload_digest: r.payload for r in found.where("record_type = 'response'").collect()}
    assert {bytes(v) for v in kept.values()} == {(r[2] or "").encode() for r in rows}
    one = read_pages(spark, spark.createDataFrame([("HTTPS://ONE.example/#x",), ("http://absent.example",)], "url string"), folder)
    assert one.count() == 100
    # Any reader that walks the archives from the start sees the same records.
    files = [f for f in os.listdir(f"{folder}/archive") if f.endswith(".warc.gz")]
    walked = b"".join(gzip.open(f"{folder}/archive/{f}").read() for f in files)
    assert walked.count(b"WARC/1.1\r\nWARC-Type: ") == len(rows)


def test_archive_of_no_pages(spark, tmp_dir):
    none = spark.createDataFrame([], PAGES)
    assert read_pages(spark, none, archive_pages(none, tmp_dir)).count() == 0
