"""Web archives of a page table, with a two-level capture index to read them back.

Pages become WARC records, each a gzip member of its own, so any record can be read by
its place in the file.  The index holds one line per record, sorted by the page's URL
with the host reversed, in compressed blocks.  A sparse directory has the first key of
each block.  A lookup searches the directory, reads the block's range, searches in it and
reads the record's range.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from bisect import bisect_left, bisect_right

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.llm.files import NewFile, locate
from voltlake.session import scratch_path

#: Lines of an index block, and the most blocks that an index has: larger tables get longer blocks.
BLOCK_LINES, MOST_BLOCKS = 2048, 65_536
#: Directory keys are cut to this length, so that its size is bounded too.
KEY_BYTES = 256
#: Records that lie side by side are read together, up to about this many bytes.
READ_BYTES = 4 << 20
#: Rows of repeated payloads meet their pages in this many parts.
SALTS = 32

CAPTURE = "key string, file string, offset long, length long"
RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def url_key(url: Column) -> Column:
    """Host reversed and in lower case, then path and query; NULL counts as empty."""
    pattern = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*://)?(?:[^/?#@]*@)?([^/?#]*)([^#]*)"
    text = F.regexp_replace(F.coalesce(url, F.lit("")), r"[\x00-\x20\x7F]", "%20")
    host = F.array_join(F.reverse(F.split(F.lower(F.regexp_extract(text, pattern, 1)), r"\.")), ",")
    return F.concat(host, F.lit(")"), F.regexp_extract(text, pattern, 2))


def _member(data: bytes) -> bytes:
    """A gzip member, equal for equal bytes."""
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def _record(page_id: int | None, url: str, payload: bytes, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One WARC record: the response with its payload, or a revisit that names the record with it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    name = {True: "revisit", False: "response"}[revisit]
    head = [
        "WARC/1.1", f"WARC-Type: {name}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}", f"WARC-Target-URI: {url}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Write a record per page under ``folder/archive``; returns where each one is (key, file, offset, length).

    Of pages with equal payloads of at least ``least_bytes``, the one with the largest
    page_id keeps the payload, and the others refer to it; rows that repeat that page_id
    keep it as well.  Other columns than page_id, url and html don't matter; NULL html is an
    empty payload.  One task writes one file.
    """
    spark = pages.sparkSession
    page = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("payload"))
    digest = F.sha1("payload")
    repeated = (
        page.where(F.octet_length("payload") >= least_bytes).groupBy(digest.alias("digest")).agg(F.max("page_id").alias("latest"), F.count("*").alias("n"))
        .where("n > 1").select("digest", "latest", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    )
    # A payload that very many pages share meets its row in as many parts as there are salts.
    told = page.withColumns({"digest": digest, "salt": F.pmod(F.xxhash64("page_id", "url"), F.lit(SALTS)).cast("int")}).join(repeated, ["digest", "salt"], "left")

    def write(batches):
        task = TaskContext.get()
        name = f"pages-{task.partitionId():06d}.warc.gz"
        archive = None
        for batch in batches:
            out = []
            for page_id, url, payload, latest, key in zip(*(c.to_pylist() for c in batch.columns)):
                if archive is None:
                    archive = NewFile(f"{folder}/archive", name, task.taskAttemptId())
                shown = "".join(c if c > " " and c != "\x7f" else f"%{ord(c):02X}" for c in url or "")
                data = _member(_record(page_id, shown, payload, latest, latest is not None and latest != page_id, date))
                out.append((key, name, archive.write(data), len(data)))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["key", "file", "offset", "length"])
        if archive is not None:
            archive.close()

    # Written once: reading the places again must not write the archives again.
    path = f"{folder}/captures"
    told.select("page_id", "url", "payload", "latest", url_key(F.col("url")).alias("key")).mapInArrow(write, CAPTURE).write.parquet(path)
    return spark.read.schema(CAPTURE).parquet(path)


def write_index(captures: DataFrame, folder: str) -> None:
    """Sort the captures by key into compressed blocks under ``folder/index``, with a directory of them."""
    lines = max(BLOCK_LINES, captures.count() // (MOST_BLOCKS // 2))

    def write(batches):
        task = TaskContext.get()
        name = f"captures-{task.partitionId():06d}.gz"
        index, held = None, []

        def block():
            data = _member("\n".join("\t".join(map(str, line)) for line in held).encode())
            return held[0][0].encode()[:KEY_BYTES], name, index.write(data), len(data)

        for batch in batches:
            out = []
            for line in zip(*(c.to_pylist() for c in batch.columns)):
                index = index or NewFile(f"{folder}/index", name, task.taskAttemptId())
                held.append(line)
                if len(held) == lines:
                    out.append(block())
                    held = []
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["first", "file", "offset", "length"])
        if held:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in block()], ["first", "file", "offset", "length"])
        if index is not None:
            index.close()

    # The place is part of the order, so a URL with very many captures spreads over tasks.
    order = ["key", "file", "offset"]
    sorted_ = captures.repartitionByRange(*order).sortWithinPartitions(*order)
    sorted_.mapInArrow(write, "first binary, file string, offset long, length long").write.parquet(f"{folder}/directory")


def _read(files: dict, folder: str, name: str, offset: int, length: int) -> bytes:
    """A range of a file, which stays open for the next one."""
    if name not in files:
        for old in files.values():
            old.close()
        files.clear()
        system, place = locate(f"{folder}/{name}")
        files[name] = system.open_input_file(place)
    return files[name].read_at(length, offset)


def look_up(keys: DataFrame, folder: str) -> DataFrame:
    """Every capture (key, file, offset, length) of every distinct key of the column ``key``."""
    spark = keys.sparkSession
    # At most MOST_BLOCKS rows of bounded keys, plus one per index file.
    blocks = sorted(tuple(r) for r in spark.read.schema("first binary, file string, offset long, length long").parquet(f"{folder}/directory").collect())
    blocks = [(bytes(first), *place) for first, *place in blocks]
    directory = spark.sparkContext.broadcast(blocks)

    def find(batches):
        firsts = [b[0] for b in directory.value]
        for batch in batches:
            out = []
            for key in batch.column(0).to_pylist():
                cut = key.encode()[:KEY_BYTES]
                # A key's captures can begin in the block before the first one that starts with it.
                out += [(k, key) for k in range(max(0, bisect_left(firsts, cut) - 1), bisect_right(firsts, cut))]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["block", "key"])

    def search(batches):
        files, at, lines, have = {}, None, [], []
        for batch in batches:
            out = []
            for block, key in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if block != at:
                    at, (_, name, offset, length) = block, directory.value[block]
                    lines = [line.split("\t") for line in zlib.decompress(_read(files, f"{folder}/index", name, offset, length), 31).decode().split("\n")]
                    have = [line[0].encode() for line in lines]
                wanted = key.encode()
                out += [(key, line[1], int(line[2]), int(line[3])) for line in lines[bisect_left(have, wanted) : bisect_right(have, wanted)]]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["key", "file", "offset", "length"])

    asked = keys.select(F.col("key").cast("string").alias("key")).where("key is not null").distinct().mapInArrow(find, "block long, key string")
    return asked.repartition("block").sortWithinPartitions("block", "key").mapInArrow(search, CAPTURE)


def parse_record(data: bytes) -> dict[str, object]:
    """Fields and payload of one uncompressed WARC record, its digest checked."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    length = next(int(line[16:]) for line in http.decode().split("\r\n") if line.startswith("Content-Length: "))
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")

    def page(name: str) -> int | None:
        number = fields.get(name, "<urn:page:>")[len("<urn:page:") : -1]
        return int(number) if number else None

    return {
        "page_id": page("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "payload_bytes": length, "payload_digest": digest,
        "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To"), "payload": None if revisit else payload,
    }


def read_records(captures: DataFrame, folder: str, payloads: bool = False) -> DataFrame:
    """The archived records at the captures' places; with ``payloads`` also their bytes (NULL for revisits)."""
    schema = RECORD + (", payload binary" if payloads else "")
    names = [c.split()[0] for c in schema.split(", ")]

    def read(batches):
        files = {}
        for batch in batches:
            places = list(zip(*(batch.column(k).to_pylist() for k in range(3))))
            at = 0
            while at < len(places):
                name, offset, length = places[at]
                end = at + 1
                while end < len(places) and places[end][0] == name and places[end][1] == offset + length and length < READ_BYTES:
                    length += places[end][2]
                    end += 1
                data = _read(files, f"{folder}/archive", name, offset, length)
                found = [parse_record(zlib.decompress(data[o - offset : o - offset + n], 31)) for _, o, n in places[at:end]]
                yield pa.RecordBatch.from_pylist([{k: r[k] for k in names} for r in found], schema=wanted)
                at = end

    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    wanted = pa.schema([(c.split()[0], kinds[c.split()[1]]) for c in schema.split(", ")])
    places = captures.select("file", "offset", "length")
    return places.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset").mapInArrow(read, schema)


def archive_pages(pages: DataFrame, folder: str | None = None, least_bytes: int = 0) -> str:
    """Write archives and capture index of a page table (page_id, url, html); returns their new folder."""
    folder = folder or scratch_path(pages.sparkSession, "archive")
    write_index(write_archives(pages, folder, least_bytes), folder)
    return folder


def read_pages(spark: SparkSession, urls: DataFrame, folder: str, payloads: bool = False) -> DataFrame:
    """Every archived record of the URLs in the column ``url``, found through the index.

    URLs that differ in upper and lower case of the host, scheme or fragment are the same.
    """
    return read_records(look_up(urls.select(url_key(F.col("url")).alias("key")), folder), folder, payloads)
