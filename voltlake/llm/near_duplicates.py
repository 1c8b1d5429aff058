"""Near-duplicate documents by Jaccard similarity of word n-grams, found exactly.

Two similar sets share members among the first few of each, in any order common to
all sets.  Rare members come first in that order, and a document may lengthen its
prefix by l - 1 members if partners must then share l of them: it picks the l with
the least estimated cost.  Documents that share enough prefix members are compared in
full, in blocks, without listing the pairs of a group.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.llm.arrow import map_texts
from voltlake.llm.components import connected_components
from voltlake.llm.rows import ROW, with_row_keys
from voltlake.llm.words import distinct_per_text, mix, ngram_hashes, split_words, text_slices
from voltlake.session import Scratch

#: Counters of the shared frequency table, and counters in one row of it.
COUNTERS, PER_ROW = 1 << 20, 1 << 14
#: How many prefix members a document may ask partners to share.
MATCHES = (1, 2, 3, 4, 6, 8, 12, 16, 24, 32, 48, 64)
#: Documents in a block, and shingles that a block may hold on average.
BLOCK_DOCS, BLOCK_SHINGLES = 128, 1 << 18


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of the distinct word n-grams of each text.

    A text with fewer words than n has one member, its whole sequence of words; one
    without words has none.
    """
    found = split_words(data, offsets)
    text, hashes = ngram_hashes(found, words)
    short = np.flatnonzero((found.counts > 0) & (found.counts < words))
    whole = np.zeros(len(short), dtype=np.uint64)
    for k in range(words - 1):
        has = found.counts[short] > k
        whole[has] = mix(whole[has] + np.uint64(k + 1)) + found.hashes[found.first[short][has] + k]
    return distinct_per_text(np.concatenate([text, short]), np.concatenate([hashes, mix(whole)]))


def set_ids(text: np.ndarray, hashes: np.ndarray, n_texts: int) -> np.ndarray:
    """A 64-bit id per text that is equal for equal sets."""
    cuts = np.searchsorted(text, np.arange(n_texts + 1))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes))])
    return mix(sums[cuts[1:]] - sums[cuts[:-1]] + np.diff(cuts).astype(np.uint64)).view(np.int64)


def _summaries(docs: DataFrame, words: int) -> DataFrame:
    """Per document its set's size and id, and rows of the frequency table."""
    narrow = docs.select("doc_id", F.col("text").cast("string").alias("text"))

    def run(batches):
        table = np.zeros(COUNTERS, dtype=np.int32)
        for batch in batches:
            for start, end, data, offsets in text_slices(batch.column(1)):
                text, hashes = shingle_sets(data, offsets, words)
                table += np.bincount((hashes % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS).astype(np.int32)
                sizes = np.bincount(text, minlength=end - start)
                none = pa.nulls(end - start, pa.binary())
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0).slice(start, end - start), "n": pa.array(sizes), "set": pa.array(set_ids(text, hashes, end - start)), "counts": none})
        rows = np.flatnonzero(table.reshape(-1, PER_ROW).any(1))
        packed = [zlib.compress(table[r * PER_ROW : (r + 1) * PER_ROW].tobytes(), 1) for r in rows]
        empty = pa.nulls(len(rows), pa.int64())
        yield pa.RecordBatch.from_pydict({"doc_id": pa.array(rows, pa.int64()), "n": empty, "set": empty, "counts": pa.array(packed, pa.binary())})

    return narrow.mapInArrow(run, "doc_id long, n long, set long, counts binary")


def _frequency_levels(summaries: DataFrame) -> np.ndarray:
    """Rough frequency of the members of each counter, a table of fixed size.

    The counters of all documents are added up; what one holds above the mean comes
    from a frequent member.  Any table gives right results, a good one gives few
    candidates.
    """

    def add(batches):
        total: dict[int, np.ndarray] = {}
        for pdf in batches:
            for row, counts in zip(pdf["doc_id"], pdf["counts"]):
                total[row] = total.get(row, 0) + np.frombuffer(zlib.decompress(counts), dtype=np.int32).astype(np.int64)
        yield pd.DataFrame({"doc_id": pd.Series(list(total), dtype="int64"), "counts": pd.Series([t.tobytes() for t in total.values()], dtype="object")})

    rows = summaries.where("counts is not null").select("doc_id", "counts").repartition(COUNTERS // PER_ROW, "doc_id")
    table = np.zeros(COUNTERS, dtype=np.int64)
    for row in rows.mapInPandas(add, "doc_id long, counts binary").toLocalIterator():
        table[row["doc_id"] * PER_ROW : (row["doc_id"] + 1) * PER_ROW] = np.frombuffer(row["counts"], dtype=np.int64)
    mean = table.mean()
    extra = np.maximum(table - mean - 4 * np.sqrt(mean), 0)
    return np.ceil(np.log2(1 + extra)).astype(np.uint8)


def _prefixes(docs: DataFrame, levels: np.ndarray, words: int, percent: int) -> DataFrame:
    """One row per prefix member: set, member, and the matches that the set asks.

    A task gives each set once, so a text with millions of copies sends its prefix once per
    task rather than once per copy.
    """
    given: set[int] = set()  # each task unpacks its own

    def work(ids, data, offsets):
        text, hashes = shingle_sets(data, offsets, words)
        own = set_ids(text, hashes, len(offsets) - 1)
        values, first = np.unique(own, return_index=True)
        first = first[[v not in given for v in values.tolist()]]
        given.update(own[first].tolist())
        new = np.zeros(len(own), dtype=bool)
        new[first] = True
        text, hashes = text[new[text]], hashes[new[text]]
        level = levels[(hashes % np.uint64(COUNTERS)).astype(np.int64)]
        order = np.lexsort((hashes, level, text))
        text, hashes, level = text[order], hashes[order], level[order]
        sizes = np.bincount(text, minlength=len(offsets) - 1)
        first = np.concatenate([[0], np.cumsum(sizes)])
        # A partner shares at least this many members with a set of n.
        least = -(-percent * sizes // 100)
        frequency = np.concatenate([[0.0], np.cumsum(2.0 ** level)])
        best, ask = np.full(len(sizes), np.inf), np.ones(len(sizes), dtype=np.int64)
        for matches in MATCHES:
            length = np.minimum(sizes - least + matches, sizes)
            lists = frequency[first[:-1] + length] - frequency[first[:-1]]
            # Reading the lists, and comparing those met in ``matches`` of them.
            cost = length + lists + sizes * np.maximum(lists - length * 0.9, 0) / matches**2
            better = (cost < best) & (matches <= least)
            best[better], ask[better] = cost[better], matches
        length = np.minimum(sizes - least + ask, sizes)
        inside = np.arange(len(text)) - first[text] < length[text]
        owner = text[inside]
        return {"set": own[owner], "member": hashes[inside].view(np.int64), "ask": ask[owner].astype(np.int32)}

    return map_texts(docs, work, "set long, member long, ask int")


def _shared_members(members: DataFrame, partitions: int) -> DataFrame:
    """Members that two or more sets have in their prefixes, with how many do.

    Equal sets count once.  All other members can't make a candidate and end here; a
    task holds the members of its partition, of which there are as many as the data need.
    """

    def run(batches):
        tables = [pa.Table.from_batches([batch]) for batch in batches]
        if not tables:
            return
        own, member, ask = (c.to_numpy() for c in pa.concat_tables(tables).columns)
        order = np.lexsort((own, member))
        own, member, ask = own[order], member[order], ask[order]
        new = np.append(True, (own[1:] != own[:-1]) | (member[1:] != member[:-1]))[: len(own)]
        own, member, ask = own[new], member[new], ask[new]
        _, which, often = np.unique(member, return_inverse=True, return_counts=True)
        kept = np.flatnonzero(often[which] > 1)
        for at in range(0, len(kept), 100_000):
            k = kept[at : at + 100_000]
            yield pa.RecordBatch.from_pydict({"set": own[k], "member": member[k], "ask": ask[k], "often": often[which[k]]})

    return members.repartition(partitions, "member").mapInArrow(run, "set long, member long, ask int, often long")


def _likely(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose doc_id is in ``ids``, and a few others.

    It goes by a table of bits of fixed size, so most texts needn't move for the join that
    picks out the right ones.
    """
    bits = 1 << 23

    def mark(batches):
        table = np.zeros(bits, dtype=bool)
        for pdf in batches:
            table[pdf["place"]] = True
        yield pd.DataFrame({"bits": [zlib.compress(np.packbits(table).tobytes(), 1)]})

    place = F.pmod(F.xxhash64("doc_id"), F.lit(bits))
    table = np.zeros(bits // 8, dtype=np.uint8)
    for row in ids.select(place.alias("place")).mapInPandas(mark, "bits binary").toLocalIterator():
        table |= np.frombuffer(zlib.decompress(row["bits"]), dtype=np.uint8)
    marked = np.unpackbits(table).astype(bool)

    def keep(batches):
        for batch in batches:
            yield batch.filter(pa.array(marked[batch.column(2).to_numpy()]))

    return texts.withColumn("place", place).mapInArrow(keep, "doc_id long, text string, place long").drop("place")


def compare_block(data: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray, same: bool, words: int, percent: int) -> np.ndarray:
    """Which left texts are similar to which right ones, as a matrix of booleans.

    Members in one text alone can't be shared and are left out of the product.
    """
    text, hashes = shingle_sets(data, offsets, words)
    sizes = np.bincount(text, minlength=len(offsets) - 1)
    _, column, often = np.unique(hashes, return_inverse=True, return_counts=True)
    shared = often[column] > 1
    text, column = text[shared], np.unique(column[shared], return_inverse=True)[1]
    both = np.zeros((len(sizes), len(sizes)), dtype=np.float32)
    order = np.argsort(column, kind="stable")
    text, column = text[order], column[order]
    width = 8192
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [start, start + width])
        part = np.zeros((len(sizes), min(width, int(column[-1]) + 1 - start)), dtype=np.float32)
        part[text[a:b], column[a:b] - start] = 1
        both += part @ part.T
    both = both[np.ix_(left, right)].astype(np.int64)
    union = sizes[left][:, None] + sizes[right] - both
    found = (100 * both >= percent * union) & (both > 0)
    return np.triu(found, 1) if same else found


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Every document with its set size, component and number of links.

    Documents link when their sets of ``words``-word shingles have a Jaccard similarity
    of ``percent`` hundredths or more.  ``component_id`` is the smallest doc_id that
    links lead to, the document's own included, and ``n_links`` counts the documents
    it links to.  NULL and empty texts have no shingles and link to nothing.

    Equal sets are compared once.  A document belongs to the group of its most shared
    prefix member, whatever it shares there, and also visits larger groups that it shares enough members with, so
    any two candidates meet once; groups are compared in blocks of bounded size.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    summaries = scratch.store(_summaries(docs, words))
    levels = _frequency_levels(summaries)
    own = summaries.where("counts is null").select("doc_id", "n", "set")
    sets = scratch.store(own.where("n > 0").groupBy("set").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"), F.first("n").alias("size")))
    # A fifth of all members or so are in a prefix; a task gets about a million.
    partitions = max(8, int((sets.agg(F.sum("size")).first()[0] or 0) * (100 - percent) / 1e8))
    held = scratch.store(_shared_members(_prefixes(docs, levels, words, percent), partitions))
    home = held.groupBy("set").agg(F.max(F.struct("often", "member")).alias("home"))
    placed = scratch.store(held.select("set", "member", "ask").join(home, "set"))
    scratch.drop(held)
    homes = placed.groupBy("member", "home").agg(F.min("ask").alias("least"))
    visits = scratch.store(
        placed.withColumnRenamed("home", "own").join(homes, "member").where("home >= own")
        .groupBy("set", "home", "own", "ask").agg(F.count("*").alias("shared"), F.min("least").alias("least"))
        .where((F.col("home") == F.col("own")) | (F.col("shared") >= F.least("ask", "least")))
        .select("set", F.col("home.member").alias("group"), (F.col("home") == F.col("own")).alias("resident"))
        .join(sets, "set").select(F.col("first").alias("doc_id"), "group", "resident", "size", "copies")
    )
    scratch.drop(placed)
    sums = visits.groupBy("group").agg(F.count("*").alias("docs"), F.count_if("resident").alias("residents"), F.sum("size").alias("shingles")).where("docs > 1 and residents > 0")
    sums = sums.select("group", F.ceil(F.greatest(F.col("docs") / BLOCK_DOCS, F.col("shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    # Blocks i and j of a group meet in the task of (i, j), i <= j.
    dealt = (
        visits.join(sums, "group").withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("doc_id", "group", "resident", "copies", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    )
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    work = dealt.join(_likely(texts, visits), "doc_id")

    def compare(batches):
        """Rows come sorted by block pair; the last, maybe unfinished one is carried on."""
        rest = None
        for table in batches:
            table = pa.Table.from_batches([table])
            rest = table if rest is None else pa.concat_tables([rest, table])
            keys = np.stack([rest.column(c).to_numpy() for c in ("group", "i", "j")])
            cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1
            if len(cuts):
                yield from _groups(rest.slice(0, int(cuts[-1])), cuts[:-1])
                rest = rest.slice(int(cuts[-1])).combine_chunks()
        if rest is not None and len(rest):
            yield from _groups(rest, np.zeros(0, np.int64))

    def _groups(table, cuts):
        out = []
        texts = table.column("text").combine_chunks()
        ids, copies, blocks, stays, i, j = (table.column(c).to_numpy() for c in ("doc_id", "copies", "block", "resident", "i", "j"))
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(table)]):
            if b - a < 2:
                continue
            _, _, data, offsets = next(text_slices(texts.slice(a, b - a), 1 << 62))
            at, stay = np.arange(b - a), stays[a:b]
            one = i[a] == j[a]
            left = at if one else at[blocks[a:b] == i[a]]
            right = at if one else at[blocks[a:b] == j[a]]
            found = compare_block(data, offsets, left, right, one, words, percent)
            # Two visitors meet in a home of one of them instead.
            x, y = np.nonzero(found & (stay[left][:, None] | stay[right]))
            x, y = left[x], right[y]
            if not len(x):
                continue
            links = np.bincount(x, copies[a:b][y], b - a) + np.bincount(y, copies[a:b][x], b - a)
            root = _smallest(ids[a:b], x, y)
            hit = links > 0
            out.append(pa.RecordBatch.from_pydict({"doc_id": pa.array(ids[a:b][hit]), "root": pa.array(root[hit]), "links": pa.array(links[hit].astype(np.int64))}))
        yield from out

    pairs = scratch.store(work.repartition("group", "i", "j").sortWithinPartitions("group", "i", "j").mapInArrow(compare, "doc_id long, root long, links long"))
    scratch.drop(visits)
    roots = connected_components(pairs.select(F.col("doc_id").alias("a"), F.col("root").alias("b")))
    links = pairs.groupBy("doc_id").agg(F.sum("links").alias("links"))
    classes = (
        sets.join(links.withColumnRenamed("doc_id", "first"), "first", "left")
        .join(roots.select(F.col("id").alias("first"), "component"), "first", "left")
        .select("set", F.coalesce("component", "first").alias("component_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    # Texts without words share the empty set, which links to nothing.
    return own.join(classes, "set", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def _smallest(ids: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Smallest id that the links x - y lead to, for each place."""
    root = ids.copy()
    while True:
        new = root.copy()
        np.minimum.at(new, x, root[y])
        np.minimum.at(new, y, root[x])
        if (new == root).all():
            return root
        root = new


def keep_one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without their near duplicates: the smallest doc_id of a component stays.

    Rows are told apart by keys of their own: one with a NULL doc_id stays unless its
    component has another, and of copies with the same doc_id one stays.
    """
    keyed = with_row_keys(docs)
    found = near_duplicates(keyed.select(F.col(ROW).alias("doc_id"), "text"), words, percent).select(F.col("doc_id").alias(ROW), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", ROW))
    stay = found.join(keyed.select(ROW, "doc_id"), ROW).groupBy("component_id").agg(first.alias("first")).select(F.col(f"first.{ROW}").alias(ROW))
    return keyed.join(stay, ROW, "left_semi").select(*docs.columns)
