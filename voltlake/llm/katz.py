"""Katz backoff language model over words, counted on a whole corpus.

A token's probability comes from the discounted count of the longest n-gram that ends
in it and was seen, times the backoff weights of the longer histories that were seen
without it.  These weights make each history's probabilities sum to one.  Discounts are
Good-Turing's.  Every n-gram of the corpus is in the model, however rare.

All n-grams that a token's probability depends on have the same last word before the
token.  So training and scored texts meet by that word, in one shuffle, and no table of
n-grams is ever stored.  This is done for a part of these words at a time, which bounds
the disk space.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.llm.words import BASE, mix, split_words, text_slices
from voltlake.session import Scratch

#: Words in the longest n-grams.
ORDER = 3
#: Counts up to this one are discounted.
LOW = 5
#: The start and the end of a text count as words of these hashes; the start is a history only.
START, END = np.uint64(0x2545F4914F6CDD1D), np.uint64(0x5BD1E9955BD1E995)
#: Words of at least this share of all tokens are looked up in memory, all others by a join.
#: At most 1 / share can be so frequent, however large the corpus.
MEMORY_SHARE = 5e-7
#: N-grams that a task gathers before it passes them on.
BUFFER = 2_000_000
#: Bytes of packed n-grams worked on at once, few enough for the processor's cache.
WORK = 4_000_000
#: Bytes of text worked on at once; their arrays stay in the processor's cache.
SLICE = 1 << 17
#: Parts that n-grams are dealt into on their way to the tasks that put them together.
BUCKETS = 2048
#: The texts are gone through so many times, each time for other words before a token.
ROUNDS = 3
#: A word before more tokens than this, or than this share of them, is split among several buckets.
GROUP, GROUP_SHARE = 8_000_000, 0.01
#: What a packed row holds.
SEEN, LONGER, PAIRS, RARE, ASKED = range(5)


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of the texts, each between START and END, and where each text's begin."""
    words = split_words(data, offsets)
    first = words.first + 2 * np.arange(len(offsets))
    out = np.full(first[-1], END, dtype=np.uint64)
    out[first[:-1]] = START
    out[np.arange(len(words.hashes)) + 2 * words.text_of_word() + 1] = words.hashes
    return out, first


def _inside(first: np.ndarray) -> np.ndarray:
    """Each token's position in its text."""
    return np.arange(first[-1]) - np.repeat(first[:-1], np.diff(first))


def _text_keys(tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash of each text's tokens in their order."""
    return mix(np.add.reduceat(mix(tokens + _inside(first).astype(np.uint64) * np.uint64(BASE)), first[:-1]))


def _join(history: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Key of an n-gram from those of its first and its last n - 1 words."""
    return lower + mix(history)


def _keys(columns: list[np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Keys of the last 1, 2 ... words of each row, and of the same without the last word."""
    grams, histories, row = [columns[-1]], [np.zeros(0, np.uint64)], columns
    while len(row) > 1:
        histories.append(row[-2])
        row = [_join(a, b) for a, b in zip(row, row[1:])]
        grams.append(row[-1])
    return grams, histories


def _summed(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, a row that has each, and the sums of the values by key."""
    order = np.argsort(keys)
    keys = keys[order]
    at = np.flatnonzero(np.concatenate([np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1]]))
    return keys[at], order[at], *(np.add.reduceat(v[order], at) if len(at) else v[:0] for v in values)


def _find(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Place of each key in the sorted table, or -1."""
    if not len(table):
        return np.full(len(keys), -1)
    at = np.searchsorted(table, keys)
    at[at == len(table)] = 0
    return np.where(table[at] == keys, at, -1)


def _packed(kind: int, bucket: np.ndarray, columns: list[np.ndarray]) -> pa.RecordBatch:
    """One row per bucket with the bytes of its part of every column; ``bucket`` is in order."""
    cuts = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1], [True]])) if len(bucket) else np.zeros(1, int)
    data = [b"".join(c[a:b].tobytes() for c in columns) for a, b in zip(cuts, cuts[1:])]
    return pa.RecordBatch.from_pydict({"bucket": pa.array(bucket[cuts[:-1]], pa.int32()), "kind": pa.array(np.full(len(data), kind), pa.int32()), "data": pa.array(data, pa.binary())})


def _unpacked(data: list[bytes], types: list[type]) -> list[np.ndarray]:
    """The columns of several rows' bytes, put together."""
    size, parts = sum(np.dtype(t).itemsize for t in types), [[np.zeros(0, t)] for t in types]
    for row in data:
        n, at = len(row) // size, 0
        for part, t in zip(parts, types):
            part.append(np.frombuffer(row, t, n, at))
            at += n * np.dtype(t).itemsize
    return [np.concatenate(part) for part in parts]


PACKED = "bucket int, kind int, data binary"


def _by_bucket(batches, limit: int = WORK):
    """The packed rows of one task by kind, whole buckets at a time, about ``limit`` bytes together."""
    held: dict[int, list[tuple[int, bytes]]] = {}
    for batch in batches:
        for bucket, kind, data in zip(*(batch.column(k).to_pylist() for k in range(3))):
            held.setdefault(bucket, []).append((kind, data))
    out, size = {}, 0
    for bucket in list(held):
        for kind, data in held.pop(bucket):
            out.setdefault(kind, []).append(data)
            size += len(data)
        if size > limit or not held:
            yield out
            out, size = {}, 0


def _texts(docs: DataFrame, *columns) -> DataFrame:
    return docs.select(*columns, F.col("text").cast("string").alias("text"))


def _counted(docs: DataFrame, order: int, scratch: Scratch) -> tuple[DataFrame, list[list[int]]]:
    """Exact count c of every word, as (word, c), and how many n-grams have low counts.

    The list has, for each length, how many n-grams were seen once, twice and so on up to
    LOW + 1 times.  Tasks count what they read first.
    """

    def count(batches):
        held, size = [], 0

        def packed():
            for n, parts in enumerate(zip(*held), 1):
                keys = np.sort(np.concatenate(parts))
                at = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
                # Keys are hashes, so their order deals them evenly.
                yield _packed(n, (keys[at] >> np.uint64(53)).astype(np.int32), [keys[at], np.diff(at, append=len(keys)).astype(np.uint32)])

        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0), SLICE):
                tokens, first = _tokens(data, offsets)
                inside, row, own = _inside(first), tokens, []
                for n in range(1, order + 1):
                    own.append(row[inside[n - 1 :] >= max(1, n - 1)])
                    row = _join(row[:-1], row[1:])
                held.append(own)
                size += len(own[0])
                if size > BUFFER:
                    yield from packed()
                    held, size = [], 0
        if size:
            yield from packed()

    def add(batches):
        often = np.zeros((order + 1, LOW + 2), dtype=np.int64)
        for kinds in _by_bucket(batches):
            for n, data in kinds.items():
                keys, _, counts = _summed(*_unpacked(data, [np.uint64, np.uint32]))
                often[n] += np.bincount(counts[counts <= LOW + 1], minlength=LOW + 2)
                for at in range(0, len(keys) if n == 1 else 0, 100_000):
                    part = pa.array(counts[at : at + 100_000].astype(np.int64))
                    yield pa.RecordBatch.from_pydict({"word": pa.array(keys[at : at + 100_000].view(np.int64)), "c": part, "n": pa.nulls(len(part), pa.int32()), "grams": pa.nulls(len(part), pa.int64())})
        n, c = np.indices(often.shape).reshape(2, -1)
        yield pa.RecordBatch.from_pydict({"word": pa.nulls(len(n), pa.int64()), "c": pa.array(c), "n": pa.array(n, pa.int32()), "grams": pa.array(often.ravel())})

    dealt = _texts(docs).mapInArrow(count, PACKED).repartition("bucket")
    found = scratch.store(dealt.mapInArrow(add, "word long, c long, n int, grams long"))
    often = {(r["n"], r["c"]): r["grams"] for r in found.where("n is not null").groupBy("n", "c").agg(F.sum("grams").alias("grams")).collect()}
    return found.where("n is null").select("word", "c"), [[often.get((n, r), 0) for r in range(1, LOW + 2)] for n in range(1, order + 1)]


def discounts(of_count: list[int]) -> np.ndarray:
    """Good-Turing discount ratio for counts 0 to LOW, from how many things have count 1 to LOW + 1.

    Ratios outside (0, 1), which sparse counts can give, are replaced by those of a
    constant discount; index 0 is unused.
    """
    n = np.array([0, *of_count], dtype=float)
    flat = n[1] / (n[1] + 2 * n[2]) if n[1] and n[2] else 0.5
    out = np.ones(LOW + 1)
    top = (LOW + 1) * n[LOW + 1] / n[1] if n[1] else 1.0
    for r in range(1, LOW + 1):
        new = ((r + 1) * n[r + 1] / (r * n[r]) - top) / (1 - top) if n[r] and top < 1 else 0.0
        out[r] = new if 0 < new < 1 else 1 - flat / r
    return out


def _word_probability(counts: np.ndarray, low_words: np.ndarray, scale: float) -> np.ndarray:
    return np.where(counts > LOW, counts * scale, low_words[np.minimum(counts, LOW)])


@dataclass
class KatzModel:
    """Counts of all words and what the longer n-grams' probabilities are made with.

    The longer n-grams themselves are counted where texts are scored, from the documents.
    """

    order: int
    docs: DataFrame  # the training texts
    values: DataFrame  # word, c: every word that isn't in memory
    rare: DataFrame  # word, p: probability of those of them that follow a word, together
    ratios: list[np.ndarray]  # discounts by length, from 1 word up
    tokens: int
    types: int
    low_words: np.ndarray  # probability of a word seen r times, by r from 0 to LOW
    scale: float  # probability of a word per time seen, above LOW
    places: np.ndarray  # hashes of the words in memory, sorted
    counts: np.ndarray
    split: np.ndarray  # hashes of words before very many tokens, sorted
    splits: np.ndarray  # into how many groups each is split

    def word_probability(self, counts: np.ndarray) -> np.ndarray:
        return _word_probability(counts, self.low_words, self.scale)


def _rare_followers(docs: DataFrame, places: np.ndarray, low_words: np.ndarray, scale: float) -> DataFrame:
    """For each word, the summed probability of the different words after it that aren't in memory."""

    def pairs(batches):
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0), SLICE):
                tokens, first = _tokens(data, offsets)
                at = np.flatnonzero(_find(places, tokens) < 0)
                at = at[tokens[at] != START]
                at = at[np.argsort(tokens[at])]
                yield _packed(PAIRS, (tokens[at] >> np.uint64(53)).astype(np.int32), [tokens[at - 1], tokens[at]])

    def add(batches):
        for kinds in _by_bucket(batches):
            before, word = _unpacked(kinds[PAIRS], [np.uint64, np.uint64])
            words, _, counts = _summed(word, np.ones(len(word), np.int64))
            _, one = _summed(_join(before, word))
            before, _, p = _summed(before[one], _word_probability(counts, low_words, scale)[_find(words, word[one])])
            yield pa.RecordBatch.from_pydict({"word": pa.array(before.view(np.int64)), "p": pa.array(p)})

    return _texts(docs).mapInArrow(pairs, PACKED).repartition("bucket").mapInArrow(add, "word long, p double").groupBy("word").agg(F.sum("p").alias("p"))


def train_katz(docs: DataFrame, order: int = ORDER, memory_share: float = MEMORY_SHARE) -> KatzModel:
    """Count all n-grams of up to ``order`` words in the documents' whole texts and fit the model.

    All words never seen are one event.  ``memory_share`` decides which words are held
    in memory and changes no result.
    """
    scratch = Scratch(docs.sparkSession, "words")
    words, of_count = _counted(docs, order, scratch)
    n, types = words.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    ratios = [discounts(counts) for counts in of_count]
    freed = sum((1 - ratios[0][r]) * r * of_count[0][r - 1] for r in range(1, LOW + 1))
    raw = np.arange(LOW + 1) * ratios[0]
    raw[0] = max(freed, 0.5)
    total = n - freed + raw[0]

    frequent = F.col("c") >= F.lit(float(n * memory_share))
    held = words.where(frequent).toPandas()
    places, counts = held["word"].to_numpy(np.int64).view(np.uint64), held["c"].to_numpy(np.int64)
    by = np.argsort(places)
    places, counts = places[by], counts[by]
    # Every text has one start and one end.
    ends = words.where(F.col("word") == F.lit(int(END.view(np.int64)))).agg(F.coalesce(F.sum("c"), F.lit(0))).first()[0]
    before, times = np.append(places[places != END], START), np.append(counts[places != END], ends)
    splits = np.ceil(times / max(1.0, min(GROUP, GROUP_SHARE * n))).astype(np.int64)
    before, splits = before[splits > 1], splits[splits > 1]
    by = np.argsort(before)
    model = KatzModel(order, docs, words.where(~frequent), None, ratios, n, types, raw / total, 1 / total, places, counts, before[by], splits[by])
    model.rare = scratch.store(_rare_followers(docs, places, model.low_words, model.scale))
    return model


def _by_count(c: Column, of_low: np.ndarray, above: float) -> Column:
    """``of_low[c]`` for counts up to LOW, and ``above`` times c for others."""
    low = F.element_at(F.array(*[F.lit(float(x)) for x in of_low]), (F.least(c, F.lit(LOW)) + 1).cast("int"))
    return F.when(c > LOW, c * F.lit(float(above))).otherwise(low)


class _Dealer:
    """Brings together the n-grams, seen and asked for, that have the same word before the last.

    A word before very many tokens is split by the word before it.  Each of its groups
    then gets all pairs of it and a next word, and only its own longer n-grams.  Packed
    rows name the group in place of the word.
    """

    def __init__(self, model: KatzModel, turn: int):
        self.width, self.split, self.splits, self.turn = max(2, model.order), model.split, model.splits, np.uint64(turn)

    def rows(self, tokens: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The text of each token whose turn it is, and its last words up to the token, 0 where the text hasn't begun."""
        inside = _inside(first)
        at = np.flatnonzero((mix(tokens[:-1]) % np.uint64(ROUNDS) == self.turn) & (inside[1:] > 0)) + 1
        columns = [np.where(inside[at] >= k, tokens[at - k], np.uint64(0)) for k in range(self.width - 1, 1, -1)]
        return at, [*columns, tokens[at - 1], tokens[at]]

    def parts(self, word: np.ndarray) -> np.ndarray:
        """Into how many groups each word is split."""
        at = _find(self.split, word)
        return np.where(at >= 0, self.splits[at], 1) if len(self.split) else np.ones(len(word), np.int64)

    def group(self, columns: list[np.ndarray]) -> np.ndarray:
        parts = self.parts(columns[-2]).astype(np.uint64)
        by = columns[-3] if self.width > 2 else np.zeros(len(parts), np.uint64)
        return self.place(columns[-2], mix(np.where(by == 0, columns[-1], by)) % parts)

    @staticmethod
    def place(word: np.ndarray, part: np.ndarray) -> np.ndarray:
        return mix(mix(word) + part * np.uint64(BASE))

    @staticmethod
    def bucket(group: np.ndarray) -> np.ndarray:
        return (group >> np.uint64(53)).astype(np.int32)

    def copied(self, kind: int, word: np.ndarray, columns: list[np.ndarray]) -> pa.RecordBatch:
        """Rows of a word and more columns, for every group of the word."""
        parts = self.parts(word)
        row = np.repeat(np.arange(len(word)), parts)
        part = np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)
        group = self.place(word[row], part.astype(np.uint64))
        by = np.argsort(group)
        return _packed(kind, self.bucket(group[by]), [group[by], *(c[row[by]] for c in columns)])

    def seen(self, batches):
        def packed():
            columns = [np.concatenate(part) for part in zip(*held)]
            group, keys = self.group(columns), _keys(columns)[0][-1]
            low = np.uint64(32)
            by = np.argsort(group >> low << low | keys >> low)  # equal n-grams side by side
            keys = keys[by]
            at = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            counts, by = np.diff(at, append=len(keys)).astype(np.uint32), by[at]
            columns, group = [c[by] for c in columns], group[by]
            often = self.parts(columns[-2]) > 1
            if often.any():
                before, word = columns[-2][often], columns[-1][often]
                _, one, sums = _summed(_join(before, word), counts[often])
                yield self.copied(PAIRS, before[one], [word[one], sums.astype(np.uint32)])
            columns = [*columns[:-2], group, columns[-1], counts]
            yield _packed(SEEN, self.bucket(group[~often]), [c[~often] for c in columns])
            if self.width > 2:
                often &= columns[-4] != 0
                yield _packed(LONGER, self.bucket(group[often]), [c[often] for c in columns])

        held, size = [], 0
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0), SLICE):
                held.append(self.rows(*_tokens(data, offsets))[1])
                size += len(held[-1][0])
                if size > BUFFER:
                    yield from packed()
                    held, size = [], 0
        if size:
            yield from packed()

    def rare(self, batches):
        for batch in batches:
            word, p = batch.column(0).to_numpy().view(np.uint64), batch.column(1).to_numpy()
            mine = mix(word) % np.uint64(ROUNDS) == self.turn
            yield self.copied(RARE, word[mine], [p[mine]])

    def asked(self, batches):
        def packed():
            columns = [np.concatenate(part) for part in zip(*held)]
            group = self.group(columns[:-1])
            by, columns[-3] = np.argsort(group), group
            return _packed(ASKED, self.bucket(group[by]), [c[by] for c in columns])

        held, size = [], 0
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0), SLICE):
                tokens, first = _tokens(data, offsets)
                at, columns = self.rows(tokens, first)
                held.append([*columns, np.repeat(_text_keys(tokens, first), np.diff(first))[at]])
                size += len(at)
                if size > BUFFER:
                    yield packed()
                    held, size = [], 0
        if size:
            yield packed()


def _fitted(kinds: dict[int, list[bytes]], width: int, ratios: list[np.ndarray], word_p) -> list[tuple[np.ndarray, ...]]:
    """For each length from 2 up: n-grams and their log10 probability, histories and their backoff weight's log10."""
    seen, longer = (_unpacked(kinds.get(kind, []), [np.uint64] * width + [np.uint32]) for kind in (SEEN, LONGER))
    own = np.arange(len(seen[0]) + len(longer[0])) < len(seen[0])
    *columns, counts = (np.concatenate(both) for both in zip(seen, longer))
    before, word, sums = _unpacked(kinds.get(PAIRS, []), [np.uint64, np.uint64, np.uint32])
    rare, _, rare_p = _summed(*_unpacked(kinds.get(RARE, []), [np.uint64, float]))
    keys, histories = _keys(columns)
    counts = counts.astype(np.int64)
    levels = []
    for n in range(2, len(ratios) + 1):
        if n == 2:
            history, word = np.concatenate([columns[-2][own], before]), np.concatenate([columns[-1][own], word])
            grams, one, c = _summed(_join(history, word), np.concatenate([counts[own], sums]))
            lower = word_p(word[one])
        else:
            own = columns[-n] != 0
            history = histories[n - 1][own]
            grams, one, c = _summed(keys[n - 1][own], counts[own])
            lower = p[_find(levels[-1][0], keys[n - 2][own][one])] if len(one) else np.zeros(0)
        left = c * np.where(c > LOW, 1.0, ratios[n - 1][np.minimum(c, LOW)])
        heads, _, seen, taken, lower = _summed(history[one], c, left, lower)
        if n == 2 and len(rare):
            at = _find(rare, heads)
            lower = lower + np.where(at >= 0, rare_p[at], 0.0)
        taken = taken / seen
        # Something is always left for backing off, at least half a count.
        fit = np.minimum(1.0, (1 - 0.5 / (seen + 1)) / taken)
        p = left * (fit / seen)[_find(heads, history[one])] if len(one) else left
        levels.append((grams, np.log10(p), heads, np.log10((1 - taken * fit) / np.maximum(1 - lower, 1e-12))))
    return levels


def _scores(docs: DataFrame, model: KatzModel, turn: int) -> DataFrame:
    """What the tokens after one part of all words add to their texts' scores, as (text, word, score, times).

    Rows with a word say how many times its own probability is still to be added.
    """
    dealer, ratios, places, counts = _Dealer(model, turn), model.ratios, model.places, model.counts
    held = model.word_probability(counts)

    def word_p(words):
        at = _find(places, words)
        return np.where(at >= 0, held[at], 0.0) if len(places) else np.zeros(len(words))

    def score(batches):
        for kinds in _by_bucket(batches):
            levels, data = _fitted(kinds, dealer.width, ratios, word_p) if ASKED in kinds else [], kinds.get(ASKED, [])
            while data:
                size = np.cumsum([len(row) for row in data])
                some = max(1, int(np.searchsorted(size, WORK)))
                *columns, text = _unpacked(data[:some], [np.uint64] * (dealer.width + 1))
                data = data[some:]
                keys, histories = _keys(columns)
                total, left = np.zeros(len(text)), np.arange(len(text))
                for n in range(len(ratios), 1, -1):
                    grams, logs, heads, backoff = levels[n - 2]
                    whole = columns[-n][left] != 0
                    short, left = left[~whole], left[whole]
                    at = _find(grams, keys[n - 1][left])
                    total[left[at >= 0]] += logs[at[at >= 0]]
                    left = left[at < 0]
                    at = _find(heads, histories[n - 1][left])
                    total[left[at >= 0]] += backoff[at[at >= 0]]
                    left = np.concatenate([short, left])
                p = word_p(columns[-1][left])
                total[left[p > 0]] += np.log10(p[p > 0])
                left = left[p == 0]
                texts, _, sums = _summed(text, total)
                for at in range(0, len(texts), 100_000):
                    part = pa.array(sums[at : at + 100_000])
                    yield pa.RecordBatch.from_pydict({"text": pa.array(texts[at : at + 100_000].view(np.int64)), "word": pa.nulls(len(part), pa.int64()), "score": part})
                for at in range(0, len(left), 100_000):
                    part = left[at : at + 100_000]
                    yield pa.RecordBatch.from_pydict({"text": pa.array(text[part].view(np.int64)), "word": pa.array(columns[-1][part].view(np.int64)), "score": pa.array(np.zeros(len(part)))})

    parts = _texts(model.docs).mapInArrow(dealer.seen, PACKED).union(model.rare.mapInArrow(dealer.rare, PACKED)).union(_texts(docs).mapInArrow(dealer.asked, PACKED))
    found = parts.repartition("bucket").mapInArrow(score, "text long, word long, score double")
    return found.groupBy("text", "word").agg(F.sum("score").alias("score"), F.count("word").alias("times"))


def score_texts(docs: DataFrame, model: KatzModel) -> DataFrame:
    """Log10 probability of every whole text, with an add-half unigram score beside it.

    Tokens are words with A-Z lower-cased, then one end.  ``n_known`` counts tokens that
    training saw.  A NULL or empty text is its end alone.  Sums are kept by a hash of a
    text's tokens; equal texts add up there, and their number is divided out.
    """
    places, half_logs = model.places, np.log10(model.counts + 0.5)
    scratch = Scratch(docs.sparkSession, "scores")

    def work(batches):
        """One row per text, and one per word that isn't in memory."""
        for batch in batches:
            for start, end, data, offsets in text_slices(batch.column(1), SLICE):
                n_texts = end - start
                tokens, first = _tokens(data, offsets)
                text, keys = np.repeat(np.arange(n_texts), np.diff(first)), _text_keys(tokens, first).view(np.int64)
                at = _find(places, tokens)
                by, other = text[at >= 0], np.flatnonzero((at < 0) & (_inside(first) > 0))
                half = np.bincount(by, half_logs[at[at >= 0]], n_texts).astype(float)
                yield pa.RecordBatch.from_arrays([pa.array(keys), batch.column(0).slice(start, n_texts), pa.nulls(n_texts, pa.int64()), pa.array(np.diff(first) - 1), pa.array(np.bincount(by, minlength=n_texts)), pa.array(half)], names)
                for k in range(0, len(other), 100_000):
                    part = other[k : k + 100_000]
                    none = pa.nulls(len(part), pa.int64())
                    yield pa.RecordBatch.from_arrays([pa.array(keys[text[part]]), none, pa.array(tokens[part].view(np.int64)), none, none, pa.nulls(len(part), pa.float64())], names)

    names = ["text", "doc_id", "word", "n_tokens", "n_known", "half"]
    scores = None
    for turn in range(ROUNDS):
        part = scratch.store(_scores(docs, model, turn))
        scores = part if scores is None else scores.union(part)
    base = scratch.store(_texts(docs, F.col("doc_id").cast("long").alias("doc_id")).mapInArrow(work, "text long, doc_id long, word long, n_tokens long, n_known long, half double"))
    own, zero = base.where("word is null"), F.lit(0)
    asked = base.where("word is not null").select("text", "word", F.lit(1).alias("once"), F.lit(0).cast("long").alias("times")).union(scores.where("word is not null").select("text", "word", zero, "times"))
    c = F.coalesce("c", zero)
    summed = (
        own.select("text", F.lit(1).alias("copies"), "n_known", "half", F.lit(0.0).alias("score"))
        .union(scores.where("word is null").select("text", zero, zero, F.lit(0.0), "score"))
        .union(asked.join(model.values, "word", "left").select("text", zero, F.when(c > 0, F.col("once")).otherwise(0), F.col("once") * F.log10(c + 0.5), F.col("times") * F.log10(_by_count(c, model.low_words, model.scale))))
        .groupBy("text").agg(*[F.sum(c).alias(c) for c in ("copies", "n_known", "half", "score")])
        .select("text", F.expr("n_known div copies").alias("n_known"), (F.col("half") / F.col("copies")).alias("half"), (F.col("score") / F.col("copies")).alias("score"))
    )
    total = float(np.log10(model.tokens + 0.5 * (model.types + 1)))
    return own.select("text", "doc_id", "n_tokens").join(summed, "text").select(
        "doc_id", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), (F.col("half") - F.col("n_tokens") * total).alias("base_score"), "score"
    )
