"""Quality rules on repetition inside a text, found with a suffix array.

The suffix array is over a text's words.  Neighbouring suffixes that share a long
prefix mark a maximal repeated run of words; the union of all these runs is the
repeated part of the text.  A text is rejected when that part is too large or one
run is too long.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from voltlake.llm.arrow import map_texts
from voltlake.llm.words import BASE, Words, distinct_per_text, ngram_hashes, running_hash, span_hashes, split_words

WINDOW = 5  # words in the windows of the plain repetition count
SYMBOLS = "#*$%&|<>"

REPETITION_SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, repeated_fraction double, longest_repeat_words long, longest_repeat_fraction double"
)


def suffix_order(symbols: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix array and neighbour prefix lengths of many sequences side by side.

    ``symbols`` are the sequences one after another, as numbers that no two
    sequences share; ``ends[i]`` is the end of the sequence that holds i.  Returns
    the starts in suffix order and, for each but the first, how many symbols it
    shares with the one before.  Ranks double in length until they all differ; the
    ranks of each length then give the shared prefixes by binary lifting.
    """
    n = len(symbols)
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64) + 1
    levels, length = [rank], 1
    position = np.arange(n)
    while len(levels) < 64:
        after = position + length
        follow = np.where(after < ends, rank[np.minimum(after, n - 1)], 0)
        key = rank * (n + 1) + follow
        order = np.argsort(key, kind="stable")
        new = np.ones(n, dtype=np.int64)
        new[1:] = key[order[1:]] != key[order[:-1]]
        rank = np.empty(n, dtype=np.int64)
        rank[order] = np.cumsum(new)
        length *= 2
        if new.all():
            break
        levels.append(rank)
    a, b = order[:-1].copy(), order[1:].copy()
    shared = np.zeros(max(n - 1, 0), dtype=np.int64)
    for level in range(len(levels) - 1, -1, -1):
        step, ranks = 1 << level, levels[level]
        # Equal ranks can also mean that both sequences end; then the lengths are equal too.
        same = (a + step <= ends[order[:-1]]) & (b + step <= ends[order[1:]])
        same &= ranks[np.minimum(a, n - 1)] == ranks[np.minimum(b, n - 1)]
        a[same] += step
        b[same] += step
        shared[same] += step
    return order, shared


def _covered(n: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    edge = np.zeros(n + 1, dtype=np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, ends, -1)
    return np.cumsum(edge[:-1]) > 0


def _repeat_starts(text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the (text, hash) pairs occur at least twice."""
    order = np.lexsort((hashes, text))
    t, h = text[order], hashes[order]
    same = (t[1:] == t[:-1]) & (h[1:] == h[:-1])
    out = np.zeros(len(text), dtype=bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def _line_repeats(words: Words) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line of it."""
    data, offsets = words.data, words.text_offsets
    n_texts = len(offsets) - 1
    breaks = np.flatnonzero(data == 10)
    starts = np.concatenate([offsets[:-1], breaks + 1])
    text = np.concatenate([np.arange(n_texts), np.searchsorted(offsets, breaks, side="right") - 1])
    order = np.lexsort((starts, text))
    starts, text = starts[order], text[order]
    ends = np.empty_like(starts)
    ends[:-1] = np.where(text[1:] == text[:-1], starts[1:] - 1, offsets[text[:-1] + 1])
    ends[-1:] = offsets[-1]
    full = np.searchsorted(words.starts, starts) < np.searchsorted(words.starts, ends)
    starts, ends, text = starts[full], ends[full], text[full]
    distinct, _ = distinct_per_text(text, span_hashes(running_hash(data), starts, ends))
    return np.bincount(text, minlength=n_texts) - np.bincount(distinct, minlength=n_texts)


def repetition_rules(
    docs: DataFrame,
    min_repeat_words: int = 8,
    max_repeated_fraction: float = 0.1,
    max_longest_fraction: float = 0.04,
) -> DataFrame:
    """Counts and verdict per document; every whole text is read.

    ``repeated_fraction`` is the share of a text's word characters inside a run of
    ``min_repeat_words`` or more words that occurs again in it, and
    ``longest_repeat_fraction`` the longest such run's share of its words.  A
    document is kept if it passes the plain rules (ten words or more, at most a
    fifth of them in repeated windows of five) and both fractions are in limits.
    These are stricter than the plain rules, as long runs are copied passages rather
    than set phrases; one long passage weighs more than as many words in short ones.
    NULL and empty texts have no words and are not kept.
    """
    symbols = np.frombuffer(SYMBOLS.encode(), dtype=np.uint8)

    def work(ids, data, offsets):
        words = split_words(data, offsets, lower=False)
        n_texts, n = len(offsets) - 1, len(words.hashes)
        count = words.counts
        points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        chars = points[words.ends] - points[words.starts]
        text = words.text_of_word()

        def per_text(values, where):
            return np.bincount(where, weights=values, minlength=n_texts).astype(np.int64)

        marks = np.concatenate([[0], np.cumsum(np.isin(data, symbols))])
        window_text, window = ngram_hashes(words, WINDOW)
        position = np.arange(n)[: max(n - WINDOW + 1, 0)]
        position = position[text[: len(position)] == text[WINDOW - 1 :]] if len(position) else position
        again = position[_repeat_starts(window_text, window)]
        repeats = per_text(_covered(n, again, again + WINDOW), text)

        covered, longest = np.zeros(n_texts), np.zeros(n_texts, dtype=np.int64)
        # Only texts with a repeated window can hold a longer repeat.
        rich = np.flatnonzero((repeats > 0)[text])
        if len(rich):
            own = text[rich]
            sizes = np.bincount(own, minlength=n_texts)
            ends = np.cumsum(sizes)[own]
            pair = np.unique(own.astype(np.uint64) * np.uint64(BASE) ^ words.hashes[rich], return_inverse=True)[1]
            order, shared = suffix_order(own * (len(rich) + 1) + pair, ends)
            far = shared >= min_repeat_words
            a, b, run = order[:-1][far], order[1:][far], shared[far]
            inside = _covered(len(rich), np.concatenate([a, b]), np.concatenate([a + run, b + run]))
            covered = per_text(inside * chars[rich], own)
            np.maximum.at(longest, own[a], run)
        word_chars = per_text(chars, text)
        repeated = covered / np.maximum(word_chars, 1)
        longest_fraction = longest / np.maximum(count, 1)
        failed = (count < 10) | (100 * repeats > 20 * count)
        return {
            "doc_id": ids[0],
            "n_words": count.astype(np.int64),
            "word_chars": word_chars,
            "n_symbols": marks[offsets[1:]] - marks[offsets[:-1]],
            "n_dup_lines": _line_repeats(words).astype(np.int64),
            "n_repeat_words": repeats,
            "base_failed": failed,
            "kept": ~failed & (repeated <= max_repeated_fraction) & (longest_fraction <= max_longest_fraction),
            "repeated_fraction": repeated,
            "longest_repeat_words": longest,
            "longest_repeat_fraction": longest_fraction,
        }

    return map_texts(docs, work, REPETITION_SCHEMA)
