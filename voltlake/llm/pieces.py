"""SentencePiece encoding and decoding as a weighted transducer.

A model file compiles into arcs: the normaliser (its character map, space to a visible
mark, a mark in front), one arc per piece, and byte arcs for characters without a piece.  An input
composed with them is a lattice over its positions, and the path of least weight is
the encoding.  Unigram models weigh an arc by minus its score.  For BPE models the
transducer also remembers the last piece and gives infinite weight to a neighbour
that merging would have joined with it; exactly one finite path is left, the one that
merging finds.
"""

from __future__ import annotations

import os
import re
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from voltlake.llm.arrow import map_texts
from voltlake.llm.words import running_hash, span_hashes

MARK = "▁"
INFINITE = float("inf")
BYTE_WEIGHT = 100.0  # over any piece's, so that bytes are a last resort
PIECE_SCHEMA = "doc_id long, n_tokens long, token_ids array<int>, exact boolean"


class CharacterMap:
    """The normaliser's rewriting of characters, the longest match from the left first."""

    def __init__(self, rules: list[tuple[str, str]]):
        self.rules = dict(rules)
        self.longest = max(map(len, self.rules), default=0)
        later = {c for source in self.rules if len(source) > 1 for c in source[1:]}
        single = {source for source in self.rules if len(source) == 1}
        # No rule reaches past a run like these, so all other text is copied untouched.
        runs = [f".{_any_of(later)}+"] * bool(later) + [_any_of(single)] * bool(single)
        self.runs = re.compile("(?s)" + "|".join(runs)) if runs else None

    def apply(self, text: str) -> str:
        return self.runs.sub(lambda run: self._rewrite(run.group()), text) if self.runs else text

    def _rewrite(self, run: str) -> str:
        out, at = [], 0
        while at < len(run):
            source = next((run[at:end] for end in range(min(at + self.longest, len(run)), at, -1) if run[at:end] in self.rules), None)
            out.append(run[at] if source is None else self.rules[source])
            at += len(source or run[at])
        return "".join(out)


def _any_of(characters: set[str]) -> str:
    """Pattern of these characters; beyond the first 65,536 it takes any, which is far faster."""
    low = [re.escape(c) for c in sorted(characters) if c < "\U00010000"]
    return "[" + "".join(low) + "\U00010000-\U0010ffff" * (len(low) < len(characters)) + "]"


class PieceTransducer:
    """Pieces, weights and normaliser of one model, ready to encode and decode."""

    #: Encodings of parts and answers about neighbours are kept for later texts, each up to
    #: about this many bytes before starting afresh.
    CACHE_BYTES = 24 << 20

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceNormalizer, sentencepiece_model_pb2

        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.characters = None
        if spec.normalizer_spec.precompiled_charsmap:
            self.characters = CharacterMap(SentencePieceNormalizer(normalizer_spec=spec.normalizer_spec).decompile())
        self.prefix = MARK if spec.normalizer_spec.add_dummy_prefix else ""
        self.squeeze = spec.normalizer_spec.remove_extra_whitespaces
        self.merging = spec.trainer_spec.model_type == 2
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        self.ids, self.scores, self.byte_ids = {}, {}, [0] * 256
        self.bytes_of = []
        self.unknown = next((k for k, p in enumerate(spec.pieces) if p.type == kinds.UNKNOWN), 0)
        for k, p in enumerate(spec.pieces):
            if p.type == kinds.BYTE:
                self.byte_ids[int(p.piece[3:5], 16)] = k
                self.bytes_of.append(bytes([int(p.piece[3:5], 16)]))
            elif p.type in (kinds.NORMAL, kinds.USER_DEFINED):
                self.ids[p.piece], self.scores[p.piece] = k, p.score
                self.bytes_of.append(p.piece.replace(MARK, " ").encode())
            else:
                self.bytes_of.append(b" \xe2\x81\x87 " if p.type == kinds.UNKNOWN else b"")
        self.fallback = any(self.byte_ids)
        # A unigram model lets any character without a piece pass, at a price above all pieces'.
        self.stray = 10 - min(self.scores.values(), default=0)
        self.names = {k: p for p, k in self.ids.items()}
        self.by_id = {k: self.scores[p] for p, k in self.ids.items()}
        # Every beginning of a piece, so that a search can stop early: its id, or -1.
        self.arcs = {p[:k]: -1 for p in self.ids for k in range(1, len(p))} | self.ids
        # No piece goes on past a mark or holds a line break, so a text splits there for good.
        whole = any(MARK in p.lstrip(MARK) or "\n" in p for p in self.ids)
        self.splits = not whole
        self.parts = re.compile("(?s).+" if whole else f"\n|{MARK}*[^{MARK}\n]+|{MARK}+")
        lengths = np.array([len(b) for b in self.bytes_of])
        self.lengths, self.starts = lengths, np.concatenate([[0], np.cumsum(lengths)[:-1]])
        self.flat = np.frombuffer(b"".join(self.bytes_of), dtype=np.uint8)
        self.joins: dict[int, bool] = {}
        self.spines: dict[str, tuple[list, list]] = {}
        self._forget()

    def _forget(self) -> None:
        """Start the cache of encoded parts afresh: sorted hashes, and where their tokens lie."""
        self.keys, self.first, self.count = np.zeros(0, np.uint64), np.zeros(0, np.int32), np.zeros(0, np.int32)
        self.kept = np.zeros(0, np.int32)

    def cached_bytes(self) -> int:
        return sum(a.nbytes for a in (self.keys, self.first, self.count, self.kept))

    def _spines(self, piece: str) -> tuple[list, list]:
        """The symbols at the left and right edge while merging builds the piece.

        Each comes with the turns between which it stands there; a turn is minus a score.
        """
        if piece in self.spines:
            return self.spines[piece]
        parts, left, right, turn = list(piece), [], [], -np.inf
        born = [turn, turn]
        while len(parts) > 1:
            best = max(range(len(parts) - 1), key=lambda k: (self.scores.get(parts[k] + parts[k + 1], -np.inf), -k))
            turn = max(turn, -self.scores.get(parts[best] + parts[best + 1], -np.inf))
            if best == 0:
                left.append((parts[0], born[0], turn))
                born[0] = turn
            if best == len(parts) - 2:
                right.append((parts[-1], born[1], turn))
                born[1] = turn
            parts[best : best + 2] = [parts[best] + parts[best + 1]]
        left.append((piece, born[0], np.inf))
        right.append((piece, born[1], np.inf))
        self.spines[piece] = left, right
        return left, right

    def _may_follow(self, a: int, b: int) -> bool:
        """Whether merging leaves piece b beside piece a, rather than joining across."""
        key = a << 32 | b
        got = self.joins.get(key)
        if got is None:
            if len(self.joins) * 110 > self.CACHE_BYTES:
                self.joins.clear()
            scores = self.scores
            got = self.joins[key] = not any(
                (turn := max(-scores[x + y], from_x, from_y)) < to_x and turn <= to_y
                for x, from_x, to_x in self._spines(self.names[a])[1]
                for y, from_y, to_y in self._spines(self.names[b])[0]
                if x + y in scores
            )
        return got

    def shortest_path(self, part: str) -> list[int]:
        """Token ids of the least-weight path through the lattice of one part."""
        n, arcs, joins, scores = len(part), self.arcs, self.joins, self.by_id
        weight, back, last = [0.0] + [INFINITE] * n, [0] * (n + 1), [-1] * (n + 1)
        for start in range(n):
            before, so_far = last[start], weight[start]
            if so_far == INFINITE:
                # No piece ends here: the byte arcs of the character before lead on.
                so_far = weight[start] = weight[start - 1] + BYTE_WEIGHT
                back[start] = start - 1
            for end in range(start + 1, n + 1):
                piece = arcs.get(part[start:end])
                if piece is None:
                    break  # no piece begins like this
                if piece < 0:
                    continue
                if self.merging:
                    if weight[end] == INFINITE:
                        free = before < 0 or joins.get(before << 32 | piece)
                        if free or free is None and self._may_follow(before, piece):
                            weight[end], back[end], last[end] = so_far + 1, start, piece
                elif so_far - scores[piece] < weight[end]:
                    weight[end], back[end], last[end] = so_far - scores[piece], start, piece
            if not self.merging and arcs.get(part[start], -1) < 0 and so_far + self.stray < weight[start + 1]:
                weight[start + 1], back[start + 1], last[start + 1] = so_far + self.stray, start, -1
        if n and weight[n] == INFINITE:
            back[n] = n - 1
        out: list[int] = []
        end = n
        while end:
            start = back[end]
            if last[end] >= 0:
                out.append(last[end])
            elif self.fallback:
                out.extend(self.byte_ids[b] for b in reversed(part[start:end].encode("utf-8", "surrogatepass")))
            else:
                out.append(self.unknown)
            end = start
        return out[::-1]

    def encode_many(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of many texts, given as UTF-8 bytes, and where each text's begin.

        Equal parts are encoded once and copied; every part of every text counts.
        """
        raw = data.tobytes()
        if self.characters or self.squeeze or not self.splits or not self.fallback or MARK.encode() in raw:
            lists = [self.encode(raw[a:b].decode("utf-8", "replace")) for a, b in zip(offsets[:-1], offsets[1:])]
            return np.array([t for x in lists for t in x], dtype=np.int32), np.concatenate([[0], np.cumsum([len(x) for x in lists])]).astype(np.int64)
        if self.cached_bytes() > self.CACHE_BYTES:
            self._forget()
        space, line = data == 32, data == 10
        begins = line.copy()
        begins[1:] |= line[:-1] | (space[1:] & ~space[:-1])
        heads = offsets[:-1][np.diff(offsets) > 0]
        begins[heads] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data))[: len(starts)]
        hashes = span_hashes(running_hash(data), starts, ends)
        head = np.searchsorted(starts, heads)
        hashes[head] = ~hashes[head]  # the first part of a text has the prefix
        first = np.zeros(len(starts), dtype=bool)
        first[head] = True
        keys, sample, which = np.unique(hashes, return_index=True, return_inverse=True)
        place = np.searchsorted(self.keys, keys)
        new = np.ones(len(keys), dtype=bool)
        if len(self.keys):
            new = self.keys[np.minimum(place, len(self.keys) - 1)] != keys
        fresh = []
        for at in sample[new].tolist():
            part = raw[starts[at] : ends[at]].decode("utf-8", "replace").replace(" ", MARK)
            if first[at]:
                fresh.append([t for p in self.parts.findall(self.prefix + part) for t in self.shortest_path(p)])
            else:
                fresh.append(self.shortest_path(part))
        count = np.array([len(tokens) for tokens in fresh], dtype=np.int32)
        begin = (len(self.kept) + np.cumsum(count) - count).astype(np.int32)
        self.kept = np.concatenate([self.kept, np.array([t for tokens in fresh for t in tokens], dtype=np.int32)])
        self.first, self.count = np.insert(self.first, place[new], begin), np.insert(self.count, place[new], count)
        self.keys = np.insert(self.keys, place[new], keys[new])
        slots = np.searchsorted(self.keys, keys)[which]
        lengths = self.count[slots].astype(np.int64)
        out = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.kept[np.arange(out[-1]) + np.repeat(self.first[slots] - out[:-1], lengths)]
        return ids, out[np.searchsorted(starts, offsets)]

    def encode(self, text: str) -> list[int]:
        """Token ids of one text; neighbouring unknown characters share one id."""
        if not text:
            return []
        if self.characters:
            text = self.characters.apply(text)
        if self.squeeze:
            text = re.sub(" +", " ", text).strip(" ")
            if not text:
                return []
        ids = [t for part in self.parts.findall(self.prefix + text.replace(" ", MARK)) for t in self.shortest_path(part)]
        if self.fallback:
            return ids
        return [t for before, t in zip([None, *ids], ids) if t != self.unknown or before != t]

    def decode_many(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """UTF-8 bytes and offsets of the texts whose ids lie between the offsets."""
        lengths, starts = self.lengths[ids], self.starts[ids]
        # The mark that normalising puts in front isn't part of the text.
        if self.prefix:
            heads = offsets[:-1][np.diff(offsets) > 0]
            spaced = heads[(lengths[heads] > 0) & (self.flat[np.minimum(starts[heads], len(self.flat) - 1)] == 32)]
            lengths, starts = lengths.copy(), starts.copy()
            lengths[spaced] -= 1
            starts[spaced] += 1
        ends = np.concatenate([[0], np.cumsum(lengths)])
        at = np.arange(ends[-1]) + np.repeat(starts - ends[:-1], lengths)
        return self.flat[at], ends[offsets]


@cache
def _transducer(model: bytes) -> PieceTransducer:
    return PieceTransducer(model)


def read_model(path: str | None = None) -> bytes:
    """A model file's bytes; by default the one in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """Token ids of every whole text, and whether decoding them gives the text back.

    A NULL or empty text has no tokens.  Decoding can differ where the text itself
    holds the visible space mark, or where the model maps characters, squeezes spaces or
    has no bytes for unknown characters.
    """

    def work(ids, data, offsets):
        transducer = _transducer(model)
        raw = data.tobytes()
        tokens, cuts = transducer.encode_many(data, offsets)
        decoded, ends = transducer.decode_many(tokens, cuts)
        back = decoded.tobytes()
        exact = np.array([back[a:b] == raw[c:d] for a, b, c, d in zip(ends[:-1], ends[1:], offsets[:-1], offsets[1:])])
        return {"doc_id": ids[0], "n_tokens": np.diff(cuts), "token_ids": pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(tokens)), "exact": exact}

    return map_texts(docs, work, PIECE_SCHEMA)


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """doc_id and text of every row of token ids; NULL ids give an empty text."""

    def run(batches):
        transducer = _transducer(model)
        for batch in batches:
            lists = batch.column(1).to_pylist()
            cuts = np.concatenate([[0], np.cumsum([len(x or []) for x in lists])]).astype(np.int64)
            ids = np.array([t for x in lists for t in x or []], dtype=np.int64)
            data, ends = transducer.decode_many(ids, cuts)
            raw = data.tobytes()
            texts = [raw[a:b].decode("utf-8", "replace") for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0), "text": pa.array(texts, pa.string())})

    return encoded.select("doc_id", "token_ids").mapInArrow(run, "doc_id long, text string")
