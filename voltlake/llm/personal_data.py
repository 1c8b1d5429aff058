"""Personal data in texts: exact patterns, and a trained tagger for other spellings.

Patterns find e-mail and IP addresses, card and phone numbers.  A character tagger
learns from those spans, also respelt, and adds what the patterns miss.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.llm.arrow import map_texts
from voltlake.llm.tagger import OUTSIDE, Tagger, character_codes, decode, new_tagger, train_tagger
from voltlake.llm.words import text_slices

KINDS = ("email", "ip", "card", "phone")
WINDOW, STRIDE = 96, 48
# Possessive and look-behind forms keep long runs of digits or letters linear.
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
LOCAL_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
PERSONAL_SCHEMA = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, n_added long"


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(digits: str) -> bool:
    """The check-digit rule of card numbers."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _is_card(text: str) -> bool:
    digits = _digits(text)
    return 12 <= len(digits) <= 19 and luhn(digits)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all pattern matches, in order; kinds may overlap."""
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL_CHARACTERS:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, 0, domain.end()))
            last = domain.end()
        at = text.find("@", max(at + 1, last))
    for m in ADDRESS.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.group().split(".")):
            found.append((m.start(), 1, m.end()))
    found += [(m.start(), 2, m.end()) for m in CARD.finditer(text) if _is_card(m.group())]
    found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(_digits(m.group())) <= 15]
    return sorted(found)


def _respelt(text: str, spans: list[tuple[int, int, int]], turn: int) -> tuple[str, list[tuple[int, int, int]]]:
    """The text with its personal data spelt in a way that the patterns don't know."""
    out, new, last = [], [], 0
    for start, kind, end in spans:
        if start < last:
            continue
        span = text[start:end]
        if kind == 0:
            span = span.replace("@", (" @ ", "(at)", " at ")[turn % 3] if turn % 3 < 2 else "@ ")
        elif kind == 2:
            digits, mark = _digits(span), (".", "/", "  ")[turn % 3]
            span = mark.join(digits[k : k + 4] for k in range(0, len(digits), 4))
        elif kind == 3:
            span = "00" + span[1:] if turn % 2 else "+ " + span[1:]
        out.append(text[last:start])
        begin = sum(map(len, out))
        out.append(span)
        new.append((begin, kind, begin + len(span)))
        last = end
    return "".join([*out, text[last:]]), new


def _windows(codes: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Numbers of the overlapping windows whose middle is near a centre."""
    middle = (centres - (WINDOW - STRIDE) // 2) // STRIDE
    near = np.unique(np.concatenate([middle - 1, middle, middle + 1]))
    return near[(near >= -1) & (near * STRIDE < len(codes))]


def _cut(codes: np.ndarray, windows: np.ndarray) -> np.ndarray:
    at = windows[:, None] * STRIDE + np.arange(WINDOW)
    return np.where((at >= 0) & (at < len(codes)), codes[at.clip(0, len(codes) - 1)], OUTSIDE)


def _centres(text: str) -> np.ndarray:
    """Digits and @ signs: every kind of personal data holds one of them, or '(at)'."""
    return np.array([m.start() for m in re.finditer(r"[0-9@]|\(at\)", text)], dtype=np.int64)


def train_personal_data(docs: DataFrame, max_documents: int = 8000, max_windows: int = 64) -> Tagger:
    """Train the tagger on pattern matches in about ``max_documents`` texts at most.

    Of each text up to ``max_windows`` windows are learnt; finding spans has no such limit.

    The texts are picked by a hash of doc_id.  Each span is learnt as it stands and
    respelt.  Without any span the tagger finds nothing.
    """
    share = int(1_000_000 * min(1.0, max_documents / max(1, docs.count())))
    sample = docs.where(F.pmod(F.xxhash64("doc_id", F.lit(23)), F.lit(1_000_000)) < share).where(F.col("text").rlike("[0-9@]"))

    def work(ids, data, offsets):
        rows = []
        raw = data.tobytes()
        for turn, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
            text = raw[a:b].decode("utf-8", "replace")
            spans = pattern_spans(text)
            for t, s in ((text, spans), _respelt(text, spans, turn)):
                if not s:
                    continue
                codes, tags = character_codes(t), np.zeros(len(t), dtype=np.int8)
                for start, kind, end in s:
                    tags[start:end] = 2 + 2 * kind
                    tags[start] = 1 + 2 * kind
                windows = _windows(codes, _centres(t))[:max_windows]
                rows += [(c.astype(np.int8).tobytes(), g.astype(np.int8).tobytes()) for c, g in zip(_cut(codes, windows), _cut(tags, windows))]
        return {"codes": pa.array([r[0] for r in rows], pa.binary()), "tags": pa.array([r[1] for r in rows], pa.binary())}

    got = map_texts(sample, work, "codes binary, tags binary").toPandas().sort_values(["codes", "tags"])
    classes = 1 + 2 * len(KINDS)
    if got.empty:
        tagger = new_tagger(classes)
        tagger.weights["out_bias"][0] = 1e3
        return tagger
    codes, tags = (np.stack([np.frombuffer(b, np.int8) for b in got[c]]).astype(np.int64) for c in ("codes", "tags"))
    return train_tagger(codes, tags, classes)


def _is_sound(kind: int, text: str) -> bool:
    """What a tagged span must satisfy, however it is spelt."""
    digits = _digits(text)
    if kind == 0:
        return bool(re.fullmatch(r"[\w.%+-]+ ?(?:@|\(at\)) ?[\w-]+(?:\.[\w-]+)+", text))
    if kind == 1:
        parts = re.split(r"[^0-9]+", text)
        return len(parts) == 4 and all(p and len(p) <= 3 and int(p) <= 255 for p in parts)
    if kind == 2:
        return _is_card(text) and bool(re.fullmatch(r"[0-9](?:[ ./-]{0,2}[0-9])+", text))
    return 9 <= len(digits) <= 15 and bool(re.fullmatch(r"(?:\+ ?|00)[0-9][ ().0-9-]+[0-9]", text))


def tagged_spans(tagger: Tagger, texts: list[str]) -> list[list[tuple[int, int, int]]]:
    """Sound spans that the tagger finds in each text.

    Windows overlap by half.  Each character takes its tag from the window in whose
    middle it lies, and spans are read off the joined tags of the whole text.  Windows
    far from any digit, @ or "(at)" can't hold a sound span and aren't decoded.
    """
    codes = [character_codes(t) for t in texts]
    windows = [_windows(c, _centres(t)) for c, t in zip(codes, texts)]
    out, margin = [], (WINDOW - STRIDE) // 2
    tags = [np.zeros(len(c) + WINDOW + STRIDE, dtype=np.int64) for c in codes]
    places = [(k, w) for k, own in enumerate(windows) for w in own.tolist()]
    for at in range(0, len(places), 512):
        part = places[at : at + 512]
        cut = np.concatenate([_cut(codes[k], np.array([w])) for k, w in part])
        for (k, w), found in zip(part, decode(tagger, cut)):
            start = w * STRIDE + margin
            tags[k][max(start, 0) : start + STRIDE] = found[margin + max(-start, 0) : margin + STRIDE]
    for text, own in zip(texts, tags):
        own = own[: len(text)]
        kind = (own + 1) // 2
        cuts = np.flatnonzero(np.diff(kind, prepend=0, append=0) | np.append((own % 2 == 1) & (own > 0), False))
        spans = [(int(a), int(kind[a]) - 1, int(b)) for a, b in zip(cuts[:-1], cuts[1:]) if kind[a]]
        # A piece of a longer word or number, such as a key, isn't personal data.
        out.append([(a, k, b) for a, k, b in spans if _is_sound(k, text[a:b]) and not text[a - 1 : a].isalnum() and not text[b : b + 1].isalnum()])
    return out


def all_spans(tagger: Tagger, texts: list[str]) -> list[tuple[list, list]]:
    """Pattern spans, and the tagged ones that overlap none of them, per text."""
    out = []
    for text, tagged in zip(texts, tagged_spans(tagger, texts)):
        base = pattern_spans(text)
        out.append((base, [s for s in tagged if all(s[2] <= b[0] or b[2] <= s[0] for b in base)]))
    return out


def _written(spans) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def _suspects(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Texts with a digit, an @ or "(at)"; no others can hold personal data."""
    mark = (data >= 48) & (data <= 57) | (data == 64)
    brackets = np.flatnonzero(data[:-3] == ord("("))
    mark[brackets] |= (data[brackets + 1] == ord("a")) & (data[brackets + 2] == ord("t")) & (data[brackets + 3] == ord(")"))
    marks = np.concatenate([[0], np.cumsum(mark)])
    return np.flatnonzero(marks[offsets[1:]] > marks[offsets[:-1]])


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Counts of pattern matches, their digest, and all spans of every whole text.

    Spans are ``kind:start:end`` in code points, ordered by start and then kind.
    A NULL or empty text has none.
    """

    def work(ids, data, offsets):
        n, raw = len(offsets) - 1, data.tobytes()
        counts, prints, spans, added = np.zeros((n, len(KINDS)), np.int64), [hashlib.sha256(b"").hexdigest()] * n, [""] * n, np.zeros(n, np.int64)
        suspects = _suspects(data, offsets)
        for k, (base, extra) in zip(suspects, all_spans(tagger, [raw[offsets[k] : offsets[k + 1]].decode("utf-8", "replace") for k in suspects])):
            counts[k] = np.bincount([s[1] for s in base], minlength=len(KINDS)) if base else 0
            prints[k] = hashlib.sha256(_written(base).encode()).hexdigest()
            spans[k], added[k] = _written(base + extra), len(extra)
        return {"doc_id": ids[0], **{f"n_{kind}": counts[:, k] for k, kind in enumerate(KINDS)}, "base_sha256": prints, "spans": spans, "n_added": added}

    return map_texts(docs, work, PERSONAL_SCHEMA)


def mask_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """The same rows and columns, with each span in ``text`` replaced by its kind in brackets."""
    place = docs.columns.index("text")

    def run(batches):
        for batch in batches:
            texts, out = batch.column(place), []
            for start, end, data, offsets in text_slices(texts):
                raw = data.tobytes()
                own = texts.slice(start, end - start).to_pylist()
                suspects = _suspects(data, offsets)
                for k, (base, extra) in zip(suspects, all_spans(tagger, [raw[offsets[k] : offsets[k + 1]].decode("utf-8", "replace") for k in suspects])):
                    text, parts, last = own[k], [], 0
                    for a, kind, b in sorted(base + extra):
                        if a >= last:
                            parts += [text[last:a], f"[{KINDS[kind].upper()}]"]
                        last = max(last, b)
                    own[k] = "".join([*parts, text[last:]])
                out += own
            yield batch.set_column(place, batch.schema.field(place), pa.array(out, texts.type))

    return docs.mapInArrow(run, docs.schema)
