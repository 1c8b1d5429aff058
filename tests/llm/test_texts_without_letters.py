"""Signs beyond ASCII are no letters."""

from __future__ import annotations

import numpy as np

from voltlake.llm.language import _has_letter


def test_only_letters_count():
    texts = ["12 – 15 €", "“1”", "🎉 3", "", "7 ×", "5 µ", "日本", "где", "é", "1a", "\u00a0"]
    raw = [t.encode() for t in texts]
    got = _has_letter(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)]))
    assert got.tolist() == [any(map(str.isalpha, t)) for t in texts] == [False] * 5 + [True] * 5 + [False]
