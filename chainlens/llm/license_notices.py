"""Find licence notices in texts, exactly and with a few typing errors.

Short notices are searched for in two steps. A notice that may differ in
``k`` characters is split into ``k + 1`` pieces; whichever edits happen, one
piece survives unchanged (pigeonhole), so an exact search for the pieces finds
every candidate place. There, a bounded-error regular expression verifies the
whole notice and reports its span and its number of edits.

Texts are compared as words: runs of digits, letters and non-ASCII characters,
with A-Z in lower case.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from chainlens.llm.rows import map_rows

#: Phrases whose words must stand consecutively, and the licence they name.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Notices searched with errors, and the licence they name.
NOTICES = {
    "under the gnu general public license": "gpl",
    "under the gnu lesser general public license": "lgpl",
    "under the gnu affero general public license": "agpl",
    "licensed under the apache license version": "apache",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "licensed under cc by nc": "cc-by-nc",
    "licensed under cc by sa": "cc-by-sa",
    "licensed under cc by nd": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution": "cc-by",
    "this is free and unencumbered software released into the public domain": "unlicense",
}

#: One edit is allowed for so many characters of a notice.
CHARS_PER_EDIT = 12

SCHEMA = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
    "score double, notices array<struct<label: string, first_word: long, n_words: long, edits: int>>"
)

_WORDS_ONLY = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20
    for b in range(256)
)


def _normal(text: str | None) -> tuple[bytes, int]:
    """The words of a text with one space before, between and after them, and their number."""
    words = [w for w in (text or "").encode("utf-8", "replace").translate(_WORDS_ONLY).split(b" ") if w]
    return b" " + b" ".join(words) + b" ", len(words)


def _places(text: bytes, piece: bytes) -> Iterator[int]:
    at = text.find(piece)
    while at >= 0:
        yield at
        at = text.find(piece, at + 1)


class Notice:
    """One notice: its exact seeds and the pattern that verifies it."""

    def __init__(self, notice: str, label: str, chars_per_edit: int):
        self.label, self.size = label, len(notice)
        self.edits = len(notice) // chars_per_edit
        cuts = [round(i * len(notice) / (self.edits + 1)) for i in range(self.edits + 2)]
        self.seeds = [(a, notice[a:b].encode()) for a, b in zip(cuts, cuts[1:])]
        # A match starts and ends at word boundaries and is the best one near its place.
        self.pattern = regex.compile(rb"(?b)(?<= )(?:%b){e<=%d}(?= )" % (notice.encode(), self.edits))

    def find(self, text: bytes) -> list[tuple[int, int, int]]:
        """``(start, end, edits)`` of each verified place, in order, none overlapping."""
        windows: list[list[int]] = []
        near = sorted({at - start for start, seed in self.seeds for at in _places(text, seed)})
        for at in near:
            low, high = max(0, at - self.edits - 1), at + self.size + self.edits + 1
            if windows and low <= windows[-1][1]:
                windows[-1][1] = high
            else:
                windows.append([low, high])
        return [
            (m.start(), m.end(), sum(m.fuzzy_counts))
            for low, high in windows
            for m in self.pattern.finditer(text, low, min(high, len(text)))
        ]


def scan_text(text: str | None, phrases: dict[bytes, str], notices: list[Notice]) -> tuple:
    """All columns of one text but its id."""
    words, n_words = _normal(text)
    places, base = [], set()
    for phrase, label in phrases.items():
        for at in _places(words, phrase):
            places.append(at)
            base.add(label)
    found = [(n.label, *span, n.size) for n in notices for span in n.find(words)]
    # Of notices that overlap, those with the fewest edits name the licence.
    found = [f for f in found if not any(g[3] < f[3] and g[1] < f[2] and f[1] < g[2] for g in found)]

    def index(at: int) -> int:
        """The number of the word that follows the space at ``at``."""
        return words.count(b" ", 0, at)

    spans = [
        {"label": label, "first_word": index(a - 1), "n_words": words.count(b" ", a, b) + 1, "edits": edits}
        for label, a, b, edits, _ in found
    ]
    score = 1.0 if places else max((1 - edits / size for _, _, _, edits, size in found), default=0.0)
    return (
        n_words,
        len(places),
        index(min(places)) if places else None,
        index(max(places)) if places else None,
        ",".join(sorted(base)),
        ",".join(sorted(base | {f[0] for f in found})),
        score,
        spans,
    )


def license_notices(
    docs: DataFrame,
    phrases: dict[str, str] = BASE_PHRASES,
    notices: dict[str, str] = NOTICES,
    chars_per_edit: int = CHARS_PER_EDIT,
) -> DataFrame:
    """One row per row of ``docs (doc_id, text)`` with the licences it names.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe the
    exact ``phrases``; ``labels`` adds those of the ``notices`` found with at
    most one edit per ``chars_per_edit`` characters, whose spans (in words)
    are in ``notices``. ``score`` is 1 for an exact phrase, else the share of
    the best notice's characters that needed no edit, else 0. A null or empty
    text has no words and no labels. Other columns of ``docs`` are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        exact = {f" {p} ".encode(): label for p, label in phrases.items()}
        fuzzy = [Notice(n, label, chars_per_edit) for n, label in notices.items()]
        for batch in batches:
            ids, texts = (c.to_pylist() for c in batch.columns)
            yield [(i, *scan_text(t, exact, fuzzy)) for i, t in zip(ids, texts)]

    return map_rows(docs.select("doc_id", "text"), SCHEMA, scan)
