"""Token ids of whole texts, with every distinct word encoded once.

The tokenizer splits a text into words before it applies its merges, and no
word spans white space. So a text's ids are those of its pieces between white
space, one after another. Pieces recur: a worker keeps the ids of those it has
met and lets the tokenizer's model merge only new words.
"""

from __future__ import annotations

import json
from unicodedata import normalize

import regex
from tokenizers import Tokenizer

#: Pieces remembered by a worker before it starts afresh; bounds its memory only.
REMEMBERED = 500_000


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else one from 256 on."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordEncoder:
    """Encodes texts with a tokenizer file that normalises, lower-cases and splits by a pattern.

    Ids come back as bytes, four for each id (little-endian, unsigned). A text
    whose pieces aren't independent goes through the tokenizer as a whole: one
    with the literal text of a special token, with a letter whose lower case
    depends on its neighbours, or with a control character that only some
    programs take as white space.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.tokenizer = Tokenizer.from_file(path)
        self.merge = self.tokenizer.model.tokenize
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.whole = [t["content"] for t in spec["added_tokens"]] + ["\u03a3", "\u0130", *"\x1c\x1d\x1e\x1f\x85"]
        self.letters = _byte_letters()
        self.known_pieces: dict[str, bytes] = {}
        self.known_words: dict[str, bytes] = {}

    def _word(self, word: str) -> bytes:
        ids = self.known_words.get(word)
        if ids is None:
            if len(self.known_words) >= REMEMBERED:
                self.known_words.clear()
            letters = word if word.isascii() else word.encode().decode("latin-1").translate(self.letters)
            ids = self.known_words[word] = b"".join([t.id.to_bytes(4, "little") for t in self.merge(letters)])
        return ids

    def encode(self, text: str) -> bytes:
        if any(mark in text for mark in self.whole):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            return b"".join([i.to_bytes(4, "little") for i in ids])
        pieces = normalize("NFC", text).lower().split()
        known = self.known_pieces
        if len(known) >= REMEMBERED:
            known.clear()
        for piece in {p for p in pieces if p not in known}:
            known[piece] = b"".join([self._word(w) for w in self.words.findall(piece)])
        return b"".join([known[p] for p in pieces])
