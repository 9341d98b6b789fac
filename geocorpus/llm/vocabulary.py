"""The steps of a byte-pair tokenizer before merging: special tokens, normalisation, splitting, byte symbols."""

from __future__ import annotations

import json
import re
import unicodedata

import regex


def byte_symbols() -> dict[int, str]:
    """The character that stands for each byte: itself if visible, else the next one from U+0100."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(256 + hidden.index(b)) if b in hidden else chr(b) for b in range(256)}


class Vocabulary:
    """A ``tokenizers`` JSON file whose pieces never span ASCII white space.

    The common layout (NFC, lower case, one split pattern, byte symbols) is
    followed here, since calling the library for every new word is slow; for
    any other layout the library's own steps are called.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            self.stated = json.load(file)
        self.library = Tokenizer.from_file(path)
        self.special_ids = {t["content"]: t["id"] for t in self.stated["added_tokens"]}
        self.special = re.compile("(" + "|".join(map(re.escape, self.special_ids)) + ")") if self.special_ids else None
        normalizers = [x["type"] for x in (self.stated["normalizer"] or {}).get("normalizers", [])]
        splitters = (self.stated["pre_tokenizer"] or {}).get("pretokenizers", [])
        self.pattern = None
        if normalizers == ["NFC", "Replace", "Lowercase"] and [x["type"] for x in splitters] == ["Split", "ByteLevel"]:
            self.pattern = regex.compile(splitters[0]["pattern"]["Regex"])
        self.symbols = byte_symbols()

    def parts(self, text: str) -> list[str]:
        """The text cut at special tokens, which stay as parts of their own."""
        return [part for part in self.special.split(text) if part] if self.special else [text]

    def pieces(self, text: str) -> list[str]:
        """The pieces of a text without special tokens, each as a string of byte symbols."""
        if self.pattern is None:
            return [piece for piece, _ in self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(text))]
        if text.isascii():
            return [piece.translate(self.symbols) for piece in self.pattern.findall(text.lower())]
        text = unicodedata.normalize("NFC", text)
        # Lower-casing goes letter by letter: a final capital sigma is no special case.
        text = "".join(map(str.lower, text)) if "Σ" in text else text.lower()
        return [piece.encode().decode("latin-1").translate(self.symbols) for piece in self.pattern.findall(text)]
