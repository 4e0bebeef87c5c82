"""Encoding with a tokenizer file, one lookup for each word that was seen before.

The tokenizer's own normalizer, pre-tokenizer and model encode each stretch of text
between spaces once; what they give is kept for the next time.  This equals encoding
the whole text, because byte-level tokenizers always end a pre-token between a
character that isn't white space and a space, and between a letter and a mark.
"""

from __future__ import annotations

import re
import struct
from functools import lru_cache

#: White space before a space: there, a cut at the space could part a pre-token.
RUN = re.compile(r"\s ")
CUT = re.compile(r"(?<=\S) ")

#: Byte-level models spell printable bytes as themselves and the rest from U+0100 on.
PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
SPELLING = {b: chr(0x100 + i) for i, b in enumerate(sorted(set(range(0x100)) - set(PRINTABLE)))}


class PieceEncoder:
    """Token ids or counts of texts, without added special tokens.

    Special strings inside a text become their special ids, the library's default.
    At most ``keep`` stretches are remembered at a time.
    """

    def __init__(self, path: str, counts: bool = False, keep: int = 1_000_000):
        from tokenizers import Tokenizer

        self.tokenizer = tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.pack = len if counts else lambda ids: struct.pack(f"<{len(ids)}I", *ids)
        self.join = sum if counts else b"".join
        self.keep, self.seen = keep, {}
        self.marks = lru_cache(maxsize=1000)(self._ids)
        self.special = re.compile("|".join(
            re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()) or r"(?!)")
        self.normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        # "Ġ" spells a space: some tokenizers keep it before the word, some drop it.
        self.space = tokenizer.pre_tokenizer.pre_tokenize_str(self.normalize(" a"))[0][0][:-1]

    def _word(self, word: str):
        """Ids of a space and a word, if the word is one pre-token of letters; else None."""
        word = self.normalize(word)
        if word.isalpha():
            return self._model(self.space + word.encode().decode("latin-1").translate(SPELLING))
        return None

    def _model(self, part: str) -> list[int]:
        return [token.id for token in self.tokenizer.model.tokenize(part)]

    def _fresh(self, piece: str):
        """What a stretch of text that wasn't seen lately encodes to."""
        word = piece[1:].rstrip(".,")
        if piece[:1] == " " and word.isalpha() and (ids := self._word(word)) is not None:
            return self.pack(ids + self.marks(piece[1 + len(word):]))
        return self.pack(self._ids(piece))

    def _ids(self, piece: str) -> list[int]:
        if self.special.search(piece):
            return self.tokenizer.encode(piece, add_special_tokens=False).ids
        parts = self.tokenizer.pre_tokenizer.pre_tokenize_str(self.normalize(piece))
        return [i for part, _ in parts for i in self._model(part)]

    def encode(self, text: str):
        """The number of ids, or the ids as little-endian unsigned 32-bit integers."""
        first, *rest = (CUT.split if RUN.search(text) else lambda t: t.split(" "))(text)
        seen = self.seen
        found = list(map(seen.get, rest))
        if None in found:
            if len(seen) > self.keep:
                seen.clear()
            for i, piece in enumerate(rest):
                if found[i] is None:
                    if (known := seen.get(piece)) is None:
                        known = seen[piece] = self._fresh(" " + piece)
                    found[i] = known
        found.append(0 if self.join is sum else b"")
        return self.join([self._fresh(first), *found])


@lru_cache(maxsize=4)
def encoder(path: str, counts: bool = False) -> PieceEncoder:
    """Built once in each Python worker."""
    return PieceEncoder(path, counts)
