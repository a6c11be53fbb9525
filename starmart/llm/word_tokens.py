"""Token ids of whole texts, looked up word by word.

A tokenizer that never merges across white space gives a text the ids of its words, one after the
other.  Words repeat, so a task tokenizes each distinct word once and joins the remembered ids.
"""

from __future__ import annotations

import re
from os.path import commonprefix
from struct import pack

from tokenizers import Tokenizer

#: Entries a cache may hold before it starts afresh; bounds the memory of a task's two caches to about 250 MB.
CACHE_ENTRIES = 500_000


def _packed(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


class _PieceIds(dict):
    """Lower-case piece of a Western word -> its ids as little-endian 32-bit integers."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.model = tokenizer.model
        self.alphabet = {ord(c): tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in map(chr, range(0xDF, 0x100))}

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= CACHE_ENTRIES:
            self.clear()
        ids = self[piece] = _packed([t.id for t in self.model.tokenize(piece.translate(self.alphabet))])
        return ids


class WordIds(dict):
    """Word -> its ids as little-endian 32-bit integers, for a lower-casing BPE tokenizer with word ends."""

    #: Words that lower-case letter by letter and have one spelling in Unicode, and how the tokenizer splits
    #: them; all others go through the library's own normalizer and split.
    WESTERN = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")
    PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.special = commonprefix([t.content for t in self.tokenizer.get_added_tokens_decoder().values()])
        self.pieces = _PieceIds(self.tokenizer)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHE_ENTRIES:
            self.clear()
        if self.WESTERN.fullmatch(word) and self.special not in word:
            ids = b"".join(map(self.pieces.__getitem__, self.PIECES.findall(word.lower())))
        else:
            ids = _packed(self.tokenizer.encode(word, add_special_tokens=False).ids)
        self[word] = ids
        return ids

    def text_ids(self, text: str | None) -> bytes:
        """All ids of a text, without special tokens around it; a null text has none."""
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))
