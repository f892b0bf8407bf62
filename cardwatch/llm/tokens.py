"""Token ids of whole texts, computed in tasks by the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
import struct
from functools import lru_cache

import numpy as np

TOKENIZER_FILE = "byte_bpe_50k.json"
#: Distinct text pieces whose ids a worker remembers (about 200 bytes each).
REMEMBERED = 1_000_000
#: A space or line break next to other white space: there, pieces can't be cut.
_UNCLEAR = re.compile(r"\s[ \n]|[ \n]\s|\0")
#: Characters that may make a text unclear besides its spaces and line breaks, and the plain cases.
_OTHER_SPACES = [c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n"] + ["\0"]
_DOUBLE = ["  ", " \n", "\n ", "\n\n"]
#: Marks that often follow a word.
_MARKS = ".,;:!?)"


def default_tokenizer() -> str:
    """Path of the default tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def byte_of_char() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others as characters from 256 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {**{chr(b): b for b in shown}, **{chr(256 + i): b for i, b in enumerate(hidden)}}


class _Pieces(dict):
    """Ids (little-endian unsigned 32-bit) of each text piece seen so far.

    A piece stands after a space or, with \\0 before it, after none.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        if tokenizer.normalizer is not None:
            raise ValueError("a tokenizer that normalises text can't be applied piece by piece")
        self.whole = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
        self.added = tuple(t.content for t in tokenizer.get_added_tokens_decoder().values())
        self.split, self.model = tokenizer.pre_tokenizer.pre_tokenize_str, tokenizer.model
        self.vocabulary = tokenizer.get_vocab_size()
        self.shown = {byte: char for char, byte in byte_of_char().items()}
        # Whether a word of letters is one piece for the model, written byte by byte.
        self.plain_words = [part for part, _ in self.split(" añb")] == [self._spelled(" añb")]

    def _spelled(self, piece: str) -> str:
        return piece.encode().decode("latin-1").translate(self.shown)

    def encoded(self, text: str) -> bytes:
        one = self.plain_words and text.removeprefix(" ").isalpha()
        parts = [self._spelled(text)] if one else [part for part, _ in self.split(text)]
        ids = [t.id for part in parts for t in self.model.tokenize(part)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        if "\n" in piece[2:]:
            start, *lines = piece[2:].split("\n")
            return self[piece[:2] + start] + b"".join([self["\0\n" + line] for line in lines])
        word = piece.rstrip(_MARKS)
        if len(word) < len(piece) and word[-1:].isalnum():  # a token never joins a letter or digit and these marks
            found = self[word] + self["\0" + piece[len(word) :]]
        else:
            found = self.encoded(piece[1:] if piece[:1] == "\0" else " " + piece)
        if len(piece) < 100:
            self[piece] = found
        return found


class Encoder:
    """Encodes texts as ids in little-endian unsigned 32-bit integers.

    Byte-level tokenizers never join text across a single space or line break
    between visible characters.  So each text is cut there and the ids of its
    pieces, most of which repeat, are looked up.  A text that holds the string of an
    added token, such as an end mark, is encoded whole, with that token's own id.
    """

    def __init__(self, path: str):
        self.pieces = _Pieces(path)
        self.dtype = "<u2" if self.pieces.vocabulary <= 1 << 16 else "<u4"

    def __call__(self, text: str | None) -> bytes:
        if not text:
            return b""
        if any(token in text for token in self.pieces.added):
            return np.array(self.pieces.whole(text), "<u4").tobytes()
        if any([c in text for c in _DOUBLE]) or any([c in text for c in _OTHER_SPACES]) and _UNCLEAR.search(text):
            return self.pieces.encoded(text)
        words = text.split(" ")
        words[0] = "\0" + words[0]
        return b"".join(map(self.pieces.__getitem__, words))


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's encoder; it stays for later tasks, until other work calls ``forget_encoders``."""
    return Encoder(path)


def forget_encoders() -> None:
    """Free what this worker remembers of token ids, up to some 250 MB, for work that needs the memory and no tokens."""
    encoder.cache_clear()
