"""Token ids of whole texts, with a cache of the pieces that texts share.

A byte-pair tokenizer never merges across the white space that its own split
pattern cuts at, so a text's ids are the ids of its pieces in a row. Words
repeat far more often than texts do: each distinct piece is tokenized once
per Python worker and looked up afterwards.
"""

from __future__ import annotations

import re
import sys
from types import ModuleType

import numpy as np

#: Kinds of tokenizer: "words" drops white space; "spaced" keeps a space with the word after it.
WORDS, SPACED = "words", "spaced"
#: Pieces that a worker remembers, at some 300 bytes each. Fewer take less memory and more time.
CACHED_PIECES = 400_000

_LATIN = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f"
_MARKS = "!-&(-/:-@\\[-`{-~"
#: Latin words, runs of punctuation and single line ends: every split pattern cuts around them, so
#: merges apply to each alone. Anything else (digits, apostrophes, other scripts) goes the long way.
_ATOM = re.compile(f" ?[{_LATIN}]+| ?[{_MARKS}]+|\\n(?=\\S)")
_ATOMS = re.compile(f"(?: ?[{_LATIN}]+| ?[{_MARKS}]+|\\n(?=\\S))+")


def _byte_alphabet() -> dict[int, str]:
    """The printable character that byte-level tokenizers write for each byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


_BYTE_ALPHABET = _byte_alphabet()
_TWO_SPACES = re.compile(r"\s\s")
_LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")


class PieceTokenizer:
    """Turns texts into packed little-endian ids, ending each text with ``end_id``."""

    def __init__(self, definition: str, kind: str, end_id: int, cache_size: int = CACHED_PIECES):
        from tokenizers import Tokenizer

        if kind not in (WORDS, SPACED):
            raise ValueError(f"kind must be {WORDS!r} or {SPACED!r}, not {kind!r}")
        self._tokenizer = Tokenizer.from_str(definition)
        names = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        #: Names of added tokens, such as an end mark, have ids of their own wherever a text holds them.
        self._added = re.compile("|".join(map(re.escape, names)) or r"(?!)")
        self._model = self._tokenizer.model
        self._kind = kind
        self.dtype = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._end = np.array([end_id], self.dtype).tobytes()
        self._cache: dict = {}
        self._atoms: dict[str, bytes] = {}
        self._cache_size = cache_size

    def _pieces(self, text: str) -> list:
        if self._kind == WORDS:
            return text.encode("utf-8", "surrogatepass").split()
        if _TWO_SPACES.search(text):
            first, *rest = _LONE_SPACE.split(text)
        else:
            first, *rest = text.split(" ")
        # The first piece has no space before it, which the key has to tell.
        return [(first,), *rest]

    def _text(self, piece) -> str:
        if self._kind == WORDS:
            return piece.decode("utf-8", "surrogatepass")
        return piece[0] if isinstance(piece, tuple) else " " + piece

    def _atom(self, atom: str) -> bytes:
        text = atom.lower() if self._kind == WORDS else atom
        known = self._atoms.get(text)
        if known is None:
            tokens = self._model.tokenize(text.encode().decode("latin-1").translate(_BYTE_ALPHABET))
            known = self._atoms[text] = np.array([t.id for t in tokens], self.dtype).tobytes()
        return known

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The packed ids of each text; a null text has those of an empty one."""
        split = [self._pieces(t) if t else [] for t in texts]
        for kept in (self._cache, self._atoms):
            if len(kept) > self._cache_size:
                kept.clear()
        cache = self._cache
        other = []
        for piece in {p for pieces in split for p in pieces if p not in cache}:
            text = self._text(piece)
            if _ATOMS.fullmatch(text) and not self._added.search(text):
                cache[piece] = b"".join([self._atom(a) for a in _ATOM.findall(text)])
            else:
                other.append(piece)
        for at in range(0, len(other), 20_000):
            part = other[at : at + 20_000]
            coded = self._tokenizer.encode_batch_fast([self._text(p) for p in part], add_special_tokens=False)
            for piece, ids in zip(part, coded):
                cache[piece] = np.array(ids.ids, self.dtype).tobytes()
        return [b"".join([cache[p] for p in pieces]) + self._end for pieces in split]


def piece_tokenizer(definition: str, kind: str, end_id: int, cache_size: int = CACHED_PIECES) -> PieceTokenizer:
    """One tokenizer per worker process, so that later tasks find its cache warm.

    This function is sent to workers by value, so its own globals are new in every task. Modules last.
    """
    kept = sys.modules.setdefault("_tessera_tokenizers", ModuleType("_tessera_tokenizers")).__dict__
    asked = (definition, kind, end_id, cache_size)
    if kept.get("asked") != asked:
        kept.update(asked=asked, tokenizer=PieceTokenizer(*asked))
    return kept["tokenizer"]


def read_definition(path: str) -> str:
    """The tokenizer's JSON, read once where the job starts and sent along with its tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def text_batches(column, max_chars: int = 1_000_000):
    """Slices of an Arrow string column, as (first row, list of texts), of a bounded total size."""
    start, held, size = 0, [], 0
    for i, value in enumerate(column):
        text = value.as_py()
        held.append(text)
        size += len(text or "")
        if size >= max_chars:
            yield start, held
            start, held, size = i + 1, [], 0
    if held:
        yield start, held
