"""Secret scans that look through encodings.

A text is a first layer. Every layer is searched for secrets and for encoded
parts: percent escapes, backslash escapes, base64, and compressed bytes inside
base64. What a part decodes to is a further layer on a worklist, until nothing
new turns up; layers that were seen before at the same place are not searched
again. Each character of a layer knows which characters of the text it came
from, so a secret found deep inside is reported wherever it stands in the text.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

_PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_ESCAPE = re.compile(r"\\(?:u([0-9A-Fa-f]{4})|x([0-9A-Fa-f]{2}))")
_CODE = "[A-Za-z0-9+/_-]"
_BREAK = re.compile(r"(?:\r?\n[ \t]*|(?:\\r)?\\n)")
#: A long run, or one that goes on over line breaks.
_BASE64 = re.compile(
    rf"(?={_CODE})(?<!{_CODE})(?:{_CODE}{{16,}}+|{_CODE}++(?={_BREAK.pattern}))(?:{_BREAK.pattern}{_CODE}++)*+={{0,2}}"
)
#: How gzip and zlib bytes begin in base64.
_PACKED = re.compile(r"(?=H4sI|e(?:A[E-H]|F[4-7]|J[w-z]|N[o-r]))")
#: No secret, open or encoded, is shorter.
_READABLE = re.compile(rb"[\t\n\r\x20-\x7e]{12}")

#: Decompressed bytes that are searched at once, and those that are searched again with the next ones.
PIECE, OVERLAP = 1 << 25, 1 << 16
_BLOCK = 1 << 14

Span = tuple[int, int, int]


def find_secrets(text: str) -> list[Span]:
    """Secrets that stand openly in ``text``: (start, end, index into KINDS), by start and kind."""
    out = [(m.start(), m.end(), 0) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    out += [(m.start(), m.end(), 1) for m in _ACCESS.finditer(text)]
    out += [(m.start(), m.end(), 2) for m in _HEX.finditer(text)]
    return sorted(out, key=lambda s: (s[0], s[2]))


class _Layer:
    """A text and, for each of its characters, where it begins and ends in the outermost text."""

    def __init__(self, text: str, begins: np.ndarray | None = None, ends: np.ndarray | None = None):
        self.text, self._begins, self._ends = text, begins, ends

    def span(self, start: int, end: int) -> tuple[int, int]:
        if self._begins is None:
            return start, end
        return int(self._begins[start]), int(self._ends[end - 1])

    def maps(self) -> tuple[np.ndarray, np.ndarray]:
        if self._begins is None:
            at = np.arange(len(self.text))
            return at, at + 1
        return self._begins, self._ends

    def replaced(self, parts: list[tuple[int, int, str, int]]) -> _Layer:
        """The layer with parts (start, end, text, source characters per unit or 0) put in place."""
        begins, ends = self.maps()
        texts, b, e, at = [], [], [], 0
        for start, end, new, _ in parts:
            texts += [self.text[at:start], new]
            b += [begins[at:start], np.full(len(new), begins[start])]
            e += [ends[at:start], np.full(len(new), ends[end - 1])]
            at = end
        texts.append(self.text[at:])
        b.append(begins[at:])
        e.append(ends[at:])
        return _Layer("".join(texts), np.concatenate(b), np.concatenate(e))


def _percent_layer(layer: _Layer) -> _Layer | None:
    parts = []
    for m in _PERCENT.finditer(layer.text):
        raw = bytes.fromhex(m.group().replace("%", ""))
        at = m.start()
        # Character by character, so that each keeps its own place.
        for char in raw.decode("utf-8", "replace") if _is_utf8(raw) else ():
            size = 3 * len(char.encode())
            parts.append((at, at + size, char, 0))
            at += size
    return layer.replaced(parts) if parts else None


def _escape_layer(layer: _Layer) -> _Layer | None:
    parts = [(m.start(), m.end(), chr(int(m.group(1) or m.group(2), 16)), 0) for m in _ESCAPE.finditer(layer.text)]
    return layer.replaced(parts) if parts else None


def _is_utf8(raw: bytes) -> bool:
    try:
        raw.decode()
    except UnicodeDecodeError:
        return False
    return True


def _begins_text(raw: bytes) -> bool:
    """Whether UTF-8 text may go on with these bytes; characters may be cut at both ends."""
    try:
        codecs.getincrementaldecoder("utf-8")().decode(raw.lstrip(bytes(range(0x80, 0xC0))))
    except UnicodeDecodeError:
        return False
    return True


def _decoded(coded: str) -> bytes:
    """The bytes of unpadded base64; a last character that makes no byte is left out."""
    coded = coded[: len(coded) - (len(coded) % 4 == 1)]
    return base64.b64decode(coded + "=" * (-len(coded) % 4))


def _inflate(coded: str, start: int) -> Iterator[tuple[bytes, int, bool]]:
    """Decompress the gzip or zlib streams in base64 from ``start`` on, one after the other.

    Gives bytes, the end of the characters read for them, and whether a stream ended there.
    Ends without a word where the bytes are no such stream.
    """
    stream, at, left, more = zlib.decompressobj(wbits=47), start, b"", False
    while True:
        if not left and not more:
            block = coded[at : at + _BLOCK]
            left = _decoded(block)
            at += len(block) - (len(block) % 4 == 1)
            if not left:
                return
        if stream.eof:  # zeros may fill the space between two streams
            left = left.lstrip(b"\0")
            if not left:
                continue
            stream = zlib.decompressobj(wbits=47)
        try:
            out = stream.decompress(left, _BLOCK << 6)
        except zlib.error:
            return
        more = len(out) == _BLOCK << 6 and not stream.eof
        left = stream.unused_data if stream.eof else stream.unconsumed_tail
        yield out, at - len(left) * 4 // 3, stream.eof


def _settled(data: bytearray) -> int:
    """How many of these bytes need not be searched again when more follow.

    A compressed part that goes on past the end is kept from its start.
    """
    text = data.decode("latin-1")
    for m in _BASE64.finditer(text):
        if m.end() < len(text):
            continue
        coded, at = _joined(m)
        for head in _PACKED.finditer(coded):
            ended = True
            for _, _, ended in _inflate(coded, head.start()):
                pass
            if not ended:
                return min(int(at[head.start()]), len(data) - OVERLAP)
    return len(data) - OVERLAP


def _pieces(coded: str, start: int) -> Iterator[str]:
    """All that the compressed bytes from ``start`` on hold, in overlapping pieces."""
    held, most = bytearray(), PIECE
    for out, _, _ in _inflate(coded, start):
        held += out
        if len(held) >= most:
            yield held.decode("latin-1")
            del held[: _settled(held)]
            most = len(held) + PIECE
    yield held.decode("latin-1")


def _joined(m: re.Match) -> tuple[str, np.ndarray]:
    """The base64 characters of a match without line breaks and padding, and where each stands."""
    whole = m.group().rstrip("=")
    cuts = [b.span() for b in _BREAK.finditer(whole)]
    ranges = [*zip([0, *(e for _, e in cuts)], [*(s for s, _ in cuts), len(whole)])]
    coded = "".join(whole[s:e] for s, e in ranges).translate({45: 43, 95: 47})
    return coded, m.start() + np.concatenate([np.arange(s, e) for s, e in ranges])


def _texts(coded: str, lines: list[int]) -> Iterator[tuple[int, int]]:
    """Start and end of the texts in joined lines of base64, which begin at ``lines``.

    A line that is text ends one if the next line does not go on with text: that is a word after it.
    """
    start = 0
    for here, after, end in zip(lines, lines[1:], [*lines[2:], len(coded)]):
        if _is_utf8(_decoded(coded[here:after])) and not _begins_text(_decoded(coded[after : min(end, after + 8)])):
            yield start, after
            start = after
    yield start, len(coded)


def _base64_layers(layer: _Layer) -> Iterator[_Layer]:
    """What base64 decodes to, wherever it begins in a run of its characters.

    Bytes are read as Latin-1: secrets and encoded parts are ASCII, whatever stands around them.
    """
    begins, ends = layer.maps()
    for m in _BASE64.finditer(layer.text):
        if m.end() - m.start() < 16:
            continue
        coded, at = _joined(m)
        # Words, numbers and hexadecimal digests are no base64.
        if len(coded) < 16 or coded.isalpha() and (coded.islower() or coded[1:].islower()) or _HEX.fullmatch(coded):
            continue
        read = 0
        for head in _PACKED.finditer(coded):
            if head.start() < read:
                continue
            size = 0
            for out, end, _ in _inflate(coded, head.start()):
                size, read = size + len(out), end
            if not size:
                continue
            # Every byte may hang on all of the compressed ones.
            begin, end = begins[at[head.start()]], ends[m.end() - 1 if read >= len(coded) else at[read - 1]]
            for text in _pieces(coded, head.start()):
                yield _Layer(text, np.broadcast_to(begin, len(text)), np.broadcast_to(end, len(text)))
        lines = [0, *(np.flatnonzero(np.diff(at) > 1) + 1).tolist()]
        for start, end in _texts(coded, lines):
            # What is no text from the start may follow other characters, such as the path of an address.
            for skip in range(1 if _is_utf8(_decoded(coded[start:end])) else 4):
                raw = _decoded(coded[start + skip : end])
                if _READABLE.search(raw):
                    # Byte i is made of the characters i * 4 // 3 and the one after it.
                    first = start + skip + np.arange(len(raw)) * 4 // 3
                    yield _Layer(raw.decode("latin-1"), begins[at[first]], ends[at[first + 1]])


def _below(layer: _Layer) -> Iterator[_Layer]:
    """The layers that parts of a layer decode to."""
    yield from _base64_layers(layer)
    for sign, decode in (("%", _percent_layer), ("\\", _escape_layer)):
        if sign in layer.text and (inner := decode(layer)) is not None:
            yield inner


def find_hidden_secrets(text: str) -> set[Span]:
    """Secrets in the layers that parts of ``text`` decode to, as spans of ``text``."""
    found: set[Span] = set()
    seen = set()
    work = [iter([_Layer(text)])]
    # Depth first, so that only one piece of a large part is held at a time.
    while work:
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
        elif layer.text:
            digest = hashlib.sha256(layer.text.encode("utf-8", "surrogatepass")).digest()
            place = (digest, *layer.span(0, len(layer.text)))
            if place not in seen:
                seen.add(place)
                if len(work) > 1:
                    found.update((*layer.span(start, end), kind) for start, end, kind in find_secrets(layer.text))
                work.append(_below(layer))
    return found


def _listed(spans) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for s, e, k in sorted(spans, key=lambda x: (x[0], x[2], x[1])))


def scan_secrets(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per row of ``docs``: the columns ``keep``, and what was found in the whole text.

    ``n_assign``, ``n_access`` and ``n_hex`` count the secrets that stand openly,
    ``base_sha256`` is the digest of their list, and ``spans`` lists these and
    the hidden ones as ``kind:start:end`` (code points, end exclusive), by start.
    A null text counts as an empty one.
    """
    schema = docs.select(*keep, F.lit("").alias(text)).schema
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields[:-1])
    found = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column(len(keep)):
                whole = value.as_py() or ""
                base = find_secrets(whole)
                every = base
                if hidden := find_hidden_secrets(whole):
                    every = hidden.union(base)
                counts = [sum(k == kind for _, _, k in base) for kind in range(3)]
                rows.append((*counts, hashlib.sha256(_listed(base).encode()).hexdigest(), _listed(every)))
            columns = list(zip(*rows)) or [[]] * 5
            types = [pa.int64()] * 3 + [pa.string()] * 2
            arrays = [*batch.columns[: len(keep)], *(pa.array(c, t) for c, t in zip(columns, types))]
            yield pa.RecordBatch.from_arrays(arrays, [*keep, "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return docs.select(*keep, F.col(text)).mapInArrow(scan, ", ".join(x for x in (fields, found) if x))


@F.pandas_udf(StringType())
def _redact(texts):
    out = []
    for text in texts:
        if text:
            parts, at = [], 0
            for start, end, kind in sorted([*find_secrets(text), *find_hidden_secrets(text)]):
                if start >= at:
                    parts += [text[at:start], f"[{KINDS[kind]}]"]
                at = max(at, end)
            text = "".join([*parts, text[at:]]) if parts else text
        out.append(text)
    return texts.__class__(out, dtype=object)


def redacted(text: Column) -> Column:
    """``text`` with every open or hidden secret replaced by its kind in brackets; null stays null."""
    return _redact(text)
