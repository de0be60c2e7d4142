"""Secret scans. All credentials here are made up for the tests."""

import base64
import gzip
import hashlib
import re
import urllib.parse
import zlib

import pytest
from pyspark.sql import functions as F

from tessera.llm import secrets
from tessera.llm.secrets import find_hidden_secrets, find_secrets, redacted, scan_secrets

KEY = "AKIA" + "QWERTYUIOP123456"
SECRET = "password=hunter2hunter2"


def brute(text):
    """The patterns as they are stated, without shortcuts."""
    assign = r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    out = [(m.start(), m.end(), 0) for m in re.finditer(assign, text) if len(m[2]) >= 6]
    out += [(m.start(), m.end(), 1) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    out += [(m.start(), m.end(), 2) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(out, key=lambda s: (s[0], s[2]))


ODD = [
    "", KEY, KEY + "AKIA", "AKIAAKIA" + KEY, "secret:token : abcdefgh", "Api_Key = 'x' token=\"abc.def\"", "paſſword=abcdefg",
    "0123456789abcdef" * 3 + "F", "TOKEN=====", "é " + SECRET + " " + "a" * 24, "secret=" + "0" * 30,
]


@pytest.mark.parametrize("text", ODD)
def test_open_secrets(text):
    assert find_secrets(text) == brute(text)


b64 = lambda s: base64.b64encode(s if isinstance(s, bytes) else s.encode()).decode()
every_char = lambda s: "".join(f"%{b:02X}" for b in s.encode())
layers = {
    "base64": b64(SECRET + " and more"),
    "percent": every_char(SECRET),
    "escapes": "".join(f"\\u{ord(c):04x}" for c in SECRET),
    "gzip": b64(gzip.compress(SECRET.encode())),
    "zlib": b64(zlib.compress((SECRET + " é").encode())),
    "twice": b64("see " + b64("note: " + SECRET)),
    "mixed": urllib.parse.quote(b64(b64(zlib.compress(every_char(SECRET).encode())))),
}


@pytest.mark.parametrize("how", layers)
def test_hidden_secrets(how):
    text = "héad " + layers[how] + " tail"
    (span,) = {s for s in find_hidden_secrets(text) if s[2] == 0}
    start, end, _ = span
    assert 5 <= start < end <= len(text) - 5


def test_span_is_exact():
    text = "x " + every_char("ab ") + every_char(SECRET) + "!"
    assert find_hidden_secrets(text) == {(2 + 9, 2 + 9 + 3 * len(SECRET), 0)}
    coded = b64("abc" + KEY + " ")
    assert find_hidden_secrets(coded) == {(4, 4 + 27, 1)}


@pytest.mark.parametrize("how", ["base64", "gzip", "twice"])
def test_repeated_part_is_found_at_each_place(how):
    part = layers[how]
    one = find_hidden_secrets(part)
    shift = len(part) + 5
    assert one and find_hidden_secrets(f"{part} and {part}") == one | {(s + shift, e + shift, k) for s, e, k in one}


def found_text(text):
    return {text[s:e] for s, e, k in find_hidden_secrets(text) if k == 0}


NOISE = "".join(hashlib.sha256(bytes([i])).hexdigest()[:20] + " " for i in range(40))


@pytest.mark.parametrize("newline", ["\n", "\r\n", "\n    ", "\\n"])
@pytest.mark.parametrize("before", ["", "see\n", "data: "])
def test_wrapped_base64(newline, before):
    wrap = lambda s: newline.join(re.findall(".{1,76}", s))
    packed = wrap(b64(gzip.compress((NOISE + SECRET).encode())))
    assert found_text(before + packed + " tail") == {packed}
    # The secret lies across the first line break.
    (part,) = found_text(before + wrap(b64("x" * 45 + SECRET + " and more")) + " tail")
    assert newline in part and len(part) == len(newline) + 31  # 23 bytes


def test_base64_after_other_characters():
    for path in ("example.com/cb/", "a/", "ab-", "abc_"):
        for part in (b64(SECRET + " "), b64(zlib.compress(SECRET.encode()))):
            (found,) = found_text(f"https://{path}{part}?x=1")
            assert found in part and len(found) >= 30


def test_control_characters_around_a_secret():
    for text in (b"\x00\x01" + SECRET.encode() + b"\x00", b"\xff\xfe " + SECRET.encode() + b" \xff"):
        assert found_text(b64(text)) and found_text(b64(gzip.compress(text)))


def test_next_line_is_left_alone():
    part = b64("the " + SECRET)  # 27 bytes, so without padding
    assert found_text(f"{part}\nNext line") == {part[5:]}


def test_all_of_a_large_part_is_searched():
    pack = zlib.compressobj(9, wbits=31)
    packed = b"".join(pack.compress(b" " * (1 << 20)) for _ in range(70)) + pack.compress(SECRET.encode()) + pack.flush()
    part = b64(packed)
    assert found_text("x " + part + " y") == {part}


def test_every_member_of_a_compressed_part_is_searched():
    for gap in (b"", b"\0" * 5):
        part = b64(gzip.compress(b"nothing") + gap + gzip.compress(b"else") + gap + gzip.compress(SECRET.encode()))
        assert found_text("x " + part + " y") == {part}


def test_pieces_keep_what_lies_across_their_ends(monkeypatch):
    monkeypatch.setattr(secrets, "PIECE", 3000)
    monkeypatch.setattr(secrets, "OVERLAP", 100)
    monkeypatch.setattr(secrets, "_BLOCK", 64)
    inner = b64(gzip.compress((NOISE + SECRET).encode()))
    for before in range(0, 6000, 500):
        part = b64(gzip.compress((" " * before + inner + " " * 5000).encode()))
        assert found_text(part) == {part}


def test_cycles_end():
    assert find_hidden_secrets("%25" * 50 + "\\u005cu005c") == set()


def test_scan(spark):
    texts = [None, *ODD, *layers.values()]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    rows = {r.doc_id: r for r in scan_secrets(docs).collect()}
    assert len(rows) == len(texts)
    names = ("assign", "access", "hex")
    for i, text in enumerate(texts):
        base = brute(text or "")
        listed = [f"{names[k]}:{s}:{e}" for s, e, k in base]
        assert rows[i].base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert [rows[i].n_assign, rows[i].n_access, rows[i].n_hex] == [sum(k == n for *_, k in base) for n in range(3)]
        assert set(listed) <= set(rows[i].spans.split(",")) or not listed
    assert scan_secrets(docs.limit(0)).count() == 0


def test_redacted(spark):
    texts = [None, "", "plain text", f"a {SECRET} b", "x " + layers["gzip"] + " y"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r[0] for r in docs.select(redacted(F.col("text"))).collect()]
    assert got == [None, "", "plain text", "a [assign] b", "x [assign] y"]
