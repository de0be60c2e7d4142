import re
from collections import Counter, defaultdict

import pytest

from tessera.llm import source_audit
from tessera.llm.queries import audit_document_sources
from tessera.llm.source_audit import audit_sources
from tessera.sources.tables import read_table

SCHEMA = "text string, lang string, source string, rank int, value string"


def brute_force(rows, least_docs=3, top=200):
    """The definitions, word by word and source by source."""
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source, *_ in rows:
        data = (text or "").encode()
        words = re.findall(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), data))
        counts[lang or "", source or ""].update(words)
        docs[lang or ""].update(set(words))
    out = set()
    for lang in docs:
        kept = [w for w, n in docs[lang].items() if n >= least_docs]
        own = {s: {w: c[w] for w in kept} for (k, s), c in counts.items() if k == lang}
        whole = {w: sum(c[w] for c in own.values()) for w in kept}
        share = lambda c: {w: 1 + 10**9 * (c[w] + 1) // (sum(c.values()) + len(kept)) for w in kept}
        p, q = {s: share(c) for s, c in own.items()}, share(whole)
        f = lambda a, b: (a - b) ** 2 // b
        for s in own:
            pairs = [(-sum(f(p[s][w], p[o][w]) for w in kept), o.encode()) for o in own if o != s]
            terms = [(-f(p[s][w], q[w]), w) for w in kept if own[s][w] and p[s][w] > q[w]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)}
    return out


def collected(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


ODD = [
    (None, None, None), ("", "en", "empty"), ("one two", "xx", "a"), ("three", "xx", "b"), ("1 2 3", "xx", None),
    ("Été été ABC abc", "fr", "a"), ("Été abc " + "long" * 5000, "fr", "b"), ("Été Abc " + "long" * 5000, "fr", "b"),
    ("x你好你好你好 y", "fr", "c"), ("long" * 5000 + " x", "fr", "a"), ("long" * 4999 + "lonx", "fr", "a"),
]


def test_equals_definitions_on_odd_rows(spark):
    rows = [(*r, 5, "x") for r in ODD]
    found = audit_sources(spark.createDataFrame(rows, SCHEMA))
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert collected(found) == brute_force(rows)
    assert audit_sources(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("cells", [2_000_000, 3000])
def test_query_equals_definitions(spark, sf_small, monkeypatch, cells):
    monkeypatch.setattr(source_audit, "BLOCK_CELLS", cells)
    rows = [tuple(r) for r in read_table(spark, sf_small, "documents").select("text", "lang", "source").collect()]
    assert collected(audit_document_sources(spark, sf_small)) == brute_force(rows)
