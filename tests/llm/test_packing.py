"""Packing: every id lies in exactly one piece, limits hold, padding stays small."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tessera.llm.packing import Limits, Packer, pack_examples
from tessera.llm.tokens import text_batches


def run_packer(limits, lengths, loss_from):
    packer = Packer(limits)
    packer.add(range(len(lengths)), lengths, loss_from)
    return list(packer.sequences(0))


@pytest.mark.parametrize("seed", range(4))
def test_packer_keeps_limits_and_every_token(seed):
    rng = random.Random(seed)
    lengths = [rng.choice([1, 2, 7, 60, 300, 5000]) for _ in range(400)]
    loss_from = [rng.randrange(n + 1) for n in lengths]
    limits = Limits(tokens=512, segments=6, loss_tokens=300, slack=5)
    covered = defaultdict(list)
    for pieces in run_packer(limits, lengths, loss_from):
        total = sum(n for _, _, n in pieces)
        assert total <= 512 and len(pieces) <= 6
        assert sum(max(0, s + n - max(s, loss_from[k])) for k, s, n in pieces) <= 300
        assert 512 - total <= 5 or total & (total - 1) == 0
        for k, s, n in pieces:
            covered[k].append((s, s + n))
    for k, n in enumerate(lengths):
        at = 0
        for s, e in sorted(covered[k]):
            assert s == at and e > s
            at = e
        assert at == n


def test_pack_documents(spark, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    texts = ["One two, three.", None, "", "word " * 3000, "One two, three.", " \n ", "Ünï 漢字 it's 12", "x<|endoftext|>y <|endoftext|>"]
    rows = [(i if i != 6 else None, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, sequence_id string").repartition(2)
    out = pack_examples(docs, path, end_id=2, limits=Limits(tokens=256, slack=0), keep_ids=True).collect()
    tokenizer = Tokenizer.from_file(path)
    padding = 0
    sequences = defaultdict(list)
    pieces = defaultdict(list)
    for r in out:
        sequences[r.sequence_id].append(r)
        pieces[r.doc_id].append(r)
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and len(r.ids) == r.length
    for rows_ in sequences.values():
        rows_.sort(key=lambda r: r.offset)
        assert [r.offset for r in rows_] == list(np.cumsum([0] + [r.length for r in rows_])[:-1])
        total = sum(r.length for r in rows_)
        padding += 0 if total & (total - 1) == 0 else 256 - total
    assert padding == 0
    for i, t in enumerate(texts):
        own = sorted(pieces[i if i != 6 else None], key=lambda r: r.start)
        ids = [x for r in own for x in r.ids]
        assert ids == tokenizer.encode(t or "", add_special_tokens=False).ids + [2]
        assert {r.doc_tokens for r in own} == {len(ids)}


def test_prompts_bear_no_loss(spark, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    rows = [(i, "a question of some words", "an answer") for i in range(50)] + [(50, None, None)]
    table = spark.createDataFrame(rows, "id long, ask string, answer string")
    limits = Limits(tokens=64, segments=4, loss_tokens=6, slack=0)
    out = pack_examples(table, path, 2, text="answer", prompt="ask", key="id", limits=limits).collect()
    loss = defaultdict(int)
    for r in out:
        loss[r.sequence_id] += r.loss_tokens
    assert max(loss.values()) <= 6 and sum(loss.values()) == 50 * 3 + 1
    assert sum(r.length for r in out) == 50 * 8 + 1


def test_empty_table(spark, tokenizers_dir):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_examples(docs, os.path.join(tokenizers_dir, "word_bpe_49k.json"), 2).count() == 0


def test_few_remembered_pieces_and_small_batches_give_the_same_rows(spark, tokenizers_dir, monkeypatch):
    # Made-up words, so that the memory for pieces is cleared again and again.
    docs = spark.createDataFrame([(i, " ".join(f"w{i * j % 977}x" for j in range(300))) for i in range(60)], "doc_id long, text string")
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    usual = pack_examples(docs, path, end_id=2, keep_ids=True).collect()
    monkeypatch.setattr("tessera.llm.packing._IDS_AT_ONCE", 1)
    frugal = pack_examples(docs, path, end_id=2, keep_ids=True, cached_pieces=5).collect()
    assert len(frugal) >= 60
    assert sorted(frugal) == sorted(usual)


def test_texts_are_handled_in_small_batches():
    texts = pa.array(["x" * 400_000] * 7 + [None])
    sizes = [sum(len(t or "") for t in part) for _, part in text_batches(texts)]
    assert sum(sizes) == 2_800_000
    assert max(sizes) < 1_500_000
