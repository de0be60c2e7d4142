"""Token-id files give back exactly the ids that went in."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tessera.llm.id_coder import checksum, decode_blocks, encode_blocks
from tessera.llm.token_files import read_token_files, write_token_files


def round_trip(blocks):
    blocks = [np.asarray(b, np.uint16) for b in blocks]
    coded = encode_blocks(blocks)
    for before, after in zip(blocks, decode_blocks(coded, [len(b) for b in blocks])):
        assert before.tolist() == after.tolist()
    return coded


@settings(max_examples=40, deadline=None)
@given(st.lists(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 65535)), min_size=1, max_size=300), min_size=1, max_size=9))
def test_coder_round_trip(blocks):
    round_trip(blocks)


def test_coder_learns_repeats():
    rng = np.random.default_rng(3)
    phrase = rng.integers(0, 65536, 40)
    (coded,) = round_trip([np.tile(phrase, 100)])
    assert len(coded) < 4000 * 2 / 8


def test_files_round_trip(spark, scratch, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    texts = ["b b b", None, "", "ab  cd\n\nef 12 it's", "long text " * 9000, "b b b", "漢字 é", " x", "x ", "a <|endoftext|> b<|endoftext|>"]
    ids = [9, 3, None, 1, 5, 5, 7, 2, 8, 10]
    docs = spark.createDataFrame(list(zip(ids, texts, ids)), "doc_id long, text string, part long").repartition(3)
    out = os.path.join(scratch, "token-files")
    write_token_files(docs, out, path, end_id=2, block_ids=500)
    rows = sorted(read_token_files(spark, out, keep_ids=True).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted(ids, key=lambda i: (i is not None, i or 0))
    tokenizer = Tokenizer.from_file(path)
    wanted = sorted((str(i), tokenizer.encode(t or "", add_special_tokens=False).ids + [2]) for i, t in zip(ids, texts))
    assert sorted((str(r.doc_id), r.ids) for r in rows) == wanted
    at = 0
    for r in rows:
        assert r.start == at and r.n_tokens == len(r.ids) and r.ids_crc32 == checksum(np.array(r.ids))
        at += r.n_tokens


def test_damaged_block_is_noticed(spark, scratch, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    out = os.path.join(scratch, "token-files-damaged")
    write_token_files(spark.createDataFrame([(1, "some text here")], "doc_id long, text string"), out, path, 2)
    # Deliberately damaged for the test: another checksum than the ids have.
    spark.read.parquet(out).selectExpr("* except (crcs)", "array(1L) crcs").write.parquet(out + "-changed")
    with pytest.raises(Exception, match="checksum"):
        read_token_files(spark, out + "-changed").collect()


def test_empty_table(spark, scratch, tokenizers_dir):
    out = os.path.join(scratch, "token-files-empty")
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), out, os.path.join(tokenizers_dir, "byte_bpe_50k.json"), 2)
    assert read_token_files(spark, out).count() == 0
