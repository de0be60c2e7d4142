"""Functions sent to workers run where this package is not installed."""

import os
import subprocess
import sys

import numpy as np
from pyspark import cloudpickle

from tessera.llm.shingles import shingle_sets
from tessera.llm.tokens import WORDS, piece_tokenizer, read_definition

ALONE = """
import pickle, sys
sys.modules["tessera"] = None
work = pickle.load(open(sys.argv[1], "rb"))
pickle.dump(work(), open(sys.argv[2], "wb"))
"""


def run_alone(work, folder):
    import pickle

    given, made = os.path.join(folder, "given.pkl"), os.path.join(folder, "made.pkl")
    with open(given, "wb") as f:
        cloudpickle.dump(work, f)
    subprocess.run([sys.executable, "-c", ALONE, given, made], check=True)
    with open(made, "rb") as f:
        return pickle.load(f)


def test_shingles_and_tokens_need_no_package(tmp_path, tokenizers_dir):
    definition = read_definition(os.path.join(tokenizers_dir, "word_bpe_49k.json"))

    def work():
        tokenizer = piece_tokenizer(definition, WORDS, 2)
        return shingle_sets(["a b c d"], 3)[0].tolist(), tokenizer.encode(["a b"]), piece_tokenizer(definition, WORDS, 2) is tokenizer

    shingles, ids, same = run_alone(work, str(tmp_path))
    assert shingles == shingle_sets(["a b c d"], 3)[0].tolist() and same
    assert np.frombuffer(ids[0], "<u2").tolist() == np.frombuffer(work()[1][0], "<u2").tolist()
