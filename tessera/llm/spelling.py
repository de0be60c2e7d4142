"""Misspelt words and the frequent words that they stand for, found with bit sets over the vocabulary.

For each position and letter, a bit set tells which words have that letter there.
Reading a word letter by letter then compares it with all words at once: one set
holds those equal so far, others those with one letter replaced or added.

Words one letter apart agree in their first or their last half, so only words that
share a half meet. Small groups of them share a task, large ones are cut into blocks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import durable

#: Letters of all words that one comparison holds, about 2,000 words of usual length.
BLOCK_LETTERS = 20_000
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))


def count_words(docs: DataFrame, text: str, least_letters: int, least_count: int) -> DataFrame:
    """``word`` and ``n``: frequent runs of Latin letters, with A-Z as small letters."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            words = [w for w in held if len(w) >= least_letters]
            columns = [pa.array([w.decode("latin-1") for w in words], pa.string()), pa.array([held[w] for w in words], pa.int64())]
            return pa.RecordBatch.from_arrays(columns, ["word", "n"])

        for batch in batches:
            for value in batch.column(0):
                # One byte per character; those outside the alphabet become question marks and so end a word.
                held.update((value.as_py() or "").encode("latin-1", "replace").translate(_LETTERS).split())
                if len(held) > 500_000:
                    yield counted()
                    held.clear()
        yield counted()

    found = docs.select(F.col(text)).mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _bit_sets(letters: np.ndarray, alphabet: int) -> np.ndarray:
    """For each letter, the set of words that have it at one position, as a row of 64-bit numbers."""
    bits = np.packbits(letters == np.arange(alphabet)[:, None], axis=1, bitorder="little")
    return np.pad(bits, ((0, 0), (0, -bits.shape[1] % 8))).view(np.uint64)


def one_letter_apart(words: list[str], groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions in ``words`` whose words are in one group and differ by one letter.

    The first of a pair is the shorter word; words of equal length make one pair.
    Words are distinct within a group.
    """
    # numpy fills short words with zeros, which serve as an end letter.
    letters = np.array(words, dtype=f"U{max(map(len, words)) + 2}").view(np.uint32).reshape(len(words), -1)
    alphabet, letters = np.unique(letters, return_inverse=True)
    letters = letters.reshape(len(words), -1)
    same_group = _bit_sets(groups, groups.max() + 1)
    equal = same_group[groups]
    replaced, added = np.zeros_like(equal), np.zeros_like(equal)
    here = _bit_sets(letters[:, 0], len(alphabet))
    for position in range(letters.shape[1] - 1):
        following = _bit_sets(letters[:, position + 1], len(alphabet))
        own = letters[:, position]
        match = here[own]
        replaced = replaced & match | equal & ~match
        added = (added | equal) & following[own]
        equal &= match
        here = following
    found = np.unpackbits((replaced | added).view(np.uint8), axis=1, bitorder="little", count=len(words))
    a, b = np.nonzero(found)
    length = np.fromiter(map(len, words), np.int64, len(words))
    once = (length[a] < length[b]) | ((length[a] == length[b]) & (a < b))
    return a[once], b[once]


def _meet(block: pd.DataFrame) -> pd.DataFrame:
    """Near words of a block, each pair in both directions."""
    words = block["word"].tolist()
    a, b = one_letter_apart(words, pd.factorize(block["tile"])[0])
    shorter, last_half, part, crossed = (block[c].to_numpy() for c in ("shorter", "last_half", "part", "crossed"))
    keep = [
        # Two longer words meet in the group of their own length, equal first halves in the group of first halves,
        # and words of one part of a large group in that part's own tile.
        len(words[i]) == shorter[i]
        and not (last_half[i] and words[i][: shorter[i] // 2] == words[j][: shorter[i] // 2])
        and not (crossed[i] and part[i] == part[j])
        for i, j in zip(a, b)
    ]
    a, b = a[keep], b[keep]
    one, other = np.concatenate([a, b]), np.concatenate([b, a])
    near = block[["word", "n"]].iloc[other].to_numpy()
    return pd.DataFrame({"word": block["word"].to_numpy()[one], "near": near[:, 0], "near_n": near[:, 1]})


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all words one inserted, deleted or replaced letter apart.

    ``words`` has distinct words and their counts ``n``.
    """
    half = "{}(word, (length(word) - {}) div 2)"
    keys = F.array(*(
        F.struct((F.length("word") - less).alias("shorter"), F.lit(side == "right").alias("last_half"), F.expr(half.format(side, less)).alias("half"))
        for less in (0, 1)
        for side in ("left", "right")
    ))
    placed = words.select("word", "n", F.explode(keys).alias("key")).select(
        "word", "n", "key.shorter", "key.last_half", F.xxhash64("key").alias("group")
    )
    groups = placed.groupBy("group", "shorter").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    groups = durable(groups.withColumn("parts", F.ceil(F.col("rows") * F.col("shorter") / BLOCK_LETTERS)))
    blocks = groups.groupBy("shorter").agg(F.ceil(F.sum("rows") * F.col("shorter") / BLOCK_LETTERS).alias("blocks"))
    tiles = (
        placed.join(groups.drop("rows"), ["group", "shorter"])
        .join(blocks, "shorter")
        .withColumn("part", F.pmod(F.xxhash64("word"), "parts"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("crossed", F.col("part") != F.col("other"))
        .withColumn("tile", F.xxhash64("group", F.least("part", "other"), F.greatest("part", "other")))
        .withColumn("block", F.when(F.col("parts") > 1, F.col("tile")).otherwise(F.pmod("group", "blocks")))
    )
    columns = ["shorter", "block", "tile", "last_half", "part", "crossed", "word", "n"]
    return tiles.select(*columns).groupBy("shorter", "block").applyInPandas(_meet, "word string, near string, near_n long")


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word of each chain of forms. Every round doubles the steps taken."""
    roots = durable(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = durable(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        roots = stepped.drop("next")
        if not stepped.where("next is not null").limit(1).count():
            return roots


def spelling_variants(
    docs: DataFrame, text: str = "text", least_letters: int = 6, least_count: int = 5, ratio: int = 5
) -> DataFrame:
    """Which frequent words of ``docs`` are variants of a much more frequent one.

    Words are runs of Latin letters (A-Z, a-z and U+00C0 to U+00FF) with A-Z as
    small letters, of at least ``least_letters`` letters and ``least_count``
    occurrences. Two words are near if one inserted, deleted or replaced letter
    separates them. A word's form is its most frequent near word (of equal ones
    the first in code-point order), if that is at least ``ratio`` times as frequent.

    Columns: ``word``; ``form``, null without one; ``root``, the last word of the
    chain of forms, or the word itself; ``n``, its occurrences; ``n_near``; and
    ``form_n``, the form's occurrences.

    Null and empty texts have no words; repeated rows count each time. Other
    columns are ignored.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2, or forms could go in circles")
    words = durable(count_words(docs, text, least_letters, least_count))
    best = F.min(F.struct(-F.col("near_n"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    near = near.select("word", "n_near", F.col("best.near").alias("form"), (-F.col("best.col1")).alias("form_n"))
    much = F.col("form_n") >= ratio * F.col("n")
    judged = durable(
        words.join(near, "word", "left").select(
            "word", F.when(much, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(much, F.col("form_n")).alias("form_n"),
        )
    )
    roots = _last_forms(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
