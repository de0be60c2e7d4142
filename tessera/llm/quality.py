"""Quality rules as weak supervision: rules vote or abstain, and a document keeps its most probable verdict.

Each rule looks at one measure of a text and votes "keep", "reject" or abstains.
How far each vote can be trusted is estimated from all documents by
expectation-maximisation over a two-class model in which rules err
independently; the posterior probability of good quality then replaces the
usual test that every rule has to pass. A table rich in symbols stays if its
words look like those of prose, and a refrain doesn't condemn a song.

Measures and verdicts are built-in column functions. The model sees only how
often each combination of votes occurs: at most 3 to the power of the number
of rules.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import durable

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÑÒÓÔÕÖØÙÚÛÜÝ"
REJECT, ABSTAIN, KEEP = -1, 0, 1
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_shouts")
MEASURES += ("n_short_words", "n_plain_words")
SPACE = r"[ \t-\r]"
SHORT_WORD = r"\p{L}{1,4}"
PLAIN_WORD = r"[\p{L}\p{M}\p{N}'’-]+[.,;:?!)\"]*"


@dataclass(frozen=True)
class Rule:
    """Rejects above ``reject`` or under ``below``, keeps from ``least`` to ``keep``, and abstains between."""

    name: str
    numerator: str
    denominator: str
    keep: float = math.inf
    reject: float = math.inf
    below: float = -1.0
    least: float = -1.0

    def vote(self) -> Column:
        share = F.col(self.numerator) / F.greatest(F.col(self.denominator), F.lit(1))
        rejects = (share > self.reject) | (share < self.below)
        return F.when(rejects, REJECT).when(share.between(self.least, self.keep), KEEP).otherwise(ABSTAIN)


RULES = (
    Rule("repeated_words", "n_repeat_words", "n_words", keep=0.15, reject=0.4),
    Rule("repeated_lines", "n_dup_lines", "n_lines", keep=0.1, reject=0.4),
    Rule("symbols", "n_symbols", "n_words", keep=0.02, reject=0.1),
    Rule("capitals", "n_capitals", "word_chars", keep=0.1, reject=0.3),
    Rule("shouts", "n_shouts", "n_words", keep=0.05, reject=0.2),
    Rule("word_length", "word_chars", "n_words", keep=8.0, reject=12.0, below=2.5),
    Rule("short_words", "n_short_words", "n_words", below=0.1, least=0.2),
    Rule("plain_words", "n_plain_words", "n_words", below=0.7, least=0.9),
)


def _without(text: Column, chars: str) -> Column:
    return F.length(F.translate(text, chars, ""))


def _words_like(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(f"(?:^|{SPACE}){pattern}(?={SPACE}|$)"))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the columns of ``MEASURES`` (long) added, replacing any of these names.

    Words are runs of characters other than space and the controls from tab to
    carriage return. ``n_repeat_words`` counts the words that lie in a window of
    three words which the text holds twice or more. Short words have up to four
    letters, as the commonest words of many languages do; plain words consist of
    letters and digits, with punctuation at the end. Null has no words.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(F.translate(whole, WHITE_SPACE, " " * len(WHITE_SPACE)), " "), "")
    has_word = lambda line: _without(line, WHITE_SPACE) > 0
    counted = docs.withColumns(
        {
            "_words": words,
            "_lines": F.filter(F.split(whole, "\n"), has_word),
            "word_chars": _without(whole, WHITE_SPACE),
            "n_symbols": F.length(whole) - _without(whole, SYMBOLS),
            "n_capitals": F.length(whole) - _without(whole, CAPITALS),
            "n_shouts": F.length(whole) - _without(whole, "!"),
            "n_short_words": _words_like(whole, SHORT_WORD),
            "n_plain_words": _words_like(whole, PLAIN_WORD),
        }
    )
    word = lambda i: F.get("_words", i)
    starts = F.when(F.size("_words") >= 3, F.sequence(F.lit(0), F.size("_words") - 3)).otherwise(F.array().cast("array<int>"))
    counted = counted.withColumns(
        {
            "_windows": F.transform(starts, lambda i: F.xxhash64(word(i), word(i + 1), word(i + 2))),
            "n_words": F.size("_words"),
            "n_lines": F.size("_lines"),
            "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        }
    ).drop("_words", "_lines")
    # Most texts repeat no window, which a set tells; only the others are sorted to find where.
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    placed = F.when(repeats, F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    counted = counted.withColumn("_placed", placed).drop("_windows")
    hash_at = lambda i: F.get("_placed", i)["h"]
    twice = F.filter("_placed", lambda x, k: (F.coalesce(hash_at(k - 1) == x["h"], F.lit(False))) | (F.coalesce(hash_at(k + 1) == x["h"], F.lit(False))))
    counted = counted.withColumn("_twice", F.sort_array(F.transform(twice, lambda x: x["i"]))).drop("_placed")
    # A window adds three words, or fewer when it overlaps the one before.
    added = F.transform("_twice", lambda i, k: F.least(F.lit(3), F.coalesce(i - F.get("_twice", k - 1), F.lit(3))))
    covered = F.coalesce(F.aggregate(added, F.lit(0), lambda a, b: a + b), F.lit(0))
    counted = counted.withColumn("n_repeat_words", covered).drop("_twice")
    own = [c for c in docs.columns if c not in MEASURES]
    # Taken out of a list of one, the measures are computed once: a filter on them is not moved
    # below, where it would work them out again for each use.
    measures = F.struct(*(F.col(m).cast("long").alias(m) for m in MEASURES))
    return counted.select(*own, F.inline(F.array(measures)))


@dataclass(frozen=True)
class VoteModel:
    """The share of good documents, and for each rule the chance of each vote in good and in bad ones.

    A rule that abstains says nothing either way.
    """

    good: float
    votes: dict[str, dict[int, tuple[float, float]]]

    def weight(self, rule: str, vote: int) -> float:
        """What a vote adds to the log odds of good quality."""
        if vote == ABSTAIN:
            return 0.0
        good, bad = self.votes[rule][vote]
        return math.log(good / bad)

    def log_odds(self, votes: dict[str, int]) -> float:
        return math.log(self.good / (1 - self.good)) + sum(self.weight(r, v) for r, v in votes.items())

    def posterior(self, rules: tuple[Rule, ...]) -> Column:
        """The probability that a measured document is of good quality."""
        odds = F.lit(math.log(self.good / (1 - self.good)))
        for rule in rules:
            keep, reject = self.weight(rule.name, KEEP), self.weight(rule.name, REJECT)
            vote = rule.vote()
            odds += F.when(vote == KEEP, keep).when(vote == REJECT, reject).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def fit_votes(measured: DataFrame, rules: tuple[Rule, ...] = RULES, rounds: int = 50) -> VoteModel:
    """Estimate the vote model from all documents, without labels.

    Starts from rules that are mostly right. Every chance keeps a little weight
    of that start, so a rule that never votes, or an empty table, stays harmless.
    """
    named = {r.name: r.vote() for r in rules}
    patterns = measured.select(*(v.alias(n) for n, v in named.items())).groupBy(*named).count().collect()
    start = {KEEP: (0.90, 0.60), ABSTAIN: (0.098, 0.10), REJECT: (0.002, 0.30)}
    model = VoteModel(0.8, {n: start for n in named})
    weight = 0.001 * sum(p["count"] for p in patterns) + 1
    for _ in range(rounds):
        total = [0.8 * weight, 0.2 * weight]
        seen = {n: {v: [a * weight, b * weight] for v, (a, b) in start.items()} for n in named}
        for p in patterns:
            good = 1 / (1 + math.exp(-model.log_odds({n: p[n] for n in named})))
            for k, share in enumerate((good, 1 - good)):
                total[k] += share * p["count"]
                for n in named:
                    seen[n][p[n]][k] += share * p["count"]
        sums = {n: [sum(x[k] for x in votes.values()) for k in (0, 1)] for n, votes in seen.items()}
        after = VoteModel(
            total[0] / sum(total),
            {n: {v: (x[0] / sums[n][0], x[1] / sums[n][1]) for v, x in votes.items()} for n, votes in seen.items()},
        )
        done = abs(after.good - model.good) < 1e-7
        model = after
        if done:
            break
    return model


def judge(measured: DataFrame, model: VoteModel, rules: tuple[Rule, ...] = RULES, least: float = 0.5) -> DataFrame:
    """Add ``base_failed``, ``quality`` (posterior probability) and ``kept`` to measured documents.

    Texts of fewer than 50 words, or with more than half of their words in
    repeated windows, fail whatever the rules say.
    """
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = measured.withColumns({"base_failed": base_failed, "quality": model.posterior(rules)})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= least))


def good_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that the rules keep, with their own columns."""
    # Written once: the votes of all documents are read before the first verdict.
    whole = docs.select(F.struct(*docs.columns).alias("_all"), F.col(text).alias("_text"))
    measured = durable(measure(whole, "_text").drop("_text"))
    return judge(measured, fit_votes(measured)).where("kept").select("_all.*")
