"""Judge text quality by weak supervision.

Simple rules look at each text and vote to keep it, vote to drop it, or abstain. Expectation-
maximisation over the counts of vote patterns estimates how accurate each rule is, and a text is
kept when the probability that it is good, given its votes, is high enough. One fault decides alone:
a text that mostly repeats itself is never good, however clean its words are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import map_texts
from quarry.session import cut_lineage

WINDOW = 8
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_letters long, n_upper long, n_dup_lines long, "
    "n_repeat_words long, n_distinct_words long"
)
#: Expected share of good texts, and of drop, abstain and keep votes on a bad and a good text:
#: a bad text often has a single fault, so most rules pass it; a good text is rarely faulted.
GOOD_SHARE = 0.7
EXPECTED = np.array([[0.4, 0.3, 0.3], [0.01, 0.3, 0.69]])
_POWERS = (0x9E3779B97F4A7C15 ** np.arange(WINDOW, dtype=object) % 2**64).astype(np.uint64)


def _repeated(words: list[bytes]) -> int:
    """Words in windows of eight that occur twice or more, the first occurrence included."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(n, np.uint64)
    for k in range(WINDOW):
        windows += codes[k : k + n] * _POWERS[k]
    order = np.argsort(windows)
    ranked = windows[order]
    same = ranked[1:] == ranked[:-1]
    if not same.any():
        return 0
    twice = np.zeros(n, bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    change = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(twice)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + WINDOW, -1)
    return int((np.cumsum(change) > 0).sum())


def _measure(text: str) -> tuple:
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()  # bytes split at the six ASCII spaces only
    lines = [line for line in data.split(b"\n") if line.strip()]
    chars = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    upper = int(chars[65:91].sum())
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        upper + int(chars[97:123].sum() + chars[192:].sum()),
        upper,
        len(lines) - len(set(lines)),
        _repeated(words),
        len(set(words)),
    )


def text_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts that the rules look at, over each whole text; null counts as empty."""
    return map_texts(docs, lambda texts: [_measure(t) for t in texts], MEASURES, id_col, text_col)


def votes() -> dict[str, Column]:
    """Each rule's vote over the measures: 1 keep, -1 drop, 0 abstain."""
    words = F.greatest("n_words", F.lit(1))

    def vote(drop: Column, keep: Column) -> Column:
        return F.when(drop, -1).when(keep, 1).otherwise(0)

    long_enough = F.col("n_words") >= 20
    symbols = F.col("n_symbols") / words
    letters = F.col("n_letters") / F.greatest("word_chars", F.lit(1))
    upper = F.col("n_upper") / F.greatest("word_chars", F.lit(1))
    repeats = F.col("n_repeat_words") / words
    distinct = F.col("n_distinct_words") / words
    length = F.col("word_chars") / words
    return {
        "few_symbols": vote(symbols > 0.1, symbols < 0.01),
        "mostly_letters": vote(letters < 0.9, letters > 0.95),
        "few_capitals": vote(upper > 0.3, upper < 0.1),
        "little_repetition": vote(
            (repeats > 0.3) | (F.col("n_dup_lines") >= 3) | long_enough & (distinct < 0.3),
            (repeats < 0.1) & (distinct > 0.5),
        ),
        "plausible_words": vote((length < 2) | (length > 15), (length > 3) & (length < 10)),
        "has_words": vote(F.col("n_words") == 0, F.lit(False)),
    }


def too_repetitive() -> Column:
    """Whether over 30% of a text's words are in repeated windows, from its measures."""
    return F.col("n_repeat_words") * 100 > F.col("n_words") * 30


def fit_rules(
    patterns: np.ndarray, counts: np.ndarray, rounds: int = 50
) -> tuple[float, np.ndarray]:
    """Estimate the share of good texts and each rule's behaviour from vote patterns.

    ``patterns`` has one row per distinct pattern, ``counts`` how many texts show it. Returns the
    prior and an array (class bad/good, rule, vote + 1) of vote probabilities. ``EXPECTED`` is
    where the search starts, and weighs on each estimate like a twentieth of the texts, so the
    outcome depends on the shares of the patterns and not on how many texts there are.
    """
    n_rules = patterns.shape[1]
    shown = np.stack([(patterns == v) for v in (-1, 0, 1)], axis=2).astype(float)
    shares = counts / counts.sum()
    prior, table = GOOD_SHARE, np.repeat(EXPECTED[:, None, :], n_rules, axis=1)
    for _ in range(rounds):
        good = posterior(patterns, prior, table)
        weights = np.stack([(1 - good) * shares, good * shares])
        prior = float((weights[1].sum() + 0.05 * GOOD_SHARE) / 1.05)
        table = np.einsum("cp,prv->crv", weights, shown) + 0.05 * EXPECTED[:, None, :]
        table /= table.sum(axis=2, keepdims=True)
    return prior, table


def posterior(patterns: np.ndarray, prior: float, table: np.ndarray) -> np.ndarray:
    """Probability that a text with each pattern is good."""
    rules = np.arange(patterns.shape[1])
    logs = np.log(table)[:, rules, patterns + 1].sum(axis=2)
    odds = logs[1] - logs[0] + np.log(prior) - np.log(1 - prior)
    return 1 / (1 + np.exp(-odds))


def judge_quality(
    docs: DataFrame, threshold: float = 0.5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every text's measures, ``quality`` (probability that it is good) and ``good``.

    One row per input row. A text is good if ``quality`` reaches the threshold and it is not
    ``too_repetitive``. A text without words gets the votes of an empty one and is not good
    once texts with words exist to compare with. The measures are computed once and kept in the
    checkpoint folder; only the distinct vote patterns, at most 3 to the number of rules, reach
    the driver.
    """
    spark = docs.sparkSession
    rules = votes()
    measured = cut_lineage(text_measures(docs, id_col, text_col)).withColumn(
        "votes", F.array(*rules.values())
    )
    seen = measured.groupBy("votes").count().collect()
    schema = "votes array<int>, quality double"
    scores = []
    if seen:
        patterns = np.array([r["votes"] for r in seen])
        prior, table = fit_rules(patterns, np.array([r["count"] for r in seen], float))
        scores = [
            (r["votes"], float(p))
            for r, p in zip(seen, posterior(patterns, prior, table), strict=True)
        ]
    judged = measured.join(F.broadcast(spark.createDataFrame(scores, schema)), "votes")
    good = (F.col("quality") >= threshold) & ~too_repetitive()
    return judged.withColumn("good", good).select(
        id_col, *(m.split()[0] for m in MEASURES.split(", ")), "votes", "quality", "good"
    )
