"""Score texts with an n-gram language model of the corpus they belong to.

Documents are dealt into blocks of bounded size. Each block sends its distinct n-grams with their
counts to the partitions of a count table, chosen by the n-gram's hash; these add up the counts of
all blocks and send the totals back. A block then scores its documents by stupid backoff: the
relative frequency of a word after the words before it, or, where that was never seen, a fixed
share of its frequency after fewer words. A document's own n-grams are taken out of the counts, so
no text looks likely merely because it is in the corpus.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Characters of text in a block, and in all blocks for each partition of the count table.
BLOCK_CHARS, PARTITION_CHARS = 8_000_000, 16_000_000
BACKOFF = 0.4
_FACTORS = np.array([0x9E3779B97F4A7C15 * (2 * k + 1) % 2**64 for k in range(64)], np.uint64)


class _Codes(dict):
    def __missing__(self, word: bytes) -> int:
        code = self[word] = xxhash.xxh3_64_intdigest(word)
        return code


def _grams(text: str, order: int, codes: dict) -> list[np.ndarray]:
    """Codes of a text's n-grams for n from 1 to ``order``; entry i starts at word i."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    tokens = np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))
    found = []
    for n in range(1, order + 1):
        mixed = np.full(max(0, len(words) - n + 1), n, np.uint64)
        for k in range(n):
            mixed += tokens[k : k + len(mixed)] * _FACTORS[k]
        mixed ^= mixed >> np.uint64(31)
        mixed *= _FACTORS[1]
        found.append(mixed ^ (mixed >> np.uint64(29)))
    return found


def _block_grams(texts: pa.ChunkedArray, order: int) -> list[list[np.ndarray]]:
    codes = _Codes()
    return [_grams(t, order, codes) for t in texts.to_pylist()]


def _distinct(documents: list[list[np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    every = [g for grams in documents for g in grams]
    return np.unique(np.concatenate(every) if every else np.zeros(0, np.uint64), return_counts=True)


def _score(grams: list[np.ndarray], keys: np.ndarray, totals: np.ndarray, words: int) -> float:
    """Mean logarithm of the backoff scores of a text's words."""
    n = len(grams[0])
    others = []  # occurrences outside this document, by length and starting word
    for g in grams:
        own, at, times = np.unique(g, return_inverse=True, return_counts=True)
        others.append((totals[np.searchsorted(keys, own)] - times)[at])
    rest = max(1, words - n)
    scores = np.where(others[0] > 0, others[0], BACKOFF) / rest
    for length in range(2, len(grams) + 1):
        seen = others[length - 1]
        longer = BACKOFF * scores[length - 1 :]
        before = others[length - 2][: len(seen)]
        scores[length - 1 :] = np.where(seen > 0, seen / np.maximum(before, 1), longer)
    return float(np.log(scores).mean())


def score_texts(
    docs: DataFrame, order: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Language-model score of every text: ``id_col``, ``n_words`` and ``score``.

    ``score`` is the mean natural logarithm of the words' backoff scores with n-grams up to
    ``order`` words; higher is more usual. Words are parted by ASCII white space, A-Z count as
    lower case. A text without words has a null score. Every input row gives one row, and counts.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.length(text_col)).alias("n")).first()["n"] or 0
    blocks = math.ceil(size / BLOCK_CHARS) + 1
    parts = math.ceil(size / PARTITION_CHARS) + 1
    dealt = docs.select(
        F.pmod(F.xxhash64(id_col, text_col), F.lit(blocks)).alias("block"),
        F.col(id_col),
        F.coalesce(text_col, F.lit("")).alias("text"),
    )
    schema = "block long, part int, keys binary, counts binary"

    def deal(documents: list[list[np.ndarray]]) -> tuple:
        """A block's distinct n-grams by partition of the count table, and where each begins."""
        keys, counts = _distinct(documents)
        part = ((keys >> np.uint64(32)) % np.uint64(parts)).astype(np.int32)
        order_of = np.argsort(part, kind="stable")
        keys, counts, part = keys[order_of], counts[order_of], part[order_of]
        return keys, counts, part, np.flatnonzero(np.diff(part, prepend=-1))

    def count(table: pa.Table) -> pa.Table:
        keys, counts, part, cuts = deal(_block_grams(table["text"], order))
        packed = [[p.tobytes() for p in np.split(x, cuts)[1:]] for x in (keys, counts)]
        return pa.table(
            {
                "block": pa.array([table["block"][0].as_py()] * len(cuts), pa.int64()),
                "part": pa.array(part[cuts], pa.int32()),
                "keys": pa.array(packed[0], pa.binary()),
                "counts": pa.array(packed[1], pa.binary()),
            }
        )

    def add(table: pa.Table) -> pa.Table:
        keys = [np.frombuffer(k, np.uint64) for k in table["keys"].to_pylist()]
        counts = np.concatenate([np.frombuffer(c, np.int64) for c in table["counts"].to_pylist()])
        _, at = np.unique(np.concatenate(keys), return_inverse=True)
        # Sums of whole numbers stay exact in doubles up to 2**53.
        totals = np.bincount(at, weights=counts)[at].astype(np.int64)
        totals = np.split(totals, np.cumsum([len(k) for k in keys])[:-1])
        return table.drop_columns(["keys", "counts"]).append_column(
            "totals", pa.array([t.tobytes() for t in totals], pa.binary())
        )

    counted = dealt.groupBy("block").applyInArrow(count, schema)
    totals = counted.groupBy("part").applyInArrow(add, "block long, part int, totals binary")
    words = spark.sparkContext.broadcast(
        docs.agg(F.sum(F.regexp_count(text_col, F.lit(r"[^ \t-\r]+"))).alias("n")).first()["n"] or 0
    )
    out = StructType([docs.schema[id_col], *StructType.fromDDL("n_words long, score double")])

    def score(texts: pa.Table, table: pa.Table) -> pa.Table:
        grams = _block_grams(texts["text"], order)
        keys, *_ = deal(grams)
        # The totals come back in the order in which the block sent its n-grams.
        table = table.sort_by("part")
        counts = np.frombuffer(b"".join(table["totals"].to_pylist()), np.int64)
        order_of = np.argsort(keys)
        keys, counts = keys[order_of], counts[order_of]
        sizes = [len(g[0]) for g in grams]
        scores = [
            _score(g, keys, counts, words.value) if n else None
            for g, n in zip(grams, sizes, strict=True)
        ]
        return pa.table(
            [texts[id_col], pa.array(sizes, pa.int64()), pa.array(scores, pa.float64())],
            names=out.names,
        )

    return dealt.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(score, out)
