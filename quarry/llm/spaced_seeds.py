"""Find benchmark passages in training texts, even with some words replaced.

A mask picks some of the words in a fixed span and ignores the rest. The picked words of every
span of the benchmark are hashed, and so are those of every text; equal hashes give an alignment
of a text with a benchmark item. All words of both are compared in that alignment, and the longest
overlap with few replaced words is reported if it is long enough.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import map_texts

WORD = re.compile(r"\w+")
#: Pairs of positions that are looked at together.
PAIRS = 1_000_000
#: No text or block of items has as many words, so shifts stay positive when this is added.
FARTHEST = 1 << 31
#: Each mask spans 11 words and looks at those marked 1. Together they meet any overlap of
#: 13 words in which one word is replaced, and most with two or three.
MASKS = ("11101001011", "11010010111", "11111100000", "00000111111")
#: An overlap has at least this many words, or the whole item, and this share of them equal.
OVERLAP, SHARE = 13, 0.8
#: Items with fewer words than this say too little to be looked for.
SHORTEST = 5
#: Words of the benchmark that are held in memory at once; a larger one is matched in turns.
BLOCK_WORDS = 2_000_000
_FACTORS = np.array([0x9E3779B97F4A7C15 * (2 * k + 1) % 2**64 for k in range(64)], np.uint64)


def words_of(text: str) -> list[str]:
    return WORD.findall(text.lower())


class Seeds(NamedTuple):
    """A block of benchmark items, ready to look up: see ``plant``."""

    words: dict[str, int]
    items: list
    tokens: np.ndarray
    starts: np.ndarray
    masks: list[list[int]]
    tables: list[tuple[np.ndarray, ...]]


def _codes(tokens: np.ndarray, mask: list[int]) -> np.ndarray:
    """Hash of the picked words for every span that fits; 0 numbers a word no item has."""
    n = len(tokens) - mask[-1]
    codes = np.zeros(max(n, 0), np.uint64)
    for k in mask:
        codes += tokens[k : k + len(codes)] * _FACTORS[k]
        codes ^= codes >> np.uint64(29)
    return codes


def plant(items: list[tuple]) -> Seeds:
    """Number the words of (id, text) items and hash their spans under every mask.

    Items shorter than a mask get a mask of their own length that looks at every word.
    """
    split = [(key, words_of(text or "")) for key, text in items]
    split = [(key, ws) for key, ws in split if len(ws) >= SHORTEST]
    numbers = {w: n for n, w in enumerate(dict.fromkeys(chain(*(ws for _, ws in split))), 1)}
    span = len(MASKS[0])
    short = sorted({len(ws) for _, ws in split if len(ws) < span})
    masks = [[k for k, c in enumerate(m) if c == "1"] for m in MASKS] + [
        list(range(n)) for n in short
    ]
    sizes = np.array([len(ws) for _, ws in split], np.int64)
    starts = np.concatenate(([0], np.cumsum(sizes)))
    tokens = np.array([numbers[w] for _, ws in split for w in ws], np.uint64)
    owner = np.repeat(np.arange(len(split)), sizes)
    left = starts[1:][owner] - np.arange(len(tokens)) if len(tokens) else np.zeros(0, np.int64)
    tables = []
    for number, mask in enumerate(masks):
        codes = _codes(tokens, mask)
        wide = span if number < len(MASKS) else len(mask)
        fits = left[: len(codes)] >= wide
        if number >= len(MASKS):
            fits &= sizes[owner[: len(codes)]] == wide
        places = np.flatnonzero(fits)
        places = places[np.argsort(codes[places], kind="stable")]
        maybe = np.zeros(1 << 20, bool)
        maybe[codes[places] >> np.uint64(44)] = True
        # Places that do not merely go on with the code before them, as in a repeated word.
        before = np.maximum(places - 1, 0)
        goes_on = (places > 0) & fits[before] & (codes[before] == codes[places])
        fresh = places[~goes_on | (owner[before] != owner[places])]
        tables.append((codes[places], places, codes[fresh], fresh, maybe))
    return Seeds(numbers, [key for key, _ in split], tokens, starts, masks, tables)


def _overlap(same: np.ndarray, least: int) -> tuple[int, int] | None:
    """The longest stretch that starts and ends on equal words, mostly equal."""
    # Equal words earn 1 and replaced ones cost 4, so a stretch above SHARE has a positive sum.
    sums = np.concatenate(([0.0], np.cumsum(np.where(same, 1 - SHARE, -SHARE))))
    equal = np.flatnonzero(same)
    # Each end goes with the first start before which the sum was no higher than it is at the end.
    lows = np.minimum.accumulate(sums[equal])
    starts = equal[np.searchsorted(-lows, -sums[equal + 1] - 1e-9)]
    sizes = equal + 1 - starts
    if not len(sizes) or sizes.max() < least:
        return None
    best = sizes.argmax()
    return int(starts[best]), int(equal[best]) + 1


def _meetings(codes: np.ndarray, places: np.ndarray, own: np.ndarray, at: np.ndarray) -> Iterator:
    """Pairs of a position in ``at`` and a place with the same code, some at a time."""
    low = np.searchsorted(codes, own[at])
    counts = np.searchsorted(codes, own[at], side="right") - low
    met = counts > 0
    if not met.any():
        return
    at, low, counts = at[met], low[met], counts[met]
    ends = np.cumsum(counts)
    cuts = np.searchsorted(ends, np.arange(PAIRS, ends[-1], PAIRS), side="right")
    for part in np.split(np.arange(len(at)), cuts):
        n = counts[part]
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        yield np.repeat(at[part], n), places[np.repeat(low[part], n) + within]


def _alignments(seeds: Seeds, tokens: np.ndarray) -> list[tuple[int, int]]:
    """Item and shift, in order, wherever a seed of the item meets the text."""
    found = []
    for mask, table in zip(seeds.masks, seeds.tables, strict=True):
        codes, places, fresh_codes, fresh, maybe = table
        own = _codes(tokens, mask)
        hits = np.flatnonzero(maybe[own >> np.uint64(44)])
        # Where text and item both go on with one code, the positions before meet on the same shift.
        goes_on = (hits > 0) & (own[hits] == own[hits - 1])
        for at, place in chain(
            _meetings(codes, places, own, hits[~goes_on]),
            _meetings(fresh_codes, fresh, own, hits[goes_on]),
        ):
            item = np.searchsorted(seeds.starts, place, side="right") - 1
            found.append(np.unique((item << 32) + (at - place + FARTHEST)))
    if not found:
        return []
    item, shift = np.divmod(np.unique(np.concatenate(found)), 1 << 32)
    return list(zip(item.tolist(), (shift - FARTHEST).tolist(), strict=True))


def _search(seeds: Seeds, text: str) -> list[dict]:
    words = words_of(text)
    tokens = np.fromiter(map(seeds.words.get, words, repeat(0)), np.uint64, len(words))
    if np.count_nonzero(tokens) < SHORTEST:
        return []
    found = {}
    for item, shift in _alignments(seeds, tokens):
        first, end = seeds.starts[item] + shift, seeds.starts[item + 1] + shift
        a, b = max(0, int(first)), min(len(tokens), int(end))
        if item in found and b - a <= found[item][1] - found[item][0]:
            continue
        same = tokens[a:b] == seeds.tokens[a - shift : b - shift]
        hit = _overlap(same, min(OVERLAP, int(end - first)))
        if hit and (item not in found or hit[1] - hit[0] > found[item][1] - found[item][0]):
            found[item] = (a + hit[0], a + hit[1])
    return [
        {"item": seeds.items[item], "start": start, "end": end}
        for item, (start, end) in sorted(found.items())
    ]


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Documents that hold benchmark passages: ``id_col``, ``item_col``, ``start``, ``end``.

    One row per document and item, with the longest overlap in words of the document. Words are
    compared in lower case, without punctuation. Null and empty texts and items, and items with
    fewer than five words, match nothing. The benchmark is dealt into blocks of a bounded number
    of words by a hash of its text, and each block passes over all documents.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_col).alias("i"), F.col(item_text_col).alias("t")).dropna()
    spaces = F.regexp_count("t", F.lit(r"\W+"))
    total = items.agg(F.sum(spaces + 1).alias("n")).first()["n"] or 0
    turns = int(total // BLOCK_WORDS) + 1
    kind = benchmark.schema[item_col].dataType.simpleString()
    found = None
    for turn in range(turns):
        block = items.where(F.pmod(F.xxhash64("t", "i"), F.lit(turns)) == turn).collect()
        shared = spark.sparkContext.broadcast(plant([tuple(r) for r in block]))
        part = map_texts(
            docs,
            lambda texts, shared=shared: [(_search(shared.value, t),) for t in texts],
            f"leaks array<struct<item: {kind}, start: int, end: int>>",
            id_col,
            text_col,
        ).select(id_col, F.explode("leaks").alias("leak"))
        found = part if found is None else found.union(part)
    return found.select(
        id_col, F.col("leak.item").alias(item_col), F.col("leak.start"), F.col("leak.end")
    )
