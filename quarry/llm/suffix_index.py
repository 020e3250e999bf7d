"""Remove long passages that occur before, with a logarithmic family of sparse suffix arrays.

Documents are taken in order of their ids, in blocks of bounded size. Of each block some suffixes
are sampled: every 100-byte window picks, among the 48-byte strings inside it, the one with the
smallest code, so equal windows pick equal strings wherever they stand. Neighbouring windows with
the same pick form a run. A block's suffix array holds its runs in order of the picked string's
code and is cut into key ranges, one index for each.

An index is a family of sorted levels. Each new array is scanned against the levels for runs that
are there already, then joins them; levels of similar size are merged, so an entry moves only a
logarithmic number of times. A run found whole repeats earlier text. Where two runs agree in the
picked string but not throughout, as at the ends of a shared passage, their single windows go
through a second index. Levels keep first occurrences only, so a passage that every third document
has stays one entry.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Bytes of a window, of the strings it picks from, and how many of those it has.
WINDOW, PICK = 100, 48
CHOICES = WINDOW - PICK + 1
#: Longest run, and windows of a text that are coded together.
LONGEST_RUN, PIECE = 64, 1_000_000
#: Characters of text in a block, and in all blocks for each key range.
BLOCK_CHARS, RANGE_CHARS = 8_000_000, 16_000_000
_K = [np.uint64(k) for k in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93)]
_LOW = np.uint64(63)
ENTRIES = "block long, part int, picks binary, codes binary, starts binary, counts binary"
FOUND = "block long, whole boolean, starts binary, counts binary"


def _join(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Code of two neighbouring strings from their codes."""
    mixed = a * _K[0] + (b ^ (b >> np.uint64(31))) * _K[1]
    mixed ^= mixed >> np.uint64(29)
    mixed *= _K[2]
    return mixed ^ (mixed >> np.uint64(32))


def _string_codes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the 48-byte strings and of the 100-byte windows that start at each byte."""
    eight = np.ndarray((len(data) - 7,), "<u8", data, 0, (1,)).copy()
    sixteen = _join(eight[:-8], eight[8:])
    thirty_two = _join(sixteen[:-16], sixteen[16:])
    picks = _join(thirty_two[:-16], sixteen[32:])
    most = _join(picks[:-48], picks[48:])
    return picks, _join(most[: len(data) - WINDOW + 1], eight[WINDOW - 8 :])


def _smallest(values: np.ndarray) -> np.ndarray:
    """Minimum of the strings that each window can pick from."""
    width = 1
    while 2 * width <= CHOICES:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[: len(values) - CHOICES + width], values[CHOICES - width :])


def text_runs(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pick, code, first window and number of windows of each run of a text.

    128 is added to the number if a picked string occurs twice in the run: only then can a window
    repeat within it.
    """
    if len(data) < WINDOW:
        return (*(np.zeros(0, np.uint64) for _ in range(2)), np.zeros(0, np.uint32), np.zeros(0, np.uint8))
    strings, windows = _string_codes(data)
    places = np.arange(len(strings), dtype=np.uint64) & _LOW
    strings &= ~_LOW
    first, last = _smallest(strings | places), _smallest(strings | (_LOW - places))
    picks = first & ~_LOW
    doubtful = (first & _LOW) != _LOW - (last & _LOW)
    same = picks[1:] == picks[:-1]
    doubtful[1:] |= same & (first[1:] != first[:-1])
    starts = np.concatenate(([0], np.flatnonzero(~same) + 1))
    sizes = np.diff(np.append(starts, len(picks)))
    if sizes.max() > LONGEST_RUN:
        parts = -(-sizes // LONGEST_RUN)
        step = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        starts = np.repeat(starts, parts) + step * LONGEST_RUN
        sizes = np.diff(np.append(starts, len(picks)))
        doubtful |= np.repeat(sizes == LONGEST_RUN, sizes)
    codes = _join(windows[starts] + sizes.astype(np.uint64), windows[starts + sizes - 1])
    twice = np.logical_or.reduceat(doubtful, starts)
    return picks[starts], codes, starts.astype(np.uint32), (sizes + 128 * twice).astype(np.uint8)


def _block_texts(table: pa.Table) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """Row numbers in order of id, their texts as bytes, and where each starts in the block."""
    texts = [t.encode("utf-8", "surrogatepass") for t in table["text"].to_pylist()]
    ids = table["id"].to_pylist()
    order = sorted(range(len(texts)), key=lambda i: (ids[i], texts[i]))
    texts = [texts[i] for i in order]
    return order, texts, np.concatenate(([0], np.cumsum([len(t) for t in texts]))).astype(np.int64)


def _packed(block: int, ranges: int, picks, codes, starts, counts) -> pa.Table:
    """A block's suffix array in order of key range, pick, code and place; a row for each range."""
    part = (picks >> np.uint64(40)) % np.uint64(ranges)
    order = np.lexsort((starts, codes, picks, part))
    part = part[order].astype(np.int32)
    cuts = np.flatnonzero(np.diff(part)) + 1
    columns = {
        name: [p.tobytes() for p in np.split(values[order], cuts)] if len(order) else []
        for name, values in (("picks", picks), ("codes", codes), ("starts", starts), ("counts", counts))
    }
    keys = part[np.concatenate(([0], cuts))] if len(order) else part
    return pa.table(
        {
            "block": pa.array([block] * len(keys), pa.int64()),
            "part": pa.array(keys, pa.int32()),
            **{name: pa.array(values, pa.binary()) for name, values in columns.items()},
        }
    )


class Levels:
    """Sorted arrays of keys with a value each, of geometrically growing size."""

    def __init__(self):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Value of each of the ascending ``keys``, -1 where there is none."""
        found = np.full(len(keys), -1, np.int64)
        for own, values in self.levels:
            at = np.minimum(np.searchsorted(own, keys), len(own) - 1)
            hit = own[at] == keys
            found[hit] = values[at[hit]]
        return found

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Add ascending new ``keys``; merge levels until each is over twice the next one."""
        if not len(keys):
            return
        self.levels.append((keys, values))
        while len(self.levels) > 1 and len(self.levels[-2][0]) <= 2 * len(self.levels[-1][0]):
            keys, values = map(np.concatenate, zip(*self.levels[-2:], strict=True))
            order = np.argsort(keys, kind="stable")  # merges runs that are sorted already
            self.levels[-2:] = [(keys[order], values[order])]


class RangeIndex:
    """What is known of one key range: codes seen, and the first run of each picked string."""

    def __init__(self):
        self.codes, self.picks = Levels(), Levels()
        self.first: list[np.ndarray] = []  # block, start, count and whether it was reported
        self.size = 0

    def scan(self, block: int, picks, codes, starts, counts) -> Iterator[tuple]:
        """Take in a block's array; yield (block, whole, starts, counts) of what it shows.

        ``whole`` runs occurred before. The others share their picked string with a different run
        and have to be compared window by window.
        """
        unique, first = np.unique(codes, return_index=True)
        new = self.codes.find(unique) < 0
        self.codes.add(unique[new], np.zeros(int(new.sum()), np.int64))
        repeated = np.ones(len(codes), bool)
        repeated[first[new]] = False
        yield block, True, starts[repeated], counts[repeated] & 127
        picks, starts, counts = picks[~repeated], starts[~repeated], counts[~repeated]
        unique, first, at, times = np.unique(
            picks, return_index=True, return_inverse=True, return_counts=True
        )
        known = self.picks.find(unique)
        partly = (known >= 0) | (times > 1)
        report = partly[at] | (counts > 127)
        yield block, False, starts[report], counts[report] & 127
        fresh = first[known < 0]
        entries = np.stack(
            [np.full(len(fresh), block), starts[fresh], counts[fresh] & 127, report[fresh]]
        ).astype(np.int64)
        # Runs met before get reported when a different one with their string turns up.
        met = np.sort(known[known >= 0])
        ends = np.cumsum([0] + [f.shape[1] for f in self.first])
        for f, a, b in zip(self.first, ends, ends[1:], strict=False):
            own = met[np.searchsorted(met, a) : np.searchsorted(met, b)] - a
            own = own[f[3, own] == 0]
            f[3, own] = 1
            for other in np.unique(f[0, own]).tolist():
                mine = own[f[0, own] == other]
                yield other, False, f[1, mine].astype(np.uint32), f[2, mine].astype(np.uint8)
        self.picks.add(unique[known < 0], self.size + np.arange(len(fresh)))
        self.first.append(entries)
        self.size += len(fresh)
        while len(self.first) > 1 and self.first[-2].shape[1] <= 2 * self.first[-1].shape[1]:
            self.first[-2:] = [np.concatenate(self.first[-2:], axis=1)]


def _scan_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run each key range's arrays, which arrive in order of block, through its index."""
    part, index = None, RangeIndex()
    for batch in batches:
        for row in zip(*batch.columns, strict=True):
            block, own, *packed = (x.as_py() for x in row)
            if own != part:
                part, index = own, RangeIndex()
            kinds = (np.uint64, np.uint64, np.uint32, np.uint8)
            arrays = [np.frombuffer(p, k) for p, k in zip(packed, kinds, strict=True)]
            found = [f for f in index.scan(block, *arrays) if len(f[2])]
            if found:
                blocks, whole, starts, counts = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(blocks, pa.int64()),
                        pa.array(whole, pa.bool_()),
                        pa.array([s.tobytes() for s in starts], pa.binary()),
                        pa.array([c.tobytes() for c in counts], pa.binary()),
                    ],
                    names=["block", "whole", "starts", "counts"],
                )


def _deal(docs: DataFrame, size: int, id_col: str, text_col: str) -> DataFrame:
    """``block``, ``id`` and ``text``; blocks follow each other in order of id.

    Block limits come from a sample of ids, eight for each block.
    """
    blocks = math.ceil(size / BLOCK_CHARS) + 1
    ids = docs.select(F.col(id_col).alias("id")).dropna()
    every = max(1, ids.count() // (8 * blocks))
    sample = ids.where(F.pmod(F.xxhash64("id"), F.lit(every)) == 0).collect()
    limits = np.array(sorted(r["id"] for r in sample)[7::8], np.int64)

    @F.pandas_udf("long")
    def block_of(ids):
        import pandas as pd

        return pd.Series(np.searchsorted(limits, ids.to_numpy(np.int64), side="right"))

    return docs.where(F.col(id_col).isNotNull()).select(
        block_of(id_col).alias("block"),
        F.col(id_col).alias("id"),
        F.coalesce(text_col, F.lit("")).alias("text"),
    )


def cut_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Cut every byte that is covered by a 100-byte string which also starts earlier.

    Returns ``id_col``, ``n_bytes``, ``removed`` (maximal ranges of cut bytes: start, exclusive
    end) and ``kept`` (the other bytes, which can begin or end within a character). Earlier means a
    smaller id, or further up in the same text; strings are judged on the texts as given and do
    not reach across them. Ids are whole numbers; rows that share one rank by their text. Null
    texts count as empty; rows without an id are kept whole and make nothing else repeat.
    """
    size = docs.agg(F.sum(F.length(text_col)).alias("n")).first()["n"] or 0
    ranges = math.ceil(size / RANGE_CHARS) + 1
    dealt = _deal(docs, size, id_col, text_col)

    def index(table: pa.Table) -> pa.Table:
        _, texts, offsets = _block_texts(table)
        found = [[], [], [], []]
        for text, offset in zip(texts, offsets.tolist(), strict=False):
            for at in range(0, max(1, len(text) - WINDOW + 1), PIECE):
                runs = text_runs(text[at : at + PIECE + WINDOW - 1])
                for all_, own in zip(found, runs, strict=True):
                    all_.append(own)
                found[2][-1] = found[2][-1] + np.uint32(offset + at)
        return _packed(table["block"][0].as_py(), ranges, *map(np.concatenate, found))

    def no_entries() -> pa.Table:
        empty = np.zeros(0, np.uint64)
        return _packed(0, ranges, empty, empty, empty, empty)

    def windows(texts: pa.Table, runs: pa.Table) -> pa.Table:
        """Every window of the runs that need it, as a run of its own."""
        if not len(texts) or not len(runs):
            return no_entries()
        _, data, _ = _block_texts(texts)
        data = b"".join(data)
        starts = np.frombuffer(b"".join(runs["starts"].to_pylist()), np.uint32).astype(np.int64)
        counts = np.frombuffer(b"".join(runs["counts"].to_pylist()), np.uint8).astype(np.int64)
        codes, places = [], []
        for a in range(0, len(starts), 10_000):
            own, n = starts[a : a + 10_000], counts[a : a + 10_000]
            sizes = n + WINDOW - 1
            view = b"".join(data[s : s + k] for s, k in zip(own.tolist(), sizes.tolist(), strict=True))
            step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            _, found = _string_codes(view)
            codes.append(found[np.repeat(np.cumsum(sizes) - sizes, n) + step])
            places.append(np.repeat(own, n) + step)
        codes, places = np.concatenate(codes), np.concatenate(places).astype(np.uint32)
        ones = np.ones(len(codes), np.uint8)
        return _packed(texts["block"][0].as_py(), ranges, codes, codes, places, ones)

    def look_up(entries: DataFrame) -> DataFrame:
        return (
            entries.repartition("part").sortWithinPartitions("part", "block")
        ).mapInArrow(_scan_ranges, FOUND)

    by_block = dealt.groupBy("block")
    runs = look_up(by_block.applyInArrow(index, ENTRIES))
    partly = runs.where("not whole").groupBy("block")
    single = look_up(by_block.cogroup(partly).applyInArrow(windows, ENTRIES))
    whole = runs.where("whole").union(single.where("whole"))
    outputs = "n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    out = StructType([docs.schema[id_col], *StructType.fromDDL(outputs)])

    def cut(table: pa.Table, runs: pa.Table) -> pa.Table:
        order, texts, offsets = _block_texts(table)
        change = np.zeros(offsets[-1] + 1, np.int32)
        starts = np.frombuffer(b"".join(runs["starts"].to_pylist()), np.uint32).astype(np.int64)
        counts = np.frombuffer(b"".join(runs["counts"].to_pylist()), np.uint8)
        np.add.at(change, starts, 1)
        np.add.at(change, starts + counts + WINDOW - 1, -1)
        covered = np.cumsum(change) > 0
        removed, kept = [], []
        for text, a in zip(texts, offsets.tolist(), strict=False):
            own = np.concatenate(([False], covered[a : a + len(text)], [False]))
            edges = np.flatnonzero(own[1:] != own[:-1]).tolist()
            removed.append(
                [{"start": s, "end": e} for s, e in zip(edges[::2], edges[1::2], strict=True)]
            )
            stays = zip([0, *edges[1::2]], [*edges[::2], len(text)], strict=True)
            kept.append(b"".join(text[s:e] for s, e in stays))
        kinds = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.table(
            [
                table["id"].take(pa.array(order, pa.int64())),
                pa.array([len(t) for t in texts], pa.int64()),
                pa.array(removed, kinds),
                pa.array(kept, pa.binary()),
            ],
            names=out.names,
        )

    cuts = by_block.cogroup(whole.groupBy("block")).applyInArrow(cut, out)
    plain = F.coalesce(text_col, F.lit("")).cast("binary")
    nothing = F.array().cast("array<struct<start: long, end: long>>")
    alone = docs.where(F.col(id_col).isNull()).select(
        id_col, F.length(plain).cast("long"), nothing, plain
    )
    return cuts.union(alone)
