"""Link documents whose sets of word shingles are similar, by a grouped prefix join.

Two sets of Jaccard similarity t share one of their first elements under any fixed order, if each
shows its first (1 - t) of them: its prefix. Documents with equal sets count once, and those with
equal prefixes and sizes form one group. Groups meet on the shingles of their prefixes, pairs of
groups that differ too much in size are passed over, and the members of the others are compared.

Frequent shingles come last in the order, so passages that many documents share bring few pairs
together. Groups of near copies are linked first through a few neighbours each; afterwards only
pairs that are not yet connected are compared. Every link is found or implied by others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.batches import giving_memory_back, map_texts, text_blocks
from quarry.llm.components import connected_components
from quarry.session import cut_lineage

#: Counters of the frequency sketch, and how many of them travel in one row.
COUNTERS, CHUNK = 1 << 22, 1 << 13
#: Neighbours under each shared shingle that a document is compared with at first.
NEIGHBOURS = 4
#: Up to so many documents with candidates are broadcast to pick texts; more are joined.
BROADCAST_IDS = 1_000_000
_FACTORS = np.array([0x9E3779B97F4A7C15 * (2 * k + 1) % 2**64 for k in range(64)], np.uint64)


def _pack(counts: np.ndarray) -> bytes:
    """A chunk of counters in the fewest bytes each that hold its largest."""
    return counts.astype(np.min_scalar_type(int(counts.max()))).tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, f"u{len(packed) // CHUNK}").astype(np.int64)


class _Codes(dict):
    """Stable 64-bit code of each word, remembered for the words of a block."""

    def __missing__(self, word: bytes) -> int:
        code = self[word] = xxhash.xxh3_64_intdigest(word)
        return code


def shingle_set(text: str, width: int, codes: dict) -> np.ndarray:
    """Ascending 64-bit codes of the distinct ``width``-word shingles of a text.

    A-Z count as lower case, and words are parted by ASCII white space. With fewer words the whole
    sequence is the one shingle; without words the set is empty.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    tokens = np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))
    n, width = max(1, len(words) - width + 1), min(width, len(words))
    mixed = np.full(n, width, np.uint64)
    for k in range(width):
        mixed += tokens[k : k + n] * _FACTORS[k]
    mixed ^= mixed >> np.uint64(31)
    mixed *= _FACTORS[1]
    mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def _frequencies(docs: DataFrame, width: int, text_col: str) -> np.ndarray:
    """Rounded-down logarithm of how often shingles of each hash bucket occur, 0 if not often.

    One counter per bucket and task is summed in the cluster; the table has a fixed size.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int32)
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                codes = _Codes()
                for text in block:
                    buckets = shingle_set(text, width, codes) >> np.uint64(42)
                    np.add.at(counts, buckets.astype(np.int64), 1)
        for at in range(0, COUNTERS, CHUNK):
            yield pa.RecordBatch.from_pydict(
                {"chunk": pa.array([at], pa.int32()), "counts": [_pack(counts[at : at + CHUNK])]}
            )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, part in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                sums[at] = sums.get(at, 0) + _unpack(part)
        yield pa.RecordBatch.from_pydict(
            {
                "chunk": pa.array(list(sums), pa.int32()),
                "counts": pa.array(map(_pack, sums.values()), pa.binary()),
            }
        )

    schema = "chunk int, counts binary"
    parts = (
        docs.where(F.col(text_col).isNotNull())
        .select(text_col)
        .mapInArrow(giving_memory_back(count), schema)
        .repartition("chunk")
        .mapInArrow(giving_memory_back(add), schema)
        .collect()
    )
    counts = np.zeros(COUNTERS, np.int64)
    for at, part in parts:
        counts[at : at + CHUNK] = _unpack(part)
    usual = counts.mean()
    often = counts > usual + 6 * math.sqrt(usual) + 4
    return np.where(often, np.log2(np.maximum(counts, 1)), 0).astype(np.uint8)


def _describe(codes_of: np.ndarray, levels: np.ndarray, percent: int) -> tuple:
    """Size, identity, prefix, parity bitmap, and 512-bit parity bitmap of a set."""
    n = len(codes_of)
    if not n:
        return 0, None, [], b"", []
    order = np.lexsort((codes_of, levels[(codes_of >> np.uint64(42)).astype(np.int64)]))
    prefix = codes_of[order[: n - -(-percent * n // 100) + 1]]
    bits = 1 << max(6, (2 * n - 1).bit_length())
    parity = np.bincount((codes_of & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return (
        n,
        xxhash.xxh3_128_digest(codes_of.tobytes()),
        np.sort(prefix).view(np.int64).tolist(),
        np.packbits(parity.astype(np.uint8)).tobytes(),
        np.packbits(
            (np.bincount((codes_of & np.uint64(511)).astype(np.int64), minlength=512) & 1).astype(bool)
        )
        .view(np.int64)
        .tolist(),
    )


def _differ(a: bytes, b: bytes) -> int:
    """A lower bound of how many elements two sets differ in, from their parity bitmaps.

    The longer bitmap is folded onto itself until both have the same length.
    """
    if len(a) < len(b):
        a, b = b, a
    left, size = int.from_bytes(a, "big"), len(a) * 8
    while size > len(b) * 8:
        size //= 2
        left = (left >> size) ^ (left & ((1 << size) - 1))
    return (left ^ int.from_bytes(b, "big")).bit_count()


def _distance(a: list[Column], b: list[Column]) -> Column:
    """In how many bits two bitmaps of 64-bit words differ."""
    return sum((F.bit_count(x.bitwiseXOR(y)) for x, y in zip(a, b, strict=True)), F.lit(0))


def _similar(pairs: DataFrame, sets: DataFrame, docs: DataFrame, width: int, percent: int):
    """The pairs ``a``, ``b`` of nodes that are similar enough."""
    ids = docs.schema["id"].dataType.simpleString()

    def may_match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_a, n_b = (c.to_pylist() for c in batch.columns[2:4])
            keep = [
                _differ(x.as_py(), y.as_py()) * (100 + percent) <= (m + n) * (100 - percent)
                for m, n, x, y in zip(n_a, n_b, *batch.columns[4:], strict=True)
            ]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for block in text_blocks(batch.column(1)):
                codes = _Codes()
                packed = [shingle_set(t, width, codes).tobytes() for t in block]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(block)), pa.array(packed, pa.binary())],
                    names=["id", "codes"],
                )
                start += len(block)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for pair in zip(*batch.columns[2:], strict=True):
                a, b = (np.frombuffer(codes.as_buffer(), np.uint64) for codes in pair)
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side_a = sets.select(F.col("node").alias("a"), F.col("n").alias("n_a"), "bits")
    side_b = sets.select(F.col("node").alias("b"), F.col("n").alias("n_b"), "bits")
    likely = cut_lineage(
        pairs.distinct()
        .join(side_a.withColumnRenamed("bits", "bits_a"), "a")
        .join(side_b.withColumnRenamed("bits", "bits_b"), "b")
        .select("a", "b", "n_a", "n_b", "bits_a", "bits_b")
        .mapInArrow(giving_memory_back(may_match), f"a {ids}, b {ids}")
    )
    wanted = likely.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    if wanted.count() <= BROADCAST_IDS:
        wanted = F.broadcast(wanted)
    codes = docs.join(wanted, "id", "left_semi").mapInArrow(giving_memory_back(shingle), f"id {ids}, codes binary")
    return (
        likely.join(codes.toDF("a", "codes_a"), "a")
        .join(codes.toDF("b", "codes_b"), "b")
        .select("a", "b", "codes_a", "codes_b")
        .mapInArrow(giving_memory_back(match), f"a {ids}, b {ids}")
        .distinct()
    )


def link_similar(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Component of similar documents for every row: ``id_col``, ``n_shingles``, ``component_id``.

    Two documents are linked when their sets of ``width``-word shingles have a Jaccard similarity
    of at least ``percent`` hundredths; ``component_id`` is the smallest id reachable over links.
    Documents without words, and rows without an id, have no links. If an id has several texts,
    each of them links it.
    """
    levels = docs.sparkSession.sparkContext.broadcast(_frequencies(docs, width, text_col))

    def describe(texts: list[str]) -> list[tuple]:
        codes = _Codes()
        return [_describe(shingle_set(t, width, codes), levels.value, percent) for t in texts]

    outputs = "n int, same binary, prefix array<long>, bits binary, short array<long>"
    rows = cut_lineage(map_texts(docs, describe, outputs, id_col, text_col)).withColumnRenamed(
        id_col, "id"
    )
    with_words = rows.where("same is not null and id is not null")
    first = with_words.groupBy("same").agg(F.min("id").alias("node"))
    copies = with_words.select("id", "n", "same").join(first, "same").select("id", "n", "node")
    alike = Window.partitionBy("n", "prefix")
    is_head = F.col("node") == F.col("group")
    members = cut_lineage(
        with_words.join(first, (rows["same"] == first["same"]) & (rows["id"] == first["node"]))
        .withColumns(
            {"group": F.min("node").over(alike), "head": F.min_by("short", "node").over(alike)}
        )
        .select(
            "node",
            "n",
            "bits",
            "group",
            F.when(is_head, F.col("prefix")).alias("prefix"),
            F.when(is_head, F.col("short")).alias("short"),
            _distance(*([F.get(c, k) for k in range(8)] for c in ("short", "head"))).alias("off"),
        )
    )

    # Groups under each shingle of their prefixes, in an order that differs between shingles.
    shingle = Window.partitionBy("shingle").orderBy(F.xxhash64("shingle", "group"), "group")
    own = F.struct("group", "n")
    shared = cut_lineage(
        members.where("prefix is not null")
        .select("group", "n", F.explode("prefix").alias("shingle"))
        .withColumns({f"by{k}": F.lag(own, k).over(shingle) for k in range(1, NEIGHBOURS + 1)})
        .withColumn("next", F.lead("group").over(shingle))
        .where("by1 is not null or next is not null")
        .select(
            "shingle", "group", "n", F.array(*(f"by{k}" for k in range(1, NEIGHBOURS + 1))).alias("by")
        )
    )

    def close(a: str, b: str):
        return F.least(a, b) * 100 >= F.greatest(a, b) * percent

    near = (
        shared.select("group", "n", F.explode("by").alias("by"))
        .where(F.col("by").isNotNull() & close("n", "by.n"))
        .select(F.least("group", "by.group").alias("a"), F.greatest("group", "by.group").alias("b"))
    )
    in_group = members.where("node != group").select(F.col("group").alias("a"), F.col("node"))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    links = cut_lineage(
        _similar(near.union(in_group), members, texts, width, percent)
    )
    known = connected_components(links)

    # What is left are pairs in different components. In each shingle's list, groups outside its
    # most common component meet all others; a group whose members differ is always outside.
    # Short parity bitmaps, whose distance no two sets can be below, settle most of them there. Only
    # the first member's is kept: others are at most ``reach`` from it, and so much nearer at best.
    known = members.join(known, "node", "left").withColumn("part", F.coalesce("component", "node"))
    placed = known.select("node", "group", "part")
    states = known.groupBy("group").agg(
        F.min("part").alias("low"), F.max("part").alias("high"), F.max("off").alias("reach")
    )
    marks = [F.get("short", k).alias(f"mark{k}") for k in range(8)]
    states = states.join(
        members.where("node = group").select("group", *marks), "group"
    ).withColumn("part", F.when(F.col("low") == F.col("high"), F.col("low"))).drop("low", "high")
    lists = cut_lineage(shared.select("shingle", "group", "n").join(states, "group"))
    main = (
        lists.groupBy("shingle", "part")
        .count()
        .groupBy("shingle")
        .agg(F.max_by("part", F.when(F.col("part").isNotNull(), F.col("count"))).alias("main"))
    )
    outside = (
        lists.join(main, "shingle")
        .where("part is null or part != main")
        .select("shingle", *(F.col(c).alias(f"{c}_a") for c in lists.columns if c != "shingle"))
    )
    heads_differ = _distance(*([F.col(f"mark{k}{side}") for k in range(8)] for side in ("_a", "")))
    differ = heads_differ - F.col("reach_a") - F.col("reach")
    apart = (
        outside.join(lists, "shingle")
        .where(
            (F.col("group_a") != F.col("group"))
            & close("n_a", "n")
            & (differ * (100 + percent) <= (F.col("n_a") + F.col("n")) * (100 - percent))
            & (F.col("part_a").isNull() | F.col("part").isNull() | (F.col("part_a") != F.col("part")))
        )
        .select(F.least("group_a", "group").alias("x"), F.greatest("group_a", "group").alias("y"))
        .distinct()
    )
    in_a = placed.toDF("a", "x", "part_a")
    in_b = placed.toDF("b", "y", "part_b")
    across = apart.join(in_a, "x").join(in_b, "y").where("part_a != part_b").select("a", "b")
    within = (
        in_a.join(in_b, F.col("x") == F.col("y")).where("a < b and part_a != part_b").select("a", "b")
    )
    more = _similar(across.union(within), members, texts, width, percent)
    linked = connected_components(links.union(more))
    found = copies.join(linked, "node", "left").select(
        F.col("id").alias(id_col),
        F.col("n").cast("long").alias("n_shingles"),
        F.coalesce("component", "node").alias("component_id"),
    )
    alone = rows.where("same is null or id is null").select(
        F.col("id").alias(id_col), F.col("n").cast("long"), F.col("id")
    )
    return found.union(alone)
